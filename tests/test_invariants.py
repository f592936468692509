"""Invariants over the real tables, and the approximate queries against exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata import queries


def test_clean_tables_are_unique_on_their_keys(spark, odd):
    for name, key in (("clean_customers", "customer_id"), ("clean_sales", "sale_id"), ("clean_support", "ticket_id")):
        df = getattr(queries, name)(spark, odd)
        assert df.count() == df.select(key).distinct().count()
        assert df.where(F.col(key).isNull()).count() == 0


def test_customer_360_has_one_row_per_clean_customer(spark, odd):
    assert queries.customer_360(spark, odd).count() == queries.clean_customers(spark, odd).count()


def test_revenue_agrees_across_datasets(spark, sf001):
    rows = queries.revenue_reconciliation(spark, sf001).collect()
    assert len({(r["sale_count"], r["revenue"]) for r in rows}) == 1


def test_approximate_buyers_within_five_percent(spark, sf001):
    approx = {(r["year"], r["month"]): r["buyers"] for r in queries.approx_monthly_buyers(spark, sf001).collect()}
    sales = queries.clean_sales(spark, sf001)
    exact = {
        (r[0], r[1]): r[2]
        for r in sales.groupBy(F.year("sale_date"), F.month("sale_date")).agg(F.countDistinct("customer_id")).collect()
    }
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approximate_quantiles_within_one_percent_of_rank(spark, sf001):
    amounts = sorted(r[0] for r in queries.clean_sales(spark, sf001).select("amount").collect())
    n = len(amounts)
    for row in queries.approx_amount_quantiles(spark, sf001).collect():
        ranks = [i + 1 for i, a in enumerate(amounts) if a == row["amount"]]
        assert ranks, "the quantile must be an amount that occurs"
        target = row["level"] * n
        assert min(abs(r - target) for r in ranks) <= 0.01 * n
