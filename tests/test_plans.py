"""Plan checks: built-in expressions only, no single-task stage over unbounded data."""

from __future__ import annotations

import pytest

from strata import queries
from strata.operators.numbering import rank_desc
from strata.plans import marts


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["clean_sales", "customer_360", "monthly_product_sales", "support_summary", "duplicate_load_audit", "invalid_field_report"],
)
def test_no_python_and_no_single_partition(spark, sf001, name):
    if name in marts.REPORT_ORDER:  # the query returns the saved report, so look at how that is made
        clean = queries.clean_tables(queries.raw_tables(spark, sf001))
        plan = plan_of(getattr(marts, name)(clean))
        assert "HashAggregate" in plan
    else:
        plan = plan_of(getattr(queries, name)(spark, sf001))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_pushdown_and_pruning_reach_the_scan(spark, sf001):
    plan = plan_of(queries.clean_sales(spark, sf001))
    assert "PushedFilters: [IsNotNull(sale_id)" in plan or "IsNotNull(sale_id)" in plan
    scan_plan = queries.late_arriving_sales(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<sale_date:date,ingested_at:timestamp>" in scan_plan


@pytest.mark.parametrize("name", ["gold_row_counts", "revenue_reconciliation", "quarterly_product_revenue", "revenue_by_weekday"])
def test_marts_of_one_query_share_the_saved_clean_sales(spark, sf001, name):
    assert "bronze_sale" not in plan_of(getattr(queries, name)(spark, sf001))


def test_parallel_rank_keeps_rows_out_of_a_single_partition(spark):
    rows = spark.range(0, 5000).selectExpr("id", "CAST(id % 731 AS DECIMAL(20,2)) AS revenue")
    ranked = rank_desc(rows, "revenue", "rank")
    plan = plan_of(ranked)
    # Only the one-row-per-range offsets table may pass through a single partition.
    assert plan.count("SinglePartition") <= 1
    assert ranked.agg({"rank": "min"}).first()[0] == 1
