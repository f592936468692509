"""The hand-written feeds give the hand-worked results at every layer."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from strata.plans import cleaning, display, marts, quality
from strata.queries import clean_tables
from tests.fixtures import golden_raw


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    return golden_raw(spark, str(tmp_path_factory.mktemp("golden")))


@pytest.fixture(scope="module")
def clean(raw):
    return clean_tables(raw)


def rows(df, *cols):
    out = [tuple(r[c] for c in cols) for r in df.collect()]
    try:
        return sorted(out)
    except TypeError:
        return sorted(out, key=repr)


def test_raw_tables_keep_everything(raw):
    assert (raw.customers.count(), raw.sales.count(), raw.tickets.count()) == (8, 13, 8)
    files = {r[0] for r in raw.sales.select("source_file").distinct().collect()}
    assert files == {"sales_1.csv", "sales_2.csv"}


def test_clean_customers(clean):
    assert rows(clean.customers, "customer_id", "name") == [(1, "Ana Lima"), (2, "Bruno"), (3, "Carla"), (5, "")]


def test_geography_dimension_uses_every_raw_row(raw):
    geo = rows(display.geography_dim(raw), "geography_id", "city", "state")
    assert geo == [(1, "Natal", "RN"), (2, "Olinda", "PE"), (3, "Recife", "PE"), (4, "Santos", "SP")]


def test_raw_dimensions(raw):
    assert rows(display.raw_issue_dim(raw), "issue_type_id", "issue_type") == [
        (1, "Defect"), (2, "Delivery"), (3, "Payment")
    ]
    assert rows(display.raw_product_dim(raw), "product_id", "product") == [
        (1, "Adapter"), (2, "Cable"), (3, "Mouse"), (4, "Screen")
    ]


def test_sales_display_fact(raw, clean):
    fact = display.sales_display_fact(clean.sales, display.raw_product_dim(raw))
    assert rows(fact, "sale_id", "sale_date", "product_id", "amount") == [
        (10, "03-03-2024", 3, "R$ 50.00"),
        (11, "15-03-2024", 3, "R$ 150.00"),
        (12, "01-04-2024", 4, "R$ 200.00"),
        (13, "01-04-2024", 3, "R$ 20.00"),
    ]


def test_support_display_fact(raw, clean):
    fact = display.support_display_fact(clean.support, display.raw_issue_dim(raw))
    assert rows(fact, "ticket_id", "issue_type_id", "hours", "minutes") == [
        (100, 2, 2, 1), (101, 2, 0, 59), (102, 3, -2, -1), (106, 3, None, None)
    ]


def test_clean_sales_and_support(clean):
    assert rows(clean.sales, "sale_id") == [(10,), (11,), (12,), (13,)]
    assert clean.sales.agg({"amount": "sum"}).first()[0] == Decimal("420.00")
    assert rows(clean.support, "ticket_id") == [(100,), (101,), (102,), (106,)]


def test_date_dimension(clean):
    assert rows(marts.date_dim(clean), "date", "year", "month", "quarter", "month_name", "day_of_week", "day_name") == [
        (dt.date(2024, 3, 3), 2024, 3, 1, "March", 1, "Sunday"),
        (dt.date(2024, 3, 15), 2024, 3, 1, "March", 6, "Friday"),
        (dt.date(2024, 4, 1), 2024, 4, 2, "April", 2, "Monday"),
    ]


def test_mart_dimensions_number_clean_values(clean):
    assert rows(marts.product_dim(clean), "product_id", "product") == [(1, "Mouse"), (2, "Screen")]
    assert rows(marts.issue_dim(clean), "issue_type_id", "issue_type") == [(1, "Delivery"), (2, "Payment")]


def test_monthly_product_sales(clean):
    got = rows(marts.monthly_product_sales(clean), "year", "month", "product", "sale_count", "item_count", "revenue", "avg_amount")
    assert got == [
        (2024, 3, "Mouse", 2, 4, Decimal("200.00"), Decimal("100.000000")),
        (2024, 4, "Mouse", 1, 1, Decimal("20.00"), Decimal("20.000000")),
        (2024, 4, "Screen", 1, 1, Decimal("200.00"), Decimal("200.000000")),
    ]


def test_customer_ranking_ties_leave_a_gap(clean):
    got = rows(marts.customer_ranking(clean), "customer_id", "name", "state", "sale_count", "revenue", "revenue_rank")
    assert got == [
        (1, "Ana Lima", "PE", 2, Decimal("200.00"), 1),
        (2, "Bruno", "SP", 1, Decimal("200.00"), 1),
        (3, "Carla", "SP", 1, Decimal("20.00"), 3),
    ]


def test_support_summary(clean):
    got = rows(marts.support_summary(clean), "issue_type", "channel", "ticket_count", "avg_resolution_minutes", "avg_satisfaction")
    assert sorted(got, key=repr) == sorted(
        [("Delivery", "Chat", 2, 90.0, 5.0), ("Payment", None, 1, None, 1.0), ("Payment", "Email", 1, -61.0, 9.0)],
        key=repr,
    )


def test_customer_360_has_one_row_per_customer_and_zero_fill(clean):
    got = sorted(rows(marts.customer_360(clean), "customer_id", "sale_count", "revenue", "ticket_count", "avg_resolution_minutes", "avg_satisfaction"))
    assert got == [
        (1, 2, Decimal("200.00"), 2, 90.0, 5.0),
        (2, 1, Decimal("200.00"), 2, -61.0, 5.0),
        (3, 1, Decimal("20.00"), 0, 0.0, 0.0),
        (5, 0, Decimal("0.00"), 0, 0.0, 0.0),
    ]


def test_orphan_checks_are_zero_and_find_an_injected_orphan(spark, raw, clean):
    products = display.raw_product_dim(raw)
    issues = display.raw_issue_dim(raw)
    sales = display.sales_display_fact(clean.sales, products)
    support = display.support_display_fact(clean.support, issues)
    customers = display.customer_display_dim(clean.customers)
    counts = dict(rows(quality.orphan_counts(sales, support, customers, products, issues), "check_name", "orphan_count"))
    assert set(counts.values()) == {0}
    injected = sales.unionByName(sales.limit(1).withColumn("customer_id", sales["customer_id"] * 0 + 999))
    counts = dict(rows(quality.orphan_counts(injected, support, customers, products, issues), "check_name", "orphan_count"))
    assert counts["sales_without_customer"] == 1


def test_orphan_details(raw):
    assert rows(cleaning.orphan_sales(raw), "sale_id", "customer_id") == [(14, 4), (19, 99)]
    assert rows(cleaning.orphan_tickets(raw), "ticket_id", "customer_id") == [(103, 99)]
