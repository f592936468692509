"""Landing audits on small landing tables built here; file names and values are made up for the test."""

from __future__ import annotations

import datetime as dt

from strata.plans import landing

T1 = dt.datetime(2026, 1, 2, 3, 0)
T2 = dt.datetime(2026, 1, 5, 3, 0)
SALE_SCHEMA = (
    "file_name string, file_modified_at timestamp, line_number int, sale_id string, customer_id string, "
    "sale_date string, product string, quantity string, amount string"
)
CUSTOMER_SCHEMA = (
    "file_name string, file_modified_at timestamp, line_number int, customer_id string, name string, "
    "sex string, birth_date string, city string, state string, signup_date string"
)
TICKET_SCHEMA = (
    "file_name string, file_modified_at timestamp, line_number int, ticket_id string, customer_id string, "
    "channel string, issue_type string, resolution_minutes string, satisfaction string"
)


def tables(spark):
    sales = [
        ("sales_1.csv", T1, 1, "1", " 12 ", "2026-01-01", "Mouse", "1", "1.50"),
        ("sales_1.csv", T1, 2, "abc", "12a", "2026-02-30", "", "1.0", "1,50"),
        ("sales_1.csv", T2, 1, "9", "9", "2026-01-01", "Mouse", "x", "R$ 1.00"),
        ("sales_2.CSV", T1, 1, "2", "2", "31/01/2026", None, "", "12.345"),
        ("Sales_3.csv", T1, 1, "3", "3", "2026-01-01", "Cable", "1", "100000000.00"),
        ("old_sales_4.csv", T1, 1, "4", "4", "2026-01-01", "Cable", "1", "1.00"),
        ("sales_5.txt", T1, 1, "5", "2147483648", "N/A", "Cable", "-3", "-2.50"),
    ]
    customers = [("customers_1.csv", T1, 1, "1", "Ana", "F", "1990-01-31", "Recife", "PE", "2023-01-10")]
    tickets = [("support_1.csv", T1, 1, "100", "1", "Chat", "Delivery", "125", "")]
    return {
        "sale": spark.createDataFrame(sales, SALE_SCHEMA),
        "customer": spark.createDataFrame(customers, CUSTOMER_SCHEMA),
        "support": spark.createDataFrame(tickets, TICKET_SCHEMA),
    }


def test_routing_by_glob_and_prefix(spark):
    got = {
        (r["feed"], r["file_name"]): (r["by_glob"], r["by_prefix"], r["lines"])
        for r in landing.landing_file_routing(tables(spark)).collect()
    }
    assert got[("sale", "sales_1.csv")] == (True, True, 2)
    assert got[("sale", "sales_2.CSV")] == (False, True, 1)
    assert got[("sale", "Sales_3.csv")] == (False, False, 1)
    assert got[("sale", "old_sales_4.csv")] == (False, False, 1)
    assert got[("sale", "sales_5.txt")] == (False, True, 1)


def test_rewritten_files(spark):
    rows = landing.rewritten_file_audit(tables(spark)).collect()
    assert [(r["feed"], r["file_name"], r["versions"], r["ignored_lines"]) for r in rows] == [
        ("sale", "sales_1.csv", 2, 1)
    ]
    assert (rows[0]["first_arrival"], rows[0]["last_arrival"]) == (T1, T2)


def test_invalid_fields_of_loaded_versions_only(spark):
    got = sorted(
        (r["file_name"], r["line_number"], r["column_name"], r["raw_value"])
        for r in landing.invalid_field_report(tables(spark)).collect()
    )
    assert got == [
        ("sales_1.csv", 2, "amount", "1,50"),
        ("sales_1.csv", 2, "customer_id", "12a"),
        ("sales_1.csv", 2, "quantity", "1.0"),
        ("sales_1.csv", 2, "sale_date", "2026-02-30"),
        ("sales_1.csv", 2, "sale_id", "abc"),
        ("support_1.csv", 1, "satisfaction", ""),
    ]
    strict = {r["feed"]: (r["invalid_count"], r["loaded"]) for r in landing.strict_typing_summary(tables(spark)).collect()}
    assert strict == {"customer": (0, True), "sale": (5, False), "support": (1, False)}
