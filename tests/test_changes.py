"""Changes between two states of the clean sales. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from strata.plans.changes import clean_sales_changes, touched_sales
from strata.plans.cleaning import clean_sales
from strata.sources.tables import RawTables

DAY = dt.date(2024, 5, 1)
SALE = "sale_id long, customer_id long, sale_date date, product string, quantity int, amount decimal(10,2)"


def test_changes_lead_from_one_state_to_the_other(spark):
    same, gone = (1, 1, DAY, "tea", 1, Decimal("5.00")), (2, 1, DAY, "tea", 1, Decimal("99999999.99"))
    before = [same, gone, (3, 1, DAY, "São Luís", 1, Decimal("2.00")), (4, 1, DAY, "cup", 1, Decimal("3.00"))]
    after = [same, (3, 1, DAY, "Sa\u0303o Luís", 1, Decimal("2.00")), (4, 2, DAY, "cup", 1, Decimal("1.50")), (5, 1, DAY, "ale", 2, Decimal("7.00"))]
    rows = clean_sales_changes(spark.createDataFrame(before, SALE), spark.createDataFrame(after, SALE)).collect()
    found = {r.sale_id: (r.change, r.amount_change) for r in rows}
    assert found == {
        2: ("removed", Decimal("-99999999.99")),
        3: ("changed", Decimal("0.00")),
        4: ("changed", Decimal("-1.50")),
        5: ("added", Decimal("7.00")),
    }
    state = {row[0]: row for row in before}
    for r in rows:
        state.pop(r.sale_id, None)
        if r.change != "removed":
            state[r.sale_id] = (r.sale_id, r.customer_id, r.sale_date, r["product"], r.quantity, r.amount)
    assert sorted(state.values()) == sorted(after)


RAW_SALE = f"{SALE}, source_file string, ingested_at timestamp"
RAW_CUSTOMER = "customer_id long, name string, birth_date date, signup_date date, source_file string, ingested_at timestamp"


def test_only_sales_that_new_rows_can_change_are_compared(spark):
    early, late = dt.datetime(2024, 6, 1), dt.datetime(2024, 7, 1)

    def sale(number, customer, product, price, loaded):
        return (number, customer, DAY, product, 1, Decimal(price), "s.csv", loaded)

    def tables(customers, sales):
        people = [(c, "A", DAY, DAY, "c.csv", early) for c in customers]
        return RawTables(spark.createDataFrame(people, RAW_CUSTOMER), spark.createDataFrame(sales, RAW_SALE), None)

    given = [
        sale(1, 1, "tea", "5.00", early),
        sale(2, 1, "tea", "5.00", early),
        sale(3, 2, "cup", "6.00", early),
        sale(4, 1, "cup", "7.00", early),
        sale(5, 1, "ale", "8.00", late),
        sale(7, 3, "ale", "8.00", early),
    ]
    new = [
        sale(2, 1, "tea", "9.00", late),
        sale(4, 3, "cup", "7.00", late),
        sale(5, 1, "ale", "0.00", late),
        sale(6, 1, None, "1.00", late),
        sale(8, 2, "tea", "2.00", late),
        sale(None, 1, "tea", "2.00", late),
    ]
    before, after = tables([1], given), tables([1, 2, 2], given + new)
    old, now = touched_sales(before, after, F.lit(late))
    found = sorted(clean_sales_changes(old, now).collect())
    assert found == sorted(clean_sales_changes(clean_sales(before), clean_sales(after)).collect())
    assert [(r.sale_id, r.change) for r in found] == [(2, "changed"), (3, "added"), (4, "removed"), (8, "added")]
    assert {r.sale_id for r in old.union(now).collect()} == {2, 3, 4, 8}
