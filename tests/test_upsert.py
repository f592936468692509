"""Incremental upserts end in exactly the batch results, across restarts and replays.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal
from pathlib import Path

import pytest

from strata.plans import marts
from strata.queries import clean_tables
from strata.sources.tables import RawTables
from strata.streaming import upsert
from strata.streaming.upsert import UpsertState
from tests.compare import normalized

T0 = dt.datetime(2024, 1, 1, 3, 0)

CUSTOMER_SCHEMA = (
    "customer_id bigint, name string, sex string, birth_date date, city string, state string, "
    "signup_date date, source_file string, ingested_at timestamp"
)
SALE_SCHEMA = (
    "sale_id bigint, customer_id bigint, sale_date date, product string, quantity int, "
    "amount decimal(10,2), source_file string, ingested_at timestamp"
)
TICKET_SCHEMA = (
    "ticket_id bigint, customer_id bigint, channel string, issue_type string, resolution_minutes int, "
    "satisfaction int, source_file string, ingested_at timestamp"
)


def day(n: int) -> dt.datetime:
    return T0 + dt.timedelta(days=n)


D = dt.date(2024, 3, 3)
CUSTOMERS = [
    [(1, " Ana ", "F", D, "Recife", "PE", D, "c1.csv", day(0)), (2, None, "M", D, "Natal", "RN", D, "c1.csv", day(0))],
    [(2, "Bruno", "M", D, "Natal", "RN", D, "c2.csv", day(10)), (3, "Caio", "M", None, "X", "Y", D, "c2.csv", day(10))],
    [(1, "Ana Lima", "F", D, "Olinda", "PE", D, "c3.csv", day(20)), (1, "Ana Lima", "F", D, "Olinda", "PE", D, "c3.csv", day(20))],
]
SALES = [
    [(10, 1, D, " Mouse ", 1, Decimal("50.00"), "s1.csv", day(1)), (11, 2, D, "Cable", 2, Decimal("9.99"), "s1.csv", day(1)),
     (12, 3, D, "Mouse", 1, Decimal("5.00"), "s1.csv", day(1))],
    [(10, 1, dt.date(2024, 4, 1), "Screen", 1, Decimal("70.00"), "s2.csv", day(11)), (13, 1, D, None, 1, Decimal("1.00"), "s2.csv", day(11)),
     (11, 2, D, "Cable", 0, Decimal("9.99"), "s2.csv", day(11))],
    [(14, 2, D, "Mouse", 3, Decimal("0.01"), "s3.csv", day(21)), (14, 2, D, "Mouse", 3, Decimal("0.02"), "s3.csv", day(21))],
]
TICKETS = [
    [(100, 1, " Chat ", "Delivery", 125, None, "t1.csv", day(2)), (101, 2, None, "Payment", -61, 9, "t1.csv", day(2))],
    [(100, 1, "Chat", "Delivery", 121, 5, "t2.csv", day(12)), (102, 3, "Email", "Defect", 3, 1, "t2.csv", day(12))],
    [(103, 1, "Email", None, 1, 1, "t3.csv", day(22))],
]


def run_part(spark, state, root, name, batches, schema, upto):
    """Stream the first ``upto`` arrival folders of a feed (each run resumes from the checkpoint)."""
    src = os.path.join(root, "stream", name)
    os.makedirs(src, exist_ok=True)
    for i in range(upto):
        target = os.path.join(src, f"arrival{i}.parquet")
        if not os.path.exists(target):
            spark.createDataFrame(batches[i], schema).coalesce(1).write.parquet(target)
    source = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(src)
    upsert.run_stream(spark, state, name, source)


@pytest.fixture()
def batch_raw(spark):
    def flat(parts):
        return [r for p in parts for r in p]

    return RawTables(
        spark.createDataFrame(flat(CUSTOMERS), CUSTOMER_SCHEMA),
        spark.createDataFrame(flat(SALES), SALE_SCHEMA),
        spark.createDataFrame(flat(TICKETS), TICKET_SCHEMA),
    )


def same(left, right):
    return normalized(left.collect()) == normalized(right.collect())


def test_restarted_streams_end_in_the_batch_results(spark, scratch_dir, batch_raw):
    state = UpsertState(root=os.path.join(scratch_dir, "state"))
    feeds = [("sales", SALES, SALE_SCHEMA), ("tickets", TICKETS, TICKET_SCHEMA), ("customers", CUSTOMERS, CUSTOMER_SCHEMA)]
    for upto in (1, 3):
        for name, batches, schema in feeds:
            run_part(spark, state, scratch_dir, name, batches, schema, upto)
    clean = clean_tables(batch_raw)
    assert same(upsert.clean_customers_view(spark, state), clean.customers)
    assert same(upsert.clean_sales_view(spark, state), clean.sales)
    assert same(upsert.monthly_product_sales_view(spark, state), marts.monthly_product_sales(clean))
    assert same(upsert.support_summary_view(spark, state), marts.support_summary(clean))


def test_replaying_a_batch_changes_nothing(spark, scratch_dir, batch_raw):
    state = UpsertState(root=os.path.join(scratch_dir, "state"))
    customers = spark.createDataFrame([r for p in CUSTOMERS for r in p], CUSTOMER_SCHEMA)
    upsert.merge_customer_batch(spark, state, customers, 0)
    for batch_id, rows in enumerate(SALES):
        batch = spark.createDataFrame(rows, SALE_SCHEMA)
        upsert.merge_sale_batch(spark, state, batch, batch_id)
        upsert.merge_sale_batch(spark, state, batch, batch_id)
    clean = clean_tables(batch_raw)
    assert same(upsert.clean_sales_view(spark, state), clean.sales)
    assert same(upsert.monthly_product_sales_view(spark, state), marts.monthly_product_sales(clean))


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_earlier_versions_are_not_shuffled(spark, scratch_dir):
    state = UpsertState(os.path.join(scratch_dir, "state"), buckets=4)
    for batch_id in (0, 1):
        upsert.merge_sale_batch(spark, state, spark.createDataFrame(SALES[batch_id], SALE_SCHEMA), batch_id)
    latest = state.sales.latest(spark)
    assert latest.count() == 4
    assert "Exchange" not in plan(latest)


def test_earlier_versions_are_looked_up_without_sorting_them(spark, scratch_dir):
    state = UpsertState(os.path.join(scratch_dir, "state"), buckets=4)
    upsert.merge_sale_batch(spark, state, spark.createDataFrame(SALES[0], SALE_SCHEMA), 0)
    arrived = state.arrived(state.sales).read(spark)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as for tables too large to broadcast
    try:
        found = state.sales.latest_of(arrived)
        assert found.count() == arrived.count() > 0
        assert "SortMergeJoin" not in plan(found) and "Exchange" not in plan(found)
    finally:
        spark.conf.set(threshold, before)


def test_a_new_customer_finds_its_sales_without_a_shuffle(spark, scratch_dir):
    state = UpsertState(os.path.join(scratch_dir, "state"), buckets=4)
    upsert.merge_sale_batch(spark, state, spark.createDataFrame(SALES[0], SALE_SCHEMA), 0)
    by_customer = state.changes(state.sales).read(spark).groupBy("customer_id").agg({"revenue": "sum"})
    assert {row[0]: row[1] for row in by_customer.collect()} == {1: Decimal("50.00"), 2: Decimal("9.99"), 3: Decimal("5.00")}
    assert "Exchange" not in plan(by_customer)


def data_files(root):
    return {str(p): p.stat().st_mtime_ns for p in Path(root).rglob("*.parquet") if p.is_file()}


def test_a_small_batch_leaves_existing_files_untouched(spark, scratch_dir):
    state = UpsertState(root=os.path.join(scratch_dir, "state"))
    upsert.merge_customer_batch(spark, state, spark.createDataFrame(CUSTOMERS[0], CUSTOMER_SCHEMA), 0)
    upsert.merge_sale_batch(spark, state, spark.createDataFrame(SALES[0], SALE_SCHEMA), 0)
    before = data_files(state.root)
    upsert.merge_sale_batch(spark, state, spark.createDataFrame(SALES[1], SALE_SCHEMA), 1)
    upsert.merge_customer_batch(spark, state, spark.createDataFrame(CUSTOMERS[1], CUSTOMER_SCHEMA), 1)
    after = data_files(state.root)
    assert before and before.items() < after.items()


@pytest.mark.parametrize("stopped", ["customers", "sales"])
def test_a_batch_stopped_half_way_counts_once_after_its_replay(spark, scratch_dir, batch_raw, monkeypatch, stopped):
    """The report is written, the versions are not; the other streams go on before the batch is replayed."""
    state = UpsertState(root=os.path.join(scratch_dir, "state"))
    schemas = {"customers": (CUSTOMERS, CUSTOMER_SCHEMA), "sales": (SALES, SALE_SCHEMA)}

    def merge(stream, batch_id):
        batches, schema = schemas[stream]
        upsert.MERGES[stream](spark, state, spark.createDataFrame(batches[batch_id], schema), batch_id)

    merge("sales", 0)
    merge("customers", 0)
    write = upsert.BatchTable.append

    def stop(table, rows, stream, batch_id):
        if isinstance(table, upsert.VersionTable):
            raise RuntimeError("stopped")
        write(table, rows, stream, batch_id)

    monkeypatch.setattr(upsert.BatchTable, "append", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        merge(stopped, 1)
    monkeypatch.setattr(upsert.BatchTable, "append", write)
    other = "sales" if stopped == "customers" else "customers"
    for stream, batch_id in [(other, 1), (other, 2), (stopped, 1), (stopped, 2), (other, 2)]:
        merge(stream, batch_id)
    clean = clean_tables(batch_raw)
    assert same(upsert.clean_sales_view(spark, state), clean.sales)
    assert same(upsert.monthly_product_sales_view(spark, state), marts.monthly_product_sales(clean))


def test_history_merged_batch_by_batch_equals_the_batch_history(spark, scratch_dir, batch_raw):
    from strata.plans.audits import customer_history
    from strata.streaming.history import merge_customer_history, read_history
    from strata.streaming.upsert import BatchTable

    table = BatchTable(os.path.join(scratch_dir, "history"))
    extra = [(1, "Ana Lima", "F", D, "Recife", "PE", D, "c4.csv", day(30)), (3, "Caio", "M", D, "X", "Y", D, "c4.csv", day(30))]
    batches = [*CUSTOMERS, extra]
    for batch_id, rows in enumerate([*batches, extra]):
        merge_customer_history(spark, table, spark.createDataFrame(rows, CUSTOMER_SCHEMA), batch_id)
    merge_customer_history(spark, table, spark.createDataFrame(extra, CUSTOMER_SCHEMA), len(batches))
    everything = spark.createDataFrame([r for b in batches for r in b], CUSTOMER_SCHEMA)
    expected = customer_history(RawTables(everything, None, None))
    assert same(read_history(spark, table), expected)
    assert read_history(spark, table).where("customer_id = 1").count() == 3


def test_history_takes_in_late_rows(spark, scratch_dir):
    from strata.plans.audits import customer_history
    from strata.streaming.history import merge_customer_history, read_history
    from strata.streaming.upsert import BatchTable

    table = BatchTable(os.path.join(scratch_dir, "history"))
    row = lambda city, n: (1, "Ana", "F", D, city, "PE", D, f"c{n}.csv", day(n))
    undated = [(*row(city, 0)[:-1], None) for city in ("Caruaru", "Goiana")]
    batches = [[*undated, row("Recife", 1), row("Recife", 5), row("Olinda", 9)], [row("Natal", 3)], [row("Olinda", 7), row("Recife", 12)]]
    for batch_id, rows in enumerate([*batches, batches[1]]):
        merge_customer_history(spark, table, spark.createDataFrame(rows, CUSTOMER_SCHEMA), batch_id)
    everything = spark.createDataFrame([r for b in batches for r in b], CUSTOMER_SCHEMA)
    assert same(read_history(spark, table), customer_history(RawTables(everything, None, None)))
    assert read_history(spark, table).count() == 7
