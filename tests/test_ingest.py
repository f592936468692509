"""Incremental CSV loads: routing, restarts, load-once, full reload, header and typing rules."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from strata.feeds import CUSTOMERS, SALES
from strata.streaming import ingest
from strata.streaming.ingest import FeedStateError
from tests.fixtures import FIRST, SECOND, Loader, write_csv

SALES_HEADER = "sale_id,customer_id,sale_date,product,quantity,amount\n"


def sales_file(*lines: str) -> str:
    return SALES_HEADER + "".join(line + "\n" for line in lines)


@pytest.fixture()
def loader(spark, scratch_dir):
    return Loader(spark, scratch_dir)


def count(loader, feed=SALES):
    return loader.spark.table(loader.target(feed).table).count()


def test_second_run_without_new_files_appends_nothing(loader):
    write_csv(loader.landing, FIRST)
    loader.load([SALES])
    assert count(loader) == 10
    loader.load([SALES])
    assert count(loader) == 10


def test_new_file_alone_is_appended_and_rewritten_file_is_not_reread(loader):
    write_csv(loader.landing, FIRST)
    loader.load([SALES])
    first_times = loader.spark.table(loader.target(SALES).table).select("ingested_at").distinct().count()
    assert first_times == 1
    write_csv(loader.landing, {"sales_1.csv": sales_file("99,1,2024-01-01,Mouse,1,1.00")})
    write_csv(loader.landing, SECOND)
    loader.load([SALES])
    table = loader.spark.table(loader.target(SALES).table)
    assert table.count() == 13
    assert table.where("sale_id = 99").count() == 0
    assert table.select("ingested_at").distinct().count() == 2


def test_routing_by_glob_and_by_prefix(loader):
    write_csv(loader.landing, FIRST)
    write_csv(
        loader.landing,
        {
            "customers_3.txt": "customer_id,name,sex,birth_date,city,state,signup_date\n7,Gil,M,1990-01-01,Natal,RN,2023-01-01\n",
            "Customers_4.csv": "customer_id,name,sex,birth_date,city,state,signup_date\n8,Ivo,M,1990-01-01,Natal,RN,2023-01-01\n",
            "old_customers_5.csv": "customer_id,name,sex,birth_date,city,state,signup_date\n9,Jo,M,1990-01-01,Natal,RN,2023-01-01\n",
        },
    )
    loader.load([CUSTOMERS])
    assert count(loader, CUSTOMERS) == 6
    other = Loader(loader.spark, loader.root + "-prefix")
    write_csv(other.landing, FIRST)
    write_csv(other.landing, {"customers_3.txt": "customer_id,name,sex,birth_date,city,state,signup_date\n7,Gil,M,1990-01-01,Natal,RN,2023-01-01\n"})
    other.load([CUSTOMERS], by_prefix=True, comment="raw customers")
    assert count(other, CUSTOMERS) == 7
    assert loader.spark.catalog.getTable(other.target(CUSTOMERS).table).description == "raw customers"


def test_lineage_columns(loader):
    write_csv(loader.landing, FIRST)
    loader.load([SALES])
    row = loader.spark.table(loader.target(SALES).table).where("sale_id = 10").first()
    assert row["source_file"] == "sales_1.csv" and row["ingested_at"] is not None
    assert row["product"] == " Mouse "


def test_load_once_skips_an_existing_table(loader):
    write_csv(loader.landing, FIRST)
    first = ingest.load_feed(loader.spark, loader.landing, SALES, loader.target(SALES), load_once=True)
    write_csv(loader.landing, SECOND)
    second = ingest.load_feed(loader.spark, loader.landing, SALES, loader.target(SALES), load_once=True)
    assert (first.skipped, first.row_count) == (False, 10)
    assert (second.skipped, second.row_count) == (True, 10)


def test_empty_folder_gives_an_empty_table(loader):
    os.makedirs(loader.landing, exist_ok=True)
    loader.load([SALES])
    assert count(loader) == 0


def test_full_reload_loads_each_file_once(loader):
    write_csv(loader.landing, FIRST)
    loader.load([SALES])
    write_csv(loader.landing, SECOND)
    loader.load([SALES])
    report = ingest.full_reload(loader.spark, loader.landing, SALES, loader.target(SALES))
    assert report.row_count == 13 and report.generation == 2
    retired = ingest.retired_folders(loader.spark, loader.target(SALES))
    assert retired == [loader.target(SALES).checkpoint(1), loader.target(SALES).location(1)]


def test_load_once_starts_over_after_a_failed_first_load(loader):
    # A file with a wrong header, made up for the test.
    write_csv(loader.landing, {"sales_1.csv": "id,customer_id,sale_date,product,quantity,amount\n1,1,2024-01-01,Mouse,1,1.00\n"})
    with pytest.raises(StreamingQueryException):
        ingest.load_feed(loader.spark, loader.landing, SALES, loader.target(SALES), load_once=True)
    write_csv(loader.landing, FIRST)
    report = ingest.load_feed(loader.spark, loader.landing, SALES, loader.target(SALES), load_once=True)
    assert (report.skipped, report.row_count) == (False, 10)


@pytest.mark.parametrize("again", [ingest.load_feed, ingest.full_reload])
@pytest.mark.parametrize("dropped", [False, True])
def test_stopped_full_reload_is_finished_by_the_next_load(loader, monkeypatch, again, dropped):
    write_csv(loader.landing, FIRST)
    loader.load([SALES])

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(ingest, "_stream", stop) if dropped else patch.setattr(type(loader.spark), "sql", stop)
        with pytest.raises(KeyboardInterrupt):
            ingest.full_reload(loader.spark, loader.landing, SALES, loader.target(SALES))
    assert loader.spark.catalog.tableExists(loader.target(SALES).table) is not dropped
    assert again(loader.spark, loader.landing, SALES, loader.target(SALES)).row_count == 10


def test_table_without_checkpoint_is_refused(loader):
    write_csv(loader.landing, FIRST)
    spark = loader.spark
    spark.sql(f"CREATE TABLE {loader.target(SALES).table} (sale_id INT) USING parquet LOCATION '{loader.root}/stray'")
    with pytest.raises(FeedStateError):
        loader.load([SALES])
    with pytest.raises(FeedStateError):
        ingest.full_reload(spark, loader.landing, SALES, loader.target(SALES))


def test_checkpoint_without_table_is_refused(loader):
    write_csv(loader.landing, FIRST)
    loader.load([SALES])
    loader.spark.sql(f"DROP TABLE {loader.target(SALES).table}")
    with pytest.raises(FeedStateError):
        loader.load([SALES])


def test_reordered_header_fails_instead_of_swapping_values(loader):
    # A file with swapped header columns, made up for the test.
    write_csv(
        loader.landing,
        {"sales_9.csv": "customer_id,sale_id,sale_date,product,quantity,amount\n1,10,2024-01-01,Mouse,1,1.00\n"},
    )
    with pytest.raises(StreamingQueryException):
        loader.load([SALES])


def test_lenient_typing_and_quoted_empty_text(loader):
    # Deliberately malformed values, made up for the test.
    write_csv(
        loader.landing,
        {
            "sales_1.csv": sales_file(
                "abc,1,2024-01-01,Mouse,1,1.50",
                " 12 ,1,31/01/2024,\"\",1.0,\"1,50\"",
                "2147483648,+7,2024-02-30,,-3,R$ 12.00",
                "13,1,2024-01-01,Mouse,2,12.345",
                "14,1,2024-01-01,Mouse,2,100000000.00",
            )
        },
    )
    loader.load([SALES])
    got = sorted(
        (tuple(r) for r in loader.spark.table(loader.target(SALES).table)
         .select("sale_id", "customer_id", "sale_date", "product", "quantity", "amount").collect()),
        key=repr,
    )
    import datetime as dt

    assert sorted(got, key=repr) == sorted(
        [
            (None, 1, dt.date(2024, 1, 1), "Mouse", 1, Decimal("1.50")),
            (12, 1, None, "", None, None),
            (None, 7, None, None, -3, None),
            (13, 1, dt.date(2024, 1, 1), "Mouse", 2, Decimal("12.35")),
            (14, 1, dt.date(2024, 1, 1), "Mouse", 2, None),
        ],
        key=repr,
    )


def test_strict_typing_fails_and_appends_nothing(loader):
    # A deliberately malformed id, made up for the test.
    write_csv(loader.landing, {"sales_1.csv": sales_file("abc,1,2024-01-01,Mouse,1,1.50")})
    with pytest.raises(StreamingQueryException, match="abc"):
        loader.load([SALES], strict=True)
    table = loader.target(SALES).table
    assert not loader.spark.catalog.tableExists(table) or loader.spark.table(table).count() == 0


def test_kept_header_schema_is_used_by_name(loader):
    # A feed whose columns arrive in another order than the feed definition, made up for the test.
    reordered = "amount,sale_id,customer_id,sale_date,product,quantity\n5.00,10,1,2024-01-01,Mouse,1\n"
    write_csv(loader.landing, {"sales_1.csv": reordered})
    schema_path = f"{loader.root}/sales-schema.json"
    ingest.load_feed(loader.spark, loader.landing, SALES, loader.target(SALES), schema_path=schema_path)
    row = loader.spark.table(loader.target(SALES).table).first()
    assert (row["sale_id"], row["amount"], row["product"]) == (10, Decimal("5.00"), "Mouse")
    assert os.path.exists(schema_path)
    write_csv(loader.landing, {"sales_2.csv": reordered.replace("5.00,10", "6.00,11")})
    ingest.load_feed(loader.spark, loader.landing, SALES, loader.target(SALES), schema_path=schema_path)
    assert count(loader) == 2


def test_table_that_starts_from_given_rows_is_appended_to_once(loader):
    write_csv(loader.landing, FIRST)
    target = loader.target(SALES)
    given = loader.spark.createDataFrame(
        [(2**40, 1, None, "Mouse", 1, None, "old.csv", None)],
        "sale_id long, customer_id long, sale_date date, product string, quantity int, amount decimal(10,2), "
        "source_file string, ingested_at timestamp",
    )
    given.write.parquet(f"{loader.root}/given")

    def load():
        rows = loader.spark.readStream.schema(given.schema).parquet(f"{loader.root}/given")
        return ingest.load_feed(loader.spark, loader.landing, SALES, target, starting_rows=rows).row_count

    first = load()
    assert load() == first
    write_csv(loader.landing, SECOND)
    assert load() > first
    kept = loader.spark.table(target.table)
    assert kept.where(f"sale_id = {2**40}").count() == 1 and kept.where("sale_id = 10").count() == 1


def test_very_many_files_are_looked_up_by_few_tasks(spark, loader, monkeypatch):
    write_csv(loader.landing, {f"sales_{i}.csv": sales_file(f"{i},1,2024-05-01,Mouse,1,5.00") for i in range(70)})
    threshold = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "10"}
    monkeypatch.setattr(ingest, "SMALL_FILE_SETTINGS", ingest.SMALL_FILE_SETTINGS | threshold)
    started, start = [], ingest._start
    monkeypatch.setattr(ingest, "_start", lambda *args: started.append(start(*args)) or started[-1])
    loader.load([SALES])
    assert count(loader) == 70
    tracker = spark.sparkContext.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup(str(started[0].runId)) for stage in tracker.getJobInfo(job).stageIds]
    assert 10 < max(tracker.getStageInfo(stage).numTasks for stage in stages) < 70
