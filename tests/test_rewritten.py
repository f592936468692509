"""Rewritten landing files, and tables replaced as a whole. All rows are made up for the tests."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from strata.feeds import SALES
from strata.plans.marts import REPORT_ORDER
from strata import queries
from strata.storage import replace_whole
from strata.streaming import ingest, rewritten
from strata.streaming.rewritten import reload_rewritten_files
from tests.fixtures import Loader, write_csv

HEADER = "sale_id,customer_id,sale_date,product,quantity,amount\n"


def _file(*ids: int) -> str:
    return HEADER + "".join(f"{number},1,2024-01-01,Mouse,1,1.00\n" for number in ids)


def _write(loader: Loader, files: dict[str, str], written: int) -> None:
    write_csv(loader.landing, files)
    for name in files:
        os.utime(os.path.join(loader.landing, name), (written, written))


def _ids(rows) -> list[tuple]:
    return sorted((row.source_file, row.sale_id) for row in rows.select("source_file", "sale_id").collect())


def test_rewritten_files_replace_their_rows_only(spark, scratch_dir, monkeypatch):
    loader = Loader(spark, scratch_dir)
    target = loader.target(SALES)
    load = lambda: ingest.load_feed(spark, loader.landing, SALES, target, arrival_time_as_load_time=True)
    again = lambda: _ids(reload_rewritten_files(spark, loader.landing, SALES, target))
    start = int(time.time()) - 10_000
    _write(loader, {"sales_1.csv": _file(1, 2, 2), "sales_2.csv": _file(3), "sales_3.csv": _file(4)}, start)
    load()
    first = [("sales_1.csv", 1), ("sales_1.csv", 2), ("sales_1.csv", 2), ("sales_2.csv", 3), ("sales_3.csv", 4)]
    assert again() == first
    # One file changes, one loses all lines, one is new and left to the next load.
    _write(loader, {"sales_1.csv": _file(2, 5, 5), "sales_2.csv": _file(), "sales_4.csv": _file(6)}, start + 10)

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(rewritten, "replace_whole", stop)
        with pytest.raises(KeyboardInterrupt):
            again()
    assert _ids(spark.table(rewritten.current_view(target))) == first
    second = [("sales_1.csv", 2), ("sales_1.csv", 5), ("sales_1.csv", 5), ("sales_3.csv", 4)]
    assert again() == second == again()
    load()
    assert _ids(spark.table(rewritten.current_view(target))) == [*second, ("sales_4.csv", 6)]
    _write(loader, {"sales_2.csv": _file(7), "sales_4.csv": _file(8)}, start + 20)
    assert again() == sorted([*second, ("sales_2.csv", 7), ("sales_4.csv", 8)])


def test_stopped_replacement_leaves_the_old_rows(spark, scratch_dir):
    table = f"replaced_{os.path.basename(scratch_dir).replace('-', '_').lower()}"
    replace_whole(spark.range(10), table, scratch_dir)
    old_reader = spark.table(table)
    failing = spark.range(0, 1000, 1, 8).withColumn("id", F.when(F.col("id") < 990, F.col("id")).otherwise(F.raise_error(F.lit("stopped")).cast("long")))
    with pytest.raises(Exception, match="stopped"):
        replace_whole(failing, table, scratch_dir)
    assert spark.table(table).count() == 10
    replace_whole(spark.table(table).where("id < 4"), table, scratch_dir)
    assert spark.table(table).count() == 4 and old_reader.count() in (4, 10)
    replace_whole(spark.range(3).withColumn("more", F.lit("x")), table, scratch_dir)
    assert spark.table(table).columns == ["id", "more"] and spark.table(table).count() == 3


@pytest.mark.parametrize("name", sorted(REPORT_ORDER))
def test_saved_reports_are_read_in_order(spark, sf001, name):
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        report = getattr(queries, name)(spark, sf001)
        none_first = lambda value: (value is not None, value)
        keys = {"monthly_product_sales": [0, 1, 2], "customer_ranking": [6, 0], "support_summary": [0, 1]}[name]
        found = [tuple(none_first(row[at]) for at in keys) for row in report.collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
    assert len(found) > 10 and found == sorted(found)
