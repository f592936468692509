"""Layer jobs: rebuilds are repeatable, the view equals the customer-360 query, checks run."""

from __future__ import annotations

import os
import threading
import uuid

from strata.plans import marts, publish
from strata.plans.publish import Warehouse
from strata.queries import clean_tables
from tests.compare import normalized
from tests.fixtures import golden_raw


def snapshot(spark, wh, layer, names):
    out = {}
    for name in names:
        df = spark.table(wh.table(layer, name))
        out[name] = normalized(df.drop("refreshed_at").collect()) if "refreshed_at" in df.columns else normalized(df.collect())
    return out


def test_rebuilding_the_layers_gives_the_same_tables(spark, scratch_dir):
    raw = golden_raw(spark, os.path.join(scratch_dir, "feeds"))
    wh = Warehouse(root=os.path.join(scratch_dir, "warehouse"), prefix=f"t{uuid.uuid4().hex[:8]}")
    runs = []
    for _ in range(2):
        counts, orphans = publish.build_clean_layer(raw, wh)
        assert {r["orphan_count"] for r in orphans.collect()} == {0}
        mart_counts = publish.build_mart_layer(publish.saved_clean_tables(spark, wh), wh, preview_rows=0)
        runs.append(
            (
                sorted(tuple(r) for r in counts.collect()),
                sorted(tuple(r) for r in mart_counts.collect()),
                snapshot(spark, wh, "clean", publish.CLEAN_LAYER_TABLES),
                snapshot(spark, wh, "mart", publish.MART_TABLES),
            )
        )
    assert runs[0] == runs[1]
    assert dict(runs[0][0])["silver_sales_fact"] == 4
    assert dict(runs[0][1])["customer_ranking"] == 3
    view = spark.table(wh.table("mart", publish.CUSTOMER_360_VIEW))
    expected = marts.customer_360(clean_tables(raw))
    assert view.columns == expected.columns
    assert normalized(view.collect()) == normalized(expected.collect())
    quarantined = spark.table(wh.table("clean", "sales_quarantine"))
    assert sorted(r["reason"] for r in quarantined.collect()) == [
        "bad_amount", "bad_quantity", "bad_quantity", "missing_sale_date"
    ]


def test_tables_that_do_not_need_each_other_are_replaced_at_the_same_time(spark, scratch_dir):
    wh = Warehouse(root=os.path.join(scratch_dir, "warehouse"), prefix=f"t{uuid.uuid4().hex[:8]}")
    both = threading.Barrier(2, timeout=60)

    def rows(count):
        both.wait()
        return spark.range(count)

    publish.replace_tables(spark, wh, "mart", {"two": lambda: rows(2), "three": lambda: rows(3)})
    assert [spark.table(wh.table("mart", name)).count() for name in ("two", "three")] == [2, 3]
