"""Operators against brute-force versions on small inputs, including odd rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from strata.functions.calendar import utc_date
from strata.functions.display import leftover_minutes, money_text, whole_hours
from strata.operators.dedup import latest_per_key
from strata.operators.numbering import dense_number, rank_desc


def test_dense_number_equals_brute_force(spark):
    rnd = random.Random(3)
    # Random city and state strings, made up for the test, with NULLs and accents.
    words = [("".join(rnd.choice("abcxyzÁé ") for _ in range(rnd.randint(0, 6))), rnd.choice(["SP", "RJ", None])) for _ in range(600)]
    df = spark.createDataFrame(words, "city string, state string")
    expected = {v: i + 1 for i, v in enumerate(sorted(set(words), key=lambda t: (t[0].encode(), (t[1] is not None, t[1] or ""))))}
    got = dense_number(df, ["city", "state"], "id")
    assert {(r["city"], r["state"]): r["id"] for r in got.collect()} == expected


def test_rank_desc_equals_brute_force(spark):
    rnd = random.Random(5)
    # Random revenues with many ties and NULLs, made up for the test.
    values = [Decimal(rnd.choice([5, 7, 7, 7, 100, 3, 3])) + Decimal(rnd.randint(0, 3)) for _ in range(400)]
    values += [None, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, revenue decimal(20,2)")
    non_null = [v for v in values if v is not None]

    def brute(v):
        return len(non_null) + 1 if v is None else 1 + sum(1 for w in non_null if w > v)

    expected = {i: brute(v) for i, v in enumerate(values)}
    got = rank_desc(df, "revenue", "rank")
    assert {r["id"]: r["rank"] for r in got.collect()} == expected


def test_latest_per_key_ignores_row_order_and_partitioning(spark):
    ts = dt.datetime(2024, 1, 1, 3, 0)
    rows = [
        (1, "b", "f1.csv", ts),
        (1, "a", "f2.csv", ts),
        (1, "z", "f0.csv", ts),
        (1, None, "f2.csv", ts),
        (2, "x", "f1.csv", ts),
        (2, "x", "f1.csv", ts),
        (2, "y", "f1.csv", ts - dt.timedelta(days=1)),
        (None, "n", "f9.csv", ts),
    ]
    schema = "k int, v string, source_file string, ingested_at timestamp"
    winners = set()
    for seed in range(4):
        shuffled = rows[:]
        random.Random(seed).shuffle(shuffled)
        df = spark.createDataFrame(shuffled, schema).repartition(seed + 1)
        winners.add(tuple(sorted((r["k"], r["v"]) for r in latest_per_key(df, "k").collect())))
    assert winners == {((1, "a"), (2, "x"))}


def test_latest_per_key_limits_each_key_before_the_shuffle(spark):
    df = spark.createDataFrame([(1, "a", "f", dt.datetime(2024, 1, 1))], "k int, v string, source_file string, ingested_at timestamp")
    plan = latest_per_key(df, "k")._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "PythonUDF" not in plan


def test_display_and_calendar_functions(spark):
    df = spark.createDataFrame([(125, Decimal("1234.50")), (-61, Decimal("0.05")), (None, None)], "m int, a decimal(10,2)")
    got = df.select(whole_hours(F.col("m")), leftover_minutes(F.col("m")), money_text(F.col("a"))).collect()
    assert [tuple(r) for r in got] == [(2, 5, "R$ 1234.50"), (-2, -1, "R$ 0.05"), (None, None, None)]
    ts = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 30),)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        local = spark.createDataFrame([("2024-01-31 23:30:00",)], "s string").select(F.to_timestamp("s").alias("t"))
        assert local.select(utc_date(F.col("t"))).first()[0] == dt.date(2024, 2, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert ts.select(utc_date(F.col("t"))).first()[0] == dt.date(2024, 1, 1)


def test_number_within_key_equals_brute_force(spark):
    from strata.operators.numbering import number_within_key

    rnd = random.Random(11)
    # One key holds most rows, like a very busy account; values are made up.
    rows = list({(rnd.choice([7, 7, 7, 7, 1, 2, 3]), rnd.randint(0, 300), rnd.choice(["a", "b", None])) for _ in range(900)})
    df = spark.createDataFrame(rows, "k int, t int, s string")
    expected = {}
    for k in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2] is not None, r[2] or ""))
        for i, r in enumerate(mine):
            expected[r] = (i + 1, len(mine))
    got = number_within_key(df, "k", ["t", "s"], "n")
    assert {(r["k"], r["t"], r["s"]): (r["n"], r["n_count"]) for r in got.collect()} == expected
