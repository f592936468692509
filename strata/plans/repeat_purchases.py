"""How likely customers are to buy again, learned from what earlier customers did."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.storage import materialize

HABITS = ("sales", "recent_sales", "days_since_last", "days_since_first")


def _habits(days: DataFrame, until: Column, months: int) -> DataFrame:
    """What each customer had done before the day ``until``, on scales that suit a linear model."""
    recent = F.when(F.col("sale_date") >= F.add_months(until, -months), F.col("n"))
    return days.where(F.col("sale_date") < until).groupBy("customer_id").agg(
        F.log1p(F.sum("n")).alias("sales"),
        F.log1p(F.coalesce(F.sum(recent), F.lit(0))).alias("recent_sales"),
        F.log1p(F.datediff(until, F.max("sale_date"))).alias("days_since_last"),
        F.log1p(F.datediff(until, F.min("sale_date"))).alias("days_since_first"),
    )


def repeat_purchase_scores(sales: DataFrame, cutoff: dt.date, months: int = 3) -> DataFrame:
    """Probability that each customer with a sale before ``cutoff`` buys again in the ``months`` after it.

    A logistic regression learns from the same customers one period earlier: what
    they had done by then, and whether they bought in the period up to the
    cutoff. Sales from the cutoff on are never read. Two rows without habits, a
    buyer and a non-buyer, keep the fit defined if all customers did the same or
    nobody had bought by then.
    """
    day = F.lit(cutoff)
    start = F.add_months(day, -months)
    days = materialize(
        sales.where(F.col("sale_date") < day).groupBy("customer_id", "sale_date").agg(F.count("*").alias("n"))
    )
    buyers = days.where(F.col("sale_date") >= start).select("customer_id").distinct().withColumn("bought", F.lit(1.0))
    past = _habits(days, start, months).join(buyers, "customer_id", "left").fillna(0.0, ["bought"])
    neutral = days.sparkSession.range(2).select(*[F.lit(0.0).alias(h) for h in HABITS], F.col("id").cast("double").alias("bought"))
    examples = past.select(*HABITS, "bought").unionByName(neutral)
    vectors = VectorAssembler(inputCols=list(HABITS), outputCol="habits")
    model = LogisticRegression(featuresCol="habits", labelCol="bought", regParam=0.001).fit(vectors.transform(examples))
    scored = model.transform(vectors.transform(_habits(days, day, months)))
    return scored.select("customer_id", vector_to_array("probability")[1].alias("score"))
