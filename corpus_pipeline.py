"""Prepare a document table for training: filter, deduplicate, mix and pack.

Each stage takes (spark, docs, folder) and returns a table that is saved and
read again as the next stage's documents. All but the last keep the columns of
the document table.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.minhash import near_duplicates
from strata.llm.mixing import mix_sources
from strata.llm.packing import default_tokenizer, pack_documents
from strata.llm.quality import KEEP_SCORE, fit_quality, score_quality
from strata.llm.repeated_spans import drop_repeated_passages
from strata.storage import materialize, new_work_area

# Rows that Spark hands to Python and reads from Parquet at once. Texts are long: at Spark's 10,000 and 4096 rows each running task holds tens of MB several times over.
ROWS_AT_ONCE = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


@contextmanager
def few_rows_at_once(spark: SparkSession) -> Iterator[None]:
    """Jobs that run meanwhile hold few texts at once; the session's own settings return afterwards."""
    before = {setting: spark.conf.get(setting) for setting in ROWS_AT_ONCE}
    for setting, rows in ROWS_AT_ONCE.items():
        spark.conf.set(setting, rows)
    try:
        yield
    finally:
        for setting, rows in before.items():
            spark.conf.set(setting, rows)


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the folder's labels, rejects."""
    with few_rows_at_once(spark):
        model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
        # Scored here and now: a caller that runs it later would hand Python as many texts at once as the session says.
        return materialize(score_quality(docs, model).where(F.col("score") >= KEEP_SCORE).select(*docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    with few_rows_at_once(spark):
        kept = near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "leftsemi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of more than 50 words that occur elsewhere; documents with nothing left go."""
    with few_rows_at_once(spark):
        left = drop_repeated_passages(docs, words=51)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of the words."""
    return mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents with their place in sequences of 2048 tokens."""
    with few_rows_at_once(spark):
        return pack_documents(docs, default_tokenizer(), sequence=2048)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mix", mix_by_source),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; the result of each is saved under the shared work folder."""
    area = new_work_area(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    with few_rows_at_once(spark):
        for name, stage in STAGES:
            stage(spark, docs, folder).write.parquet(f"{area}/{name}")
            docs = spark.read.parquet(f"{area}/{name}")
    return docs
