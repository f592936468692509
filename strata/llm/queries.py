"""Corpus queries as ``fn(spark, folder) -> DataFrame`` over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.fuzzy_hash import edit_resistance
from strata.llm.minhash import near_duplicates
from strata.llm.mixing import plan_mix
from strata.llm.packing import default_tokenizer, pack_documents
from strata.llm.phrases import collocations
from strata.llm.quality import KEEP_SCORE, fit_quality, score_quality
from strata.llm.repeated_spans import remove_repeats
from strata.llm.shards import balanced_shards
from strata.llm.token_counts import count_tokens
from strata.llm.vector_links import link_vectors
from strata.llm.warc import capture_history, write_archives
from strata.llm.whitening import whiten
from strata.storage import new_work_area


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of one label linked by a cosine of 0.93 or more, with their group and link count."""
    return link_vectors(_table(spark, folder, "embeddings"), threshold=0.93)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose sets of 5-word shingles overlap by 75 % or more, grouped."""
    return near_duplicates(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled documents outside the held-out quarter."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = fit_quality(docs, labels.where(~held_out))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted")
    )


def packed_documents(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents as token pieces packed into sequences of 2048 tokens.

    The tokenizer file defaults to ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_path or default_tokenizer()
    return pack_documents(_table(spark, folder, "documents"), path, sequence=2048)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy fingerprint of every document, and its likeness to an edited copy and to the next document."""
    return edit_resistance(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to 24 shards of near-equal bytes, equal texts together, with their place in the shard.

    Sizes and checksums are taken first; no text is shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    records = _table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"),
    )
    return balanced_shards(records, key="text_key", weight="size", shards=24).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document."""
    plan = plan_mix(_table(spark, folder, "documents"), weights=(3, 1, 2), budget=1.5, most=2)
    taken = F.col("size") * F.size("shards")
    return plan.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), "shards")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document when every 400-byte string that occurs twice in the corpus is removed."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    left = F.make_valid_utf8(F.col("kept").cast("string"))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return remove_repeats(docs, least=400).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        length.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        left.alias("text"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives and read back, in the order of their capture history.

    Pages carry no capture time; their ids count captures, one a second.
    """
    captured_at = F.timestamp_seconds(F.lit(1_704_067_200) + F.col("page_id"))
    archives = new_work_area(spark, "archives")
    write_archives(_table(spark, folder, "pages").withColumn("captured_at", captured_at), archives)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return capture_history(spark, archives).select(*columns, "url_key", "captured_at")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding in whitened coordinates along the 16 leading components."""
    return whiten(_table(spark, folder, "embeddings"), components=16)


def frequent_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two and three words in each language."""
    return collocations(_table(spark, folder, "documents"), least=10, covered=50, top=2000)


def document_token_counts(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it has more than 4096.

    The model file defaults to ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, path, limit=4096).drop("text")
