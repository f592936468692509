"""Reading landing CSV files, as a stream or in batch.

Files of all feeds share one landing folder and are routed by file name: the
stream load uses the case-sensitive glob ``<prefix>*.csv``; the declarative load
accepts any file whose name starts with the prefix. Every field is read as text
and typed afterwards (``strata.functions.parsing``), so a malformed value is
NULL (or an error in strict mode) and never fails the parse of its line.

The header must name the feed's columns in order (``enforceSchema=false``): a
file with a reordered header fails the load instead of binding values to the
wrong columns. An unquoted empty field is NULL, a quoted empty field ``""`` is
the empty string.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.feeds import Feed
from strata.functions.parsing import parse_field

# Placeholder for NULL text that no CSV field contains, so that only an
# unquoted empty field reads as NULL while a quoted "" stays an empty string.
NULL_MARKER = "\u0000"
# How long the stream remembers a file name; a file rewritten under a name it
# remembers is never read again.
REMEMBER_FILES_FOR = "36500d"


def route_glob(feed: Feed, by_prefix: bool) -> str:
    return f"{feed.file_prefix}*" if by_prefix else feed.glob


def _csv_options(feed: Feed, by_prefix: bool) -> dict[str, str]:
    return {
        "header": "true",
        "enforceSchema": "false",
        "escape": '"',
        "nullValue": NULL_MARKER,
        "pathGlobFilter": route_glob(feed, by_prefix),
    }


def read_feed_stream(
    spark: SparkSession,
    landing_dir: str,
    feed: Feed,
    *,
    by_prefix: bool = False,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the feed's newly arrived lines, every field as text, plus ``source_file``."""
    reader = spark.readStream.schema(schema or feed.text_schema()).options(
        **_csv_options(feed, by_prefix), maxFileAge=REMEMBER_FILES_FOR
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.csv(landing_dir).withColumn("source_file", F.col("_metadata.file_name"))
    if by_prefix:
        lines = lines.where(F.col("source_file").startswith(feed.file_prefix))
    return lines


def read_feed_batch(spark: SparkSession, landing_dir: str, feed: Feed, *, by_prefix: bool = False) -> DataFrame:
    """All of the feed's files currently in the landing folder, as text, with ``source_file``."""
    return (
        spark.read.schema(feed.text_schema())
        .options(**_csv_options(feed, by_prefix))
        .csv(landing_dir)
        .withColumn("source_file", F.col("_metadata.file_name"))
    )


def type_feed(lines: DataFrame, feed: Feed, *, strict: bool = False, arrival_time_as_load_time: bool = False) -> DataFrame:
    """Typed raw rows with lineage: the feed's columns, ``source_file`` and the load time.

    ``current_timestamp()`` is fixed per micro-batch, so every row of a batch
    shares one ``ingested_at``. With ``arrival_time_as_load_time`` the load time
    is the file's modification time instead, so rows of one load keep the order
    in which their files arrived, and files that arrived together share a time.
    """
    load_time = (
        F.col("_metadata.file_modification_time") if arrival_time_as_load_time else F.current_timestamp()
    )
    return lines.select(
        *[parse_field(F.col(c), k, strict=strict, name=c).alias(c) for c, k in feed.columns],
        F.col("source_file"),
        load_time.alias("ingested_at"),
    )


def discover_header_schema(spark: SparkSession, landing_dir: str, feed: Feed) -> StructType:
    """Column names taken from the feed's CSV header, every column as text."""
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("pathGlobFilter", feed.glob)
        .csv(landing_dir)
        .schema
    )


def hadoop_fs(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as an object of it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def load_or_discover_schema(spark: SparkSession, landing_dir: str, feed: Feed, schema_path: str) -> StructType:
    """The feed's header schema, discovered once and kept at ``schema_path`` for later runs."""
    fs, path = hadoop_fs(spark, schema_path)
    if fs.exists(path):
        stream = fs.open(path)
        try:
            reader = spark.sparkContext._jvm.java.io.BufferedReader(
                spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            text = reader.readLine()
        finally:
            stream.close()
        return StructType.fromJson(json.loads(text))
    schema = discover_header_schema(spark, landing_dir, feed)
    out = fs.create(path, False)
    try:
        out.write(bytearray(schema.json().encode("utf-8")))
    finally:
        out.close()
    return schema
