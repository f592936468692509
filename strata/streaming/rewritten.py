"""Bring a raw table up to date with landing files rewritten after they were loaded.

An incremental load never reads a file twice. Here the newest lines of files
that changed since are kept in a table of their own, ``<raw table>_rewritten``,
and the view ``<raw table>_current`` shows them in place of the rows first
loaded. The streamed table and its checkpoint stay as they are, so later loads
go on as before and rows of other files are neither read nor written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.feeds import Feed
from strata.sources.landing import read_feed_batch, type_feed
from strata.storage import materialize, replace_whole
from strata.streaming.ingest import FeedTarget


def rewritten_table(target: FeedTarget) -> str:
    return f"{target.table}_rewritten"


def current_view(target: FeedTarget) -> str:
    return f"{target.table}_current"


def _kept(spark: SparkSession, target: FeedTarget) -> DataFrame:
    """Rows of files rewritten so far. Each file also has one row that only marks it, even if no line is left."""
    if spark.catalog.tableExists(rewritten_table(target)):
        return spark.table(rewritten_table(target))
    return spark.table(target.table).limit(0).withColumn("marks_file", F.lit(False))


def rewritten_files(spark: SparkSession, landing_dir: str, feed: Feed, target: FeedTarget) -> DataFrame:
    """Loaded files that changed since: ``source_file`` and when it was last written.

    A file changed if it was written after the load time of its rows. Files
    without any loaded row are left to the incremental load.
    """
    written = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", feed.glob)
        .load(landing_dir)
        .select(F.col("_metadata.file_name").alias("source_file"), F.col("modificationTime").alias("written_at"))
    )
    loaded = spark.table(target.table).select("source_file", "ingested_at")
    loaded = loaded.unionByName(_kept(spark, target).select("source_file", "ingested_at"))
    newest = loaded.groupBy("source_file").agg(F.max("ingested_at").alias("loaded_at"))
    return written.join(newest, "source_file").where("written_at > loaded_at").select("source_file", "written_at")


def reload_rewritten_files(spark: SparkSession, landing_dir: str, feed: Feed, target: FeedTarget) -> DataFrame:
    """Replace the rows of rewritten files by their newest lines; returns the raw rows afterwards.

    The load time of a replaced row is when its file was written. All files are
    replaced in one switch of a table: a stopped run changes nothing and can be
    repeated, and a run without newer files changes nothing either.
    """
    changed = materialize(rewritten_files(spark, landing_dir, feed, target))
    if changed.first() is not None:
        lines = read_feed_batch(spark, landing_dir, feed)
        rows = type_feed(lines, feed, arrival_time_as_load_time=True).join(changed.select("source_file"), "source_file", "left_semi")
        marks = changed.withColumnRenamed("written_at", "ingested_at")
        kept = _kept(spark, target).join(changed, "source_file", "left_anti")
        columns = [*spark.table(target.table).columns, "marks_file"]
        replaced = (
            kept.select(*columns)
            .unionByName(rows.withColumn("marks_file", F.lit(False)).select(*columns))
            .unionByName(marks.withColumn("marks_file", F.lit(True)), allowMissingColumns=True)
        )
        replace_whole(replaced, rewritten_table(target), f"{target.root}/rewritten")
    return publish_current_rows(spark, target)


def publish_current_rows(spark: SparkSession, target: FeedTarget) -> DataFrame:
    """Define the view of the raw table with rewritten files up to date, and read it."""
    columns = ", ".join(f"`{name}`" for name in spark.table(target.table).columns)
    definition = f"SELECT {columns} FROM {target.table}"
    if spark.catalog.tableExists(rewritten_table(target)):
        newer = rewritten_table(target)
        definition += (
            f" LEFT ANTI JOIN (SELECT source_file AS rewritten_file FROM {newer} WHERE marks_file)"
            f" ON source_file = rewritten_file UNION ALL SELECT {columns} FROM {newer} WHERE NOT marks_file"
        )
    spark.sql(f"CREATE OR REPLACE VIEW {current_view(target)} AS {definition}")
    return spark.table(current_view(target))
