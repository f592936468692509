"""Audits of the arrived CSV lines before they are loaded.

The landing tables hold one row per data line of every arrived file version:
``file_name``, ``file_modified_at`` (when that version landed), ``line_number``
and the feed's fields as text. The stream load reads each file name once, at
its earliest version, and picks a feed's files by the glob ``<prefix>*.csv``
(the declarative load by the prefix alone, any extension).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.feeds import FEEDS, Feed
from strata.functions.parsing import invalid_field, parse_field


def matches_glob(feed: Feed) -> Column:
    """File name matches ``<prefix>*.csv``, case-sensitive."""
    return F.col("file_name").startswith(feed.file_prefix) & F.col("file_name").endswith(".csv")


def matches_prefix(feed: Feed) -> Column:
    """File name starts with the feed prefix, case-sensitive, whatever follows."""
    return F.col("file_name").startswith(feed.file_prefix)


def first_versions(lines: DataFrame) -> DataFrame:
    """(file_name, file_modified_at) of each file name's earliest version, with its line count."""
    per_version = lines.groupBy("file_name", "file_modified_at").agg(F.count(F.lit(1)).alias("lines"))
    return per_version.groupBy("file_name").agg(
        F.min("file_modified_at").alias("file_modified_at"),
        F.min_by("lines", "file_modified_at").alias("lines"),
    )


def loaded_lines(lines: DataFrame, feed: Feed, *, by_prefix: bool = False) -> DataFrame:
    """Lines the incremental load reads: routed files, earliest version of each name.

    The version table has one row per file name, so Spark broadcasts it when
    its measured size allows and otherwise shuffles it with the lines.
    """
    routed = lines.where(matches_prefix(feed) if by_prefix else matches_glob(feed))
    first = first_versions(routed).select("file_name", "file_modified_at")
    return routed.join(first, ["file_name", "file_modified_at"], "left_semi")


def typed_lines(lines: DataFrame, feed: Feed, *, strict: bool = False) -> DataFrame:
    """Landing lines typed as the raw table types them; ``source_file`` is the file name."""
    return lines.select(
        *[parse_field(F.col(c), k, strict=strict, name=c).alias(c) for c, k in feed.columns],
        F.col("file_name").alias("source_file"),
    )


def landing_file_routing(landing: dict[str, DataFrame]) -> DataFrame:
    """Per feed and file name: picked by the glob, picked by the prefix, lines of the earliest version."""
    parts = []
    for feed in FEEDS:
        versions = first_versions(landing[feed.name])
        parts.append(
            versions.select(
                F.lit(feed.name).alias("feed"),
                "file_name",
                matches_glob(feed).alias("by_glob"),
                matches_prefix(feed).alias("by_prefix"),
                "lines",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def rewritten_file_audit(landing: dict[str, DataFrame]) -> DataFrame:
    """File names that arrived more than once: versions, arrivals and lines never read."""
    parts = []
    for feed in FEEDS:
        per_version = landing[feed.name].groupBy("file_name", "file_modified_at").agg(
            F.count(F.lit(1)).alias("_lines")
        )
        parts.append(
            per_version.groupBy("file_name")
            .agg(
                F.count(F.lit(1)).alias("versions"),
                F.min("file_modified_at").alias("first_arrival"),
                F.max("file_modified_at").alias("last_arrival"),
                (F.sum("_lines") - F.min_by("_lines", "file_modified_at")).alias("ignored_lines"),
            )
            .where(F.col("versions") > 1)
            .select(F.lit(feed.name).alias("feed"), "*")
        )
    return reduce(DataFrame.unionByName, parts)


def invalid_fields(lines: DataFrame, feed: Feed) -> DataFrame:
    """One row per typed field whose non-NULL text the lenient load turns into NULL."""
    checks = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).alias("raw_value"),
                invalid_field(F.col(c), k).alias("invalid"),
            )
            for c, k in feed.typed_columns
        ]
    )
    bad = lines.select(
        "file_name", "line_number", F.explode(F.filter(checks, lambda x: x["invalid"])).alias("f")
    )
    return bad.select(
        F.lit(feed.name).alias("feed"),
        "file_name",
        "line_number",
        F.col("f.column_name").alias("column_name"),
        F.col("f.raw_value").alias("raw_value"),
    )


def invalid_field_report(landing: dict[str, DataFrame]) -> DataFrame:
    """Invalid typed fields of the loaded file versions of all three feeds."""
    parts = [invalid_fields(loaded_lines(landing[f.name], f), f) for f in FEEDS]
    return reduce(DataFrame.unionByName, parts)


def strict_typing_summary(landing: dict[str, DataFrame]) -> DataFrame:
    """Per feed: invalid typed fields in its loaded versions, and whether a strict load accepts it."""
    parts = []
    for feed in FEEDS:
        lines = loaded_lines(landing[feed.name], feed)
        per_line = sum(
            (invalid_field(F.col(c), k).cast("int") for c, k in feed.typed_columns), F.lit(0)
        )
        parts.append(
            lines.agg(F.coalesce(F.sum(per_line), F.lit(0)).cast("bigint").alias("invalid_count")).select(
                F.lit(feed.name).alias("feed"),
                "invalid_count",
                (F.col("invalid_count") == 0).alias("loaded"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
