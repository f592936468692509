"""Judge captures by the URL lists that were in force when they were fetched.

Lists change: an entry is added, dropped, perhaps added again. Its events become
intervals in which it was in force. Every capture is looked up, as of its fetch
time, under each of its keys: its host, the host's parent domains, and the host
with each leading part of its path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.urls import host, path


def validity_intervals(events: DataFrame) -> DataFrame:
    """When each list entry was in force.

    ``events`` has ``list_name``, ``entry`` (a domain, or a domain with a path,
    like ``example.org/forum``), ``listed`` (true: added, false: dropped) and
    ``changed_at``. An event holds until the entry's next one; of events at the
    same time an addition wins; repeated events and drops of unlisted entries
    change nothing. Events with a null in any of these columns are left out.
    Returns ``list_name``, ``entry``, ``valid_from`` and ``valid_to`` (null: still
    in force; the end itself is outside).
    """
    known = events.select("list_name", F.lower(F.rtrim("entry", F.lit("/"))).alias("entry"), "listed", "changed_at")
    states = known.dropna().groupBy("list_name", "entry", "changed_at").agg(F.max("listed").alias("listed"))
    turns = Window.partitionBy("list_name", "entry").orderBy("changed_at")
    return (
        states.withColumn("was", F.coalesce(F.lag("listed").over(turns), F.lit(False)))
        .where("listed != was")
        .withColumn("valid_to", F.lead("changed_at").over(turns))
        .where("listed")
        .select("list_name", "entry", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def lookup_keys(url: Column) -> Column:
    """All entries that would match a URL, the most specific first: path parts, host, parent domains."""
    labels = F.split(host(url), r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat_ws(".", F.slice(labels, i, F.size(labels)))
    )
    parts = F.filter(F.split(F.lower(path(url)), "/"), lambda part: part != "")
    paths = F.transform(
        F.filter(F.sequence(F.size(parts), F.lit(0), F.lit(-1)), lambda n: n > 0),
        lambda n: F.concat_ws("/", host(url), F.concat_ws("/", F.slice(parts, F.lit(1), n))),
    )
    return F.when(host(url) != "", F.array_distinct(F.concat(paths, domains)))


def filter_captures(captures: DataFrame, events: DataFrame) -> DataFrame:
    """Each capture with the list entry that blocks it, if any was in force at its fetch time.

    ``captures`` has ``page_id`` (unique), ``url`` and ``fetched_at``; other
    columns are ignored. Returns one row per capture: these three, ``blocked``,
    ``n_entries`` (entries in force that match) and the most specific of them
    as ``list_name``, ``entry`` and ``valid_from`` (ties: the first list by
    name). A capture without host or fetch time is not blocked.

    The join is on the key, with the interval as a further condition; an entry
    matches a capture at most once because its intervals do not overlap. Spark
    broadcasts the lists when they are small and splits very common keys when
    they are not.
    """
    captures = captures.select("page_id", "url", "fetched_at")
    intervals = validity_intervals(events)
    keys = captures.select("page_id", "fetched_at", F.posexplode(lookup_keys(F.col("url"))).alias("place", "entry"))
    in_force = (F.col("fetched_at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))
    )
    hits = (
        keys.join(intervals, "entry")
        .where(in_force)
        .groupBy("page_id")
        .agg(
            F.count("*").alias("n_entries"),
            F.min(F.struct("place", "list_name", "entry", "valid_from")).alias("first"),
        )
    )
    return captures.join(hits, "page_id", "left").select(
        "page_id",
        "url",
        "fetched_at",
        F.col("n_entries").isNotNull().alias("blocked"),
        F.coalesce("n_entries", F.lit(0)).cast("long").alias("n_entries"),
        "first.list_name",
        "first.entry",
        "first.valid_from",
    )
