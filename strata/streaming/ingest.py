"""Incremental loads of landing CSV files into the raw tables.

A feed's raw table and its stream checkpoint belong together: the checkpoint
records which files the table already holds. They are kept as a pair under a
generation number, ``<root>/checkpoint/gen-N`` and ``<root>/table/gen-N``:

* incremental load (default): an available-now stream appends only files the
  checkpoint has not seen, creating the table on the first run; with no new
  file it succeeds and appends nothing; a restart resumes from the checkpoint;
* load-once: when the raw table exists and its load was completed, report its
  size and load nothing;
* full reload: unregister the table and start the next generation, so every
  file loads again, exactly once. Earlier generations stay in storage.

A generation whose first batch was never committed comes from a load or reload
that failed or was stopped. The next load of any mode gives it up and loads all
files into a new generation.

When only one of table and checkpoint exists otherwise, the load refuses to
start, since either would silently load files twice or skip them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from strata.feeds import Feed
from strata.sources.landing import hadoop_fs, load_or_discover_schema, read_feed_stream, type_feed


# Settings for streams over many small files. A file open is counted as a
# small cost so one task reads many files. The files of a micro-batch are looked
# up by the driver, or, if there are very many, by tasks of many files each that
# leave out where the blocks lie: a task per file would cost far more than the
# look-up and send the driver some kilobytes for each. They apply while a load
# runs; the session's own values are restored afterwards.
SMALL_FILE_SETTINGS = {
    "spark.sql.files.openCostInBytes": str(64 * 1024),
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.sources.ignoreDataLocality": "true",
}


class FeedStateError(RuntimeError):
    """A raw table without its checkpoint, or a checkpoint without its table."""


@dataclass(frozen=True)
class FeedTarget:
    """Where a feed loads to: a catalog table name and a storage root for its generations."""

    table: str
    root: str

    def checkpoint(self, generation: int) -> str:
        return f"{self.root}/checkpoint/gen-{generation}"

    def location(self, generation: int) -> str:
        return f"{self.root}/table/gen-{generation}"


@dataclass(frozen=True)
class LoadReport:
    """What a load did: whether it was skipped and the raw table's size afterwards."""

    table: str
    skipped: bool
    row_count: int
    generation: int


def _generations(spark: SparkSession, target: FeedTarget) -> list[int]:
    fs, path = hadoop_fs(spark, f"{target.root}/checkpoint")
    if not fs.exists(path):
        return []
    gens = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("gen-") and name[4:].isdigit():
            gens.append(int(name[4:]))
    return sorted(gens)


def _last_batch(spark: SparkSession, folder: str) -> int | None:
    """Number of the last batch in a stream's log; -1 for an empty log, None if there is no log."""
    fs, path = hadoop_fs(spark, folder)
    if not fs.exists(path):
        return None
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    return max((int(name) for name in names if name.isdigit()), default=-1)


@dataclass(frozen=True)
class FeedState:
    """What storage and catalog say about a feed; batches as in ``_last_batch``."""

    has_table: bool
    generation: int
    begun: bool
    planned: int | None
    committed: int | None

    @property
    def has_checkpoint(self) -> bool:
        return self.planned is not None

    @property
    def given_up(self) -> bool:
        """Whether the generation was begun but stopped or failed before its first batch was committed."""
        return self.begun and self.planned != -1 and self.committed in (None, -1)

    @property
    def complete(self) -> bool:
        """Whether the table holds all that its loads set out to load."""
        return self.has_table and (not self.begun or (self.committed == self.planned and not self.given_up))


def feed_state(spark: SparkSession, target: FeedTarget) -> FeedState:
    """The state of the feed's newest generation."""
    gens = _generations(spark, target)
    current = gens[-1] if gens else 1
    return FeedState(
        has_table=spark.catalog.tableExists(target.table),
        generation=current,
        begun=bool(gens),
        planned=_last_batch(spark, f"{target.checkpoint(current)}/offsets"),
        committed=_last_batch(spark, f"{target.checkpoint(current)}/commits"),
    )


def _next_generation(spark: SparkSession, target: FeedTarget, state: FeedState) -> int:
    """Begin a new generation, then unregister the table; stopped in between, the next load goes on from here.

    The table is external: dropping it keeps its files.
    """
    fs, path = hadoop_fs(spark, target.checkpoint(state.generation + 1))
    fs.mkdirs(path)
    spark.sql(f"DROP TABLE IF EXISTS {target.table}")
    return state.generation + 1


def retired_folders(spark: SparkSession, target: FeedTarget) -> list[str]:
    """Table and checkpoint folders that no load needs any more, once the newest generation is complete.

    The library does not remove them: queries that began before a reload may
    still read them, and how long they are kept is the owner's choice.
    """
    state = feed_state(spark, target)
    if not state.complete:
        return []
    old = [generation for generation in _generations(spark, target) if generation < state.generation]
    return [folder for generation in old for folder in (target.checkpoint(generation), target.location(generation))]


def _check_pair(state: FeedState, target: FeedTarget) -> None:
    if state.has_table and not state.has_checkpoint:
        raise FeedStateError(f"{target.table} exists but its checkpoint does not; refusing to load")
    if state.has_checkpoint and not state.has_table:
        raise FeedStateError(f"checkpoint of {target.table} exists but the table does not; refusing to load")


def _stream(
    spark: SparkSession,
    landing_dir: str,
    feed: Feed,
    target: FeedTarget,
    generation: int,
    *,
    by_prefix: bool,
    strict: bool,
    max_files_per_trigger: int | None,
    arrival_time_as_load_time: bool = False,
    schema_path: str | None = None,
    starting_rows: DataFrame | None = None,
) -> None:
    schema = load_or_discover_schema(spark, landing_dir, feed, schema_path) if schema_path else None
    lines = read_feed_stream(
        spark, landing_dir, feed, by_prefix=by_prefix, schema=schema, max_files_per_trigger=max_files_per_trigger
    )
    previous = {k: spark.conf.get(k, None) for k in SMALL_FILE_SETTINGS}
    for key, value in SMALL_FILE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        rows = type_feed(lines, feed, strict=strict, arrival_time_as_load_time=arrival_time_as_load_time)
        if starting_rows is not None:
            rows = starting_rows.unionByName(rows)
        query = _start(rows, feed, target, generation)
        query.awaitTermination()
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _start(rows: DataFrame, feed: Feed, target: FeedTarget, generation: int):
    return (
        rows.writeStream.format("parquet")
        .queryName(f"load_{feed.raw_table}")
        .option("checkpointLocation", target.checkpoint(generation))
        .option("path", target.location(generation))
        .trigger(availableNow=True)
        .toTable(target.table)
    )


def load_feed(
    spark: SparkSession,
    landing_dir: str,
    feed: Feed,
    target: FeedTarget,
    *,
    load_once: bool = False,
    by_prefix: bool = False,
    strict: bool = False,
    max_files_per_trigger: int | None = None,
    comment: str | None = None,
    arrival_time_as_load_time: bool = False,
    schema_path: str | None = None,
    starting_rows: DataFrame | None = None,
) -> LoadReport:
    """Append the feed's unseen landing files to its raw table (see module doc for modes).

    With ``schema_path`` the column names are taken from the feed's CSV header
    on the first run and kept there for later runs; columns are then picked by
    name, and a file whose header differs from the kept one fails the load.

    ``starting_rows`` is a streaming DataFrame of raw rows that the table holds
    besides the landing files, such as those of an earlier system. They are
    loaded by the first run and must be given to every later one as well, since
    the checkpoint records both sources.
    """
    state = feed_state(spark, target)
    generation = state.generation
    if load_once and state.complete:
        return LoadReport(target.table, True, spark.table(target.table).count(), generation)
    if state.given_up:
        generation = _next_generation(spark, target, state)
    else:
        _check_pair(state, target)
    _stream(
        spark,
        landing_dir,
        feed,
        target,
        generation,
        by_prefix=by_prefix,
        strict=strict,
        max_files_per_trigger=max_files_per_trigger,
        arrival_time_as_load_time=arrival_time_as_load_time,
        schema_path=schema_path,
        starting_rows=starting_rows,
    )
    if comment is not None:
        spark.sql(f"COMMENT ON TABLE {target.table} IS '{_quote(comment)}'")
    return LoadReport(target.table, False, spark.table(target.table).count(), generation)


def full_reload(
    spark: SparkSession,
    landing_dir: str,
    feed: Feed,
    target: FeedTarget,
    *,
    strict: bool = False,
) -> LoadReport:
    """Reset table and checkpoint together, then load every file of the feed once."""
    state = feed_state(spark, target)
    if not state.given_up:
        _check_pair(state, target)
    generation = _next_generation(spark, target, state) if state.begun else state.generation
    _stream(
        spark,
        landing_dir,
        feed,
        target,
        generation,
        by_prefix=False,
        strict=strict,
        max_files_per_trigger=None,
    )
    return LoadReport(target.table, False, spark.table(target.table).count(), generation)


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")

