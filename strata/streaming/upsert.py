"""Incremental maintenance of clean tables and reports as raw rows arrive.

Raw rows are read as streams (micro-batches of any size). Each batch appends its
valid rows, one per key, to a *version* table in a folder of its own; files
written before are never changed. The clean tables pick the latest version of
each key when they are read, under the load order of ``strata.operators.dedup``,
so a customer that becomes valid later brings its sales and tickets in at once.

Reports (monthly product sales, support summary) are sums of signed changes. A
batch takes back what the versions it replaces had added and adds the new ones.
These changes are also kept by customer, known or not: a customer that becomes
valid later adds its own to the report, and no version is looked up again.

Versions are bucketed by their key, and changes by customer. A batch is joined to
all earlier ones bucket by bucket, so only its own rows are shuffled, however
many came before. Its keys are looked up in a hash table, so earlier rows are
not sorted either.

A batch writes its changes first and its versions last. With the versions in
place it is done, and a replay skips it; otherwise a replay writes the changes
anew, and only the newest attempt counts. So a run may stop anywhere, and other
streams may run before the stopped one resumes. Two streams that feed one state
must not run at the same time.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.dedup import latest_per_key, load_order_columns
from strata.plans.cleaning import customer_is_valid, sale_is_valid, ticket_is_valid
from strata.sources.landing import hadoop_fs
from strata.storage import materialize


@dataclass(frozen=True)
class BatchTable:
    """A table at ``path`` with one Parquet folder per batch, ``<stream>.<batch>.<attempt>``.

    A folder counts once Spark has marked its write as complete (``_SUCCESS``).
    """

    path: str

    def folders(self, spark: SparkSession) -> dict[tuple[str, int], str]:
        """The newest complete folder of each (stream, batch)."""
        fs, marks = hadoop_fs(spark, f"{self.path}/*/_SUCCESS")
        names = [status.getPath().getParent().getName() for status in fs.globStatus(marks) or []]
        attempts = sorted((stream, int(batch), int(attempt)) for stream, batch, attempt in (n.split(".") for n in names))
        return {(stream, batch): f"{self.path}/{stream}.{batch}.{attempt}" for stream, batch, attempt in attempts}

    def read(self, spark: SparkSession, batches: Iterable[tuple[str, int]] | None = None) -> DataFrame | None:
        """The rows of the given (stream, batch) pairs, or of all; None if there is no such folder."""
        folders = self.folders(spark)
        chosen = [folder for batch, folder in folders.items() if batches is None or batch in batches]
        return self._load(spark, chosen) if chosen else None

    def append(self, rows: DataFrame, stream: str, batch_id: int) -> None:
        fs, earlier = hadoop_fs(rows.sparkSession, f"{self.path}/{stream}.{batch_id}.*")
        self._save(rows, f"{self.path}/{stream}.{batch_id}.{len(fs.globStatus(earlier) or [])}")

    def _load(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        return spark.read.parquet(*folders)

    def _save(self, rows: DataFrame, folder: str) -> None:
        rows.write.parquet(folder)


@dataclass(frozen=True)
class BucketedTable(BatchTable):
    """Batches bucketed by ``key``, so that joins and windows on the key do not shuffle them.

    Spark knows buckets only of catalog tables: the folders are partitions of an
    external table named after ``path``, which is registered anew where missing.
    """

    key: str
    buckets: int

    @property
    def name(self) -> str:
        return f"default.strata_batches_{hashlib.sha256(self.path.encode()).hexdigest()[:24]}"

    def _load(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        quote = lambda path: path.replace("\\", "\\\\").replace("'", "\\'")
        if not spark.catalog.tableExists(self.name):
            schema = spark.read.parquet(f"{self.path}_schema").schema
            columns = ", ".join(f"`{column.name}` {column.dataType.simpleString()}" for column in schema)
            spark.sql(
                f"CREATE TABLE {self.name} ({columns}, _folder string) USING parquet PARTITIONED BY (_folder) "
                f"CLUSTERED BY (`{self.key}`) INTO {self.buckets} BUCKETS LOCATION '{quote(self.path)}'"
            )
        known = {row.partition.split("=", 1)[1] for row in spark.sql(f"SHOW PARTITIONS {self.name}").collect()}
        names = {folder.rsplit("/", 1)[-1]: folder for folder in folders}
        new = [f"PARTITION (_folder='{name}') LOCATION '{quote(path)}'" for name, path in names.items() if name not in known]
        if new:
            spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(new)}")
        return spark.table(self.name).where(F.col("_folder").isin(*names)).drop("_folder")

    def _save(self, rows: DataFrame, folder: str) -> None:
        spark = rows.sparkSession
        # A batch without rows leaves no file to take the columns from.
        spark.createDataFrame([], rows.schema).write.mode("ignore").parquet(f"{self.path}_schema")
        name = f"{self.name}_{uuid.uuid4().hex}"
        # A task keeps one file open per bucket instead of sorting its rows by bucket.
        open_files = "spark.sql.maxConcurrentOutputFileWriters"
        before = spark.conf.get(open_files)
        spark.conf.set(open_files, str(self.buckets))
        try:
            rows.write.format("parquet").bucketBy(self.buckets, self.key).option("path", folder).saveAsTable(name)
        finally:
            spark.conf.set(open_files, before)
        # The table is external: dropping it keeps its files.
        spark.sql(f"DROP TABLE {name}")


@dataclass(frozen=True)
class VersionTable(BucketedTable):
    """Raw rows by batch; the latest one of each ``key`` counts."""

    def latest(self, spark: SparkSession) -> DataFrame | None:
        versions = self.read(spark)
        return None if versions is None else latest_per_key(versions, self.key)

    def latest_of(self, keys: DataFrame) -> DataFrame | None:
        """Latest rows of the given keys only."""
        versions = self.read(keys.sparkSession)
        if versions is None:
            return None
        wanted = keys.select(self.key).hint("shuffle_hash")
        return latest_per_key(versions.join(wanted, self.key, "left_semi"), self.key)


@dataclass(frozen=True)
class AdditiveReport(BatchTable):
    """Sums per group, kept as signed changes by batch."""

    groups: tuple[str, ...]
    measures: tuple[str, ...]

    def _summed(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.groups).agg(*[F.sum(m).alias(m) for m in self.measures])

    def add(self, changes: DataFrame, stream: str, batch_id: int) -> None:
        self.append(self._summed(changes), stream, batch_id)

    def totals(self, spark: SparkSession) -> DataFrame:
        return self._summed(self.read(spark))


@dataclass(frozen=True)
class UpsertState:
    """Storage of the incrementally maintained clean layer and reports under ``root``.

    ``buckets`` is fixed for the life of the state; a bucket of all versions should fit one task.
    """

    root: str
    buckets: int = 32

    def _versions(self, name: str, key: str) -> VersionTable:
        return VersionTable(f"{self.root}/{name}_versions", key, self.buckets)

    @property
    def customers(self) -> VersionTable:
        return self._versions("customer", "customer_id")

    @property
    def sales(self) -> VersionTable:
        return self._versions("sale", "sale_id")

    @property
    def tickets(self) -> VersionTable:
        return self._versions("ticket", "ticket_id")

    def arrived(self, table: VersionTable) -> BucketedTable:
        """The latest rows of each batch, kept while the batch is merged."""
        return BucketedTable(f"{table.path}_arrived", table.key, self.buckets)

    def changes(self, table: VersionTable) -> BucketedTable:
        """What each batch of ``table`` adds to its report and takes back, by customer, known or not."""
        return BucketedTable(f"{table.path}_changes", "customer_id", self.buckets)

    @property
    def monthly(self) -> AdditiveReport:
        return AdditiveReport(
            f"{self.root}/monthly_product_sales",
            ("year", "month", "product"),
            ("sale_count", "item_count", "revenue"),
        )

    @property
    def support(self) -> AdditiveReport:
        return AdditiveReport(
            f"{self.root}/support_summary",
            ("issue_type", "channel"),
            ("ticket_count", "resolution_sum", "resolution_n", "satisfaction_sum", "satisfaction_n"),
        )

    def checkpoint(self, stream: str) -> str:
        return f"{self.root}/checkpoints/{stream}"


def _known_customer_ids(spark: SparkSession, state: UpsertState) -> DataFrame:
    versions = state.customers.read(spark)
    if versions is None:
        return spark.createDataFrame([], "customer_id bigint")
    return versions.select(F.col("customer_id").cast("bigint").alias("customer_id"))


def _sale_contribution(rows: DataFrame) -> DataFrame:
    """What sales add to the monthly report, or take back where ``_sign`` is -1."""
    s = F.col("_sign")
    return rows.where(F.col("product").isNotNull()).select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.year("sale_date").alias("year"),
        F.month("sale_date").alias("month"),
        F.trim("product").alias("product"),
        s.cast("long").alias("sale_count"),
        (F.col("quantity").cast("long") * s).alias("item_count"),
        (F.col("amount").cast("decimal(20,2)") * s).cast("decimal(20,2)").alias("revenue"),
    )


def _ticket_contribution(rows: DataFrame) -> DataFrame:
    """What tickets add to the support summary, or take back where ``_sign`` is -1."""
    s = F.col("_sign")
    return rows.where(F.col("issue_type").isNotNull()).select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.trim("issue_type").alias("issue_type"),
        F.trim("channel").alias("channel"),
        s.cast("long").alias("ticket_count"),
        (F.coalesce(F.col("resolution_minutes").cast("long"), F.lit(0)) * s).alias("resolution_sum"),
        (F.col("resolution_minutes").isNotNull().cast("long") * s).alias("resolution_n"),
        (F.coalesce(F.col("satisfaction").cast("long"), F.lit(0)) * s).alias("satisfaction_sum"),
        (F.col("satisfaction").isNotNull().cast("long") * s).alias("satisfaction_n"),
    )


def _of_known(rows: DataFrame, known: DataFrame) -> DataFrame:
    return rows.join(known, rows["customer_id"].cast("bigint") == known["customer_id"], "left_semi")


def merge_customer_batch(spark: SparkSession, state: UpsertState, batch: DataFrame, batch_id: int) -> None:
    """Merge one batch of raw customer rows; customers valid for the first time bring in their facts."""
    if ("customers", batch_id) in state.customers.folders(spark):
        return
    rows = materialize(latest_per_key(batch.where(customer_is_valid()), "customer_id"))
    ids = rows.select(F.col("customer_id").cast("bigint").alias("customer_id"))
    new_ids = materialize(ids.join(_known_customer_ids(spark, state), "customer_id", "left_anti"))
    if not new_ids.isEmpty():
        for table, report in ((state.sales, state.monthly), (state.tickets, state.support)):
            # Changes of a batch that was stopped do not count until its replay.
            changes = state.changes(table).read(spark, table.folders(spark))
            if changes is not None:
                report.add(_of_known(changes, new_ids.hint("shuffle_hash")), "customers", batch_id)
    state.customers.append(rows, "customers", batch_id)


def _replacements(rows: DataFrame, before: DataFrame | None, key: str) -> DataFrame:
    """Rows that become the latest of their key (``_sign`` 1) and the rows they replace (-1)."""
    if before is None:
        return rows.withColumn("_sign", F.lit(1))
    order = load_order_columns(rows, key)
    new = rows.select(key, F.struct(F.lit(1).alias("_sign"), *rows.columns).alias("_new"))
    old = before.select(key, F.struct(F.lit(-1).alias("_sign"), *rows.columns).alias("_old"))
    later = F.struct(*[F.col(f"_new.{c}") for c in order]) > F.struct(*[F.col(f"_old.{c}") for c in order])
    return (
        new.join(old, key, "left")
        .where(F.col("_old").isNull() | later)
        .select(F.explode(F.array("_new", "_old")).alias("_row"))
        .where(F.col("_row").isNotNull())
        .select("_row.*")
    )


def _merge_facts(spark, state, stream, table, report, contribution, batch, batch_id) -> None:
    """Add the batch's latest rows to the report and take back the rows they replace."""
    if (stream, batch_id) in table.folders(spark):
        return
    this = [(stream, batch_id)]
    arrived, changes = state.arrived(table), state.changes(table)
    arrived.append(latest_per_key(batch, table.key), stream, batch_id)
    rows = arrived.read(spark, this)
    replaced = _replacements(rows, table.latest_of(rows), table.key)
    changes.append(contribution(replaced).repartition(state.buckets, "customer_id"), stream, batch_id)
    known = _known_customer_ids(spark, state).hint("shuffle_hash")
    report.add(_of_known(changes.read(spark, this), known), stream, batch_id)
    table.append(rows, stream, batch_id)


def merge_sale_batch(spark: SparkSession, state: UpsertState, batch: DataFrame, batch_id: int) -> None:
    """Merge one batch of raw sale rows and move replaced versions out of the monthly report."""
    valid = batch.where(sale_is_valid())
    _merge_facts(spark, state, "sales", state.sales, state.monthly, _sale_contribution, valid, batch_id)


def merge_ticket_batch(spark: SparkSession, state: UpsertState, batch: DataFrame, batch_id: int) -> None:
    """Merge one batch of raw support rows and replace earlier versions in the support summary."""
    valid = batch.where(ticket_is_valid())
    _merge_facts(spark, state, "tickets", state.tickets, state.support, _ticket_contribution, valid, batch_id)


MERGES = {"customers": merge_customer_batch, "sales": merge_sale_batch, "tickets": merge_ticket_batch}


def run_stream(
    spark: SparkSession,
    state: UpsertState,
    stream: str,
    source: DataFrame,
    *,
    available_now: bool = True,
):
    """Feed a streaming DataFrame of raw rows into the state, batch by batch.

    The stream's checkpoint makes a restart resume after the last committed
    batch; with ``available_now`` it processes what is there and stops.
    """
    merge = MERGES[stream]
    writer = (
        source.writeStream.queryName(f"upsert_{stream}")
        .option("checkpointLocation", state.checkpoint(stream))
        .foreachBatch(lambda batch, batch_id: merge(batch.sparkSession, state, batch, batch_id))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def clean_customers_view(spark: SparkSession, state: UpsertState) -> DataFrame:
    """The clean customers as of the last merged batch."""
    w = state.customers.latest(spark)
    return w.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.trim("name").alias("name"),
        F.trim("sex").alias("sex"),
        "birth_date",
        F.trim("city").alias("city"),
        F.trim("state").alias("state"),
        "signup_date",
    )


def clean_sales_view(spark: SparkSession, state: UpsertState) -> DataFrame:
    """The clean sales as of the last merged batches: latest sales of known customers with a product."""
    known = _known_customer_ids(spark, state)
    w = state.sales.latest(spark)
    return _of_known(w, known).where(F.col("product").isNotNull()).select(
        F.col("sale_id").cast("bigint").alias("sale_id"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        "sale_date",
        F.trim("product").alias("product"),
        "quantity",
        "amount",
    )


def monthly_product_sales_view(spark: SparkSession, state: UpsertState) -> DataFrame:
    """The monthly product sales report from its maintained sums."""
    r = state.monthly.totals(spark)
    return (
        r.where(F.col("sale_count") > 0)
        .select(
            "year",
            "month",
            "product",
            "sale_count",
            "item_count",
            F.col("revenue").cast("decimal(20,2)").alias("revenue"),
            (F.col("revenue").cast("decimal(20,2)") / F.col("sale_count")).cast("decimal(14,6)").alias("avg_amount"),
        )
        .orderBy("year", "month", "product")
    )


def support_summary_view(spark: SparkSession, state: UpsertState) -> DataFrame:
    """The support summary from its maintained sums; means are NULL where no value was given."""
    r = state.support.totals(spark)
    return (
        r.where(F.col("ticket_count") > 0)
        .select(
            "issue_type",
            "channel",
            "ticket_count",
            (F.col("resolution_sum") / F.when(F.col("resolution_n") > 0, F.col("resolution_n"))).alias(
                "avg_resolution_minutes"
            ),
            (F.col("satisfaction_sum") / F.when(F.col("satisfaction_n") > 0, F.col("satisfaction_n"))).alias(
                "avg_satisfaction"
            ),
        )
        .orderBy(F.col("issue_type").asc_nulls_first(), F.col("channel").asc_nulls_first())
    )
