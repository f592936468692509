"""Shared storage locations and lineage cutting.

Intermediate results that are reused (or whose exact size decides a plan) are
written with ``DataFrame.checkpoint`` into the folder the cluster names in
``spark.checkpoint.dir``. Work areas for tables and stream checkpoints are
created beneath the same shared folder, never on a machine-local disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: on a cluster the folder must be shared
    by every executor, so it is the deployment's choice, not the library's.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, reading the folder from the session."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and cut its lineage.

    Used where a result is read several times (its size is checked, then it is
    joined) so the upstream plan runs once, and a lost executor does not force
    recomputation from the raw tables.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_work_area(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/strata-work/{label}-{uuid.uuid4().hex[:12]}"


def save_rows(df: DataFrame, label: str) -> DataFrame:
    """Save ``df`` as Parquet in a fresh work area and read it back.

    Unlike a checkpoint it is compressed, and Spark plans with its true size.
    """
    path = new_work_area(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_whole(df: DataFrame, table: str, root: str) -> None:
    """Make ``df`` the content of a catalog table, as a whole or not at all.

    The rows go to a new folder under ``root`` first; only when all of them are
    written does the table point there. A reader finds the old rows or the new
    ones, a stopped run leaves the old ones, and ``df`` may read the table that
    it replaces. Only if the columns change is the table registered anew, and so
    missing for a moment. Folders of earlier contents stay, for readers that
    began before; removing them is the owner's choice.
    """
    spark = df.sparkSession
    path = f"{root}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    if spark.catalog.tableExists(table):
        if spark.table(table).schema.simpleString() == df.schema.simpleString():
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            spark.catalog.refreshTable(table)
            return
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(table, path, "parquet", df.schema)
