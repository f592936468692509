"""Give every row of a table the row that follows it in id order, without sorting in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ordered_runs(rows: DataFrame, row_id: str) -> DataFrame:
    """Cut a table into runs of descending ``row_id``, each ending with the row that follows it.

    Adds ``run`` and ``guest``: sorted by guest, then descending id, a run holds
    its own rows and last, as a guest, the first row of the next run (for the
    last run: the first row of all). Rows come back partitioned by run and so
    sorted. There are as many runs as shuffle partitions; only their bounds
    reach the driver.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = [k / parts for k in range(1, parts)] or [0.5]
    bounds = rows.agg(F.percentile_approx(row_id, cuts, 100 * parts)).first()[0] or []
    bounds = sorted(set(bounds))
    run = F.size(F.filter(F.lit(bounds).cast("array<long>"), lambda bound: bound < F.col(row_id)))
    placed = rows.withColumn("run", run)
    heads = placed.groupBy("run").agg(F.max(row_id).alias(row_id))
    before = F.lead("run").over(Window.orderBy("run"))
    first = F.min("run").over(Window.partitionBy())
    heads = heads.select(row_id, F.coalesce(before, first).alias("visits"))
    both = F.array(
        F.struct("run", F.lit(False).alias("guest")),
        F.struct(F.col("visits").alias("run"), F.lit(True).alias("guest")),
    )
    return (
        placed.join(F.broadcast(heads), row_id, "left")
        .withColumn("at", F.explode(F.filter(both, lambda x: x["run"].isNotNull())))
        .select(*[F.col(f"`{c}`") for c in rows.columns], "at.run", "at.guest")
        .repartitionByRange(parts, "run")
        .sortWithinPartitions("run", "guest", F.desc(row_id))
    )
