"""Order-dependent building blocks that stay distributed under skew.

A window ``partitionBy(key).orderBy(t)`` sends a whole key to one task, so a
single hot account (or an unpartitioned window) would serialise the job.  The
helpers here instead range-partition on ``(group, order)``: a hot group is
split across several range partitions, each partition is processed with a
local window, and a tiny per-partition boundary table (one row per range
partition, so its size is bounded by the partition count) stitches the
pieces together.  The range-partitioned rows are materialised with a reliable
checkpoint first, so that every branch of the plan sees the same partition
boundaries, also after a lost executor forces recomputation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskweave.session import checkpoint_root

PID = "_range_pid"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return int(partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def range_partitioned(df: DataFrame, sort_cols: list[str], partitions: int | None = None) -> DataFrame:
    """Range-partition ``df`` on ``sort_cols``, tag the partition id, and
    materialise it with a reliable checkpoint."""
    checkpoint_root(df.sparkSession)
    parted = df.repartitionByRange(_partitions(df, partitions), *[F.col(c).asc_nulls_first() for c in sort_cols])
    parted = parted.withColumn(PID, F.spark_partition_id())
    return parted.checkpoint(eager=True)


def _key(cols: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols]) if cols else F.lit(0)


def running_total(parted: DataFrame, group_cols: list[str], order_cols: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same group up to this one, in ``order_cols`` order.

    ``parted`` comes from :func:`range_partitioned` by group and order columns
    and keeps its partition tag.
    """
    local_w = Window.partitionBy(PID, *group_cols).orderBy(*[F.col(c).asc_nulls_first() for c in order_cols]).rowsBetween(
        Window.unboundedPreceding, 0)
    local = parted.withColumn("_local", F.sum(value).over(local_w))

    # Per range partition: first and last group and the total of the last
    # group.  One row per non-empty partition.
    summary = (
        parted.groupBy(PID)
        .agg(F.min(_key(group_cols)).alias("_first_g"), F.max(_key(group_cols)).alias("_last_g"))
    )
    last_totals = (
        parted.withColumn("_g", _key(group_cols))
        .join(summary.select(PID, "_last_g"), on=PID)
        .where(F.col("_g") == F.col("_last_g"))
        .groupBy(PID).agg(F.sum(value).alias("_total_last"))
    )
    summary = summary.join(last_totals, on=PID, how="left")
    # Running total of each group over the partitions where it is the last
    # group; a group's rows are contiguous in range order.
    run_w = Window.partitionBy("_last_g").orderBy(PID).rowsBetween(Window.unboundedPreceding, 0)
    order_w = Window.orderBy(PID)  # over at most one row per range partition
    summary = summary.withColumn("_run", F.sum("_total_last").over(run_w))
    summary = summary.withColumn("_prev_last_g", F.lag("_last_g").over(order_w))
    summary = summary.withColumn("_prev_run", F.lag("_run").over(order_w))
    offsets = summary.select(
        PID, "_first_g",
        F.when(F.col("_prev_last_g") == F.col("_first_g"), F.col("_prev_run")).otherwise(F.lit(0)).alias("_offset"),
    )
    joined = local.join(F.broadcast(offsets), on=PID, how="left")
    total = F.col("_local") + F.when(_key(group_cols) == F.col("_first_g"), F.col("_offset")).otherwise(F.lit(0))
    return joined.withColumn(out, total.cast("long")).drop("_local", "_first_g", "_offset")


def positions(df: DataFrame, group_cols: list[str], order_cols: list[str], out: str = "pos",
              partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its group in
    ``order_cols`` order (ties broken by the order columns only, so pass a
    unique tiebreaker).  With no ``group_cols`` the position is global.

    Nulls in order columns sort first; prepare sort keys accordingly.
    """
    parted = range_partitioned(df, list(group_cols) + list(order_cols), partitions).withColumn("_one", F.lit(1))
    numbered = running_total(parted, group_cols, order_cols, "_one", out)
    return numbered.withColumn(out, F.col(out) - 1).drop(PID, "_one")


def with_neighbors(df: DataFrame, group_cols: list[str], order_cols: list[str], value_cols: list[str],
                   partitions: int | None = None, prev: bool = True, nxt: bool = True) -> DataFrame:
    """Add ``_prev`` and ``_next``: structs of ``value_cols`` of the previous
    and next row of the same group in ``order_cols`` order (null at the ends).

    Order columns must hold a unique, total order within each group.
    """
    sort_cols = list(group_cols) + list(order_cols)
    parted = range_partitioned(df, sort_cols, partitions)
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    local_w = Window.partitionBy(PID, *group_cols).orderBy(*order)
    values = F.struct(*[F.col(c) for c in value_cols])
    local = parted
    if prev:
        local = local.withColumn("_prev", F.lag(values).over(local_w))
    if nxt:
        local = local.withColumn("_next", F.lead(values).over(local_w))

    edge = F.struct(_key(group_cols).alias("g"), *[F.col(c) for c in order_cols], values.alias("v"))
    bounds = parted.groupBy(PID).agg(F.min(edge).alias("_first"), F.max(edge).alias("_last"))
    order_w = Window.orderBy(PID)  # over at most one row per range partition
    bounds = bounds.select(
        PID,
        F.col("_first.g").alias("_first_g"), F.col("_last.g").alias("_last_g"),
        F.lag("_last").over(order_w).alias("_before"),
        F.lead("_first").over(order_w).alias("_after"),
    )
    joined = local.join(F.broadcast(bounds), on=PID, how="left")
    g = _key(group_cols)
    if prev:
        joined = joined.withColumn(
            "_prev",
            F.when(F.col("_prev").isNull() & (g == F.col("_first_g")) & (F.col("_before.g") == g),
                   F.col("_before.v")).otherwise(F.col("_prev")))
    if nxt:
        joined = joined.withColumn(
            "_next",
            F.when(F.col("_next").isNull() & (g == F.col("_last_g")) & (F.col("_after.g") == g),
                   F.col("_after.v")).otherwise(F.col("_next")))
    return joined.drop(PID, "_first_g", "_last_g", "_before", "_after")
