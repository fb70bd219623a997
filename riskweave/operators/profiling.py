"""Table profiles: per-column statistics, integer ranges and profile versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from riskweave.operators.ordering import positions, with_neighbors
from riskweave.sources.schemas import PROFILE_VALUE_COLUMNS

INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)

# Narrow integer types in order, with the ranges they hold.
NARROW_TYPES = [
    ("tinyint", -128, 127),
    ("smallint", -32768, 32767),
    ("int", -2147483648, 2147483647),
    ("bigint", -9223372036854775808, 9223372036854775807),
]


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: distinct non-null values, % missing, % in the commonest
    value (null counting as a value), type name and rank by % missing.

    Values are compared as text after an exact cast; one shuffle of
    (column, value) counts, combined map-side, serves every column.
    """
    fields = df.schema.fields
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("feature"), F.col(f"`{f.name}`").cast("string").alias("value"))
        for f in fields])).alias("c"))
    counts = long.groupBy(F.col("c.feature").alias("feature"), F.col("c.value").alias("value")).agg(
        F.count(F.lit(1)).alias("n"))
    per = counts.groupBy("feature").agg(
        F.count("value").alias("unique_values"),
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.max("n").alias("biggest"))
    types = df.sparkSession.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in fields], "feature string, data_type string")
    out = per.join(F.broadcast(types), on="feature").select(
        "feature", "unique_values",
        (F.lit(100.0) * F.col("nulls") / F.col("rows")).alias("pct_missing"),
        (F.lit(100.0) * F.col("biggest") / F.col("rows")).alias("pct_biggest_category"),
        "data_type")
    # One row per column of the input, so this window is small.
    return out.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("pct_missing").desc(), F.col("feature"))).cast("int"))


def narrow_types(df: DataFrame) -> DataFrame:
    """Per integer column: minimum, maximum and the narrowest integer type
    holding both (an all-null column gets the narrowest type)."""
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, INTEGER_TYPES)]
    ranges = df.agg(*[F.struct(F.min(c).cast("long").alias("lo"), F.max(c).cast("long").alias("hi")).alias(c)
                      for c in names])
    long = ranges.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).getField("lo").alias("min_value"),
                 F.col(c).getField("hi").alias("max_value")) for c in names])).alias("r")).select("r.*")
    pick = F.lit("bigint")
    for name, lo, hi in reversed(NARROW_TYPES[:-1]):
        fits = (F.col("min_value").isNull()) | ((F.col("min_value") >= F.lit(lo)) & (F.col("max_value") <= F.lit(hi)))
        pick = F.when(fits, F.lit(name)).otherwise(pick)
    return long.withColumn("narrow_type", pick)


def apply_narrow_types(df: DataFrame, types: DataFrame) -> DataFrame:
    """Cast each integer column to its chosen narrow type (lossless by construction)."""
    chosen = {r["column_name"]: r["narrow_type"] for r in types.collect()}
    return df.select([F.col(c).cast(chosen[c]).alias(c) if c in chosen else F.col(c) for c in df.columns])


def profile_history(profiles: DataFrame, partitions: int | None = None) -> DataFrame:
    """Versions of each account's profile: a new version starts at the first
    row and at each row that differs from the previous row in some value."""
    values = [c for c in PROFILE_VALUE_COLUMNS if c != "user"]
    rows = profiles.where(F.col("user").isNotNull()).select("user", "row_seq", *values)
    linked = with_neighbors(rows, ["user"], ["row_seq"], values, partitions=partitions, nxt=False)
    same = F.lit(True)
    for c in values:
        same = same & F.col("_prev").getField(c).eqNullSafe(F.col(c))
    starts = linked.where(F.col("_prev").isNull() | ~same).drop("_prev")
    numbered = positions(starts, ["user"], ["row_seq"], out="_v", partitions=partitions)
    chained = with_neighbors(numbered, ["user"], ["row_seq"], ["row_seq"], partitions=partitions, prev=False)
    return chained.select(
        "user", (F.col("_v") + 1).cast("int").alias("version"), F.col("row_seq").alias("from_seq"),
        F.col("_next").getField("row_seq").alias("to_seq"), F.col("_next").isNull().alias("is_current"),
        *values)
