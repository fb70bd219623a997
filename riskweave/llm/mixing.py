"""Mix the sources of a corpus to target weights.

Systematic sampling: a document is expected in the mix as often as its
source's target exceeds the source's size.  These expected copies are summed
up along the documents of the source, in random order, shifted by one random
offset, and the document is taken once for every whole number its stretch
crosses.  Documents differ in size, so some offsets hit the target in words
better than others; of a few dozen random ones, each source uses the best.

Everything runs as DataFrame operations.  A source may hold most of the
corpus: its documents are ranked in ranges and never meet in one task.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskweave.operators.ordering import positions
from riskweave.session import checkpoint_root

OFFSETS = 32
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Target size per row of ``sizes`` (``source``, ``source_size``).

    Sources in code point order, null last, get ``weights`` in turn, over and
    over.  The targets add up to ``share`` times all sizes.  None exceeds
    ``most`` times its source's size: what is above goes to the others by
    weight.  Each target is thus the smaller of that bound and the source's
    weight times one common level, which follows from the sums over the
    sources that reach their bound first.  One row per source.
    """
    if not 0 <= share <= most:
        raise ValueError("share must lie between 0 and most")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    weighted = sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn.cast("int")))
    weighted = weighted.withColumn("_bound", F.col("source_size") * F.lit(float(most)))
    by_level = Window.orderBy(F.col("_bound") / F.col("_weight"), F.col("source").asc_nulls_last())
    before, after = (by_level.rowsBetween(Window.unboundedPreceding, -1),
                     by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    # The level if the sources before this one are at their bound and the rest are not.
    level = ((F.sum("source_size").over(everything) * F.lit(float(share))
              - F.coalesce(F.sum("_bound").over(before), F.lit(0.0))) / F.sum("_weight").over(after))
    leveled = weighted.withColumn("_level", level)
    # It holds from the first source that stays below its bound.
    below = F.when(F.col("_level") * F.col("_weight") <= F.col("_bound"), F.col("_level"))
    return leveled.withColumn("_common", F.max(below).over(everything)).select(
        "source", "source_size",
        F.coalesce(F.least("_bound", F.col("_common") * F.col("_weight")), F.col("_bound")).alias("target"))


def plan_mix(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0,
             seed: int = 42) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, row_key, source, size, source_size, target, copies,
    taken``: one row per row of ``docs``, also for repeated rows.
    ``row_key`` is a hash of the row's id, source and text.  A null text has
    size 0, a null source is a source of its own.  The same rows and seed
    give the same mix.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select("doc_id", _row_key().alias("row_key"), "source", word_count().alias("size")).checkpoint()
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most)
    order = F.xxhash64(F.lit(seed), "doc_id", "row_key")
    ranked = positions(sized.withColumn("_order", order), ["source"], ["_order", "doc_id", "row_key"], out="_rank")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # The sources are few next to the documents; Spark broadcasts them if they are small.
    planned = ranked.withColumnRenamed("source", "_source").join(
        targets, F.col("_source").eqNullSafe(F.col("source"))).drop("_source").withColumn("_rate", rate).checkpoint()

    def copies(offset: Column) -> Column:
        return F.floor(offset + F.col("_rate") * (F.col("_rank") + 1)) - F.floor(offset + F.col("_rate") * F.col("_rank"))

    draw = random.Random(seed)
    tried = [draw.random() for _ in range(OFFSETS)]
    misses = planned.groupBy("source").agg(F.array_min(F.array(*[
        F.struct(F.abs(F.sum(copies(F.lit(u)) * F.col("size")) - F.max("target")), F.lit(u).alias("offset")) for u in tried
    ]))["offset"].alias("_offset")).withColumnRenamed("source", "_source")
    return planned.join(misses, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "copies", copies(F.col("_offset")).cast("long")).select(
        "doc_id", "row_key", "source", "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).alias("taken"))


def _row_key() -> Column:
    return F.xxhash64("doc_id", "source", "text")


def mix(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0, seed: int = 42) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the plan takes it.

    Rows that repeat another row share out the copies planned for them all.
    """
    plan = plan_mix(docs, weights, share, most, seed).groupBy("doc_id", "row_key").agg(
        F.sum("copies").alias("_copies"), F.count(F.lit(1)).alias("_rows"))
    plan = plan.where("_copies > 0").select(F.col("doc_id").alias("_id"), F.col("row_key").alias("_plan_key"),
                                            "_copies", "_rows")
    taken = docs.select("doc_id", _row_key().alias("_key"), F.struct(*[f"`{c}`" for c in docs.columns]).alias("_row")).join(
        plan, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("_plan_key")))
    nth = F.row_number().over(Window.partitionBy("doc_id", "_key").orderBy("_key"))
    own = F.floor(F.col("_copies") * nth / F.col("_rows")) - F.floor(F.col("_copies") * (nth - 1) / F.col("_rows"))
    return (taken.withColumn("_own", own).where("_own > 0")
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_own").cast("int")))).select("_row.*"))
