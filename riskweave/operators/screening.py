"""How well single features separate risky from normal accounts.

Each feature is first reduced to its distinct values with their rows and
positives, so sorting only touches values, not rows.  A category's frequency is
the same for all rows with that category: its counts come straight from the
grouped categories, without a join back to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.config import CATEGORY_COLUMNS, LABEL
from riskweave.operators.encoding import unpivot_categories
from riskweave.operators.ordering import range_partitioned, running_total


def value_counts(rows: DataFrame, features: list[str], label: str = LABEL) -> DataFrame:
    """``feature, value, n, positives``: labelled rows of each non-null feature value."""
    long = rows.where(F.col(label).isin(0, 1)).select(label, F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])).alias("_f"))
    return long.where("_f.value IS NOT NULL").groupBy("_f.feature", "_f.value").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(label).cast("long")).alias("positives"))


def frequency_counts(rows: DataFrame, columns: list[str] | None = None, label: str = LABEL) -> DataFrame:
    """As :func:`value_counts`, for the features ``{column}_freq``: how many of all
    ``rows``, labelled or not, have the same category."""
    long = unpivot_categories(rows, columns or CATEGORY_COLUMNS, carry=[label]).where("value IS NOT NULL")
    categories = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col(label).isin(0, 1)).alias("n"), F.count_if(F.col(label) == 1).alias("positives"))
    return categories.where("n > 0").groupBy(
        F.concat("column_name", F.lit("_freq")).alias("feature"), F.col("_rows").cast("double").alias("value")).agg(
        F.sum("n").alias("n"), F.sum("positives").alias("positives"))


def separation(counts: DataFrame, features: list[str]) -> DataFrame:
    """``feature, n_rows, positives, auc`` for each of ``features``.

    ``auc`` is the share of (positive, negative) pairs of rows in which the
    positive one has the higher value, ties counting one half; null without
    both classes.  ``counts`` has the columns of :func:`value_counts`.
    """
    parted = range_partitioned(counts.withColumn("_negatives", F.col("n") - F.col("positives")), ["feature", "value"])
    ranked = running_total(parted, ["feature"], ["value"], "_negatives", "_up_to")
    sums = ranked.groupBy("feature").agg(
        F.sum("n").alias("n_rows"), F.sum("positives").alias("positives"),
        F.sum(F.col("positives") * (F.col("_up_to") - F.col("_negatives") / 2)).alias("_won"))
    names = counts.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    pairs = F.col("positives").cast("double") * (F.col("n_rows") - F.col("positives"))
    return names.join(sums, "feature", "left").fillna(0, ["n_rows", "positives"]).select(
        "feature", "n_rows", "positives", F.when(pairs > 0, F.col("_won") / pairs).alias("auc"))
