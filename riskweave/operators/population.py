"""Assembling the population: the rows that get features, training and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.config import LABEL
from riskweave.sources.schemas import PROFILE_VALUE_COLUMNS

POPULATION_KEY = ["source", "list_seq", "profile_seq"]


def lookup_profiles(ids: DataFrame, profiles: DataFrame, key: str = "user",
                    profile_cols: list[str] | None = None) -> DataFrame:
    """Every list entry with each of its account's profile rows.

    A left join on ``key`` with null matching null: repeated profiles multiply
    rows, unknown accounts keep one row with null profile columns.  Returns
    ``list_seq``, ``profile_seq``, ``key`` (from the list) and
    ``profile_cols``.
    """
    profile_cols = [c for c in (profile_cols if profile_cols is not None else [LABEL]) if c != key]
    left = ids.select(F.col("row_seq").alias("list_seq"), F.col(key).alias("_lkey"))
    right = profiles.select(F.col("row_seq").alias("profile_seq"), F.col(key).alias("_rkey"), *profile_cols)
    joined = left.join(right, left["_lkey"].eqNullSafe(right["_rkey"]), "left")
    return joined.select("list_seq", "profile_seq", F.col("_lkey").alias(key), *profile_cols)


def assemble_population(profiles: DataFrame, ids: DataFrame, key: str = "user", label: str = LABEL) -> DataFrame:
    """Labelled profile rows, then every list entry with its profile rows.

    Part 1 (``source='labelled'``) holds profile rows with a label.  Part 2
    (``source='listed'``) holds the looked-up score list; listed rows keep the
    profile's label, so a listed account with a labelled profile is labelled
    here too and appears in both parts.  Unlabelled profiles not on the list
    are dropped.  Population order is (part, ``list_seq``, ``profile_seq``).
    """
    value_cols = [c for c in PROFILE_VALUE_COLUMNS if c != key]
    labelled = profiles.where(F.col(label).isNotNull()).select(
        F.lit("labelled").alias("source"),
        F.lit(None).cast("long").alias("list_seq"),
        F.col("row_seq").alias("profile_seq"),
        F.col(key),
        *value_cols,
    )
    listed = lookup_profiles(ids, profiles, key, value_cols).select(
        F.lit("listed").alias("source"), "list_seq", "profile_seq", key, *value_cols)
    return labelled.unionByName(listed)


def split_by_label(population: DataFrame, label: str = LABEL) -> DataFrame:
    """Tag each population row ``train`` (label known) or ``score``."""
    return population.withColumn("part", F.when(F.col(label).isNotNull(), "train").otherwise("score"))


def label_counts(population: DataFrame, label: str = LABEL) -> DataFrame:
    """Positive, negative and unlabelled rows, plus listed rows with a label."""
    return population.agg(
        F.count_if(F.col(label) == 1).alias("positive"),
        F.count_if(F.col(label) == 0).alias("negative"),
        F.count_if(F.col(label).isNull()).alias("unlabelled"),
        F.count_if((F.col("source") == "listed") & F.col(label).isNotNull()).alias("listed_labelled"),
    )


def table_shapes(named: dict[str, tuple[DataFrame, int]]) -> DataFrame:
    """Row and column counts per named stage, as one union of counts.

    ``named`` maps a stage name to ``(dataframe, n_columns)``.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("stage"), "n_rows", F.lit(ncols).cast("int").alias("n_columns"))
        for name, (df, ncols) in named.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def dedup_keep_first(df: DataFrame, key: str, order: str) -> DataFrame:
    """Keep each key's row with the lowest ``order`` (not an arbitrary one).

    Implemented as an aggregate of ``min(struct(order, row))``, which combines
    map-side, so a repeated key costs no extra shuffle volume.
    """
    others = [c for c in df.columns if c not in (key, order)]
    picked = df.groupBy(key).agg(F.min(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_r"))
    return picked.select(key, *[F.col("_r").getField(c).alias(c) for c in [order] + others])
