"""The feature table: one wide row per population row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.config import (CATEGORY_COLUMNS, IP_PREFIX_CATEGORIES, LABEL, MEASURES, FeatureSettings)
from riskweave.operators import embeddings, encoding, quality, sequences
from riskweave.operators.population import POPULATION_KEY, assemble_population

# Columns of the feature table that are keys, labels or positions, not features.
NON_FEATURES = ["source", "list_seq", "profile_seq", "user", LABEL]

TIME_FEATURES = ["request_num", "time_min", "time_max", "time_var", "time_max_min",
                 "diff_time_max", "diff_time_var", "diff_time_mean", "diff_time_min"]


def categorised_population(requests: DataFrame, profiles: DataFrame, ids: DataFrame,
                           extra_rows: DataFrame | None = None) -> DataFrame:
    """The population, and ``extra_rows`` with its columns, with the IP prefixes
    and the first device, first channel and last app version of each account's requests."""
    people = assemble_population(profiles, ids)
    if extra_rows is not None:
        people = people.unionByName(extra_rows)
    people = quality.ip_prefixes(people)
    attrs = sequences.first_last_attrs(requests)
    return people.join(attrs, "user", "left")


def feature_table(requests: DataFrame, profiles: DataFrame, ids: DataFrame, vectors: DataFrame | None = None,
                  settings: FeatureSettings | None = None, extra_rows: DataFrame | None = None,
                  partitions: int | None = None) -> DataFrame:
    """Encodings, frequencies, measure crosses, group statistics, request
    time statistics and the target-sequence embedding per population row.

    ``vectors`` are pre-trained token vectors; without them the vectors are
    learned from the log.  ``extra_rows`` (population columns, for example
    pseudo-labelled accounts) get feature rows too, encoded with the
    dictionaries of the population, which they do not change.
    """
    settings = settings or FeatureSettings()
    base = categorised_population(requests, profiles, ids)
    rows = base if extra_rows is None else categorised_population(requests, profiles, ids, extra_rows)
    encoded = encoding.encode_categories(rows, POPULATION_KEY, settings.categories, settings.measures,
                                         settings.with_group_min_max, partitions, dictionary_source=base)
    crossed = quality.measure_crosses(encoded, settings.measures)
    if settings.with_account_age:
        crossed = quality.account_age_crosses(crossed, measures=settings.measures)
    timing = sequences.request_time_features(requests, partitions=partitions)
    out = crossed.join(timing.withColumnRenamed("request_user", "user"), "user", "left")
    if settings.with_embedding:
        emb = embeddings.sequence_embedding(requests, settings.embedding, vectors=vectors, partitions=partitions)
        size = settings.embedding.size
        out = out.join(emb.select(F.col("request_user").alias("user"), "embedding"), "user", "left")
        out = out.select(*[c for c in out.columns if c != "embedding"],
                         *[F.col("embedding")[i].alias(f"action_emb_{i}") for i in range(size)])
    return out


def feature_columns(table: DataFrame) -> list[str]:
    """The model features of a feature table: all but keys, label and positions."""
    return [c for c in table.columns if c not in NON_FEATURES and not c.startswith("_")]


__all__ = ["CATEGORY_COLUMNS", "IP_PREFIX_CATEGORIES", "MEASURES", "categorised_population",
           "feature_table", "feature_columns", "NON_FEATURES", "TIME_FEATURES"]
