"""Category dictionaries and embeddings of the feature job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.config import CATEGORY_COLUMNS, LABEL, MEASURES, EmbeddingSettings
from riskweave.operators import embeddings, encoding, features, quality, screening, sequences
from riskweave.operators.population import POPULATION_KEY
from riskweave.sources.tables import load


def _categorised(spark, root):
    return features.categorised_population(load(spark, root, "account_requests"),
                                           load(spark, root, "account_profiles"), load(spark, root, "score_list"))


def freq_encode(spark: SparkSession, root: str) -> DataFrame:
    """Share of each non-null value among the non-null rows of each category column."""
    return encoding.freq_encode(_categorised(spark, root))


def label_encode(spark: SparkSession, root: str) -> DataFrame:
    """Code of each value text: its rank among the column's sorted distinct texts."""
    return encoding.label_encode(_categorised(spark, root))


def category_measure_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, sum, sample std, min and max of each measure per category value."""
    return encoding.category_measure_stats(_categorised(spark, root))


def target_encode(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed positive rate per category value from the labelled population rows."""
    return encoding.target_encode(_categorised(spark, root))


def fold_target_encode(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed positive rates of each labelled population row's categories over
    the other folds; accounts are dealt to ten folds by the last digit of their id."""
    rows = _categorised(spark, root).where(F.col(LABEL).isNotNull())
    fold = F.coalesce(F.pmod("user", F.lit(10)) + 1, F.lit(1)).cast("int")
    return encoding.fold_target_encode(rows.withColumn("fold", fold), POPULATION_KEY)


def category_pair_rates(spark: SparkSession, root: str) -> DataFrame:
    """Positive rate of every two category values that at least a hundredth of the labelled population rows share."""
    return encoding.category_pair_rates(_categorised(spark, root))


def target_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Request-target tokens seen at least five times."""
    return embeddings.vocabulary(load(spark, root, "account_requests"))


def target_mean_pool(spark: SparkSession, root: str) -> DataFrame:
    """Per account: mean of the given target vectors over its known tokens."""
    requests = load(spark, root, "account_requests")
    vectors = load(spark, root, "target_vectors")
    size = len(vectors.select("vector").first()[0]) if not vectors.isEmpty() else EmbeddingSettings().size
    return embeddings.mean_pool(embeddings.token_rows(requests), vectors, size)


def target_word2vec(spark: SparkSession, root: str) -> DataFrame:
    """Vectors learned for request targets from time-ordered target sequences."""
    requests = load(spark, root, "account_requests")
    settings = EmbeddingSettings()
    return embeddings.token_vectors(embeddings.sentences(requests, settings), settings)


def request_sequence_embedding(spark: SparkSession, root: str) -> DataFrame:
    """Per account: learned 64-value embedding of its request-target sequence."""
    emb = embeddings.sequence_embedding(load(spark, root, "account_requests"), EmbeddingSettings())
    return emb.select("request_user", F.col("embedding").alias("action_emb"))


def ip_sequence_embedding(spark: SparkSession, root: str) -> DataFrame:
    """Per account: learned 16-value embedding of its request IP sequence (file order)."""
    settings = EmbeddingSettings(size=16, window=6)
    emb = embeddings.sequence_embedding(load(spark, root, "account_requests"), settings, token="request_ip",
                                        time=None)
    return emb.select("request_user", F.col("embedding").alias("emb"))


def target_context_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Counts of targets seen within five positions of each other."""
    settings = EmbeddingSettings()
    return embeddings.context_pairs(embeddings.sentences(load(spark, root, "account_requests"), settings), settings)


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """One wide feature row per population row."""
    return features.feature_table(load(spark, root, "account_requests"), load(spark, root, "account_profiles"),
                                  load(spark, root, "score_list"), load(spark, root, "target_vectors"))


def feature_screen(spark: SparkSession, root: str) -> DataFrame:
    """How well each single feature separates risky from normal labelled population rows."""
    people = _categorised(spark, root)
    timing = sequences.request_time_features(load(spark, root, "account_requests")).withColumnRenamed("request_user", "user")
    known = people.columns
    wide = quality.measure_crosses(people)
    numbers = [*MEASURES, "user_register_time", "user_least_login_time", *[c for c in wide.columns if c not in known]]
    wide = wide.join(timing, "user", "left")
    numbers += features.TIME_FEATURES
    counts = screening.value_counts(wide, numbers).unionByName(screening.frequency_counts(people))
    return screening.separation(counts, [*numbers, *[f"{c}_freq" for c in CATEGORY_COLUMNS]])
