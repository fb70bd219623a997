"""Jobs over the request log: per-account timing, ordering and sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators import sequences
from riskweave.sources.tables import load


def request_time_features(spark: SparkSession, root: str) -> DataFrame:
    """Per account: request count, request-time statistics and gap statistics."""
    return sequences.request_time_features(load(spark, root, "account_requests"))


def account_activity(spark: SparkSession, root: str) -> DataFrame:
    """Every profile row with its account's request count, time and gap
    statistics (nulls when the account has no requests or no key)."""
    profiles = load(spark, root, "account_profiles").select(F.col("row_seq").alias("profile_seq"), "user")
    feats = sequences.request_time_features(load(spark, root, "account_requests"))
    joined = profiles.join(feats, profiles["user"] == feats["request_user"], "left")
    return joined.select(
        "profile_seq", "user", "request_num", "time_min", "time_max", "time_var",
        F.col("time_max_min"), "diff_time_max", "diff_time_var", "diff_time_mean", "diff_time_min")


def time_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Every timed line with its position in the account's time order and
    the gap to the account's next line."""
    return sequences.timed_gaps(load(spark, root, "account_requests"))


def request_time_order(spark: SparkSession, root: str) -> DataFrame:
    """Every keyed line with its position, next time and gap (null times last)."""
    return sequences.request_time_order(load(spark, root, "account_requests"))


def time_sum_std(spark: SparkSession, root: str) -> DataFrame:
    """Per account: sums and population standard deviations of times and gaps."""
    return sequences.time_sum_std(load(spark, root, "account_requests"))


def request_attrs(spark: SparkSession, root: str) -> DataFrame:
    """Per account: first device type, first channel, last app version (file order)."""
    return sequences.first_last_attrs(load(spark, root, "account_requests"))


def target_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Per account: its requested targets in time order as text tokens."""
    return sequences.target_sequences(load(spark, root, "account_requests"))
