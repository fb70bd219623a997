"""Report and validation jobs over the request log and the profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.columns import ip_prefix
from riskweave.operators import activity, profiling, quality, sequences
from riskweave.session import job_folder
from riskweave.sources.tables import load


def _requests(spark, root):
    return load(spark, root, "account_requests")


def _profiles(spark, root):
    return load(spark, root, "account_profiles")


def hourly_requests(spark: SparkSession, root: str) -> DataFrame:
    """Request lines and distinct accounts per hour of request time."""
    return activity.hourly_requests(_requests(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Lines per daily file and UTC day of request time."""
    return activity.late_arrivals(_requests(spark, root))


def top_requesters(spark: SparkSession, root: str) -> DataFrame:
    """The 100 accounts with the most request lines and their share of all lines."""
    return activity.top_requesters(_requests(spark, root))


def target_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Per target: lines, distinct accounts, first and last request time."""
    return activity.target_popularity(_requests(spark, root))


def device_changes(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose requests come from more than one device type."""
    return activity.device_changes(_requests(spark, root))


def request_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each account's sessions, which end with a pause of more than a minute."""
    return activity.request_sessions(_requests(spark, root), pause=60)


def same_second_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts sending several requests within one second."""
    return activity.same_second_bursts(_requests(spark, root))


def app_version_usage(spark: SparkSession, root: str) -> DataFrame:
    """Lines and accounts per app version and daily file."""
    return activity.app_version_usage(_requests(spark, root))


def app_version_upgrades(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose app version changed between first and last request."""
    return activity.app_version_upgrades(_requests(spark, root))


def repeated_request_lines(spark: SparkSession, root: str) -> DataFrame:
    """Groups of request lines repeated with identical content."""
    return activity.repeated_request_lines(_requests(spark, root))


def accounts_without_profile(spark: SparkSession, root: str) -> DataFrame:
    """Requesting accounts with no profile row."""
    return activity.accounts_without_profile(_requests(spark, root), _profiles(spark, root))


def request_ip_sharing(spark: SparkSession, root: str) -> DataFrame:
    """Request addresses used by many accounts and their labelled and risky accounts."""
    return activity.request_ip_sharing(_requests(spark, root), _profiles(spark, root))


def channel_label_rates(spark: SparkSession, root: str) -> DataFrame:
    """Positive rate of labelled profile rows per first install channel."""
    attrs = sequences.first_last_attrs(_requests(spark, root), first={"request_app_channel": "channel"}, last={})
    return activity.channel_label_rates(attrs, _profiles(spark, root))


def label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose profile rows carry both labels."""
    return quality.label_conflicts(_profiles(spark, root))


def ip_sharing(spark: SparkSession, root: str) -> DataFrame:
    """Frequent-IP texts shared by several accounts, with their label mix."""
    return quality.ip_sharing(_profiles(spark, root))


def ip_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """Per profile row: the first one, two and three parts of the frequent IP."""
    return quality.ip_prefixes(_profiles(spark, root).select("row_seq", "user_freq_ip")).drop("user_freq_ip")


def ip_prefix_label_rates(spark: SparkSession, root: str) -> DataFrame:
    """Positive rate of labelled profile rows per three-part IP prefix."""
    return quality.ip_prefix_label_rates(_profiles(spark, root))


def freq_ip_validation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Frequent-IP texts checked as IPv4; invalid rows go to a quarantine table."""
    out_dir = out_dir or job_folder(spark, "freq_ip_validation")
    checked = quality.freq_ip_validation(_profiles(spark, root))
    checked.write.mode("overwrite").parquet(f"{out_dir}/checked")
    result = spark.read.parquet(f"{out_dir}/checked")
    result.where(~F.col("valid")).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return result


def shared_user_names(spark: SparkSession, root: str) -> DataFrame:
    """Normalised display names shared by several accounts, with label mix."""
    return quality.shared_user_names(_profiles(spark, root))


def registration_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Hours with many registrations by the same method."""
    return quality.registration_bursts(_profiles(spark, root))


def profile_drift(spark: SparkSession, root: str) -> DataFrame:
    """Numeric profile measures compared between the two daily files."""
    return quality.profile_drift(_profiles(spark, root))


def profile_changes(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose profile changed between the daily files."""
    return quality.profile_changes(_profiles(spark, root))


def profile_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Version history of each account's profile, written as a table."""
    out_dir = out_dir or job_folder(spark, "profile_history")
    profiling.profile_history(_profiles(spark, root)).write.mode("overwrite").parquet(f"{out_dir}/history")
    return spark.read.parquet(f"{out_dir}/history")


def measure_crosses(spark: SparkSession, root: str) -> DataFrame:
    """Per profile row: products and damped ratios of the count measures."""
    from riskweave.config import MEASURES
    crossed = quality.measure_crosses(_profiles(spark, root).select("row_seq", *MEASURES))
    return crossed.drop(*MEASURES)


def account_age_crosses(spark: SparkSession, root: str) -> DataFrame:
    """Per profile row: account age crossed with the count measures."""
    from riskweave.config import MEASURES
    base = _profiles(spark, root).select("row_seq", "user_register_time", "user_least_login_time", *MEASURES)
    return quality.account_age_crosses(base).drop("user_register_time", "user_least_login_time", *MEASURES)


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per profile column: distinct values, % missing, % commonest value, type."""
    return profiling.column_profile(_profiles(spark, root))


def narrow_types(spark: SparkSession, root: str) -> DataFrame:
    """Per integer profile column: range and narrowest lossless integer type."""
    return profiling.narrow_types(_profiles(spark, root))


def score_list_check(spark: SparkSession, root: str) -> DataFrame:
    """Validation summary of the score list against the profiles."""
    return quality.score_list_check(load(spark, root, "score_list"), _profiles(spark, root))


def extra_label_check(spark: SparkSession, root: str) -> DataFrame:
    """Validation summary of the extra pseudo-labels against the profiles."""
    return quality.extra_label_check(load(spark, root, "extra_labels"), _profiles(spark, root))


def account_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per account: where it appears across log, profiles, list and extra labels."""
    return quality.account_coverage(_requests(spark, root), _profiles(spark, root),
                                    load(spark, root, "score_list"), load(spark, root, "extra_labels"))


def ip_linked_account_groups(spark: SparkSession, root: str) -> DataFrame:
    """Accounts linked through shared request IPs, grouped into connected
    components of two or more accounts."""
    from riskweave.operators import graph

    pairs = _requests(spark, root).select("request_user", "request_ip")
    return graph.groups(pairs, "request_user", "request_ip")


def network_risk_spread(spark: SparkSession, root: str) -> DataFrame:
    """Risk of unlabelled accounts, estimated from the networks (three-part IP
    prefixes) they share with labelled ones."""
    from riskweave.operators import graph

    lines = _requests(spark, root).where("request_user IS NOT NULL AND request_ip IS NOT NULL")
    pairs = lines.select("request_user", ip_prefix("request_ip", 3).alias("network")).distinct()
    known = load(spark, root, "account_profiles").where("user IS NOT NULL AND user_status IS NOT NULL").groupBy(
        F.col("user").alias("request_user")).agg(F.avg("user_status").alias("risk"))
    return graph.spread_values(pairs, known, "request_user", "network", "risk", rounds=10).withColumnRenamed("links", "networks")
