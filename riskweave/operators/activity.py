"""Reports over the request log: volume, hot accounts, targets, devices,
versions and shared addresses.

All are grouped aggregates; Spark combines them map-side before the shuffle,
so a hot account or address costs one partial row per task, not one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskweave.functions.columns import hour_start, utc_day, version_direction
from riskweave.operators.ordering import PID, range_partitioned, running_total
from riskweave.sources.schemas import REQUEST_VALUE_COLUMNS


def hourly_requests(requests: DataFrame, time: str = "request_time", key: str = "request_user") -> DataFrame:
    """Lines and distinct accounts per hour of request time (null time is its own row)."""
    return requests.groupBy(hour_start(time).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct(key).alias("accounts"))


def late_arrivals(requests: DataFrame, time: str = "request_time") -> DataFrame:
    """Lines per (daily file, UTC day of the request time)."""
    return requests.groupBy("batch", utc_day(time).alias("event_day")).agg(F.count(F.lit(1)).alias("lines"))


def top_requesters(requests: DataFrame, n: int = 100, key: str = "request_user") -> DataFrame:
    """The ``n`` accounts with the most lines (ties by key) and their share of
    all lines, null-key lines included in the total."""
    total = requests.select(F.count(F.lit(1))).scalar()
    counts = requests.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("lines"))
    top = counts.orderBy(F.col("lines").desc(), F.col(key).asc()).limit(n)
    # The window spans only the n rows kept by the top-n step.
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("lines").desc(), F.col(key).asc())).cast("int"))
    return ranked.select("rank", key, "lines", (F.col("lines") / total).alias("share"))


def target_popularity(requests: DataFrame, target: str = "request_target", key: str = "request_user",
                      time: str = "request_time") -> DataFrame:
    """Per target: lines, distinct accounts, first and last request time."""
    return requests.where(F.col(target).isNotNull()).groupBy(target).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct(key).alias("accounts"),
        F.min(time).alias("first_time"), F.max(time).alias("last_time"))


def device_changes(requests: DataFrame, key: str = "request_user", device: str = "request_device_type") -> DataFrame:
    """Accounts whose lines carry two or more distinct device types."""
    per = requests.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count_distinct(device).alias("device_types"), F.count(F.lit(1)).alias("lines"))
    return per.where(F.col("device_types") >= 2)


def same_second_bursts(requests: DataFrame, key: str = "request_user", time: str = "request_time") -> DataFrame:
    """Accounts with some second holding two or more of their lines."""
    per_second = requests.where(F.col(key).isNotNull() & F.col(time).isNotNull()).groupBy(key, time).agg(
        F.count(F.lit(1)).alias("n"))
    per = per_second.groupBy(key).agg(
        F.count_if(F.col("n") >= 2).alias("busy_seconds"), F.max("n").alias("max_per_second"),
        F.sum("n").alias("lines"))
    return per.where(F.col("max_per_second") >= 2)


def request_sessions(requests: DataFrame, pause: int = 60, key: str = "request_user", time: str = "request_time", seq: str = "row_seq",
                     partitions: int | None = None) -> DataFrame:
    """Per account its sessions: stretches of lines without more than ``pause`` seconds between two.

    Lines are range-partitioned by account and time once, so that a busy
    account spreads over many tasks; the last time and the number of sessions
    are carried from each range to the next.
    """
    timed = requests.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(key, time, seq, "request_target", "request_ip")
    parted = range_partitioned(timed, [key, time, seq], partitions)
    ends = parted.groupBy(PID).agg(F.max(F.struct(key, time)).alias("_last"))
    before = ends.select(PID, F.lag("_last").over(Window.orderBy(PID)).alias("_before"))  # one row per range
    earlier = F.lag(time).over(Window.partitionBy(PID, key).orderBy(time, seq))
    carried = F.when(F.col("_before")[key] == F.col(key), F.col("_before")[time])
    linked = parted.withColumn("_earlier", earlier).join(F.broadcast(before), PID)
    gap = F.col(time) - F.coalesce("_earlier", carried)
    marked = linked.withColumn("_starts", F.coalesce(gap > pause, F.lit(True)).cast("int")).drop("_before", "_earlier")
    return running_total(marked, [key], [time, seq], "_starts", "session").groupBy(key, "session").agg(
        F.min(time).alias("start_time"), F.max(time).alias("end_time"), F.count(F.lit(1)).alias("lines"),
        F.count_distinct("request_target").alias("targets"), F.count_distinct("request_ip").alias("ips"))


def app_version_usage(requests: DataFrame, version: str = "request_app_version", key: str = "request_user") -> DataFrame:
    """Lines and distinct accounts per (daily file, app version text)."""
    return requests.groupBy("batch", version).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct(key).alias("accounts"))


def app_version_upgrades(requests: DataFrame, key: str = "request_user", version: str = "request_app_version",
                         seq: str = "row_seq") -> DataFrame:
    """Accounts whose first and last app version (file order) differ, with
    the direction of the change in version order."""
    seen = requests.where(F.col(key).isNotNull() & F.col(version).isNotNull())
    ends = seen.groupBy(key).agg(
        F.min(F.struct(seq, version)).getField(version).alias("first_version"),
        F.max(F.struct(seq, version)).getField(version).alias("last_version"))
    changed = ends.where(F.col("first_version") != F.col("last_version"))
    return changed.withColumn("direction", version_direction("first_version", "last_version"))


def repeated_request_lines(requests: DataFrame, seq: str = "row_seq") -> DataFrame:
    """Groups of lines equal in every column but position and file."""
    groups = requests.groupBy(*REQUEST_VALUE_COLUMNS).agg(
        F.min(seq).alias("first_row_seq"), F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2).select("first_row_seq", "copies", "request_user", "request_time")


def accounts_without_profile(requests: DataFrame, profiles: DataFrame, key: str = "request_user") -> DataFrame:
    """Requesting accounts with no profile row, with their line counts."""
    known = profiles.where(F.col("user").isNotNull()).select(F.col("user").alias(key)).distinct()
    lines = requests.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("lines"))
    return lines.join(known, on=key, how="left_anti")


def account_label_flags(profiles: DataFrame, key: str = "user") -> DataFrame:
    """Per account: whether some profile row is labelled, and whether some is risky."""
    return profiles.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max(F.col("user_status").isNotNull()).alias("labelled"),
        F.max(F.coalesce(F.col("user_status") == 1, F.lit(False))).alias("risky"))


def request_ip_sharing(requests: DataFrame, profiles: DataFrame, min_accounts: int = 5,
                       key: str = "request_user", ip: str = "request_ip") -> DataFrame:
    """Request addresses used by at least ``min_accounts`` accounts, with how
    many of those accounts are labelled and risky."""
    pairs = requests.where(F.col(key).isNotNull() & F.col(ip).isNotNull()).groupBy(ip, key).agg(
        F.count(F.lit(1)).alias("n"))
    flags = account_label_flags(profiles).withColumnRenamed("user", key)
    joined = pairs.join(flags, on=key, how="left")
    per_ip = joined.groupBy(ip).agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("n").alias("lines"),
        F.count_if(F.coalesce(F.col("labelled"), F.lit(False))).alias("labelled_accounts"),
        F.count_if(F.coalesce(F.col("risky"), F.lit(False))).alias("risky_accounts"))
    return per_ip.where(F.col("accounts") >= min_accounts)


def channel_label_rates(attrs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Positive rate of labelled profile rows per first install channel of the account."""
    labelled = profiles.where(F.col("user").isNotNull() & F.col("user_status").isNotNull()).select("user", "user_status")
    joined = labelled.join(attrs.select("user", "channel"), on="user", how="left")
    return joined.groupBy("channel").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("user_status") == 1).alias("positives")
    ).withColumn("rate", F.col("positives") / F.col("rows"))
