"""Validation and profile reports: label conflicts, shared names and
addresses, IP checks, registration bursts, drift and changes between files."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskweave.config import MEASURES
from riskweave.functions.columns import all_zero_parts, hour_start, ip_prefix, ipv4_reason, ratio
from riskweave.sources.schemas import PROFILE_VALUE_COLUMNS


def label_conflicts(profiles: DataFrame) -> DataFrame:
    """Accounts with both a row labelled 1 and a row labelled 0."""
    per = profiles.where(F.col("user").isNotNull()).groupBy("user").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("user_status") == 1).alias("n_pos"),
        F.count_if(F.col("user_status") == 0).alias("n_neg"))
    return per.where((F.col("n_pos") > 0) & (F.col("n_neg") > 0))


def ip_sharing(profiles: DataFrame, min_accounts: int = 2) -> DataFrame:
    """Frequent-IP texts held by several accounts, with their label mix."""
    per = profiles.where(F.col("user_freq_ip").isNotNull()).groupBy("user_freq_ip").agg(
        F.count_distinct("user").alias("accounts"), F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("user_status") == 1).alias("positives"),
        F.count_if(F.col("user_status") == 0).alias("negatives"))
    return per.where(F.col("accounts") >= min_accounts)


def ip_prefixes(df: DataFrame, column: str = "user_freq_ip", depths=(1, 2, 3)) -> DataFrame:
    """Add ``{column}_{n}``: the first n dot parts of the IP text (``nan`` when missing)."""
    return df.withColumns({f"{column}_{n}": ip_prefix(column, n) for n in depths})


def ip_prefix_label_rates(profiles: DataFrame) -> DataFrame:
    """Positive rate of labelled profile rows per three-part IP prefix."""
    labelled = profiles.where(F.col("user_status").isNotNull())
    return labelled.groupBy(ip_prefix("user_freq_ip", 3).alias("user_freq_ip_3")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("user_status") == 1).alias("positives")
    ).withColumn("rate", F.col("positives") / F.col("rows"))


def freq_ip_validation(profiles: DataFrame) -> DataFrame:
    """Every non-null frequent-IP text checked as a dotted IPv4 address."""
    checked = profiles.where(F.col("user_freq_ip").isNotNull()).select(
        "row_seq", "user", "user_freq_ip", ipv4_reason("user_freq_ip").alias("reason"))
    return checked.select(
        "row_seq", "user", "user_freq_ip", F.col("reason").isNull().alias("valid"), "reason",
        (F.col("reason").isNull() & all_zero_parts("user_freq_ip")).alias("is_zero"))


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """NFKC-normalised, outer-trimmed, lower-cased display name."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFKC", s).strip().lower())


def shared_user_names(profiles: DataFrame, min_accounts: int = 3) -> DataFrame:
    """Normalised display names held by at least ``min_accounts`` accounts."""
    keyed = profiles.where(F.col("user").isNotNull() & F.col("user_name").isNotNull()).select(
        "user", "user_status", name_key("user_name").alias("name_key"))
    keyed = keyed.where(F.col("name_key") != "")
    per = keyed.groupBy("name_key").agg(
        F.count_distinct("user").alias("accounts"), F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.when(F.col("user_status") == 1, F.col("user"))).alias("positives"),
        F.count_distinct(F.when(F.col("user_status") == 0, F.col("user"))).alias("negatives"))
    return per.where(F.col("accounts") >= min_accounts)


def registration_bursts(profiles: DataFrame, min_accounts: int = 5) -> DataFrame:
    """Registration hours and methods with at least ``min_accounts`` accounts."""
    rows = profiles.where(F.col("user").isNotNull() & F.col("user_register_time").isNotNull()
                          & F.col("user_register_type").isNotNull())
    per = rows.groupBy(hour_start("user_register_time").alias("hour_start"), "user_register_type").agg(
        F.count_distinct("user").alias("accounts"),
        F.count_distinct(F.when(F.col("user_status") == 1, F.col("user"))).alias("risky"))
    return per.where(F.col("accounts") >= min_accounts)


DRIFT_MEASURES = MEASURES + ["user_register_time", "user_least_login_time"]


def profile_drift(profiles: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Per measure and daily file: rows, nulls, mean, sample std, min, max.

    A file without rows has a row for each measure, with counts of 0.
    """
    measures = measures or DRIFT_MEASURES
    long = profiles.select("batch", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("long").alias("v")) for m in measures])).alias("m"))
    found = long.groupBy(F.col("m.measure").alias("measure"), "batch").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("m.v").isNull()).alias("nulls"),
        F.avg("m.v").alias("mean"), F.stddev_samp("m.v").alias("std"),
        F.min("m.v").alias("min"), F.max("m.v").alias("max"))
    files = profiles.sparkSession.range(1, 3).select(
        F.explode(F.array(*map(F.lit, measures))).alias("measure"), F.col("id").cast("int").alias("batch"))
    return files.join(found, ["measure", "batch"], "left").fillna(0, ["rows", "nulls"])


def profile_changes(profiles: DataFrame) -> DataFrame:
    """Accounts whose last row in file 1 and last row in file 2 differ."""
    cols = PROFILE_VALUE_COLUMNS
    row = F.struct(F.col("row_seq"), *[F.col(c) for c in cols])
    ends = profiles.where(F.col("user").isNotNull()).groupBy("user").agg(
        F.max(F.when(F.col("batch") == 1, row)).alias("a"), F.max(F.when(F.col("batch") == 2, row)).alias("b"))
    both = ends.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    diffs = F.filter(F.array(*[
        F.when(~F.col("a").getField(c).eqNullSafe(F.col("b").getField(c)), F.lit(c)) for c in cols]),
        lambda x: x.isNotNull())
    out = both.select("user", diffs.alias("changed"),
                      (~F.col("a.user_status").eqNullSafe(F.col("b.user_status"))).alias("label_changed"))
    return out.where(F.size("changed") > 0)


def measure_crosses(df: DataFrame, measures: list[str] | None = None, eps: float = 1e-3) -> DataFrame:
    """Add the product and damped ratio of every ordered pair of measures."""
    measures = measures or MEASURES
    cols = {}
    for a in measures:
        for b in measures:
            if a == b:
                continue
            cols[f"{a}_{b}_mul"] = F.col(a).cast("double") * F.col(b).cast("double")
            cols[f"{a}_{b}_div"] = ratio(a, b, eps)
    return df.withColumns(cols)


def account_age_crosses(df: DataFrame, login: str = "user_least_login_time", register: str = "user_register_time",
                        measures: list[str] | None = None, eps: float = 1e-3) -> DataFrame:
    """Add account age (last login minus registration) and its crosses with the measures."""
    measures = measures or MEASURES
    out = df.withColumn("account_age", (F.col(login) - F.col(register)).cast("double"))
    cols = {}
    for m in measures:
        cols[f"age_{m}_mul"] = F.col("account_age") * F.col(m).cast("double")
        cols[f"age_{m}_div"] = ratio("account_age", m, eps)
        cols[f"{m}_age_div"] = ratio(m, "account_age", eps)
    return out.withColumns(cols)


def score_list_check(ids: DataFrame, profiles: DataFrame) -> DataFrame:
    """One-row summary of the score list against the profiles."""
    per_user = profiles.groupBy("user").agg(F.max(F.col("user_status").isNotNull()).alias("labelled"))
    joined = ids.join(per_user, ids["user"].eqNullSafe(per_user["user"]), "left")
    return joined.agg(
        F.count(F.lit(1)).alias("entries"),
        (F.count_distinct(ids["user"]) + F.max(ids["user"].isNull().cast("int"))).alias("distinct_users"),
        F.count_if(per_user["labelled"].isNull()).alias("no_profile"),
        F.count_if(F.coalesce(per_user["labelled"], F.lit(False))).alias("labelled"),
    ).select("entries", "distinct_users", (F.col("entries") - F.col("distinct_users")).alias("repeated_entries"),
             "no_profile", "labelled")


def extra_label_check(extra: DataFrame, profiles: DataFrame) -> DataFrame:
    """One-row summary of the extra pseudo-labels against the profiles."""
    per_user = profiles.where(F.col("user").isNotNull()).groupBy("user").agg(
        F.max(F.col("user_status").isNotNull()).alias("labelled"),
        F.max(F.col("user_status") == 1).alias("has_pos"),
        F.max(F.col("user_status") == 0).alias("has_neg"))
    e = extra.alias("e")
    joined = e.join(per_user.alias("p"), F.col("e.user") == F.col("p.user"), "left")
    disagree = ((F.col("e.user_status") == 1) & F.coalesce(F.col("has_neg"), F.lit(False))) | (
        (F.col("e.user_status") == 0) & F.coalesce(F.col("has_pos"), F.lit(False)))
    return joined.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("e.user_status") == 1).alias("positives"),
        F.count_if(F.col("p.labelled").isNull()).alias("no_profile"),
        F.count_if(F.coalesce(F.col("p.labelled"), F.lit(False))).alias("already_labelled"),
        F.count_if(disagree).alias("disagreeing"))


def account_coverage(requests: DataFrame, profiles: DataFrame, ids: DataFrame, extra: DataFrame) -> DataFrame:
    """Per account: request lines, profile rows, labelled rows, listed, extra label."""
    zero = F.lit(0).cast("long")
    parts = [
        requests.where(F.col("request_user").isNotNull()).groupBy(F.col("request_user").alias("user")).agg(
            F.count(F.lit(1)).alias("requests")).select("user", "requests", zero.alias("profile_rows"),
                                                         zero.alias("labelled_rows"), F.lit(False).alias("listed"),
                                                         F.lit(None).cast("struct<s:bigint,l:int>").alias("x")),
        profiles.where(F.col("user").isNotNull()).groupBy("user").agg(
            F.count(F.lit(1)).alias("profile_rows"), F.count("user_status").alias("labelled_rows")).select(
            "user", zero.alias("requests"), "profile_rows", "labelled_rows", F.lit(False).alias("listed"),
            F.lit(None).cast("struct<s:bigint,l:int>").alias("x")),
        ids.where(F.col("user").isNotNull()).select("user").distinct().select(
            "user", zero.alias("requests"), zero.alias("profile_rows"), zero.alias("labelled_rows"),
            F.lit(True).alias("listed"), F.lit(None).cast("struct<s:bigint,l:int>").alias("x")),
        extra.where(F.col("user").isNotNull()).groupBy("user").agg(
            F.min(F.struct(F.col("row_seq").alias("s"), F.col("user_status").alias("l"))).alias("x")).select(
            "user", zero.alias("requests"), zero.alias("profile_rows"), zero.alias("labelled_rows"),
            F.lit(False).alias("listed"), "x"),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy("user").agg(
        F.sum("requests").alias("requests"), F.sum("profile_rows").alias("profile_rows"),
        F.sum("labelled_rows").alias("labelled_rows"), F.max("listed").alias("listed"),
        F.min("x").getField("l").alias("extra_label"))
