"""Tables kept current as each daily file lands.

Both jobs merge one daily file (``batch``) at a time into a stored state
folder, record the merged files, and can be stopped after any file and
rerun: a file already merged changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators import incremental, sequences
from riskweave.session import job_folder
from riskweave.sources.schemas import PROFILES
from riskweave.sources.tables import load

PROFILE_VALUES = [f.name for f in PROFILES.fields if f.name != "user"]


def _latest_profile(rows: DataFrame, seen: str) -> DataFrame:
    """Per user: the values of its row with the highest row_seq, nulls
    included, and the sum of ``seen``.  Both aggregates combine map-side."""
    winner = F.max_by(F.struct(*PROFILE_VALUES), F.col("row_seq"))
    merged = rows.groupBy("user").agg(winner.alias("_w"), F.sum(seen).cast("long").alias("rows_seen"))
    return merged.select("user", *[F.col("_w").getField(c).alias(c) for c in PROFILE_VALUES], "rows_seen")


def upsert_profiles(profiles: DataFrame, state_dir: str, batches: list[int] | None = None) -> DataFrame:
    """Merge the daily profile files into the current-profile table of
    ``state_dir``, the later row replacing the earlier."""
    spark = profiles.sparkSession
    keyed = profiles.where(F.col("user").isNotNull())

    def step(previous: DataFrame | None, batch: int) -> DataFrame:
        new = keyed.where(F.col("batch") == batch).withColumn("_seen", F.lit(1).cast("long"))
        if previous is not None:
            new = new.unionByName(previous.withColumnRenamed("rows_seen", "_seen"))
        return _latest_profile(new, "_seen")

    return incremental.merge_all(spark, state_dir, batches or incremental.batches_of(profiles), step)


def profile_upsert(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """One current row per account, merged from the daily profile files."""
    state_dir = state_dir or job_folder(spark, "profile_upsert")
    return upsert_profiles(load(spark, root, "account_profiles"), state_dir)


def refresh_activity(requests: DataFrame, state_dir: str, batches: list[int] | None = None) -> DataFrame:
    """Merge the daily request files into the per-account statistics table
    of ``state_dir``.

    Gap statistics depend on where a late line falls in an account's time
    order, so they are not mergeable from summaries.  The state therefore
    keeps the keyed (account, time, line) triples of every merged file; a new
    file recomputes only the accounts it touches from their stored lines and
    keeps every other account's row as it was.
    """
    spark = requests.sparkSession
    lines_dir = f"{state_dir.rstrip('/')}/lines"
    keyed = requests.where(F.col("request_user").isNotNull()).select("row_seq", "request_user", "request_time", "batch")

    def step(previous: DataFrame | None, batch: int) -> DataFrame:
        keyed.where(F.col("batch") == batch).drop("batch").write.mode("overwrite").parquet(
            f"{lines_dir}/batch={batch}")
        stored = spark.read.schema("row_seq long, request_user long, request_time long, batch int").parquet(lines_dir)
        stored = stored.where(F.col("batch") <= batch)
        touched = stored.where(F.col("batch") == batch).select("request_user").distinct()
        fresh = sequences.request_time_features(stored.join(touched, "request_user", "left_semi"))
        if previous is None:
            return fresh
        return previous.join(touched, "request_user", "left_anti").unionByName(fresh)

    return incremental.merge_all(spark, state_dir, batches or incremental.batches_of(requests), step)


def incremental_account_activity(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Per-account request statistics kept current file by file."""
    state_dir = state_dir or job_folder(spark, "incremental_account_activity")
    return refresh_activity(load(spark, root, "account_requests"), state_dir)
