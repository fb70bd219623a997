"""Ingestion jobs: read the stored inputs under their declared schemas and
write clean tables, setting aside rows without an account key.

Each job reads with the declared schema (a missing column fails the job
instead of turning into nulls) and writes Parquet under a fresh folder of the
run, so a lost executor only re-runs its tasks and the result is read back
from durable storage rather than recomputed from the raw files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskweave.session import job_folder
from riskweave.sources.schemas import SCHEMAS
from riskweave.sources.tables import csv_scan, csv_scan_headerless, load, path_exists, table_path

LANE = "lane"


def split_by_key(df: DataFrame, key: str, out_dir: str) -> tuple[str, str]:
    """Write rows with a non-null ``key`` and rows without it in one pass.

    The rows are routed to two Parquet partitions of ``out_dir`` by a lane
    column, so the input is scanned once for both outputs.  Returns the paths
    of the clean and the quarantine table.
    """
    lane = F.when(F.col(key).isNull(), F.lit("quarantine")).otherwise(F.lit("clean"))
    df.withColumn(LANE, lane).write.mode("overwrite").partitionBy(LANE).parquet(out_dir)
    return f"{out_dir}/{LANE}=clean", f"{out_dir}/{LANE}=quarantine"


def _read_lane(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read one written lane under the columns and types of ``like``; an empty
    lane (no folder written) reads as an empty table."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], like.schema)
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def ingest_request_log(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The request log with every keyed line, unchanged; keyless lines go to a
    quarantine table beside it."""
    out_dir = out_dir or job_folder(spark, "ingest_request_log")
    requests = load(spark, root, "account_requests")
    clean, _ = split_by_key(requests, "request_user", out_dir)
    return _read_lane(spark, clean, requests)


def request_log_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The keyless request lines set aside by ``ingest_request_log``."""
    from riskweave.sources.schemas import REQUESTS
    return _read_lane(spark, f"{out_dir}/{LANE}=quarantine", spark.createDataFrame([], REQUESTS))


def ingest_profiles(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every profile row, unchanged, written as one table; rows with a null
    user are also copied to a quarantine table for review."""
    out_dir = out_dir or job_folder(spark, "ingest_profiles")
    profiles = load(spark, root, "account_profiles")
    profiles.write.mode("overwrite").parquet(f"{out_dir}/profiles")
    stacked = spark.read.schema(profiles.schema).parquet(f"{out_dir}/profiles").select(*profiles.columns)
    stacked.where(F.col("user").isNull()).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return stacked


def ingest_score_list(spark: SparkSession, root: str) -> DataFrame:
    """The accounts to score, in list order, repeats and null users kept."""
    return load(spark, root, "score_list")


def load_raw_files(spark: SparkSession, requests: dict[int, str], profiles: dict[int, str], score_list: str,
                   out_dir: str | None = None) -> str:
    """Load the daily request and profile files and the headerless score list from CSV.

    ``requests`` and ``profiles`` map batch numbers to files or folders of
    files.  Writes the three tables, with every record's position in the
    stacked files as ``row_seq``, to a folder that all jobs can take as their
    ``root`` and returns it.
    """
    out_dir = out_dir or job_folder(spark, "raw_files")

    def declared(name: str) -> T.StructType:
        return T.StructType([f for f in SCHEMAS[name].fields if f.name not in ("row_seq", "batch")])

    for name, paths in (("account_requests", requests), ("account_profiles", profiles)):
        csv_scan(spark, paths, declared(name)).write.parquet(table_path(out_dir, name))
    csv_scan_headerless(spark, score_list, declared("score_list")).write.parquet(table_path(out_dir, "score_list"))
    return out_dir
