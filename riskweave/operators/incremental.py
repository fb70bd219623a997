"""Batch-by-batch merges into a stored table, safe to rerun and resume.

A state folder holds one immutable table version per merged batch and a
ledger of merged batches.  A merge writes the new version first and records
the batch in the ledger last, so a stop at any point leaves either the old
state (the batch is merged again from the previous version, giving the same
table) or the new one (the batch is skipped).  Versions live on the shared
file system, so a lost executor never loses state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.sources.tables import path_exists


class Ledger:
    """The merged batches of a state folder and the table version of each."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.path = f"{self.state_dir}/_ledger"

    def entries(self) -> dict[int, str]:
        if not path_exists(self.spark, self.path):
            return {}
        rows = self.spark.read.schema("batch int, version string").parquet(self.path).collect()
        return {int(r["batch"]): r["version"] for r in rows}

    def record(self, batch: int, version: str) -> None:
        row = self.spark.createDataFrame([(batch, version)], "batch int, version string")
        row.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/entry={batch}")

    def version_path(self, batch: int) -> str:
        return f"{self.state_dir}/v{batch}"

    def latest(self) -> str | None:
        entries = self.entries()
        return entries[max(entries)] if entries else None


def merge_batch(spark: SparkSession, state_dir: str, batch: int,
                step: Callable[[DataFrame | None, int], DataFrame]) -> bool:
    """Merge one batch unless the ledger already lists it.

    ``step(previous, batch)`` returns the new table from the previous version
    (None for the first batch).  Returns True when the batch was merged now.
    """
    ledger = Ledger(spark, state_dir)
    entries = ledger.entries()
    if batch in entries:
        return False
    earlier = [b for b in entries if b < batch]
    later = [b for b in entries if b > batch]
    if later:
        raise ValueError(f"batch {batch} arrives after later batch(es) {sorted(later)} were merged")
    previous = spark.read.parquet(entries[max(earlier)]) if earlier else None
    version = ledger.version_path(batch)
    step(previous, batch).write.mode("overwrite").parquet(version)
    ledger.record(batch, version)
    return True


def merge_all(spark: SparkSession, state_dir: str, batches: list[int],
              step: Callable[[DataFrame | None, int], DataFrame]) -> DataFrame:
    """Merge every not-yet-merged batch in ascending order and read the
    current table back."""
    for batch in sorted(batches):
        merge_batch(spark, state_dir, batch, step)
    latest = Ledger(spark, state_dir).latest()
    if latest is None:
        raise ValueError("no batch to merge")
    return spark.read.parquet(latest)


def batches_of(df: DataFrame, col: str = "batch") -> list[int]:
    """The distinct batch numbers present (a handful of values)."""
    return sorted(int(r[0]) for r in df.select(col).where(F.col(col).isNotNull()).distinct().collect())
