"""A keyed table written by a stream, one delta per micro-batch.

Stateful streaming aggregations in update mode emit, per micro-batch, the
full new aggregate of every key that changed.  ``KeyedTableSink`` writes
those rows under the micro-batch id; a micro-batch replayed after a restart
overwrites its own folder, so no row is applied twice.  The current table is
the row of the highest micro-batch per key, computed as a distributed
aggregation on read.  ``compact`` writes that table as a snapshot covering
the micro-batches so far; later reads combine the newest snapshot with only
the deltas after it (pruned by the micro-batch partition column), so reads
stay cheap on a long-running stream.  Nothing already written is removed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators.incremental import Ledger
from riskweave.sources.tables import path_exists

BATCH_ID = "_micro_batch"


class KeyedTableSink:
    """foreachBatch writer of per-key updates under ``path``."""

    def __init__(self, path: str, keys: list[str], schema=None):
        self.path = path.rstrip("/")
        self.keys = keys
        self.schema = schema

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        updates.write.mode("overwrite").parquet(f"{self.path}/deltas/{BATCH_ID}={int(batch_id)}")

    def _snapshots(self, spark: SparkSession) -> Ledger:
        return Ledger(spark, f"{self.path}/snapshots")

    def current(self, spark: SparkSession, columns: list[str]) -> DataFrame:
        """The latest row per key over the newest snapshot and later deltas."""
        entries = self._snapshots(spark).entries()
        covered = max(entries) if entries else None
        parts = []
        if covered is not None:
            parts.append(spark.read.parquet(entries[covered]).select(*columns)
                         .withColumn(BATCH_ID, F.lit(covered).cast("long")))
        if path_exists(spark, f"{self.path}/deltas"):
            deltas = spark.read.parquet(f"{self.path}/deltas")
            if covered is not None:
                deltas = deltas.where(F.col(BATCH_ID) > covered)
            parts.append(deltas.select(*columns, F.col(BATCH_ID).cast("long")))
        if not parts:
            if self.schema is None:
                raise FileNotFoundError(f"no micro-batch written under {self.path}")
            return spark.createDataFrame([], self.schema).select(*columns)
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        return self._merged(rows, [c for c in columns if c not in self.keys]).select(*columns)

    def _merged(self, rows: DataFrame, values: list[str]) -> DataFrame:
        latest = F.max_by(F.struct(*values), F.col(BATCH_ID))
        return rows.groupBy(*self.keys).agg(latest.alias("_v")).select(*self.keys, *[F.col("_v").getField(c).alias(c) for c in values])

    def compact(self, spark: SparkSession, columns: list[str]) -> int | None:
        """Write the current table as a snapshot covering every written
        micro-batch; run it while the stream is stopped or between triggers.
        Returns the last micro-batch covered, None when nothing was written."""
        if not path_exists(spark, f"{self.path}/deltas"):
            return None
        last = spark.read.parquet(f"{self.path}/deltas").agg(F.max(BATCH_ID)).first()[0]
        snapshots = self._snapshots(spark)
        if last is None or last in snapshots.entries():
            return last
        table = self.current(spark, columns)
        version = snapshots.version_path(int(last))
        table.write.mode("overwrite").parquet(version)
        snapshots.record(int(last), version)
        return int(last)


class SummedTableSink(KeyedTableSink):
    """foreachBatch writer of counts that add up over micro-batches.

    ``summarise`` turns a micro-batch of rows into counts per key.  The stream
    keeps no state of its own, so a row counts however late it comes.
    """

    def __init__(self, path: str, keys: list[str], schema, summarise: Callable[[DataFrame], DataFrame]):
        super().__init__(path, keys, schema)
        self.summarise = summarise

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        super().__call__(self.summarise(rows), batch_id)

    def _merged(self, rows: DataFrame, values: list[str]) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in values])
