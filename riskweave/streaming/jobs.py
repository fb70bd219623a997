"""Streaming jobs: per-account and per-hour tables kept current as lines arrive.

Each job takes a streaming DataFrame (for example a Parquet landing folder
read with ``readStream``), a checkpoint folder for the stream's offsets and
state, and a folder for the table it maintains.  The aggregations are
stateful streaming group-bys: Spark combines each micro-batch map-side,
shuffles by key into the state store and emits the changed keys, which the
keyed sink stores.  Restarting from the checkpoint resumes after the last
committed micro-batch, so no line is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.columns import hour_start
from riskweave.sources.schemas import PROFILES
from riskweave.streaming.sinks import KeyedTableSink, SummedTableSink

PROFILE_VALUES = [f.name for f in PROFILES.fields if f.name != "user"]
REQUEST_VALUES = ["request_user", "request_target", "request_time", "request_device_type",
                  "request_app_channel", "request_app_version", "request_ip"]


def run_to_table(updates: DataFrame, checkpoint: str, table: str, keys: list[str], name: str,
                 available_now: bool = True, trigger_seconds: int = 60):
    """Start the stream of per-key ``updates`` into a keyed table.

    ``available_now`` processes everything present and stops (a scheduled
    catch-up run); otherwise the query keeps running on a processing-time
    trigger.  Returns the sink and the started query.
    """
    return run_to_sink(updates, checkpoint, KeyedTableSink(table, keys, updates.schema), name, available_now, trigger_seconds)


def run_to_sink(updates: DataFrame, checkpoint: str, sink: KeyedTableSink, name: str, available_now: bool = True, trigger_seconds: int = 60):
    """As :func:`run_to_table`, with any sink for micro-batches."""
    writer = (updates.writeStream.queryName(name).outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{trigger_seconds} seconds")
    return sink, writer.start()


def _finish(spark: SparkSession, sink: KeyedTableSink, query, columns: list[str]) -> DataFrame:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return sink.current(spark, columns)


def request_stats_updates(lines: DataFrame) -> DataFrame:
    """Per account: line count and time range, as a streaming aggregation."""
    return (lines.where(F.col("request_user").isNotNull()).groupBy("request_user").agg(
        F.count(F.lit(1)).alias("request_num"),
        F.min("request_time").alias("time_min"),
        F.max("request_time").alias("time_max")))


def request_stats_stream(lines: DataFrame, checkpoint: str, table: str) -> DataFrame:
    """Run the per-account count and time-range stream; return the table."""
    sink, query = run_to_table(request_stats_updates(lines), checkpoint, table, ["request_user"], "request_stats")
    current = _finish(lines.sparkSession, sink, query, ["request_user", "request_num", "time_min", "time_max"])
    return current.withColumn("time_max_min", F.col("time_max") - F.col("time_min"))


def request_attrs_updates(lines: DataFrame) -> DataFrame:
    """Per account: device type and channel of its lowest-row_seq line and
    app version of its highest-row_seq line, nulls on those lines kept."""
    first = F.min_by(F.struct("request_device_type", "request_app_channel"), F.col("row_seq"))
    last = F.max_by(F.struct("request_app_version"), F.col("row_seq"))
    return (lines.where(F.col("request_user").isNotNull()).groupBy(F.col("request_user").alias("user"))
            .agg(first.alias("_first"), last.alias("_last"))
            .select("user",
                    F.col("_first").getField("request_device_type").alias("device_type"),
                    F.col("_first").getField("request_app_channel").alias("channel"),
                    F.col("_last").getField("request_app_version").alias("app_version")))


def request_attrs_stream(lines: DataFrame, checkpoint: str, table: str) -> DataFrame:
    sink, query = run_to_table(request_attrs_updates(lines), checkpoint, table, ["user"], "request_attrs")
    return _finish(lines.sparkSession, sink, query, ["user", "device_type", "channel", "app_version"])


def hourly_counts(lines: DataFrame) -> DataFrame:
    """Per (hour, account): line count.  Lines without a time are left out."""
    return lines.where(F.col("request_time").isNotNull()).groupBy(hour_start("request_time").alias("hour_start"), "request_user").agg(
        F.count(F.lit(1)).alias("lines"))


def hourly_requests_stream(lines: DataFrame, checkpoint: str, table: str) -> DataFrame:
    """Run the hourly stream; return lines and distinct accounts per hour.

    Counts of each micro-batch are stored and added up, without a watermark:
    lines count however late they come, and a wrong time far ahead makes an
    hour of its own and affects no other line.
    """
    sink = SummedTableSink(table, ["hour_start", "request_user"], "hour_start long, request_user long, lines long", hourly_counts)
    _, query = run_to_sink(lines, checkpoint, sink, "hourly_requests")
    pairs = _finish(lines.sparkSession, sink, query, ["hour_start", "request_user", "lines"])
    return pairs.groupBy("hour_start").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.count("request_user").alias("accounts"))


def profile_updates(rows: DataFrame) -> DataFrame:
    """Per user: the values of its highest-row_seq row and its row count."""
    winner = F.max_by(F.struct(*PROFILE_VALUES), F.col("row_seq"))
    return (rows.where(F.col("user").isNotNull()).groupBy("user")
            .agg(winner.alias("_w"), F.count(F.lit(1)).alias("rows_seen"))
            .select("user", *[F.col("_w").getField(c).alias(c) for c in PROFILE_VALUES], "rows_seen"))


def stream_profile_upsert(rows: DataFrame, checkpoint: str, table: str) -> DataFrame:
    sink, query = run_to_table(profile_updates(rows), checkpoint, table, ["user"], "profile_upsert")
    return _finish(rows.sparkSession, sink, query, ["user", *PROFILE_VALUES, "rows_seen"])


def dedup_updates(lines: DataFrame) -> DataFrame:
    """Per group of copies (all columns but row_seq and batch equal, null
    equal to null): the first copy's row_seq and batch, and the copy count."""
    first = F.min_by(F.struct("row_seq", "batch"), F.col("row_seq"))
    return (lines.groupBy(*REQUEST_VALUES).agg(first.alias("_f"), F.count(F.lit(1)).alias("copies"))
            .select(F.col("_f").getField("row_seq").alias("row_seq"), F.col("_f").getField("batch").alias("batch"),
                    *REQUEST_VALUES, "copies"))


def stream_request_dedup(lines: DataFrame, checkpoint: str, table: str) -> DataFrame:
    """Run the dedup stream; return one row per group of copies."""
    sink, query = run_to_table(dedup_updates(lines), checkpoint, table, REQUEST_VALUES, "request_dedup")
    return _finish(lines.sparkSession, sink, query, ["row_seq", "batch", *REQUEST_VALUES, "copies"])
