"""Streaming jobs restarted from their checkpoints equal the batch answers.

The test lands request files in two rounds; the second run resumes from the
checkpoint of the first and must neither drop nor recount lines.
"""

from pyspark.sql import functions as F

from riskweave.operators import sequences
from riskweave.sources.schemas import REQUESTS
from riskweave.streaming import jobs


def _rows():
    # Accounts, times and IP addresses are made up for the test.
    rows = []
    for i in range(40):
        user = None if i % 13 == 0 else i % 6
        rows.append((i, 1 + i // 20, user, i % 3, 1_000_000 + 97 * i, "ios" if i % 2 else None, "c", f"v{i % 4}",
                     "1.1.1.1"))
    # Copies far apart, and a line two days late.
    rows.append((40, 2, 1, 1, 1_000_097, "ios", "c", "v1", "1.1.1.1"))
    rows.append((41, 2, 2, 0, 1_000_000 - 2 * 86400 + 5000, "web", "c", "v0", None))
    return rows


def _land(spark, folder, rows, start):
    for n, chunk in enumerate([rows[i:i + 7] for i in range(0, len(rows), 7)]):
        spark.createDataFrame(chunk, REQUESTS).coalesce(1).write.parquet(f"{folder}/part-{start + n:04d}")


def _read(spark, folder):
    return (spark.readStream.schema(REQUESTS).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def _same(a, b):
    cols = a.columns
    return a.exceptAll(b.select(*cols)).count() == 0 and b.select(*cols).exceptAll(a).count() == 0


def test_stats_and_dedup_resume(spark, tmp_path):
    rows = _rows()
    land, run = str(tmp_path / "land"), str(tmp_path / "run")
    _land(spark, land, rows[:21], 0)
    jobs.request_stats_stream(_read(spark, land), f"{run}/c1", f"{run}/t1")
    jobs.stream_request_dedup(_read(spark, land), f"{run}/c2", f"{run}/t2")
    _land(spark, land, rows[21:], 100)
    stats = jobs.request_stats_stream(_read(spark, land), f"{run}/c1", f"{run}/t1")
    dedup = jobs.stream_request_dedup(_read(spark, land), f"{run}/c2", f"{run}/t2")

    full = spark.createDataFrame(rows, REQUESTS)
    want = sequences.request_time_features(full).select(
        "request_user", "request_num", "time_min", "time_max", "time_max_min")
    assert _same(stats, want)
    assert dedup.agg(F.sum("copies")).first()[0] == len(rows)
    assert dedup.where(F.col("row_seq") == 40).count() == 0
    assert dedup.where(F.col("row_seq") == 1).first()["copies"] == 2


def test_hourly_counts_late_lines(spark, tmp_path):
    """One of the first lines is dated 2100, and others come weeks late; all count."""
    rows = _rows()
    rows[2:2] = [(50, 1, 3, 1, 4_102_444_800, "ios", "c", "v1", None)]
    rows.append((51, 2, 3, 1, 1_000_000 - 30 * 86400, "ios", "c", "v1", None))
    land, run = str(tmp_path / "land"), str(tmp_path / "run")
    _land(spark, land, rows, 0)
    got = jobs.hourly_requests_stream(_read(spark, land), f"{run}/c", f"{run}/t")
    full = spark.createDataFrame(rows, REQUESTS).where(F.col("request_time").isNotNull())
    want = (full.groupBy((F.floor(F.col("request_time") / 3600) * 3600).cast("long").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("request_user").alias("accounts")))
    assert _same(got, want)


def test_empty_landing_gives_empty_table(spark, tmp_path):
    land, run = str(tmp_path / "land"), str(tmp_path / "run")
    spark.createDataFrame([], REQUESTS).write.parquet(f"{land}/part-0000")
    got = jobs.request_attrs_stream(_read(spark, land), f"{run}/c", f"{run}/t")
    assert got.count() == 0
    assert got.columns == ["user", "device_type", "channel", "app_version"]


def test_compacted_table_equals_deltas(spark, tmp_path):
    rows = _rows()
    land, run = str(tmp_path / "land"), str(tmp_path / "run")
    _land(spark, land, rows[:21], 0)
    first = jobs.request_stats_stream(_read(spark, land), f"{run}/c", f"{run}/t")
    sink = jobs.KeyedTableSink(f"{run}/t", ["request_user"])
    columns = ["request_user", "request_num", "time_min", "time_max"]
    assert sink.compact(spark, columns) is not None
    assert _same(sink.current(spark, columns), first.drop("time_max_min"))
    _land(spark, land, rows[21:], 100)
    after = jobs.request_stats_stream(_read(spark, land), f"{run}/c", f"{run}/t")
    want = sequences.request_time_features(spark.createDataFrame(rows, REQUESTS)).select(
        "request_user", "request_num", "time_min", "time_max", "time_max_min")
    assert _same(after, want)
