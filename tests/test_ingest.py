"""Ingestion keeps every row byte for byte and sets keyless rows aside."""

import pytest

from riskweave.plans import ingest
from riskweave.sources.schemas import REQUESTS, SCORE_LIST
from riskweave.sources.tables import MissingColumnError


def _write_requests(spark, root):
    # Request lines made up for the test, with padded and non-ASCII text.
    rows = [
        (0, 1, 7, 10, 100, "ios", "ch", "1.0", "1.2.3.4"),
        (1, 1, None, 10, 101, "ios", "ch", "1.0", None),
        (2, 1, 7, 10, 100, "ios", "ch", "1.0", "1.2.3.4"),
        (3, 2, 8, None, None, " Android ", "Ch ", "ünï", "1.2.3.4"),
        (4, 2, None, None, None, None, None, None, None),
    ]
    spark.createDataFrame(rows, REQUESTS).write.parquet(f"{root}/account_requests.parquet")
    return rows


def test_request_log_split(spark, tmp_path):
    root = str(tmp_path / "in")
    rows = _write_requests(spark, root)
    out = str(tmp_path / "out")
    clean = ingest.ingest_request_log(spark, root, out)
    got = sorted(tuple(r) for r in clean.collect())
    assert got == sorted(r for r in rows if r[2] is not None)
    assert clean.schema.simpleString() == REQUESTS.simpleString()
    held = sorted(tuple(r) for r in ingest.request_log_quarantine(spark, out).collect())
    assert held == sorted(r for r in rows if r[2] is None)


def test_missing_column_fails(spark, tmp_path):
    root = str(tmp_path / "in")
    spark.createDataFrame([(0, 1)], "row_seq long, other long").write.parquet(f"{root}/score_list.parquet")
    with pytest.raises(MissingColumnError):
        ingest.ingest_score_list(spark, root).collect()


def test_score_list_keeps_repeats_and_nulls(spark, tmp_path):
    root = str(tmp_path / "in")
    rows = [(0, 5), (1, None), (2, 5)]
    spark.createDataFrame(rows, SCORE_LIST).write.parquet(f"{root}/score_list.parquet")
    got = sorted(tuple(r) for r in ingest.ingest_score_list(spark, root).collect())
    assert got == [(0, 5), (1, None), (2, 5)]
