"""File-by-file merges equal the one-shot answer, survive reruns and resume."""

from pyspark.sql import functions as F

from riskweave.operators import sequences
from riskweave.plans import incremental
from riskweave.sources.schemas import PROFILES, REQUESTS


def _requests(spark):
    rows = [
        (0, 1, 7, 1, 100, None, None, None, None),
        (1, 1, 7, 1, 130, None, None, None, None),
        (2, 1, 8, 1, None, None, None, None, None),
        (3, 1, None, 1, 50, None, None, None, None),
        # A first-day line of account 7 landing late in the second file.
        (4, 2, 7, 1, 110, None, None, None, None),
        (5, 2, 7, 1, 110, None, None, None, None),
        (6, 2, 9, 1, 400, None, None, None, None),
    ]
    return spark.createDataFrame(rows, REQUESTS)


def test_activity_resumes_and_matches_full(spark, tmp_path):
    req = _requests(spark)
    state = str(tmp_path / "state")
    incremental.refresh_activity(req, state, batches=[1])
    got = incremental.refresh_activity(req, state)
    again = incremental.refresh_activity(req, state)
    full = sequences.request_time_features(req)
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0
    assert again.exceptAll(got).count() == 0
    row = got.where(F.col("request_user") == 7).first()
    assert row["request_num"] == 4 and row["diff_time_max"] == 20


def test_profile_upsert_latest_row_wins(spark, tmp_path):
    def row(seq, batch, user, name, fans):
        values = {f.name: None for f in PROFILES.fields}
        values.update(row_seq=seq, batch=batch, user=user, user_name=name, user_fans_num=fans)
        return tuple(values[f.name] for f in PROFILES.fields)

    rows = [row(0, 1, 1, "a", 5), row(1, 1, 1, "a", 5), row(2, 1, 2, "b", 1), row(3, 1, None, "x", 0),
            row(4, 2, 1, None, None), row(5, 2, 3, "  Ünï ", 2)]
    prof = spark.createDataFrame(rows, PROFILES)
    state = str(tmp_path / "state")
    incremental.upsert_profiles(prof, state, batches=[1])
    got = {r["user"]: r for r in incremental.upsert_profiles(prof, state).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1]["row_seq"] == 4 and got[1]["user_name"] is None and got[1]["rows_seen"] == 3
    assert got[3]["user_name"] == "  Ünï " and got[2]["batch"] == 1
    rerun = incremental.upsert_profiles(prof, state)
    assert rerun.count() == 3
