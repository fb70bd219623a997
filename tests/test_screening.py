"""Single features against all pairs of rows, and the job against ranks over its input tables."""

import duckdb
import pytest
from riskweave.operators import screening
from riskweave.operators.features import TIME_FEATURES


def test_separation_counts_pairs(spark):
    rows = [(1, 5.0, 1.0, None), (1, 2.0, 1.0, 3.0), (0, 2.0, 1.0, 2.0), (0, 1.0, 1.0, None), (0, None, 1.0, 1.0), (None, 9.0, 2.0, 9.0)]
    docs = spark.createDataFrame(rows, "user_status int, a double, same double, b double")
    found = {row.feature: row for row in screening.separation(screening.value_counts(docs, ["a", "same", "b"]), ["a", "same", "b", "none"]).collect()}
    assert tuple(found["a"])[1:] == (4, 2, 3.5 / 4)
    assert tuple(found["same"])[1:] == (5, 2, 0.5)
    assert tuple(found["b"])[1:] == (3, 1, 1.0)
    assert tuple(found["none"])[1:] == (0, 0, None)
