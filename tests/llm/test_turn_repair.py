"""Repairs against a search over all edits; the conversations are made up for the tests."""

import heapq
from itertools import product

import pytest
from pyspark.sql import functions as F

from riskweave.llm import turn_repair


def searched(turns):
    """Cheapest cost and first edits by best-first search, role by role."""
    queue, done = [(0, "", 0, "start")], set()
    follow = {"start": "su", "s": "u", "u": "a", "a": "u"}
    while queue:
        cost, edits, i, last = heapq.heappop(queue)
        if i == len(turns) and last in ("start", "a"):
            return cost, edits
        if (i, last) in done:
            continue
        done.add((i, last))
        for role in follow[last]:
            if role != "s":
                heapq.heappush(queue, (cost + 2, edits + "I", i, role))
            if i < len(turns) and turns[i] != "-":
                own, extra = turns[i].lower(), turns[i].isupper()
                if own == role:
                    heapq.heappush(queue, (cost + extra, edits + "K", i + 1, role))
                elif role != "s":
                    heapq.heappush(queue, (cost + 2 + extra, edits + "R", i + 1, role))
        if i < len(turns):
            heapq.heappush(queue, (cost + 3, edits + "D", i + 1, last))


def test_every_short_conversation():
    for n in range(6):
        for turns in map("".join, product("suaUA-?", repeat=n)):
            assert turn_repair.cheapest_edits(turns) == searched(turns), turns


@pytest.mark.parametrize("turns", ["ua" * 150, "s" + "uauaa-Uau?" * 30, "u" * 60, "a" * 61 + "s", "-" * 80, "sS" * 20 + "uA" * 20])
def test_long_conversations(turns):
    assert turn_repair.cheapest_edits(turns) == searched(turns)


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Well"), (1, 4, "user", "Hello?"), (1, 5, "user", " \t"),
        (1, 6, "user", "Bye!"),
        (2, None, None, None), (2, None, "assistant", "First."), (2, 7, "user", "A "),
        (None, 1, "user", "No id."), (None, 2, "assistant", "None."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("turns", F.lit(1))
    ids = turns.select("conv_id").union(spark.createDataFrame([(3,)], "conv_id long"))
    found = {row.conv_id: row for row in turn_repair.repair(turns.repartition(3), ids).collect()}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (1, 1, 1, 1, 2)
    assert (one.cost, one.audit) == (3 + 3 + 1 + 2, "KKKDDKI")
    assert [tuple(turn) for turn in one.repaired][-2:] == [("user", "Bye!"), ("assistant", "")]
    two = found[2]
    assert (two.gaps, two.blank, two.truncated, two.cost, two.audit) == (0, 1, 1, 3 + 2 + 3, "DIKD")  # as cheap as "DIKKI"
    assert found[None].cost == 0 and found[None].audit == "KK"
    assert tuple(found[3])[1:] == (0, 0, 0, 0, 0, 0, "", [])


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert turn_repair.repair(none).count() == turn_repair.repair(none, none).count() == 0
