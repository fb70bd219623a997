"""Conversations repaired so that user and assistant take turns.

A repaired conversation is empty, or it has an optional system turn and then
pairs of a user and an assistant turn.  Blank turns and repeats of earlier
turns have to go; other turns can stay, change their role or go, and missing
turns are put in with an empty text.  The cheapest repair is an alignment of
the turns with the string of roles ``uaua...``: all lengths of that string
end alike, so one table of edit costs, filled from the end, serves them all.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.batches import map_batches

CHANGE_ROLE, DELETE, INSERT, LEFT_TRUNCATED = 2, 3, 2, 1

WHITE = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}

#: Stands for a turn that has to go in the short form of a conversation.
GONE = "-"

REPAIRED = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
            "repaired array<struct<role: string, text: string>>")


def _wanted(left: int) -> str:
    """The role that comes next when ``left`` roles are left of the string."""
    return "a" if left % 2 else "u"


def _simple_cost(turns: str) -> int:
    """What a repair costs that puts a turn in wherever two neighbours don't alternate."""
    cost, wanted, system, kept = 0, "u", False, 0
    for turn in turns:
        if turn == GONE:
            cost += DELETE
            continue
        cost += LEFT_TRUNCATED * turn.isupper()
        role = turn.lower()
        if role == "s" and not kept and not system:
            system = True
            continue
        kept += 1
        if role not in ROLES:
            cost, role = cost + CHANGE_ROLE, wanted
        if role == wanted:
            wanted = "u" if wanted == "a" else "a"
        else:
            cost += INSERT
    if system and not kept:
        cost += 2 * INSERT
    return min(cost + INSERT * (wanted == "a"), DELETE * len(turns))


def _edit_costs(turns: str, most: int) -> list[dict[int, int]]:
    """``costs[i][k]``: the least cost of turning ``turns[i:]`` into the last ``k`` roles.

    Only the band of cells that a repair of at most the cost ``most`` can
    pass through is filled.
    """
    spare = most - DELETE * turns.count(GONE)
    costs = [{k: INSERT * k for k in range(spare // INSERT + 1)}]
    live = 0
    for turn in reversed(turns):
        below, row = costs[-1], {}
        live += turn != GONE
        role, extra = turn.lower(), LEFT_TRUNCATED * turn.isupper()
        for k in range(max(0, live - spare // DELETE), live + spare // INSERT + 1):
            options = [below[k] + DELETE] if k in below else []
            if k - 1 in row:
                options.append(row[k - 1] + INSERT)
            if turn != GONE and k - 1 in below:
                options.append(below[k - 1] + extra + CHANGE_ROLE * (role != _wanted(k)))
            if options:
                row[k] = min(options)
        costs.append(row)
    return costs[::-1]


def _first_edits(turns: str, costs: list[dict[int, int]], i: int, k: int) -> str:
    """The cheapest edits from ``turns[i:]`` to the last ``k`` roles that sort first."""
    edits = []
    while i < len(turns) or k:
        cost = costs[i][k]
        if i < len(turns) and costs[i + 1].get(k, cost) + DELETE == cost:
            edits.append("D")
            i += 1
        elif k and costs[i].get(k - 1, cost) + INSERT == cost:
            edits.append("I")
            k -= 1
        else:
            edits.append("K" if turns[i].lower() == _wanted(k) else "R")
            i, k = i + 1, k - 1
    return "".join(edits)


@lru_cache(maxsize=1 << 16)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Least cost and edits (Delete, Insert, Keep, Rerole) that repair a conversation.

    ``turns`` has a letter for each turn: the initial of its role, in upper
    case if its text is truncated, or ``-`` if it has to go.  Of equally cheap
    repairs, the one whose edits sort first counts.
    """
    costs = _edit_costs(turns, _simple_cost(turns))
    # A system turn can only be kept, as the first one; (cost, turns gone before it, where to go on, roles).
    ends = [(cost, 0, 0, k) for k, cost in costs[0].items() if k % 2 == 0]
    for i, turn in enumerate(turns):
        if turn in "sS":
            before = DELETE * i + LEFT_TRUNCATED * turn.isupper()
            ends += [(before + cost, i, i + 1, k) for k, cost in costs[i + 1].items() if k and k % 2 == 0]
    least = min(ends)[0]
    return least, min("D" * gone + "K" * (start > 0) + _first_edits(turns, costs, start, k)
                      for cost, gone, start, k in ends if cost == least)


def review(turns: list[dict]) -> dict:
    """Faults and the cheapest repair of one conversation.

    ``turns`` have ``turn, role, text`` in any order.  They are taken by
    ``turn``, missing numbers first, and equal numbers by role and text.  A
    missing role or text counts as empty.
    """
    numbers = {t["turn"] for t in turns if t["turn"] is not None}
    said = sorted((t["turn"] is not None, t["turn"] or 0, t["role"] or "", t["text"] or "") for t in turns)
    seen: set[tuple[str, str]] = set()
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    short = []
    for _, _, role, text in said:
        body = text.rstrip(WHITE)
        fault = ("blank" if not body else "duplicate" if (role, text) in seen else
                 "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        initial = role[:1] if role[:1] in ("s", "u", "a") else "?"
        if fault == "truncated":
            initial = initial.upper() if initial != "?" else "X"
        short.append(GONE if fault in ("blank", "duplicate") else initial)
    initials = [role[:1] for _, _, role, _ in said]
    cost, edits = cheapest_edits("".join(short))
    repaired, left, at = [], sum(edit != "D" for edit in edits), 0
    for edit in edits:
        if edit == "I":
            repaired.append({"role": ROLES[_wanted(left)], "text": ""})
        else:
            _, _, role, text = said[at]
            at += 1
            if edit != "D":
                repaired.append({"role": role if edit == "K" else ROLES[_wanted(left)], "text": text})
        left -= edit != "D"
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, **faults,
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": edits, "repaired": repaired}


def repair(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation with its faults, its cheapest repair and the repaired turns.

    ``turns`` has ``conv_id, turn, role, text``; rows without an id form one
    conversation.  Conversations in ``ids`` that have no turns are returned as
    empty ones.  A conversation is a single record for whoever reads it, so
    its turns meet in one task; any number of conversations may be alike.
    """
    whole = turns.groupBy("conv_id").agg(F.collect_list(F.struct("turn", "role", "text")).alias("turns"))
    if ids is not None:
        named = ids.select(F.col("conv_id").alias("_id")).distinct()
        whole = named.join(whole, F.col("_id").eqNullSafe(F.col("conv_id")), "left").select(
            F.col("_id").alias("conv_id"), F.coalesce("turns", F.array()).alias("turns"))

    def convert(columns: dict[str, list]) -> dict[str, list]:
        found = [review(turns) for turns in columns["turns"]]
        names = found[0] if found else review([])
        return {"conv_id": columns["conv_id"]} | {name: [row[name] for row in found] for name in names}

    return map_batches(whole, REPAIRED, convert)
