"""Sorts the suffixes of a text by linear grouping.

A suffix starts with its Lyndon prefix: everything up to the next suffix that
is smaller.  The first pass groups the suffixes by Lyndon prefix.  It takes
groups from the largest down; each suffix in a group points to the closest one
before it in a smaller group, whose prefix it prolongs, so those are set apart
by how often the group prolongs them.  The second pass walks the suffixes in
their final order and writes each suffix whose prefix ends there into the next
free place of its group.  Nothing is renamed or sorted again.
"""

from __future__ import annotations

import numpy as np

#: From these sizes on, groups are gone through and set apart by array operations.
LARGE, FEW = 48, 16


def suffix_order(text: bytes) -> list[int]:
    """The starts of all suffixes of ``text``, smallest suffix first."""
    n = len(text)
    group, smaller = _lyndon_groups(text)
    free, placed, order = list(range(n)), bytearray(n), [0] * n
    for k in range(-1, n):
        at = (order[k] if k >= 0 else n) - 1
        while at >= 0 and not placed[at]:
            own = group[at]
            order[free[own]] = at
            free[own] += 1
            placed[at] = 1
            at = smaller[at]
    return order


def _lyndon_groups(text: bytes) -> tuple[list[int], list[int]]:
    """For each suffix, the first place of its group and the closest smaller suffix before it (-1: none)."""
    n = len(text)
    codes = np.frombuffer(text, np.uint8)
    order = np.argsort(codes, kind="stable")
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    # Groups are named after their first place; at first, they go by the first byte.
    group = np.append(np.searchsorted(codes[order], codes), -1)  # the last is for the pointer -1
    ends = np.searchsorted(codes[order], codes[order], side="right").tolist()
    smaller = np.arange(-1, n - 1)
    # Single values are read faster through these.
    orders, places, groups, smallers = map(memoryview, (order, place, group, smaller))

    top = n
    while top:
        start = groups[orders[top - 1]]
        if top - start >= LARGE:
            members = order[start:top]
            before = smaller[members]
            while (within := group[before] >= start).any():
                before[within] = smaller[before[within]]
                smaller[members] = before
            found, times = np.unique(before[before >= 0], return_counts=True)
            by_group = np.lexsort((times, group[found]))
            found, times = found[by_group], times[by_group]
            cuts = np.flatnonzero(np.diff(group[found]) | np.diff(times)) + 1
            edges, listed = [0, *cuts.tolist(), len(found)], found.tolist()
            prolonged = [listed[a:b] for a, b in zip(edges, edges[1:]) if a < b]
        else:
            counts: dict[int, int] = {}
            for at in sorted(orders[start:top]):
                before = smallers[at]
                while groups[before] >= start:
                    before = smallers[before]
                smallers[at] = before
                if before >= 0:
                    counts[before] = counts.get(before, 0) + 1
            parts: dict[tuple[int, int], list[int]] = {}
            for at, count in counts.items():
                parts.setdefault((groups[at], count), []).append(at)
            prolonged = [parts[key] for key in sorted(parts)]
        # Larger counts are larger suffixes: they go to the end of their group first.
        for suffixes in reversed(prolonged):
            own = groups[suffixes[0]]
            end = ends[own]
            new = end - len(suffixes)
            if new == own:
                continue
            ends[new], ends[own] = end, new
            if len(suffixes) < FEW:
                for where, at in enumerate(suffixes, new):
                    other, old = orders[where], places[at]
                    orders[old], places[other] = other, old
                    orders[where], places[at] = at, where
                    groups[at] = new
            else:
                _set_apart(np.asarray(suffixes), new, end, order, place, group)
        top = start
    return group[:n].tolist(), smaller.tolist()


def _set_apart(suffixes: np.ndarray, new: int, end: int, order: np.ndarray, place: np.ndarray, group: np.ndarray) -> None:
    """Make ``suffixes`` the group from place ``new`` to ``end``, the last places of the group they are in."""
    group[suffixes] = new
    # Those outside of these places change with the others inside.
    moving = suffixes[place[suffixes] < new]
    there = new + np.flatnonzero(group[order[new:end]] != new)
    others, left = order[there], place[moving]
    order[left], place[others] = others, left
    order[there], place[moving] = moving, there
