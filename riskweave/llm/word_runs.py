"""Stretches of a text that repeat themselves with a fixed period.

A run is a stretch of words in which every word equals the one a period
later, at least ``3`` times its smallest period and ``24`` words long.  Seen
from two copies of the text laid over each other and shifted by the period,
a run is a stretch where both agree, at least twice the period and 16 words
long.  So each run has two equal grams of ``SEED`` words a period apart, and
where the period is longer than ``SEED``, of twice, four times... as many.

With grams no shorter than the period, the next occurrence of a gram within a
run is exactly one period away.  Each gram therefore only needs to meet its
next occurrence: there are no more pairs than words, also where one word or
phrase fills the text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.batches import map_partitions

#: Words of the shortest gram; two places with a run's period between them share that many at least.
SEED = 16
SHORTEST, TIMES = 24, 3

#: About as many words are indexed at a time, or one whole text.
TOGETHER = 1 << 19

RUNS = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"

Run = tuple[int, int, int]


def _mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each pair.  What seems equal by it is compared word by word later."""
    mixed = (left ^ (right * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x7F4A7C15))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(32))


def _agree(words: np.ndarray, lag: int, at: int, limit: int, step: int) -> int:
    """Where words stop to equal those ``lag`` later, going from ``at`` towards ``limit``; ``step`` is 1 or -1."""
    width = 32
    while at != limit:
        width = min(width * 2, abs(limit - at))
        span = slice(at, at + width) if step > 0 else slice(at - width, at)
        same = words[span] == words[span.start + lag:span.stop + lag]
        if not same.all():
            return at + int(np.argmin(same)) if step > 0 else at - int(np.argmin(same[::-1]))
        at += step * width
    return at


def text_runs(words: np.ndarray, bounds: np.ndarray) -> dict[int, list[Run]]:
    """Runs of several texts, as ``{text number: [(start, length, period)]}`` by start and period.

    ``words`` has all words as numbers, those of text ``k`` from
    ``bounds[k]`` to ``bounds[k + 1]``.
    """
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    room = bounds[1:][text] - np.arange(len(words))  # words from here to the end of the text
    size = np.diff(bounds)[text]
    code, length = _mix(words.astype(np.uint64), np.uint64(1)), 1
    found: dict[int, list[Run]] = {}
    least, most, gram = 1, SEED, SEED  # periods from least to most are looked for with grams of gram words
    while True:
        while length < gram:
            code = _mix(code[:-length], code[length:]) if len(code) > length else code[:0]
            length *= 2
        at = np.nonzero((room[:len(code)] >= gram) & (size[:len(code)] >= max(SHORTEST, TIMES * least)))[0]
        if not len(at):
            return {k: sorted(runs) for k, runs in found.items()}
        order = at[np.argsort(code[at], kind="stable")]
        here, following = order[:-1], order[1:]
        lag = following - here
        near = (code[here] == code[following]) & (text[here] == text[following]) & (lag >= least) & (lag <= most)
        here, lag = here[near], lag[near]
        in_order = np.argsort(here)
        covered: dict[tuple[int, int], int] = {}
        for i, q in zip(here[in_order].tolist(), lag[in_order].tolist()):
            k = int(text[i])
            if i < covered.get((k, q), 0):
                continue
            first, end = int(bounds[k]), int(bounds[k + 1])
            stop = _agree(words, q, i, end - q, 1)
            start = _agree(words, q, i, first, -1)
            covered[k, q] = stop
            whole = stop - start + q
            if whole >= max(SHORTEST, TIMES * q):
                found.setdefault(k, []).append((start - first, whole, q))
        least, most, gram = most + 1, 2 * most, 2 * gram


def kept_words(n: int, runs: list[Run]) -> np.ndarray:
    """Which of ``n`` words stay if only the first period of each run does."""
    steps = np.zeros(n + 1, np.int64)
    for start, length, period in runs:
        steps[start + period] += 1
        steps[start + length] -= 1
    return np.cumsum(steps[:n]) == 0


def find_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, all ``runs`` of the whole text by start and period, and the ``collapsed`` text.

    Words are what stands between ASCII white space, compared exactly, and
    numbered from 0.  The collapsed text has the words that no run contains
    after its first period, with a blank between them.  Null and empty texts
    have no words; rows with equal ids are treated one by one.
    """

    def together(batches: Iterable[dict[str, list]]) -> Iterator[tuple[list, list[list[bytes]]]]:
        ids, texts, size = [], [], 0
        for columns in batches:
            for doc_id, text in zip(columns["doc_id"], columns["text"], strict=True):
                words = (text or "").encode().split()
                if ids and size + len(words) > TOGETHER:
                    yield ids, texts
                    ids, texts, size = [], [], 0
                ids.append(doc_id)
                texts.append(words)
                size += len(words)
        if ids:
            yield ids, texts

    def convert(batches: Iterable[dict[str, list]]) -> Iterator[dict[str, list]]:
        for ids, texts in together(batches):
            number = defaultdict(count().__next__)
            words = np.fromiter(map(number.__getitem__, chain.from_iterable(texts)), np.int64)
            bounds = np.cumsum([0, *map(len, texts)])
            found = text_runs(words, bounds)
            collapsed = []
            for k, text in enumerate(texts):
                if k in found:
                    text = [text[i] for i in np.nonzero(kept_words(len(text), found[k]))[0].tolist()]
                collapsed.append(b" ".join(text).decode())
            runs = [[dict(zip(("start", "length", "period"), run)) for run in found.get(k, [])] for k in range(len(ids))]
            yield {"doc_id": ids, "runs": runs, "collapsed": collapsed}

    return map_partitions(docs.select("doc_id", "text"), RUNS, convert)


def strongest(runs: str) -> Column:
    """Of the column ``runs``, the one with the most repeats of its period (the first of equals,
    then that of the shortest period) as ``start, length, period``; null without runs."""
    ranked = F.array_min(F.transform(runs, lambda run: F.struct(
        (-run["length"] / run["period"]).alias("repeats"), run["start"].alias("start"), run["period"].alias("period"),
        run["length"].alias("length"))))
    return F.when(F.size(runs) > 0, F.struct(*[ranked[name].alias(name) for name in ("start", "length", "period")]))
