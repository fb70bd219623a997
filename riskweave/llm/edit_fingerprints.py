"""Fingerprints that follow the edit distance between texts.

A walk reads a text from the start.  At each step a shared random table says,
by the character under it, whether the walk stays or moves on.  Two texts
walk alike up to an edit and soon fall in step again after small ones, so
the characters seen at the same step, compared one by one, count the edits.
A fingerprint keeps one bit of what the walk sees at each of a few hundred
sampled steps.

Texts differ in length, and so do their walks.  Each bit has a random list of
steps, thinning out along the walk, and takes the last one that the walk
reaches: its step is spread evenly over the walk, and walks of similar length
mostly take the same one.
"""

from __future__ import annotations

import math
import random
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.batches import map_batches
from riskweave.llm.bit_planes import bucket_links, link
from riskweave.operators.graph import components
from riskweave.session import checkpoint_root

BITS = 256
END = 255  # the code after a text's last character
TURNS = 4096  # rows of the table of moves, used over and over
SEEN = 4  # characters that a sampled bit depends on


def sampled_steps(bits: int = BITS, seed: int = 1, last: int = 1 << 40) -> dict[int, list[int]]:
    """The bits that are taken at each step.

    After n steps, the next step of a bit's list comes later than m with
    probability n / m.
    """
    steps = defaultdict(list)
    for bit in range(bits):
        draw, at = random.Random(f"{seed}/{bit}"), 1
        while at <= last:
            steps[at - 1].append(bit)
            at = int(at / (1 - draw.random())) + 1
    return dict(steps)


class EditEmbedding:
    """Fingerprints of texts under one seed."""

    def __init__(self, bits: int = BITS, seed: int = 1):
        self.bits, self.steps = bits, sampled_steps(bits, seed)
        draw = np.random.default_rng(seed)
        self.moves = draw.integers(0, 2, (TURNS, 256), np.int64)
        self.moves[:, END] = 0
        self.factors = draw.integers(0, 1 << 63, bits, np.uint64) * np.uint64(2) + np.uint64(1)

    def __call__(self, texts: Sequence[str | None]) -> list[str]:
        """Hexadecimal fingerprints; all zero for null and empty texts.

        All texts walk at the same time, so a step is a few array operations.
        """
        codes = [np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4") % END for text in texts]
        starts = np.cumsum([0, *(len(c) + SEEN for c in codes)])
        line = np.full(starts[-1] + 1, END, np.uint8)
        for start, code in zip(starts, codes):
            line[start:start + len(code)] = code
        found = np.zeros((len(texts), self.bits), bool)
        active = np.arange(len(texts))
        at, step = starts[:-1].copy(), 0
        while len(active):
            if step % 64 == 0:
                going = line[at] != END
                active, at = active[going], at[going]
            if step in self.steps:
                self._take(found, line, active, at, step)
            at += self.moves[step % TURNS][line[at]]
            step += 1
        return [row.tobytes().hex() for row in np.packbits(found, axis=1)]

    def _take(self, found: np.ndarray, line: np.ndarray, active: np.ndarray, at: np.ndarray, step: int) -> None:
        going = line[at] != END
        active, at = active[going], at[going]
        seen = np.zeros(len(at), np.uint64)
        for k in range(SEEN):
            seen = seen << np.uint64(8) | line[at + k]
        for bit in self.steps[step]:
            mixed = (seen + np.uint64(step)) * self.factors[bit]
            found[active, bit] = (mixed ^ mixed >> np.uint64(29)) * self.factors[-bit - 1] >> np.uint64(63)


def likeness(a: str, b: str) -> float:
    """1 for equal fingerprints, about 0 for those of unrelated texts."""
    return max(0.0, 1 - (int(a, 16) ^ int(b, 16)).bit_count() / (2 * len(a)))


def add_fingerprints(docs: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``docs`` with the text columns in ``texts`` replaced by fingerprint columns, named by its values."""
    embedding = EditEmbedding()
    kept = [f for f in docs.schema.fields if f.name not in texts]

    def convert(columns: dict[str, list]) -> dict[str, list]:
        both = [text for name in texts for text in columns[name]]
        found, n = embedding(both), len(both) // len(texts)
        return {f.name: columns[f.name] for f in kept} | {
            name: found[k * n:(k + 1) * n] for k, name in enumerate(texts.values())}

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), *(f"{n} string" for n in texts.values())])
    return map_batches(docs, schema, convert)


def bands_for(count: int, least: float, found: float = 0.9999, full: int = 512) -> tuple[int, int]:
    """The number of bands and of digits in each.

    A band of more digits spreads ``count`` fingerprints over more buckets,
    about ``full`` in each at most.  The bands are as many as it takes for a
    pair of likeness ``least`` to share one with probability ``found``.
    """
    digits = 3
    while count >> 4 * digits > full:
        digits += 1
    agree = (1 - (1 - least) / 2) ** (4 * digits)
    return math.ceil(math.log(1 - found) / math.log(1 - agree)), digits


def link_near(codes: Sequence[str], radius: int) -> Iterator[tuple[str, str]]:
    """As :func:`~riskweave.llm.bit_planes.link`, for buckets that mostly hold no near pair.

    Fingerprints without a near one are found by comparing machine words and left out first.
    """
    if len(codes) < 2:
        return
    words = np.frombuffer(bytes.fromhex("".join(codes)), np.uint64).reshape(len(codes), -1).T.copy()
    rows = max(1, (1 << 18) // len(codes))
    for start in range(0, len(codes), rows):
        apart = np.zeros((min(rows, len(codes) - start), len(codes)), np.uint16)
        for word in words:
            apart += np.bitwise_count(word[start:start + rows, None] ^ word)
        if np.count_nonzero(apart <= radius) > len(apart):  # each is near itself
            break
    else:
        return
    paired = [np.count_nonzero(sum(np.bitwise_count(word ^ own).astype(np.uint16) for word, own in zip(words, code)) <= radius) > 1
              for code in words.T]
    yield from link([code for code, near in zip(codes, paired) if near], radius)


def near_groups(prints: DataFrame, least: float = 0.8, seed: int = 1) -> DataFrame:
    """``doc_id`` and ``group_id``, the smallest ``doc_id`` that links of likeness ``least`` reach.

    ``prints`` has ``doc_id`` and ``fingerprint``.  Each band samples digits
    of the fingerprints; texts that agree in all of a band's are compared by
    their whole fingerprints.  Of pairs just at ``least``, about 1 in 10,000
    share no band, 3 in 10,000 among a hundred million texts; of closer ones, fewer.
    """
    checkpoint_root(prints.sparkSession)
    draw = random.Random(seed)
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("_first")).withColumnRenamed("fingerprint", "code").checkpoint()
    bands, digits = bands_for(distinct.count(), least)
    keys = [F.struct(F.lit(band).alias("choice"),
                     F.concat(*[F.substring("code", at + 1, 1) for at in draw.sample(range(BITS // 4), digits)]).alias("key"))
            for band in range(bands)]
    placed = distinct.select("code", F.explode(F.array(*keys)).alias("_at")).select("code", "_at.*")
    labels = components(bucket_links(placed, int((1 - least) * BITS / 2), link=link_near), "code", "link")
    reached = distinct.join(labels, "code", "left").withColumn("_label", F.coalesce("label", "code"))
    smallest = reached.groupBy("_label").agg(F.min("_first").alias("group_id"))
    return prints.join(reached.join(smallest, "_label").select(F.col("code").alias("fingerprint"), "group_id"), "fingerprint").select(
        "doc_id", "group_id")
