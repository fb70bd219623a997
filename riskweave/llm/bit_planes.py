"""Find fingerprints that differ in a few bits.

Fingerprints are hexadecimal strings.  The caller puts them into buckets so
that near ones share a bucket; here every bucket is searched.  Its
fingerprints are stored by bit position, one integer for each plane of bits.
A comparison with all of them at once adds the differing planes into counters
that are planes too, and stops as soon as every fingerprint is further away
than the radius.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.batches import map_partitions
from riskweave.session import job_folder


class BitPlanes:
    """A set of fingerprints; bit ``k`` of a plane belongs to fingerprint ``k``."""

    def __init__(self, codes: Sequence[str]):
        self.all = (1 << len(codes)) - 1
        rows = np.frombuffer(bytes.fromhex("".join(codes)), np.uint8).reshape(len(codes), -1)
        planes = np.packbits(np.unpackbits(rows, axis=1).T, axis=1, bitorder="little")
        # For each position, the fingerprints that differ from a 0 and from a 1.
        self.differs = [(p := int.from_bytes(plane.tobytes(), "little"), p ^ self.all) for plane in planes]

    def near(self, code: str, radius: int, among: int) -> int:
        """The fingerprints of the set ``among`` within ``radius`` bits of ``code``; sets are bits of an integer."""
        counters, far = [0] * (radius + 1).bit_length(), among ^ self.all
        value, last = int(code, 16), len(self.differs) - 1
        for at in range(0, last, 2):
            x = self.differs[at][value >> last - at & 1]
            y = self.differs[at + 1][value >> last - at - 1 & 1]
            # Carry-save: two planes and the lowest counter give a sum and a carry.
            low = counters[0]
            either = x ^ y
            counters[0], carry = low ^ either, x & y | low & either
            for k in range(1, len(counters)):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            far |= carry
            if at & 6 == 6:
                far |= self._above(counters, radius)
                if far == self.all:
                    return 0
        return (far | self._above(counters, radius)) ^ self.all

    def _above(self, counters: list[int], radius: int) -> int:
        above, same = 0, self.all
        for k in reversed(range(len(counters))):
            if radius >> k & 1:
                same &= counters[k]
            else:
                above |= same & counters[k]
                same &= ~counters[k]
        return above


def link(codes: Sequence[str], radius: int) -> Iterator[tuple[str, str]]:
    """Each fingerprint that reaches another, with the first one of its group.

    Near fingerprints are in one group, and so are those that others connect.
    Each is compared once, with those not yet reached, so a dense group costs
    no more links than it has members.
    """
    planes = BitPlanes(codes)
    left = planes.all
    while left:
        first = (left & -left).bit_length() - 1
        left &= left - 1
        queue, reached = [first], False
        while queue and left:
            near = planes.near(codes[queue.pop()], radius, left)
            left ^= near
            while near:
                at = near.bit_length() - 1
                near ^= 1 << at
                queue.append(at)
                reached = True
                yield codes[at], codes[first]
        if reached:
            yield codes[first], codes[first]


def bucket_links(placed: DataFrame, radius: int, full: int = 2048,
                 link: Callable[[Sequence[str], int], Iterable[tuple[str, str]]] = link) -> DataFrame:
    """``code`` and ``link``: fingerprints with a ``link`` in common are connected.

    ``placed`` has ``code``, distinct in each bucket, and the bucket, ``choice``
    and ``key``.  A bucket with more than ``full`` fingerprints is dealt into
    sets of about half that size, and every two sets meet in a task of their own, so
    no bucket is too large and no pair is missed.  ``link`` searches one set.
    """
    spark = placed.sparkSession
    # The large buckets are few.  As a table their size is known, so Spark can join them without moving the fingerprints.
    large = job_folder(spark, "large-buckets")
    (placed.groupBy("choice", "key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > full)
     .withColumn("_sets", F.ceil(F.col("_n") * 2 / full).cast("int")).drop("_n").write.parquet(large))
    cells = (placed.join(spark.read.parquet(large), ["choice", "key"], "left")
             .withColumn("_sets", F.coalesce("_sets", F.lit(1)))
             .withColumn("_own", F.pmod(F.xxhash64("code"), F.col("_sets")).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_sets") - 1)))
             # A set needs no task for itself where it meets others.
             .where("_sets = 1 OR _own <> _other")
             .select("code", "choice", "key", F.least("_own", "_other").alias("low"), F.greatest("_own", "_other").alias("high")))
    cell = ["choice", "key", "low", "high"]

    def convert(batches: Iterable[dict[str, list]]) -> Iterator[dict[str, list]]:
        here, members = None, []
        for columns in batches:
            found = []
            for code, *at in zip(columns["code"], *(columns[c] for c in cell), strict=True):
                if at != here:
                    found += link(members, radius) if members else ()
                    here, members = at, []
                members.append(code)
            yield {"code": [a for a, _ in found], "link": [b for _, b in found]}
        found = list(link(members, radius)) if members else []
        yield {"code": [a for a, _ in found], "link": [b for _, b in found]}

    ordered = cells.repartition(*cell).sortWithinPartitions(*cell, "code")
    return map_partitions(ordered, "code string, link string", convert)
