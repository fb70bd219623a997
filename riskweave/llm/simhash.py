"""Near duplicates by SimHash.

A document's fingerprint has one bit for the majority of each bit of its
shingles' hashes.  Two fingerprints that differ in at most ``radius`` bits
agree in at least ``parts - radius`` of ``parts`` stretches, so every such
pair meets in the bucket of some choice of stretches, where
:mod:`~riskweave.llm.bit_planes` compares them.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.batches import map_batches
from riskweave.llm.bit_planes import bucket_links
from riskweave.operators.graph import components
from riskweave.session import checkpoint_root

DIGITS = 16  # hexadecimal, for 64 bits


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> str:
    """SimHash of the text's word shingles, repeats included, as 16 hexadecimal digits.

    Words stand between ASCII white space, A-Z in lower case.  A text with
    fewer words is one shingle; without words the fingerprint is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return "0" * DIGITS
    joined, ends = b" ".join(words), np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    hashes = [xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts, ends[shingle - 1:].tolist())]
    if not hashes:
        hashes = [xxhash.xxh64_intdigest(joined, seed)]
    rows, counts = np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), np.zeros(64, np.int64)
    for at in range(0, len(rows), 1 << 16):
        counts += np.unpackbits(rows[at:at + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * counts > len(rows)).tobytes().hex()


def fingerprints(docs: DataFrame, shingle: int = 4, seed: int = 42) -> DataFrame:
    """``doc_id`` and ``code``, the fingerprint of the whole text."""

    def convert(columns: dict[str, list]) -> dict[str, list]:
        return {"doc_id": columns["doc_id"], "code": [fingerprint(text, shingle, seed) for text in columns["text"]]}

    return map_batches(docs.select("doc_id", "text"), "doc_id long, code string", convert)


def choices(count: int, radius: int, full: int = 2048) -> list[list[tuple[int, int]]]:
    """The choices of stretches, (start, length) in digits, that a near pair can agree in.

    Takes the fewest stretches for which ``count`` evenly spread fingerprints
    put about ``full`` into a bucket at most.
    """
    parts = radius + 1
    while parts < DIGITS and count >> 4 * (DIGITS * (parts - radius) // parts) > full:
        parts += 1
    edges = [DIGITS * k // parts for k in range(parts + 1)]
    return [list(chosen) for chosen in combinations([(a, b - a) for a, b in zip(edges, edges[1:])], parts - radius)]


def near_links(codes: DataFrame, radius: int = 4) -> DataFrame:
    """``code`` and ``link`` for distinct fingerprints ``code``; those with a link in common are connected."""
    if not 0 <= radius < DIGITS:
        raise ValueError(f"radius must be below {DIGITS}")
    keys = [F.struct(F.lit(k).alias("choice"), F.concat(*[F.substring("code", a + 1, n) for a, n in chosen]).alias("key"))
            for k, chosen in enumerate(choices(codes.count(), radius))]
    return bucket_links(codes.select("code", F.explode(F.array(*keys)).alias("_at")).select("code", "_at.*"), radius)


def group(codes: DataFrame, radius: int = 4) -> DataFrame:
    """``doc_id, code`` with ``component_id``, the smallest ``doc_id`` reachable.

    Links join fingerprints of at most ``radius`` differing bits; documents
    with equal fingerprints count as one until the end.  Rows without an id
    are grouped but name no group.
    """
    checkpoint_root(codes.sparkSession)
    distinct = codes.groupBy("code").agg(F.min("doc_id").alias("_first")).checkpoint()
    labels = components(near_links(distinct.select("code"), radius), "code", "link")
    reached = distinct.join(labels, "code", "left").withColumn("_label", F.coalesce("label", "code"))
    smallest = reached.groupBy("_label").agg(F.min("_first").alias("component_id"))
    return codes.join(reached.join(smallest, "_label").select("code", "component_id"), "code").select(
        "doc_id", "code", "component_id")


def keep_first(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One document of each group: the rows of ``docs`` that name their own group.

    Of rows that share this id, one stays.  Rows without an id stay, as no
    group can be named after them.
    """
    checkpoint_root(docs.sparkSession)
    grouped = group(fingerprints(docs, shingle).checkpoint(), radius)
    chosen = grouped.select(F.col("component_id").alias("_chosen")).where("_chosen IS NOT NULL").distinct()
    rows = docs.select("doc_id", F.struct(*[f"`{c}`" for c in docs.columns]).alias("_row"))
    first = rows.join(chosen, F.col("doc_id") == F.col("_chosen")).dropDuplicates(["doc_id"])
    return first.select("_row.*").unionByName(docs.where("doc_id IS NULL"))
