"""Documents with equal texts, of which the latest one stays.

Texts are equal when they are the same but for the case of A to Z; SHA-256
digests stand in for them.  Every task keeps the digests it has met in a
:class:`~riskweave.llm.cuckoo.CuckooIndex` with the latest document and the
number of copies.  A first index takes the copies within each part of the
table together, so a text that fills a third of the corpus reaches the second
index, which sees all copies of its digests, as a few rows per part.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.batches import map_partitions
from riskweave.llm.cuckoo import CuckooIndex
from riskweave.session import checkpoint_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Digests that one index holds or expects, at about 250 bytes each.
LIVE = 1_000_000

GROUPS = "digest binary, keep_id long, keep_row long, copies long"


def text_digest(text: str) -> F.Column:
    """SHA-256 of the column's text in UTF-8 with A to Z in lower case; a null text is empty."""
    whole = F.coalesce(text, F.lit(""))
    ascii_only = F.length(whole) == F.octet_length(whole)
    return F.unhex(F.sha2(F.when(ascii_only, F.lower(whole)).otherwise(F.translate(whole, UPPER, LOWER)).cast("binary"), 256))


def _count_copies(rows: DataFrame, most: int | None = None) -> DataFrame:
    """Rows of equal digests within a partition as one.

    Beyond ``most`` live digests, those known longest are handed on and
    deleted, and their later copies make a new row.
    """

    def convert(batches: Iterable[dict[str, list]]) -> Iterator[dict[str, list]]:
        index, known = CuckooIndex(), deque()

        def rows_of(found: list[tuple]) -> dict[str, list]:
            return {"digest": [digest for digest, _ in found], "keep_id": [value[0] for _, value in found],
                    "keep_row": [value[1] for _, value in found], "copies": [value[2] for _, value in found]}

        for columns in batches:
            for digest, keep_id, row, copies in zip(*(columns[c] for c in ("digest", "keep_id", "keep_row", "copies")), strict=True):
                if (held := index.get(digest)) is None:
                    known.append(digest)
                    index.put(digest, (keep_id, row, copies))
                else:
                    latest = max(held[:2], (keep_id, row), key=lambda entry: (entry[0] is not None, entry))
                    index.put(digest, (*latest, held[2] + copies))
            if most and len(index) > most:
                oldest = [known.popleft() for _ in range(len(index) - most // 2)]
                yield rows_of([(digest, index.pop(digest)) for digest in oldest])
        yield rows_of(list(index.items()))

    return map_partitions(rows, GROUPS, convert)


def find_copies(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of rows with equal texts, the one with the largest ``doc_id`` is kept;
    ``keep_id`` is its id and ``group_size`` counts them all.  A row without
    an id is kept only where no copy has one, and one of several rows with the
    same id and text is kept.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select("doc_id", text_digest("text").alias("digest")).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    total = rows.count()
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // LIVE + 1)
    single = rows.select("digest", F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"), F.lit(1).cast("long").alias("copies"))
    groups = _count_copies(_count_copies(single, LIVE).repartition(parts, "digest")).checkpoint()
    common = F.broadcast(groups.where(F.col("copies") * 1000 > total))  # fewer than 1000 texts
    joined = rows.join(common, "digest").unionByName(rows.join(common, "digest", "left_anti").join(groups, "digest"))
    return joined.select("doc_id", "keep_id", F.col("copies").alias("group_size"), (F.col("row") == F.col("keep_row")).alias("kept"),
                         F.lower(F.hex("digest")).alias("text_sha256"))


def keep_latest(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that a later copy replaces; see :func:`find_copies`."""
    kept = find_copies(docs).where("kept").select(F.col("doc_id").alias("_id"), F.unhex("text_sha256").alias("_digest"))
    rows = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("_row"), text_digest("text").alias("_own"))
    same = F.col("_row.doc_id").eqNullSafe(F.col("_id")) & (F.col("_own") == F.col("_digest"))
    return rows.join(kept, same, "left_semi").withColumn("_id", F.col("_row.doc_id")).dropDuplicates(["_id", "_own"]).select("_row.*")
