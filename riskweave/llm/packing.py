"""Pack documents into training sequences of a fixed token budget.

Minimum bin slack: every sequence takes the longest piece left and then the
combination of other pieces that fills it best, found by subset sums held as
bits of one integer.  Pieces of equal length are interchangeable, so the
search works on the number of pieces of each length.  That table has at most
``capacity`` rows however large the corpus is, and a combination is taken as
often as its lengths last.  Spark then gives every piece its rank among the
pieces of its length, which names its place.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.batches import map_batches
from riskweave.llm.tokens import ID, text_encoder
from riskweave.operators.ordering import positions
from riskweave.session import checkpoint_root

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def piece_lengths(tokens: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces; only the first may be short."""
    if tokens <= capacity:
        return [tokens]
    first = tokens % capacity
    return [first] * (first > 0) + [capacity] * (tokens // capacity)


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0,
                 with_ids: bool = False) -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of at most ``capacity``.

    A null or empty text is one piece that holds the end id alone.  Repeated
    documents keep a row for each repeat.  ``with_ids`` adds the ids as an
    array.
    """
    end = np.array([end_id], ID).tobytes()

    def convert(columns: dict[str, list]) -> dict[str, list]:
        encode = text_encoder(vocabulary)
        out = {name: [] for name in ("doc_id", "piece", "start", "length", "ids_crc32", "ids")}
        for doc_id, text in zip(columns["doc_id"], columns["text"], strict=True):
            ids, start = encode(text) + end, 0
            for piece, length in enumerate(piece_lengths(len(ids) // 4, capacity)):
                own = ids[4 * start:4 * (start + length)]
                row = (doc_id, piece, start, length, zlib.crc32(own), np.frombuffer(own, ID) if with_ids else None)
                for column, value in zip(out.values(), row, strict=True):
                    column.append(value)
                start += length
        if not with_ids:
            del out["ids"]
        return out

    return map_batches(docs.select("doc_id", "text"), PIECE + ", ids array<int>" * with_ids, convert)


def fullest(room: int, counts: dict[int, int]) -> dict[int, int]:
    """The multiset of available lengths with the largest sum up to ``room``.

    ``counts`` has the number of pieces by length, longest first.  Bit ``s``
    of ``sums`` says that some choice among the lengths seen so far adds up
    to ``s``.
    """
    sums, steps, within = 1, [], (1 << (room + 1)) - 1
    for length, count in counts.items():
        left, share = min(count, room // length), 1
        while left and not sums >> room:
            share = min(share, left)
            steps.append((length, share, sums))
            sums |= sums << length * share & within
            left -= share
            share *= 2
    total, chosen = sums.bit_length() - 1, {}
    for length, share, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + share
            total -= length * share
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Where the pieces of each length go, and the number of sequences.

    A row ``(length, rank, each, sequence, offset)`` says that from this rank
    on, ``each`` pieces of this length go side by side into every sequence
    from this one on, starting at this offset.
    """
    left = dict(sorted(counts.items(), reverse=True))
    used, rows, sequence = dict.fromkeys(left, 0), [], 0
    while left:
        longest = next(iter(left))
        others = {n: c - (n == longest) for n, c in left.items() if n <= capacity - longest}
        chosen = fullest(capacity - longest, others)
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(left[n] // each for n, each in chosen.items()), 0
        for length, each in chosen.items():
            rows.append((length, used[length], each, sequence, offset))
            offset += length * each
            used[length] += each * times
            left[length] -= each * times
            if not left[length]:
                del left[length]
        sequence += times
    return rows, sequence


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in the sequences.

    No two pieces overlap and no sequence has a gap.  An empty table stays
    empty.
    """
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.checkpoint()
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    if not counts:
        return pieces.selectExpr("*", "0L AS sequence_id", "0L AS offset")
    rows = np.array(sorted(plan_sequences(counts, capacity)[0]), dtype=np.int64)
    lengths, ranks, each, sequences, offsets = rows.T
    far = 1 << 48  # more than any number of pieces
    keys = lengths * far + ranks

    ranked = positions(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], out="rank")
    fields = [f for f in ranked.schema.fields if f.name != "rank"]

    def place(columns: dict[str, list]) -> dict[str, list]:
        length, rank = (np.array(columns[name], dtype=np.int64) for name in ("length", "rank"))
        row = np.searchsorted(keys, length * far + rank, side="right") - 1
        nth = rank - ranks[row]
        del columns["rank"]
        return columns | {"sequence_id": sequences[row] + nth // each[row],
                          "offset": offsets[row] + nth % each[row] * length}

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)
    return map_batches(ranked, f"{schema}, sequence_id long, offset long", place)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``ids`` and the documents in them.

    Needs pieces that were made with their ids.
    """
    inside = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece", "ids")))
    return packed.groupBy("sequence_id").agg(inside.alias("_in")).select(
        "sequence_id", F.flatten("_in.ids").alias("ids"), F.col("_in.doc_id").alias("doc_ids"))
