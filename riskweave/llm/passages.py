"""Remove passages that an earlier document has already.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a
document with a smaller id.  Every such string has an anchor: the smallest
hash among its shorter substrings.  Equal strings have equal anchors, so they
can be compared where their anchor is looked after.

Documents are dealt into chunks of a few megabytes, and questions go back and
forth between chunks and the owners of anchors:

1. Each chunk names its anchors, and the owners answer which of them occur
   elsewhere.  Most text ends here.
2. For those, the chunk sends the text around the anchor, once for all copies
   in the chunk.  The owner sorts the suffixes of all texts with an anchor in
   common; equal strings become neighbours, and their first document is known.
3. The chunk removes what the owners found.

Anchors and texts travel packed, so few rows are moved.  An anchor in very
many texts is split up: there, each string has an owner of its own.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.suffix_order import suffix_order

LENGTH = 50
ANCHOR = 24  # bytes of an anchor
CHUNK = 2 << 20  # bytes of text
BUSY = 4000  # texts with an anchor, from which on it is split up
SORTED = 1 << 18  # bytes whose suffixes are sorted together
FEW = 16  # texts with an anchor that are compared before they are sorted
NARROW = 6  # bytes of an anchor's hash; two anchors with one hash only cost time

_FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                                   0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53)]


def _anchor_hashes(codes: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes from each place on; 16 and 8 of them are hashed by doubling."""
    found, width, parts = (codes.astype(np.uint64) + np.uint64(1)) * _FACTORS[0], 1, {}
    for factor in _FACTORS[1:5]:
        found = found[:-width] * factor + found[width:]
        found ^= found >> np.uint64(29)
        width *= 2
        parts[width] = found
    whole = parts[16][:len(codes) - ANCHOR + 1] * _FACTORS[5] + parts[8][16:]
    whole ^= whole >> np.uint64(32)
    return whole * _FACTORS[1] >> np.uint64(64 - 8 * NARROW)


def _narrow(hashes: np.ndarray) -> bytes:
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :NARROW].tobytes()


def _wide(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // NARROW, 8), np.uint8)
    wide[:, :NARROW] = np.frombuffer(packed, np.uint8).reshape(-1, NARROW)
    return wide.view("<u8").reshape(-1)


class Stretches:
    """The strings of a chunk, in stretches that share an anchor.

    ``first`` and ``last`` are the places where the first and last string of
    each stretch start, ``anchor`` its hash and ``doc`` the document's number.
    """

    def __init__(self, texts: list[bytes]):
        self.text = b"".join(texts)
        self.edges = np.cumsum([0, *map(len, texts)])
        codes = np.frombuffer(self.text, np.uint8)
        if len(codes) < LENGTH:
            self.first = self.last = self.doc = np.zeros(0, np.int64)
            self.anchor = np.zeros(0, np.uint64)
            return
        hashes = _anchor_hashes(codes)
        # The smallest of the hashes in each string, by their lower half, then by place.
        low = hashes << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
        span, width = LENGTH - ANCHOR + 1, 1
        while 2 * width <= span:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        low = np.minimum(low[:len(codes) - LENGTH + 1], low[span - width:])
        at = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
        # A document starts a new stretch; strings must end in the document they start in.
        new = np.flatnonzero(np.diff(at, prepend=-1))
        starts = self.edges[:-1][np.diff(self.edges) >= LENGTH]
        first = np.union1d(new, starts)
        doc = np.searchsorted(self.edges, first, side="right") - 1
        last = np.minimum(np.append(first[1:], len(at)) - 1, self.edges[doc + 1] - LENGTH)
        inside = last >= first
        self.first, self.last, self.doc = first[inside], last[inside], doc[inside]
        self.anchor = hashes[at[self.first]]


def _texts(docs: pa.Table) -> tuple[list[int | None], list[bytes]]:
    """The chunk's documents in a fixed order; those without an id have no text to compare."""
    rows = sorted(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()), key=lambda r: (r[0] is None, r[0] or 0, r[1] or ""))
    return [r[0] for r in rows], [(r[1] or "").encode("utf-8", "surrogatepass") for r in rows]


def _compared(ids: list[int | None], texts: list[bytes]) -> list[bytes]:
    return [text if doc_id is not None else b"" for doc_id, text in zip(ids, texts)]


def _by_owner(anchors: np.ndarray, owners: int) -> Iterator[tuple[int, np.ndarray]]:
    """The numbers of the anchors of each owner."""
    owner = (anchors % np.uint64(owners)).astype(np.int64)
    order = np.argsort(owner, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(owner[order])) + 1):
        if len(part):
            yield int(owner[part[0]]), part


def _table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    columns = list(zip(*rows)) or [[]] * len(schema)
    return pa.table([pa.array(column, field.type) for column, field in zip(columns, schema)], schema=schema)


def _schema(**fields: pa.DataType) -> tuple[pa.Schema, str]:
    names = {pa.int64(): "long", pa.binary(): "binary", pa.string(): "string"}
    return pa.schema(list(fields.items())), ", ".join(f"{name} {names[kind]}" for name, kind in fields.items())


NAMED, NAMED_SQL = _schema(owner=pa.int64(), chunk=pa.int64(), anchors=pa.binary(), times=pa.binary())
SHARED, SHARED_SQL = _schema(chunk=pa.int64(), anchors=pa.binary(), busy=pa.binary())
ASKED, ASKED_SQL = _schema(owner=pa.int64(), chunk=pa.int64(), anchors=pa.binary(), texts=pa.binary(), lengths=pa.binary(),
                           copies=pa.binary(), places=pa.binary(), docs=pa.binary())
FOUND, FOUND_SQL = _schema(chunk=pa.int64(), starts=pa.binary(), ends=pa.binary())
KEPT, KEPT_SQL = _schema(doc_id=pa.int64(), n_bytes=pa.int64(), n_removed=pa.int64(), n_spans=pa.int64(),
                         kept_sha256=pa.string(), kept=pa.binary())


def _numbers(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def name_anchors(docs: pa.Table, owners: int) -> pa.Table:
    """Tells each owner the chunk's anchors and how often they occur."""
    chunk = docs["chunk"][0].as_py()
    anchors, times = np.unique(Stretches(_compared(*_texts(docs))).anchor, return_counts=True)
    times = np.minimum(times, BUSY).astype(np.uint16)
    return _table(((owner, chunk, _narrow(anchors[own]), times[own].tobytes()) for owner, own in _by_owner(anchors, owners)), NAMED)


def find_shared(named: pa.Table) -> pa.Table:
    """Tells each chunk which of its anchors occur more than once, and which of these are busy."""
    anchors, times = _wide(b"".join(named["anchors"].to_pylist())), _numbers(named["times"], np.uint16)
    row = np.repeat(np.arange(len(named)), [len(a) // NARROW for a in named["anchors"].to_pylist()])
    _, number = np.unique(anchors, return_inverse=True)
    total = np.bincount(number, times)[number]
    chunks = named["chunk"].to_pylist()
    shared = np.flatnonzero(total > 1)
    parts = np.split(shared, np.flatnonzero(np.diff(row[shared])) + 1)
    return _table(((chunks[row[part[0]]], _narrow(anchors[part]), (total[part] > BUSY).tobytes()) for part in parts if len(part)), SHARED)


def ask_owners(docs: pa.Table, shared: pa.Table, owners: int) -> pa.Table:
    """Sends the texts around shared anchors, each with all its places in the chunk."""
    if not len(docs) or not len(shared):
        return _table((), ASKED)
    chunk, (ids, texts) = docs["chunk"][0].as_py(), _texts(docs)
    own = Stretches(_compared(ids, texts))
    anchors, busy = _wide(b"".join(shared["anchors"].to_pylist())), _numbers(shared["busy"], bool)
    order = np.argsort(anchors)
    anchors, busy = anchors[order], busy[order]
    at = np.minimum(np.searchsorted(anchors, own.anchor), len(anchors) - 1)
    there = anchors[at] == own.anchor
    whole, split = np.flatnonzero(there & ~busy[at]), np.flatnonzero(there & busy[at])
    # Of stretches with a busy anchor, each string is a text of its own.
    strings = own.last[split] - own.first[split] + 1
    single = np.repeat(own.first[split] - np.cumsum(strings) + strings, strings) + np.arange(strings.sum())
    places = np.concatenate([own.first[whole], single])
    ends = np.concatenate([own.last[whole], single]) + LENGTH
    numbers: dict[bytes, int] = {}
    number = np.array([numbers.setdefault(own.text[a:b], len(numbers)) for a, b in zip(places.tolist(), ends.tolist())], np.int64)
    keys = np.zeros(len(numbers), np.uint64)
    keys[number[:len(whole)]] = own.anchor[whole]
    alone = np.unique(number[len(whole):])
    known = list(numbers)
    keys[alone] = [xxhash.xxh64_intdigest(known[k]) >> 64 - 8 * NARROW for k in alone.tolist()]

    docs_there = np.array([-1 if doc_id is None else doc_id for doc_id in ids], np.int64)[np.searchsorted(own.edges, places, side="right") - 1]
    order, copies = np.argsort(number, kind="stable"), np.bincount(number, minlength=len(numbers))
    begins, pack = np.cumsum(copies) - copies, zstandard.ZstdCompressor(level=1).compress
    rows = []
    for owner, part in _by_owner(keys, owners):
        texts, times = [known[k] for k in part.tolist()], copies[part]
        at = order[np.repeat(begins[part] - np.cumsum(times) + times, times) + np.arange(times.sum())]
        rows.append((owner, chunk, _narrow(keys[part]), pack(b"".join(texts)), np.array(list(map(len, texts)), np.uint8).tobytes(),
                     times.astype(np.uint32).tobytes(), places[at].astype(np.uint32).tobytes(), docs_there[at].tobytes()))
    return _table(rows, ASKED)


def related(texts: list[bytes]) -> list[bytes]:
    """The texts that may share a string with another one.

    Every string of a text covers the text's middle, so the other one must
    have this middle too.  Many texts are not compared: all may be related.
    """
    if len(texts) > FEW:
        return texts
    return [text for text in texts if any(text[len(text) - LENGTH:LENGTH] in other for other in texts if other is not text)]


def first_documents(texts: dict[bytes, int]) -> dict[bytes, list[int]]:
    """For each string in each text, the smallest document that has it.

    ``texts`` names the first document of each text.  The suffixes of all
    texts are sorted together, so equal strings follow each other.
    """
    if not texts:
        return {}
    joined, edges = b"".join(texts), np.cumsum([0, *map(len, texts)])
    order = np.array(suffix_order(joined), np.int64)
    of = np.searchsorted(edges, order, side="right") - 1
    inside = order + LENGTH <= edges[of + 1]
    order, of = order[inside], of[inside]
    strings = np.lib.stride_tricks.sliding_window_view(np.frombuffer(joined, np.uint8), LENGTH)[order]
    new = np.append(True, (strings[1:] != strings[:-1]).any(axis=1))
    least = np.minimum.reduceat(np.array(list(texts.values()), np.int64)[of], np.flatnonzero(new))
    first = np.zeros(len(joined), np.int64)
    first[order] = least[np.cumsum(new) - 1]
    found = first.tolist()
    return {text: found[start:start + len(text) - LENGTH + 1] for text, start in zip(texts, edges.tolist())}


def answer(asked: pa.Table) -> pa.Table:
    """Tells each chunk the stretches that earlier documents have."""
    firsts: dict[bytes, int] = {}
    by_anchor: dict[int, list[bytes]] = defaultdict(list)
    rows, unpack = [], zstandard.ZstdDecompressor().decompress
    for row in asked.to_pylist():
        copies = np.frombuffer(row["copies"], np.uint32).astype(np.int64)
        places, docs = np.frombuffer(row["places"], np.uint32), np.frombuffer(row["docs"], np.int64)
        anchors = _wide(row["anchors"]).tolist()
        begins = np.cumsum(copies) - copies
        joined, ends = unpack(row["texts"]), np.cumsum(np.frombuffer(row["lengths"], np.uint8), dtype=np.int64).tolist()
        texts = [joined[a:b] for a, b in zip([0, *ends], ends)]
        for anchor, text, doc in zip(anchors, texts, np.minimum.reduceat(docs, begins).tolist()):
            known = firsts.get(text)
            if known is None:
                by_anchor[anchor].append(text)
            if known is None or doc < known:
                firsts[text] = doc
        rows.append((row["chunk"], texts, copies, places, docs))

    # A text without relatives shares its strings with its copies only.
    several: dict[bytes, list[int]] = {}
    batch: dict[bytes, int] = {}
    for texts in by_anchor.values():
        if len(texts) > 1:
            batch |= {text: firsts[text] for text in related(texts)}
            if LENGTH * len(batch) > SORTED:
                several |= first_documents(batch)
                batch = {}
    several |= first_documents(batch)

    out = []
    for chunk, texts, copies, places, docs in rows:
        alone = np.array([text not in several for text in texts])
        least = np.repeat([firsts[text] for text in texts], copies)
        ends = places + np.repeat([len(text) for text in texts], copies)
        later = np.repeat(alone, copies) & (docs > least)
        starts, stops = places[later].tolist(), ends[later].tolist()
        mixed = np.flatnonzero(~np.repeat(alone, copies))
        number = np.repeat(np.arange(len(texts)), copies)
        for k, place, doc in zip(number[mixed].tolist(), places[mixed].tolist(), docs[mixed].tolist()):
            end = -1
            for at, first in enumerate(several[texts[k]], place):
                if first < doc:
                    if at != end:
                        starts.append(at)
                        stops.append(0)
                    end = at + 1
                    stops[-1] = at + LENGTH
        if starts:
            out.append((chunk, np.array(starts, np.uint32).tobytes(), np.array(stops, np.uint32).tobytes()))
    return _table(out, FOUND)


def remove_found(docs: pa.Table, found: pa.Table, with_kept: bool) -> pa.Table:
    """What is left of each document of the chunk."""
    if not len(docs):
        return _table((), KEPT)
    ids, texts = _texts(docs)
    edges = np.cumsum([0, *map(len, _compared(ids, texts))])
    depth = np.zeros(edges[-1] + 1, np.int64)
    if len(found):
        for column, sign in (("starts", 1), ("ends", -1)):
            depth += sign * np.bincount(_numbers(found[column], np.uint32), minlength=len(depth))
    gone = np.cumsum(depth) > 0
    rows = []
    for doc_id, text, start in zip(ids, texts, edges.tolist()):
        own = gone[start:start + len(text)] if doc_id is not None else np.zeros(len(text), bool)
        left = np.frombuffer(text, np.uint8)[~own].tobytes() if own.any() else text
        spans = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())
        rows.append((doc_id, len(text), len(text) - len(left), spans, hashlib.sha256(left).hexdigest(), left if with_kept else None))
    return _table(rows, KEPT)


def remove_repeated(docs: DataFrame, with_kept: bool = False) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for every row of ``docs``.

    Texts are read whole, as UTF-8; a null text is empty.  Strings are judged
    on the input, not on what is left, and never cross documents.  Rows with
    equal ids keep what they share.  Rows without an id are left as they are
    and take nothing from others.  ``with_kept`` adds the remaining bytes,
    which may cut a character.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = int(size // CHUNK) + 1
    owners = chunks // 4 + 1
    dealt = docs.select(F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(chunks)).alias("chunk"), "doc_id", "text")
    dealt = dealt.repartition("chunk")
    named = dealt.groupBy("chunk").applyInArrow(lambda table: name_anchors(table, owners), NAMED_SQL)
    shared = named.groupBy("owner").applyInArrow(find_shared, SHARED_SQL)
    asked = dealt.groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInArrow(
        lambda left, right: ask_owners(left, right, owners), ASKED_SQL)
    found = asked.groupBy("owner").applyInArrow(answer, FOUND_SQL)
    kept = dealt.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(
        lambda left, right: remove_found(left, right, with_kept), KEPT_SQL)
    return kept if with_kept else kept.drop("kept")
