import hashlib
import random

import pyarrow as pa
import pytest

from riskweave.llm import passages
from riskweave.llm.suffix_order import suffix_order


@pytest.mark.parametrize("letters", ["a", "ab", "abcd"])
def test_suffixes_are_sorted(letters):
    draw = random.Random(letters)
    for size in [0, 1, 2, *(draw.randrange(400) for _ in range(200))]:
        text = "".join(draw.choice(letters) for _ in range(size)).encode()
        assert suffix_order(text) == sorted(range(size), key=lambda at: text[at:])


def brute_force(rows):
    """The expected result, from a dictionary of all strings."""
    first, out = {}, []
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    for doc_id, text in texts:
        for at in range(len(text) - 49 if doc_id is not None else 0):
            first[text[at:at + 50]] = min(doc_id, first.get(text[at:at + 50], doc_id))
    for doc_id, text in texts:
        gone = [False] * len(text)
        for at in range(len(text) - 49 if doc_id is not None else 0):
            if first[text[at:at + 50]] < doc_id:
                gone[at:at + 50] = [True] * 50
        left = bytes(c for c, g in zip(text, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out.append((doc_id, len(text), sum(gone), spans, hashlib.sha256(left).hexdigest()))
    return sorted(out, key=str)


def overlapping_texts(seed):
    """Made-up texts that share passages of 30 to 200 characters."""
    draw = random.Random(seed)
    word = lambda letters: "".join(draw.choice(letters) for _ in range(draw.randrange(30, 200)))
    shared = [word("abcdefgh ") for _ in range(8)] + ["z" * 120]
    return [(draw.randrange(30), "".join(draw.choice(shared) if draw.random() < 0.6 else word("abcdefgh é") for _ in range(4)))
            for _ in range(40)]


@pytest.mark.parametrize("busy", [2, 4000])
def test_busy_anchors_give_the_same_result(monkeypatch, busy):
    monkeypatch.setattr(passages, "BUSY", busy)
    rows = overlapping_texts(busy)
    chunks = [pa.table({"chunk": [k] * len(rows[k::3]), "doc_id": [r[0] for r in rows[k::3]], "text": [r[1] for r in rows[k::3]]})
              for k in range(3)]
    by = lambda table, column: {k: table.take([i for i, v in enumerate(table[column].to_pylist()) if v == k])
                                for k in set(table[column].to_pylist())}
    named = pa.concat_tables([passages.name_anchors(chunk, 2) for chunk in chunks])
    shared = by(pa.concat_tables(map(passages.find_shared, by(named, "owner").values())), "chunk")
    asked = pa.concat_tables([passages.ask_owners(chunk, shared[k], 2) for k, chunk in enumerate(chunks)])
    found = by(pa.concat_tables(map(passages.answer, by(asked, "owner").values())), "chunk")
    kept = [row for k, chunk in enumerate(chunks) for row in
            passages.remove_found(chunk, found.get(k, passages.FOUND.empty_table()), False).drop(["kept"]).to_pylist()]
    assert sorted((tuple(row.values()) for row in kept), key=str) == brute_force(rows)


def test_as_by_brute_force(spark, odd_documents):
    given = odd_documents.select("doc_id", "text").collect()
    assert sorted(map(tuple, passages.remove_repeated(odd_documents).collect()), key=str) == brute_force(given)
    rows = overlapping_texts(0)
    found = passages.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string"), with_kept=True).collect()
    assert sorted((tuple(row)[:5] for row in found), key=str) == brute_force(rows)
    assert all(hashlib.sha256(row.kept).hexdigest() == row.kept_sha256 for row in found)


def test_no_documents(no_documents):
    assert passages.remove_repeated(no_documents).count() == 0
