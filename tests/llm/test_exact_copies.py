import hashlib
import random

from riskweave.llm import exact_copies
from riskweave.llm.cuckoo import CuckooIndex


def test_index_follows_a_dictionary():
    """Random additions, changes and deletions, with the index growing several times."""
    pick, index, plain = random.Random(5), CuckooIndex(buckets=2), {}
    digests = [hashlib.sha256(str(k).encode()).digest() for k in range(5000)]
    for step in range(30_000):
        digest = pick.choice(digests)
        if pick.random() < 0.6:
            index.put(digest, step)
            plain[digest] = step
        else:
            assert index.pop(digest) == plain.pop(digest, None)
        if step % 1000 == 0:
            assert all(index.get(digest) == plain.get(digest) for digest in digests)
    assert len(index) == len(plain) and dict(index.items()) == plain


def plain_text(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode()


def test_copies_of_odd_documents(odd_documents, no_documents):
    rows = odd_documents.collect()
    copies = {}
    for row in rows:
        copies.setdefault(plain_text(row.text), []).append(row.doc_id)
    expected = sorted(((row.doc_id, max((i for i in copies[plain_text(row.text)] if i is not None), default=None),
                        len(copies[plain_text(row.text)]), hashlib.sha256(plain_text(row.text)).hexdigest()) for row in rows), key=str)
    found = exact_copies.find_copies(odd_documents).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=str) == expected
    kept = [r for r in found if r.kept]
    assert len(kept) == len(copies) and all(r.doc_id == r.keep_id for r in kept)
    latest = exact_copies.keep_latest(odd_documents)
    assert latest.columns == odd_documents.columns
    assert sorted(str(row.doc_id) for row in latest.collect()) == sorted(str(r.doc_id) for r in kept)
    assert exact_copies.find_copies(no_documents).count() == exact_copies.keep_latest(no_documents).count() == 0


def test_common_texts_and_full_indexes(spark, monkeypatch):
    """Every third document is the same, and the first index can hold only 50 digests."""
    monkeypatch.setattr(exact_copies, "LIVE", 50)
    texts = ["Same" if k % 3 == 0 else f"Text É {k // 2}" for k in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r for r in exact_copies.find_copies(docs).collect()}
    last = {text: k for k, text in enumerate(texts)}
    assert {k: r.keep_id for k, r in found.items()} == {k: last[text] for k, text in enumerate(texts)}
    assert found[0].group_size == 1000 and sum(r.kept for r in found.values()) == len(last)
