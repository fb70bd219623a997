import random

import numpy as np
import xxhash

from riskweave.llm import edit_fingerprints, simhash
from riskweave.llm.bit_planes import BitPlanes, link
from tests.llm.conftest import prose


def far(a, b):
    return (int(a, 16) ^ int(b, 16)).bit_count()


def test_planes_find_what_single_comparisons_find():
    draw = random.Random(1)
    codes = ["%016x" % draw.getrandbits(64) for _ in range(100)]
    codes += ["%016x" % (int(code, 16) ^ sum(1 << draw.randrange(64) for _ in range(k % 8))) for k, code in enumerate(codes)]
    planes = BitPlanes(codes)
    for radius in (0, 3, 4, 7):
        for code in codes[:30]:
            near = planes.near(code, radius, planes.all)
            assert [near >> k & 1 for k in range(len(codes))] == [far(code, other) <= radius for other in codes]


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return "%016x" % sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_groups_as_by_all_pairs(odd_documents):
    given = odd_documents.select("doc_id", "text").collect()
    codes = [(row.doc_id, plain_fingerprint(row.text)) for row in given]
    label = {code: code for _, code in codes}
    for _ in label:
        label = {a: min(label[b] for b in label if far(a, b) <= 4) for a in label}
    first = {}
    for doc_id, code in codes:
        if doc_id is not None:
            first[label[code]] = min(doc_id, first.get(label[code], doc_id))
    expected = sorted(((doc_id, code, first.get(label[code])) for doc_id, code in codes), key=str)
    found = simhash.group(simhash.fingerprints(odd_documents).checkpoint()).collect()
    assert sorted(map(tuple, found), key=str) == expected
    kept = simhash.keep_first(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([*set(first.values()), None, None], key=str)


def test_near_links_at_every_distance(spark):
    draw = random.Random(3)
    codes = set()
    for _ in range(300):
        code = draw.getrandbits(64)
        other = code ^ sum(1 << bit for bit in draw.sample(range(64), draw.randrange(1, 7)))
        codes |= {"%016x" % code, "%016x" % other}
    codes = sorted(codes)
    found = simhash.group(spark.createDataFrame(list(enumerate(codes)), "doc_id long, code string")).collect()
    group = {row.code: row.component_id for row in found}
    pairs = [(a, b) for k, a in enumerate(codes) for b in codes[:k] if far(a, b) <= 6]
    assert len(pairs) >= 300
    assert all((group[a] == group[b]) == (far(a, b) <= 4) for a, b in pairs)


def test_no_documents(no_documents):
    assert simhash.group(simhash.fingerprints(no_documents)).count() == simhash.keep_first(no_documents).count() == 0


def test_fingerprints_follow_edits():
    embed = edit_fingerprints.EditEmbedding()
    text = prose(5, 400)
    edited = text[:900] + "x" + text[900:1500] + text[1503:]
    same, again, near, other, empty, none = embed([text, text, edited, prose(6, 400), "", None])
    assert same == again and embed([text]) == [same] and empty == none
    assert edit_fingerprints.likeness(same, again) == 1
    assert edit_fingerprints.likeness(same, near) > 0.7 > 0.3 > edit_fingerprints.likeness(same, other)


def test_pairs_just_near_enough_are_grouped(spark):
    """Made-up fingerprints in pairs that differ in as many bits as a link allows."""
    draw = random.Random(4)
    codes = []
    for _ in range(1000):
        code = draw.getrandbits(256)
        codes += ["%064x" % code, "%064x" % (code ^ sum(1 << bit for bit in draw.sample(range(256), 25)))]
    prints = spark.createDataFrame(list(enumerate(codes)), "doc_id long, fingerprint string")
    group = {row.doc_id: row.group_id for row in edit_fingerprints.near_groups(prints).collect()}
    # All pairs are compared here: only those made above are near.
    rows = np.unpackbits(np.array([list(bytes.fromhex(code)) for code in codes], np.uint8), axis=1).astype(np.float32)
    apart = rows @ (1 - rows.T) + (1 - rows) @ rows.T
    near = {(int(a), int(b)) for a, b in np.argwhere(apart <= 25) if a < b}
    assert len(near) == 1000
    assert sum(group[a] != group[b] for a, b in near) <= 1


def test_near_edits_are_grouped(spark, odd_documents, no_documents):
    prints = edit_fingerprints.add_fingerprints(odd_documents.select("doc_id", "text"), {"text": "fingerprint"}).checkpoint()
    found = {row.doc_id: row.group_id for row in edit_fingerprints.near_groups(prints).collect()}
    assert found[0] == found[1] == found[2] == found[12] == 0
    assert found[9] == 9 and found[4] == found[5] == 4
    assert edit_fingerprints.near_groups(edit_fingerprints.add_fingerprints(
        no_documents.select("doc_id", "text"), {"text": "fingerprint"})).count() == 0


def test_leaving_out_single_fingerprints_changes_no_links():
    draw = random.Random(3)
    for size in (1, 2, 40, 700):
        codes = {f"{draw.getrandbits(256):064x}" for _ in range(size)}
        codes |= {f"{int(code, 16) ^ 1 << draw.randrange(256) ^ 1 << draw.randrange(256):064x}" for code in sorted(codes)[::7] if size > 2}
        assert sorted(edit_fingerprints.link_near(sorted(codes), 25)) == sorted(link(sorted(codes), 25))
