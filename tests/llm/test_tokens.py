import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskweave.llm import packing, token_store
from riskweave.llm.tokens import text_encoder
from riskweave.session import job_folder


def plain_ids(vocabulary, text, end):
    return [*Tokenizer.from_file(vocabulary).encode(text or "", add_special_tokens=False).ids, end]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_words_change_no_ids(vocabulary, name):
    path, draw = vocabulary.replace("byte_bpe_50k.json", name), random.Random(name)
    pieces = ["the", "don't", "a.", "U.S.", "é", "É!", " ", "　x", "\n", "  ", "\t", "123", "4,5", "'s", "...", "!?", "\U0001f600", "İ", "é",
              "<|endoftext|>", "ﬁ", "​", "x" * 50, "²", "word,", "-", "_", "\x00", "ß.", "́", "中文"]
    texts = [" ".join(draw.choice(pieces) for _ in range(12)) + draw.choice(["", " ", "\n"]) for _ in range(800)]
    encode, tokenizer = text_encoder(path), Tokenizer.from_file(path)
    for text in texts:
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_fullest_fills_as_well_as_any_choice():
    draw = random.Random(1)
    for _ in range(200):
        counts = {n: draw.randrange(1, 4) for n in sorted(draw.sample(range(2, 30), 4), reverse=True)}
        room, sums = draw.randrange(60), {0}
        for n, count in counts.items():
            sums = {s + n * k for s in sums for k in range(count + 1)}
        chosen = packing.fullest(room, counts)
        assert all(k <= counts[n] for n, k in chosen.items())
        assert sum(n * k for n, k in chosen.items()) == max(s for s in sums if s <= room)


def test_packing(odd_documents, no_documents, vocabulary):
    packed = packing.pack(packing.token_pieces(odd_documents, vocabulary, 512, with_ids=True), 512).cache()
    expected = sorted((r.doc_id is None, r.doc_id or 0, plain_ids(vocabulary, r.text, 0)) for r in odd_documents.select("doc_id", "text").collect())
    rows = packed.collect()
    pieces = sorted((r.doc_id is None, r.doc_id or 0, r.start, r.length, r.ids_crc32) for r in rows)
    cut = []
    for missing, doc_id, ids in expected:
        start = 0
        for length in ([len(ids) % 512] if len(ids) > 512 and len(ids) % 512 else []) + ([512] * (len(ids) // 512) if len(ids) > 512 else [len(ids)]):
            cut.append((missing, doc_id, start, length, zlib.crc32(np.array(ids[start:start + length], "<u4").tobytes())))
            start += length
    assert pieces == sorted(cut)
    places = {}
    for row in rows:
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for inside in places.values():
        end = 0
        for offset, length in sorted(inside):
            assert offset == end
            end += length
        assert end <= 512
    assert len(places) <= 1 + -(-sum(r.length for r in rows) // 512)
    assert sum(len(row.ids) for row in packing.sequences(packed).collect()) == sum(r.length for r in rows)
    assert packing.pack(packing.token_pieces(no_documents, vocabulary)).count() == 0


def test_stored_tokens_read_back(spark, odd_documents, no_documents, vocabulary):
    docs = odd_documents.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    folder = job_folder(spark, "tokens")
    token_store.write_tokens(docs, vocabulary, folder, end_id=2, block_bytes=1000)
    start, expected = 0, []
    for row in sorted(docs.select("doc_id", "text").collect()):
        ids = plain_ids(vocabulary, row.text, 2)
        expected.append((row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
        if row.doc_id in (0, 4, 8):
            assert token_store.read_document(spark, folder, row.doc_id).tolist() == ids
    assert sorted(map(tuple, token_store.read_index(spark, folder).collect())) == expected
    assert token_store.read_document(spark, folder, 999) is None
    around = token_store.blocks_around(spark, folder, 8)
    assert 0 < around.count() < spark.read.parquet(f"{folder}/blocks").count()

    everything, nothing = job_folder(spark, "tokens"), job_folder(spark, "tokens")
    token_store.write_tokens(odd_documents, vocabulary, everything)
    assert token_store.read_index(spark, everything).count() == odd_documents.count()
    token_store.write_tokens(no_documents, vocabulary, nothing)
    assert token_store.read_index(spark, nothing).count() == 0
