"""Token ids on disk, one compressed frame for each document.

Most documents are short, and short texts compress badly by themselves.  All
frames therefore share one zstandard dictionary, trained on the ids of a
sample of documents.  A frame can still be read alone: the table keeps frames
in blocks with the position of every frame, so a reader finds a document by
the block's range of ids and unpacks only its own bytes.

The folder holds two Parquet tables.  ``dictionary`` has the dictionary, its
hash and the byte width of an id.  ``blocks`` has, for each block, its
``part`` and ``block`` number, which together follow the order of
``doc_id``, its lowest and highest id, the dictionary's hash, the joined frames, and for each document
its id, the end of its frame, its number of ids and the ids before it in the
part.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskweave.llm.batches import map_partitions
from riskweave.llm.tokens import ID, text_encoder

BLOCKS = ("part int, block int, first_id long, last_id long, dictionary_sha256 string, frames binary, doc_ids array<long>, ends array<long>, "
          "n_tokens array<long>, before array<long>")
LEVEL = 3


def _pack(ids: bytes, width: int) -> bytes:
    return np.frombuffer(ids, ID).astype(f"<u{width}").tobytes()


def _unpack(packed: bytes, width: int) -> bytes:
    return np.frombuffer(packed, f"<u{width}").astype(ID).tobytes()


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """A dictionary for texts like ``samples``; their first bytes where they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def _sample(docs: DataFrame, documents: int, characters: int) -> list[str]:
    """The starts of about ``documents`` texts, chosen by the hash of their ids."""
    total = docs.count()
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * documents / max(total, documents)))
    return [r[0] for r in chosen.select(F.substring("text", 1, characters)).limit(2 * documents).collect() if r[0]]


def write_tokens(docs: DataFrame, vocabulary: str, folder: str, end_id: int = 2, block_bytes: int = 1 << 20,
                 sample_documents: int = 2000, sample_characters: int = 10_000, dictionary_bytes: int = 64 << 10) -> None:
    """Encode every whole text, append ``end_id`` and write ``folder`` in order of ``doc_id``.

    A null text has the end id alone.  Only the dictionary comes from a
    sample: it changes the size of the frames, never what they hold.
    """
    spark, docs = docs.sparkSession, docs.select("doc_id", "text")
    encode = text_encoder(vocabulary)
    width = 2 if encode.size <= 1 << 16 and end_id < 1 << 16 else 4
    shared = train_dictionary([_pack(encode(text), width) for text in _sample(docs, sample_documents, sample_characters)],
                              dictionary_bytes)
    digest = hashlib.sha256(shared).hexdigest()
    spark.createDataFrame([(bytearray(shared), digest, width)], "dictionary binary, sha256 string, width int") \
        .coalesce(1).write.parquet(f"{folder}/dictionary")
    end = np.array([end_id], ID).tobytes()

    def convert(batches: Iterable[dict[str, list]]) -> Iterator[dict[str, list]]:
        encode = text_encoder(vocabulary)
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(shared))
        part = before = number = size = 0
        frames: list[bytes] = []
        index: list[tuple[int, int, int, int]] = []

        def block() -> dict[str, list]:
            doc_ids, ends, n_tokens, starts = map(list, zip(*index))
            known = [doc_id for doc_id in doc_ids if doc_id is not None]
            return {"part": [part], "block": [number], "first_id": [min(known, default=None)],
                    "last_id": [max(known, default=None)], "dictionary_sha256": [digest], "frames": [b"".join(frames)],
                    "doc_ids": [doc_ids], "ends": [ends], "n_tokens": [n_tokens], "before": [starts]}

        for columns in batches:
            for part, doc_id, text in zip(columns["part"], columns["doc_id"], columns["text"], strict=True):
                ids = encode(text) + end
                frames.append(compressor.compress(_pack(ids, width)))
                size += len(frames[-1])
                index.append((doc_id, size, len(ids) // 4, before))
                before += len(ids) // 4
                if size >= block_bytes:
                    yield block()
                    frames, index, size, number = [], [], 0, number + 1
        if index:
            yield block()

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id())
    map_partitions(ordered, BLOCKS, convert).write.option("compression", "uncompressed").parquet(f"{folder}/blocks")


class FrameReader:
    """Unpacks single frames with the folder's dictionary."""

    def __init__(self, dictionary: bytes, sha256: str, width: int):
        if hashlib.sha256(dictionary).hexdigest() != sha256:
            raise ValueError("the dictionary does not match its hash")
        self.dictionary, self.sha256, self.width = dictionary, sha256, width

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> FrameReader:
        row = spark.read.parquet(f"{folder}/dictionary").first()
        return cls(bytes(row["dictionary"]), row["sha256"], row["width"])

    def frames(self, blocks: Iterable[tuple[str, bytes, list[int]]]) -> Iterator[Iterator[bytes]]:
        """For each block (hash, frames, ends) the ids of its documents as unsigned 32-bit bytes."""
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(self.dictionary))
        for sha256, frames, ends in blocks:
            if sha256 != self.sha256:
                raise ValueError("the block was written with another dictionary")
            yield (_unpack(reader.decompress(frames[a:b]), self.width) for a, b in zip([0, *ends], ends))


def blocks_around(spark: SparkSession, folder: str, doc_id: int) -> DataFrame:
    """The blocks whose range of ids holds ``doc_id``; the files of others are skipped by their statistics."""
    return spark.read.parquet(f"{folder}/blocks").where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))


def read_document(spark: SparkSession, folder: str, doc_id: int) -> np.ndarray | None:
    """The ids of one document; reads its block and unpacks its frame alone."""
    at = F.array_position("doc_ids", F.lit(doc_id).cast("long")).cast("int")
    row = (blocks_around(spark, folder, doc_id).where(F.array_contains("doc_ids", F.lit(doc_id).cast("long")))
           .select("dictionary_sha256", F.element_at("ends", at).alias("end"),
                   F.when(at > 1, F.element_at("ends", F.greatest(at - 1, F.lit(1)))).otherwise(0).alias("start"), "frames")
           .selectExpr("dictionary_sha256", "substring(frames, int(start) + 1, int(end - start)) AS frame").first())
    if row is None:
        return None
    frame = bytes(row["frame"])
    return np.frombuffer(next(next(FrameReader.of(spark, folder).frames([(row[0], frame, [len(frame)])]))), ID)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, from the files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it.  Every frame is
    unpacked for its checksum.
    """
    blocks = spark.read.parquet(f"{folder}/blocks")
    parts = blocks.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)).alias("_ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    parts = parts.select("part", F.coalesce(F.sum("_ids").over(earlier), F.lit(0)).alias("base"))
    reader = FrameReader.of(spark, folder)

    def convert(batches: Iterable[dict[str, list]]) -> Iterator[dict[str, list]]:
        for columns in batches:
            frames = reader.frames(zip(columns["dictionary_sha256"], columns["frames"], columns["ends"], strict=True))
            for own, base, doc_ids, before, n_tokens in zip(frames, *(columns[c] for c in ("base", "doc_ids", "before", "n_tokens"))):
                crcs = [(zlib.crc32(ids), len(ids) // 4) for ids in own]
                if [n for _, n in crcs] != n_tokens:
                    raise ValueError("a frame does not have the number of ids in its index")
                yield {"doc_id": doc_ids, "start": [base + b for b in before], "n_tokens": n_tokens,
                       "ids_crc32": [crc for crc, _ in crcs]}

    joined = blocks.join(parts, "part").select("dictionary_sha256", "frames", "ends", "base", "doc_ids", "before", "n_tokens")
    return map_partitions(joined, "doc_id long, start long, n_tokens long, ids_crc32 long", convert)
