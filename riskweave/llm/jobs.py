"""The corpus jobs: each reads tables under ``root`` and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm import exact_copies, main_text, mixing, packing, passages, pseudonyms, quality_rules, simhash, token_store
from riskweave.session import checkpoint_root, job_folder

#: Weights of the sources in turn, by name.
SOURCE_WEIGHTS = [5, 2, 1]


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key() -> bytes:
    """The secret key from ``PSEUDONYM_KEY``.

    The fallback is public: it keeps trial runs repeatable and protects
    nothing.
    """
    return os.environ.get("PSEUDONYM_KEY", "public trial key").encode()


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def pseudonymized_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents, with pseudonyms for the personal data in their texts."""
    return pseudonyms.pseudonymize(documents(spark, root), pseudonym_key()).withColumn("n_chars", F.length("text").cast("long"))


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the passages that earlier ones have."""
    return passages.remove_repeated(documents(spark, root))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens."""
    pieces = packing.token_pieces(documents(spark, root), vocabulary("byte_bpe_50k.json"), capacity=2048, end_id=0)
    return packing.pack(pieces, capacity=2048)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Each document's text measures and whether it passes the quality rules."""
    checkpoint_root(spark)
    measured = quality_rules.measure(documents(spark, root).select("doc_id", "lang", "source", "text")).select(
        "doc_id", "lang", "source", "_counts.*").checkpoint()
    judged = quality_rules.judge(measured, quality_rules.limits(measured))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as compressed token ids and list what the files hold."""
    folder = job_folder(spark, "tokens")
    token_store.write_tokens(documents(spark, root), vocabulary("word_bpe_49k.json"), folder, end_id=2)
    return token_store.read_index(spark, folder)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract(spark.read.parquet(f"{root}/pages.parquet"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash and the group of near duplicates it belongs to."""
    checkpoint_root(spark)
    codes = simhash.fingerprints(documents(spark, root), shingle=4, seed=42).checkpoint()
    return simhash.group(codes, radius=4).withColumnRenamed("code", "fingerprint")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from each document."""
    planned = mixing.plan_mix(documents(spark, root), SOURCE_WEIGHTS, share=1.5, most=2.0)
    return planned.select("doc_id", "size", "source_size", "target", "taken", "copies")


def equal_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's copies and which of them stays."""
    return exact_copies.find_copies(documents(spark, root))
