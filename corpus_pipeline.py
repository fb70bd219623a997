"""From raw documents to packed training sequences.

The stages run in order; each reads what the one before it wrote:

1. documents that fail the quality rules go,
2. one document of each group of near duplicates stays,
3. personal data gives way to pseudonyms,
4. documents are repeated or left out until the sources have their target sizes,
5. what is left is cut and packed into sequences of tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm import jobs, mixing, packing, pseudonyms, quality_rules, simhash
from riskweave.session import job_folder


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return simhash.keep_first(docs, shingle=4, radius=4)


def pseudonymous_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with pseudonyms for personal data."""
    return pseudonyms.pseudonymize(docs, jobs.pseudonym_key()).withColumn(
        "n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    return mixing.mix(docs, jobs.SOURCE_WEIGHTS, share=1.5, most=2.0)


def packed_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every piece of every document with its place in a sequence."""
    pieces = packing.token_pieces(docs, jobs.vocabulary("byte_bpe_50k.json"), capacity=2048, end_id=0)
    return packing.pack(pieces, capacity=2048)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("pseudonyms", pseudonymous_documents),
    ("source mix", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; each result is a table in the job's folder."""
    folder, docs = job_folder(spark, "corpus"), jobs.documents(spark, root)
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
