"""Jobs that assemble and summarise the population."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators import population as pop
from riskweave.session import job_folder
from riskweave.sources.schemas import SCHEMAS
from riskweave.sources.tables import load


def population(spark: SparkSession, root: str) -> DataFrame:
    return pop.assemble_population(load(spark, root, "account_profiles"), load(spark, root, "score_list"))


def assemble_population(spark: SparkSession, root: str) -> DataFrame:
    """Labelled profile rows stacked with the looked-up score list."""
    return population(spark, root)


def lookup_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Every score-list entry with each of its profile rows, unknown accounts kept."""
    return pop.lookup_profiles(load(spark, root, "score_list"), load(spark, root, "account_profiles"))


def split_by_label(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Training and scoring rows of the population, written as two tables."""
    out_dir = out_dir or job_folder(spark, "split_by_label")
    tagged = pop.split_by_label(population(spark, root)).select(
        "source", "list_seq", "profile_seq", "user", "user_status", "part")
    tagged.where(F.col("part") == "train").write.mode("overwrite").parquet(f"{out_dir}/train")
    tagged.where(F.col("part") == "score").write.mode("overwrite").parquet(f"{out_dir}/score")
    return spark.read.parquet(f"{out_dir}/train").unionByName(spark.read.parquet(f"{out_dir}/score"))


def label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Positive, negative and unlabelled population rows."""
    return pop.label_counts(population(spark, root))


def table_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of the inputs and of the population stages."""
    requests = load(spark, root, "account_requests")
    profiles = load(spark, root, "account_profiles")
    ids = load(spark, root, "score_list")
    people = pop.assemble_population(profiles, ids)
    width = len(people.columns)
    return pop.table_shapes({
        "account_requests": (requests, len(SCHEMAS["account_requests"].fields)),
        "account_profiles": (profiles, len(SCHEMAS["account_profiles"].fields)),
        "score_list": (ids, len(SCHEMAS["score_list"].fields)),
        "population": (people, width),
        "training_rows": (people.where(F.col("user_status").isNotNull()), width),
        "scoring_rows": (people.where(F.col("user_status").isNull()), width),
    })
