"""Fold assignment, pseudo-label slices, metrics and the submission writer.

The metric jobs score profile rows with a fixed stand-in rule (follow count
over follow plus fans count), so that the metric code can be checked on the
stored tables independently of any learned model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators import population as pop
from riskweave.operators import validation
from riskweave.session import job_folder
from riskweave.sources.tables import csv_sink, load


def kfold_assign(spark: SparkSession, root: str) -> DataFrame:
    """Each labelled account of the population with its fold 1..10."""
    people = pop.assemble_population(load(spark, root, "account_profiles"), load(spark, root, "score_list"))
    return validation.kfold_assign(people.where(F.col("user_status").isNotNull()), "user")


def semi_batches(spark: SparkSession, root: str) -> DataFrame:
    """Extra pseudo-labelled rows with the fold (1..5) whose training they join."""
    return validation.semi_batches(load(spark, root, "extra_labels"), slices=5)


def _standin_rows(spark, root):
    profiles = load(spark, root, "account_profiles")
    rows = profiles.where(F.col("user_status").isNotNull() & F.col("user").isNotNull())
    f, g = F.col("user_follow_num").cast("double"), F.col("user_fans_num").cast("double")
    score = F.coalesce(F.try_divide(f, f + g + F.lit(1.0)), F.lit(0.0))
    return rows.select("user", "user_status", score.alias("score"),
                       (F.col("user") % 10 + 1).cast("int").alias("fold"))


def fold_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC per fold of stand-in scores against the label."""
    return validation.exact_auc(_standin_rows(spark, root), ["fold"], label="user_status", score="score")


def oof_f1(spark: SparkSession, root: str) -> DataFrame:
    """Pooled positive-class F1 of stand-in scores cut at 0.4."""
    return validation.f1_counts(_standin_rows(spark, root), label="user_status", score="score", cut=0.4)


def _ratio_score():
    f, g = F.col("user_follow_num").cast("double"), F.col("user_fans_num").cast("double")
    return F.coalesce(F.try_divide(f, f + g), F.lit(0.0))


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall and F1 of the stand-in score at cuts 0.05 .. 0.95."""
    rows = load(spark, root, "account_profiles").where(F.col("user_status").isNotNull())
    return validation.threshold_sweep(rows.select("user_status", _ratio_score().alias("score")),
                                      label="user_status", score="score", steps=20)


def write_submission(spark: SparkSession, root: str, out_dir: str | None = None, single_file: bool = False) -> DataFrame:
    """One 0/1 label per listed account from its first list entry, written as
    a headerless ``user,label`` CSV.  ``single_file`` writes it from one task."""
    out_dir = out_dir or job_folder(spark, "write_submission")
    ids = load(spark, root, "score_list")
    profiles = load(spark, root, "account_profiles")
    first = pop.dedup_keep_first(profiles.select("user", "row_seq", "user_follow_num", "user_fans_num"),
                                 "user", "row_seq")
    joined = ids.join(first.select(F.col("user").alias("_pu"), "user_follow_num", "user_fans_num"),
                      ids["user"].eqNullSafe(F.col("_pu")), "left")
    labelled = joined.select("user", "row_seq", (_ratio_score() >= F.lit(0.4)).cast("int").alias("label"))
    result = pop.dedup_keep_first(labelled, "user", "row_seq").select("user", "label")
    csv_sink(result, f"{out_dir}/submission", ["user", "label"], single_file=single_file)
    return spark.read.csv(f"{out_dir}/submission", schema="user bigint, label int", header=False)
