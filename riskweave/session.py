"""Spark session and shared-folder helpers.

Jobs that materialise intermediate results (reliable checkpoints, stream
checkpoints, quarantine and state tables) write under the folder named by the
session's ``spark.checkpoint.dir``.  On a cluster that folder must be a shared
file system; only a local-mode session without the setting gets a private
scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "riskweave",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Session with adaptive execution on and the UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses the folder already set on the SparkContext or in
    ``spark.checkpoint.dir``.  When neither is set, a local-mode session gets
    a fresh private folder; any other session must be configured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on HDFS or an object store) before running this job")
    folder = tempfile.mkdtemp(prefix="riskweave-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def job_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
