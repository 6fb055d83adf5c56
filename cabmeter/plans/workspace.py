"""Where jobs write their tables, models and reports.

Outputs go under the shared folder the cluster names in
``spark.checkpoint.dir`` (or the context's checkpoint directory), never a
machine-local temporary folder.  Only a local-mode session without that
setting gets a fresh folder of its own, as tests do.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="cabmeter-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job, under the shared folder."""
    return f"{shared_folder(spark)}/cabmeter-runs/{name}-{uuid.uuid4().hex}"
