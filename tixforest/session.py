"""Where jobs keep their files, and how a session is prepared for them."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    On a cluster this is ``spark.checkpoint.dir``, which must name storage every executor can
    reach. Only a local-mode session without that setting gets a fresh temporary folder, so
    that notebooks and tests work without configuration.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    local = tempfile.mkdtemp(prefix="tixforest-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return local


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the work folder, unique to this call."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable place to write."""
    work_dir(spark)

