"""Where jobs keep their outputs and stream checkpoints.

Outputs and checkpoints must live on storage every executor can reach. The
cluster names that folder in ``spark.checkpoint.dir``; we read it from the
session and only fall back to a fresh local folder when Spark runs in local
mode with nothing configured (tests and laptops).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (set for local runs)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir appends a per-application folder; use its parent
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(HDFS, S3, ...) so outputs and checkpoints survive executor loss"
        )
    local = tempfile.mkdtemp(prefix="revlens-")
    # the checkpoint folder is a core setting that cannot change at run time; the
    # context's checkpoint directory is what later calls find
    sc.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/revlens/{job}/{uuid.uuid4().hex}"


def stable_dir(spark: SparkSession, job: str, *parts: str) -> str:
    """A folder that stays the same across runs of ``job`` on the same input.

    Used by resumable jobs: a rerun finds what an earlier, interrupted run saved.
    The library version is part of the key, so a new version starts afresh.
    """
    from revlens import __version__

    key = uuid.uuid5(uuid.NAMESPACE_URL, "/".join((__version__,) + parts)).hex
    return f"{shared_dir(spark)}/revlens/{job}/{key}"
