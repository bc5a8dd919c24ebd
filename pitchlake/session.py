"""Where a job keeps its outputs and lineage cuts.

Jobs write into the shared folder that the cluster names in
``spark.checkpoint.dir``, so that every executor reaches the same files and a
lost executor never loses a finished table. Only a local-mode session without
that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh temporary one in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is not set: name a folder that every executor reaches"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pitchlake-"))
    return sc.getCheckpointDir().rstrip("/")


def run_root(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of the job ``name``."""
    return f"{shared_dir(spark)}/pitchlake/{name}-{uuid.uuid4().hex[:12]}"
