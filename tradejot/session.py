"""Where jobs put the tables they write when the caller names no folder.

Jobs that must write (journal batches, quarantine tables, outboxes, stream
checkpoints) take an explicit path. When a caller leaves it out, the job writes
under the shared checkpoint folder the cluster configures in
``spark.checkpoint.dir``, in a fresh sub-folder per run, so that concurrent or
repeated runs never read each other's output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises if the cluster configures none."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a shared folder "
            "(or call sparkContext.setCheckpointDir) before running write jobs."
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run's output of job ``name``."""
    return f"{checkpoint_root(spark)}/tradejot-{name}-{uuid.uuid4().hex}"
