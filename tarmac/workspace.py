"""Shared work folders for job outputs, models and streaming checkpoints.

Jobs that need somewhere to write (report folders, saved models, stream
checkpoints, lineage cuts) take it from the folder the cluster names in
``spark.checkpoint.dir``, which must be visible to every executor.  Only a
local-mode session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up for local runs if unset."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    path = tempfile.mkdtemp(prefix="tarmac-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` inside the shared folder; Spark makes
    it, on whatever filesystem, when the job writes there."""
    return os.path.join(shared_dir(spark), "tarmac", job, uuid.uuid4().hex)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it.

    Used where a plan is reused by several actions and recomputing it would
    repeat a shuffle; a reliable checkpoint survives losing executors.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
