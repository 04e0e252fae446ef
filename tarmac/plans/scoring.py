"""Batch scoring of upcoming flights with a saved late-departure bundle."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tarmac.models.training import score_requests
from tarmac.sources.tables import read_table


def flight_scoring_job(spark: SparkSession, tables_dir: str, model_path: str, out_dir: str) -> DataFrame:
    """Load a saved bundle (feature stages plus classifier), score every
    ``score_requests`` row, write the scores to ``<out_dir>/scores``,
    which must not exist yet, and return the written table."""
    model = PipelineModel.load(model_path)
    scored = score_requests(model, read_table(spark, tables_dir, "score_requests"))
    path = os.path.join(out_dir, "scores")
    scored.write.parquet(path)
    return spark.read.parquet(path)
