"""Monthly refresh of the late-departure model that is in use.

A model folder keeps every saved model and a short list of which one was served
when.  A model is listed only once it is saved whole, so a failed save leaves
the earlier one in use.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tarmac.models.features import LABEL, STAGE_INPUTS, fit_feature_stages, model_rows
from tarmac.models.metrics import roc_auc
from tarmac.models.training import for_fits, logistic, score

# One row per change of the served model: its folder and what it learned from.
SERVED_SCHEMA = "version long, folder string, train_rows long, both_labels boolean"

REFRESH_SCHEMA = "model string, train_rows bigint, test_rows bigint, test_auc double, chosen boolean"


def _served(spark: SparkSession, model_dir: str) -> Row | None:
    """The latest entry of the folder's list, None if nothing was served yet."""
    try:
        served = spark.read.schema(SERVED_SCHEMA).parquet(os.path.join(model_dir, "served"))
        return served.orderBy(F.col("version").desc()).first()
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def serve(spark: SparkSession, model: PipelineModel, model_dir: str, train_rows: int, both_labels: bool) -> None:
    """Save a model beside the earlier ones, then make it the served one."""
    last = _served(spark, model_dir)
    folder = os.path.join("models", uuid.uuid4().hex)
    model.write().save(os.path.join(model_dir, folder))
    entry = [(last.version + 1 if last else 1, folder, train_rows, both_labels)]
    spark.createDataFrame(entry, SERVED_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(model_dir, "served"))


def load_served(spark: SparkSession, model_dir: str) -> PipelineModel | None:
    """The model in use, with its feature stages; None if there is none."""
    served = _served(spark, model_dir)
    return served and PipelineModel.load(os.path.join(model_dir, served.folder))


def _fit(rows: DataFrame) -> PipelineModel:
    stages = fit_feature_stages(rows)
    return PipelineModel(stages=[*stages.stages, logistic().fit(stages.transform(rows).select("features", LABEL))])


def refresh_model(flights: DataFrame, model_dir: str) -> DataFrame:
    """Let a new model replace the served one if it predicts the latest month better.

    The new model learns from all months before the latest.  Where the folder has
    no served model yet, one that learned from the months up to two before the
    latest is saved first.  Both score the latest month, the served one as loaded
    from its folder.  Returns a row for each: its training rows, the test rows, its
    ROC area on them and whether it is served from now on.

    The area is NULL when a model's training rows or the test rows have one label
    only.  A tie leaves the served model in place.  A model without any training
    rows can't be saved; without any flights nothing is.  A save that fails raises
    an error.
    """
    spark = flights.sparkSession
    month = F.trunc("fl_date", "month").alias("month")
    rows = for_fits(model_rows(flights).where("fl_date IS NOT NULL").select(*STAGE_INPUTS, "flight_id", LABEL, month))
    try:
        latest = rows.agg(F.max("month")).first()[0]
        test, known = rows.where(F.col("month") == F.lit(latest)), rows.where(F.col("month") < F.lit(latest))
        older = known.where(F.col("month") < F.add_months(F.lit(latest), -1))

        def size(part: DataFrame) -> tuple[int, bool]:
            n, labels = part.agg(F.count(F.lit(1)), F.count_distinct(LABEL)).first()
            return n, labels == 2

        def area(model: PipelineModel) -> float | None:
            return roc_auc(score(model, test).select(LABEL, "raw_score"), "raw_score")

        n_test, testable = size(test)
        if _served(spark, model_dir) is None and (learned := size(older))[0]:
            serve(spark, _fit(older), model_dir, *learned)
        served, (n_new, learnable) = _served(spark, model_dir), size(known)
        new = _fit(known) if n_new else None
        served_area = area(load_served(spark, model_dir)) if served and served.both_labels and testable else None
        new_area = area(new) if learnable and testable else None
        better = new_area is not None and (served_area is None or new_area > served_area)
        if better:
            serve(spark, new, model_dir, n_new, learnable)
    finally:
        rows.unpersist()
    result = [("served", served.train_rows if served else 0, n_test, served_area, not better), ("new", n_new, n_test, new_area, better)]
    return spark.createDataFrame(result, REFRESH_SCHEMA)
