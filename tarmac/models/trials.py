"""Trials of the logistic late-departure model on rows it hasn't learned from.

One trial follows the calendar: the model learns from past months and scores
the next.  The other compares ways to make the features on one hold-out split.
"""

from __future__ import annotations

from itertools import product
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.models.features import LABEL, STAGE_INPUTS, fit_feature_stages, model_rows, test_part, train_part
from tarmac.models.metrics import accuracy_and_majority, roc_auc
from tarmac.models.training import fits_at_once, for_fits, logistic, score

# Fits that run at the same time on a small table.
PARALLEL_FITS = 4

WALK_FORWARD_SCHEMA = (
    "test_month date, train_rows bigint, test_rows bigint, test_auc double, test_accuracy double, majority_rate double"
)
FEATURE_CHOICE_SCHEMA = (
    "hour_source string, fit_on string, train_rows bigint, test_rows bigint, "
    "test_auc double, test_accuracy double, majority_rate double"
)


def _test_scores(train: DataFrame, test: DataFrame, fit_on: DataFrame, hour_source: str = "hhmm") -> tuple[float | None, float | None]:
    """ROC area and accuracy on ``test`` of a model learned from ``train``, with
    the feature stages fitted on ``fit_on``."""
    stages = fit_feature_stages(fit_on, hour_source)
    # Fit and scores pass over these rows several times; making them is most of the work.
    vectors = stages.transform(train).select("features", LABEL).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = logistic().fit(vectors)
    finally:
        vectors.unpersist()
    scored = score(model, stages.transform(test)).select(LABEL, "raw_score", "prediction").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return roc_auc(scored, "raw_score"), accuracy_and_majority(scored)[1]
    finally:
        scored.unpersist()


def _counts(rows: DataFrame, key: str) -> list:
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("delayed")).orderBy(key).collect()


def _majority(n: int, delayed: int) -> float | None:
    return max(delayed, n - delayed) / n if n else None


def walk_forward_backtest(flights: DataFrame) -> DataFrame:
    """Test the model on each month after learning from all earlier months.

    Feature stages and classifier are fitted anew for every month but the
    first, so later reports never change an earlier month's result.  ROC area
    and accuracy are NULL where the earlier months hold one label only; the
    area also where the tested month does.
    """
    month = F.trunc("fl_date", "month").alias("month")
    rows = for_fits(model_rows(flights).select(*STAGE_INPUTS, "flight_id", LABEL, month))
    months = _counts(rows, "month")

    def trial(i: int) -> tuple:
        tested = months[i]
        n, delayed = (sum(m[name] for m in months[:i]) for name in ("n", "delayed"))
        auc = accuracy = None
        if 0 < delayed < n:
            train = rows.where(F.col("month") < F.lit(tested.month))
            auc, accuracy = _test_scores(train, rows.where(F.col("month") == F.lit(tested.month)), train)
        return tested.month, n, tested.n, auc, accuracy, _majority(tested.n, tested.delayed)

    try:
        with ThreadPool(fits_at_once(rows, PARALLEL_FITS)) as pool:
            results = pool.map(trial, range(1, len(months)), chunksize=1)
    finally:
        rows.unpersist()
    return flights.sparkSession.createDataFrame(results, WALK_FORWARD_SCHEMA)


def feature_choice_comparison(flights: DataFrame) -> DataFrame:
    """Hold-out scores of the model under four ways to make its features.

    The hour comes from the scheduled time (``hhmm``) or from the flight date
    (``date``: 0, as dates have no time of day).  Feature stages are fitted on
    training rows (``train``) or on all rows (``all``), which lets the test
    rows' delays into the origin means.  Rows, split and classifier are the
    same throughout.
    """
    rows = for_fits(model_rows(flights).select(*STAGE_INPUTS, "flight_id", LABEL, "split"))
    parts = {part.split: part for part in _counts(rows, "split")}
    n_train = parts["train"].n if "train" in parts else 0
    n_test, delayed = (parts["test"].n, parts["test"].delayed) if "test" in parts else (0, 0)
    train, test = train_part(rows), test_part(rows)

    def trial(choice: tuple[str, str]) -> tuple:
        hour_source, fit_on = choice
        auc = accuracy = None
        if n_train:
            auc, accuracy = _test_scores(train, test, train if fit_on == "train" else rows, hour_source)
        return hour_source, fit_on, n_train, n_test, auc, accuracy, _majority(n_test, delayed)

    try:
        with ThreadPool(fits_at_once(rows, PARALLEL_FITS)) as pool:
            results = pool.map(trial, product(("hhmm", "date"), ("train", "all")), chunksize=1)
    finally:
        rows.unpersist()
    return flights.sparkSession.createDataFrame(results, FEATURE_CHOICE_SCHEMA)
