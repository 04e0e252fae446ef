"""Fitting, scoring and saving the late-departure classifiers.

Two classifiers share one set of feature stages fitted on training rows: a
logistic model and a random forest tuned by three-fold cross-validation.
Saved models are bundles (feature stages plus classifier in one
``PipelineModel``) so that reloading them scores raw schedule rows.  Saves
overwrite earlier output and raise on failure.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.flights import SPLIT_CUTOFF
from tarmac.models.features import (
    FEATURE_SLOTS,
    LABEL,
    STAGE_INPUTS,
    fit_unscaled_stages,
    model_rows,
    scale_features,
    scoring_columns,
    test_part,
    train_part,
)
from tarmac.models.metrics import accuracy_and_majority, roc_auc

# The forest grid searched by cross-validation.
FOREST_TREES = [10, 20]
FOREST_DEPTHS = [5, 10]
CV_FOLDS = 3
# Fits that run at the same time on a small training set; see fits_at_once.
CV_PARALLELISM = 4
# Most rows in one part of the training set, which a task holds in memory.
PART_ROWS = 500_000
# Share of the flights that the split puts on the training side.
TRAIN_SHARE = int(SPLIT_CUTOFF, 16) / 16 ** len(SPLIT_CUTOFF)
# With fewer parts for each core than this, every core gets the same number.
EVEN_ROUNDS = 8
SEED = 42


def logistic(max_iter: int = 100) -> LogisticRegression:
    """Binary logistic model: intercept, no regularisation, threshold 0.5."""
    return LogisticRegression(
        featuresCol="features",
        labelCol=LABEL,
        maxIter=max_iter,
        regParam=0.0,
        elasticNetParam=0.0,
        tol=1e-6,
        threshold=0.5,
        fitIntercept=True,
    )


def forest(num_trees: int = 10, max_depth: int = 5) -> RandomForestClassifier:
    """Bootstrapped random forest with Gini impurity and 32 bins."""
    return RandomForestClassifier(
        featuresCol="features",
        labelCol=LABEL,
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=32,
        impurity="gini",
        bootstrap=True,
        seed=SEED,
        # Larger per-pass histogram budget and cached node ids: fewer passes
        # over the data for deep trees, same model definition.
        maxMemoryInMB=512,
        cacheNodeIds=True,
    )


def forest_grid(rf: RandomForestClassifier):
    """The four (trees, depth) combinations, trees varying slowest."""
    return ParamGridBuilder().addGrid(rf.numTrees, FOREST_TREES).addGrid(rf.maxDepth, FOREST_DEPTHS).build()


def with_fold(df: DataFrame, folds: int = CV_FOLDS) -> DataFrame:
    """A fold number from a hash of ``flight_id``: one fold per flight."""
    return df.withColumn("fold", F.pmod(F.xxhash64(F.lit("fold"), "flight_id"), F.lit(folds)).cast("int"))


def fits_at_once(rows: DataFrame, most: int) -> int:
    """How many models to fit on ``rows`` at the same time.

    A fit leaves cores idle between its passes, so on a small set up to ``most``
    overlap.  Once a set has more parts than there are cores, one fit keeps them
    busy; more would only compete for memory, where each holds the rows anew.
    """
    return most if rows.rdd.getNumPartitions() <= rows.sparkSession.sparkContext.defaultParallelism else 1


def cross_validate_forest(train: DataFrame) -> CrossValidatorModel:
    """Mean test-fold AUC of every grid combination, then a refit of the best
    on all training rows (12 fits plus one)."""
    rf = forest()
    cv = CrossValidator(
        estimator=rf,
        estimatorParamMaps=forest_grid(rf),
        evaluator=BinaryClassificationEvaluator(labelCol=LABEL, metricName="areaUnderROC"),
        numFolds=CV_FOLDS,
        foldCol="fold",
        parallelism=fits_at_once(train, CV_PARALLELISM),
        seed=SEED,
    )
    # Only the columns the forest reads are cached per fold.
    return cv.fit(with_fold(train.select("flight_id", "features", LABEL)))


def grid_results(cv_model: CrossValidatorModel) -> list[tuple[int, int, int, float]]:
    """(combo, num_trees, max_depth, mean_auc) per grid combination."""
    est = cv_model.getEstimator()
    out = []
    for i, (params, metric) in enumerate(zip(cv_model.getEstimatorParamMaps(), cv_model.avgMetrics)):
        out.append((i, int(params[est.numTrees]), int(params[est.maxDepth]), float(metric)))
    return out


def best_combo(results: list[tuple[int, int, int, float]]) -> tuple[int, int, int, float]:
    """Highest mean AUC, ties to the lower combination number."""
    return sorted(results, key=lambda r: (-r[3], r[0]))[0]


def score(model, rows: DataFrame) -> DataFrame:
    """Add raw_score, probability of class 1 and the 0/1 prediction."""
    out = model.transform(rows)
    return out.withColumns(
        {
            "raw_score": vector_to_array("rawPrediction")[1],
            "p1": vector_to_array("probability")[1],
        }
    ).withColumn("prediction", F.when(F.col("p1") > 0.5, 1).otherwise(0))


def coefficients_table(spark: SparkSession, model: LogisticRegressionModel) -> DataFrame:
    rows = [("intercept", -1, float(model.intercept))]
    rows += [(name, i, float(c)) for i, (name, c) in enumerate(zip(FEATURE_SLOTS, model.coefficients.toArray()))]
    return spark.createDataFrame(rows, "term string, position int, coefficient double")


def tree_shapes(spark: SparkSession, model: RandomForestClassificationModel) -> DataFrame:
    rows = [(i, int(t.depth), int(t.numNodes)) for i, t in enumerate(model.trees)]
    return spark.createDataFrame(rows, "tree_id int, depth int, n_nodes int")


def importance_table(spark: SparkSession, model: RandomForestClassificationModel) -> DataFrame:
    imp = model.featureImportances.toArray()
    rows = [(i, name, float(imp[i])) for i, name in enumerate(FEATURE_SLOTS)]
    return spark.createDataFrame(rows, "position int, name string, importance double")


@dataclass
class TrainedModels:
    """Everything one training run produces, kept for reuse and reporting."""

    rows: DataFrame
    features: PipelineModel
    train: DataFrame
    test: DataFrame
    logistic: LogisticRegressionModel | None = None
    cv: CrossValidatorModel | None = None
    forest: RandomForestClassificationModel | None = None
    extra: dict = field(default_factory=dict)
    # The persisted tables that train and test come from.
    kept: list[DataFrame] = field(default_factory=list)

    def release(self) -> None:
        for table in self.kept:
            table.unpersist()


def for_fits(rows: DataFrame, expected: float | None = None) -> DataFrame:
    """``rows`` persisted in even parts: one for each core, more for large tables.

    A forest gathers statistics of all its nodes from every part at every
    depth, so many small parts cost more than their rows.  An ``expected``
    number of rows saves counting them.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    parts = max(cores, math.ceil((rows.count() if expected is None else expected) / PART_ROWS))
    if parts < EVEN_ROUNDS * cores:  # else most cores would wait for a few last parts
        parts = cores * math.ceil(parts / cores)
    return rows.repartition(parts, "flight_id").persist(StorageLevel.MEMORY_AND_DISK)


def prepare(flights: DataFrame, fit_on: str = "train", hour_source: str = "hhmm") -> TrainedModels:
    """Model rows, split, feature stages fitted on training rows, and the
    transformed train and test sets (their vectors persisted, as every fit
    rescans them).

    ``fit_on="all"`` fits the feature stages on all model rows instead,
    letting test rows' delays into the origin means; only for comparison.
    """
    rows = model_rows(flights, hour_source)
    # Only what the fits rescan is dealt out anew, so that every core takes part.
    # Counting a table reads no columns; counting its training rows reads most.
    train_rows = for_fits(train_part(rows).select(*STAGE_INPUTS, "flight_id", LABEL), TRAIN_SHARE * flights.count())
    unscaled = fit_unscaled_stages(rows if fit_on == "all" else train_rows, hour_source)
    # Only what fits and scores read is kept.  Vectors are made once, for the
    # scales and the fits alike; scaling them again is cheap.
    vectors = unscaled.transform(train_rows).select("flight_id", LABEL, "features_unscaled").persist(StorageLevel.MEMORY_AND_DISK)
    scaler = scale_features().fit(unscaled.transform(rows) if fit_on == "all" else vectors)
    fitted = PipelineModel(stages=[*unscaled.stages, scaler])
    train = scaler.transform(vectors).select("flight_id", LABEL, "features")
    test = fitted.transform(test_part(rows)).select("flight_id", "loaded_at", LABEL, "features_unscaled", "features").persist(StorageLevel.MEMORY_AND_DISK)
    vectors.count()  # from the kept rows, before they are released
    train_rows.unpersist()
    return TrainedModels(rows=rows, features=fitted, train=train, test=test, kept=[vectors, test])


def fit_logistic(state: TrainedModels, max_iter: int = 100) -> LogisticRegressionModel:
    state.logistic = logistic(max_iter).fit(state.train)
    return state.logistic


def fit_tuned_forest(state: TrainedModels) -> RandomForestClassificationModel:
    state.cv = cross_validate_forest(state.train)
    state.forest = state.cv.bestModel
    return state.forest


def bundle(state: TrainedModels, classifier) -> PipelineModel:
    """Feature stages and a fitted classifier as one reloadable model."""
    return PipelineModel(stages=list(state.features.stages) + [classifier])


def save_model(model, path: str) -> str:
    """Save, replacing earlier output; any failure propagates to the caller."""
    model.write().overwrite().save(path)
    return path


def model_metrics(state: TrainedModels, name: str, model) -> tuple:
    scored = score(model, state.test)
    test_rows, acc, majority = accuracy_and_majority(scored)
    auc = roc_auc(scored, "raw_score", num_bins=0)
    return (name, state.train.count(), test_rows, auc, acc, majority)


def training_job(spark: SparkSession, flights: DataFrame, model_dir: str, state: TrainedModels | None = None) -> DataFrame:
    """Fit, evaluate and save both classifiers.

    Saves ``<model_dir>/logistic`` (feature stages plus logistic model) and
    ``<model_dir>/forest_cv`` (feature stages plus the whole
    cross-validation result: refit best forest and mean AUCs).  Returns one
    metrics row per model.
    """
    state = state or prepare(flights)
    if state.logistic is None:
        fit_logistic(state)
    if state.cv is None:
        fit_tuned_forest(state)
    save_model(bundle(state, state.logistic), os.path.join(model_dir, "logistic"))
    save_model(bundle(state, state.cv), os.path.join(model_dir, "forest_cv"))
    rows = [model_metrics(state, "logistic", state.logistic), model_metrics(state, "forest", state.forest)]
    return spark.createDataFrame(
        rows,
        "model string, train_rows bigint, test_rows bigint, test_auc double, "
        "test_accuracy double, majority_rate double",
    )


def quick_training_job(spark: SparkSession, capped: DataFrame) -> DataFrame:
    """Both classifiers with small fixed settings; hold-out accuracy only."""
    state = prepare(capped)
    try:
        lr = fit_logistic(state, max_iter=10)
        rf = forest(num_trees=10, max_depth=5).fit(state.train)
        input_rows = state.train.count() + state.test.count()
        out = []
        for name, model in (("logistic", lr), ("forest", rf)):
            test_rows, acc, majority = accuracy_and_majority(score(model, state.test))
            out.append((name, input_rows, test_rows, acc, majority))
    finally:
        state.release()
    return spark.createDataFrame(
        out, "model string, input_rows bigint, test_rows bigint, test_accuracy double, majority_rate double"
    )


def score_requests(bundle_model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Score scheduling requests with a saved bundle.

    Requests missing a code, the hour or the distance get NULL probability
    and prediction instead of failing; others get the probability of a
    departure more than 15 minutes late and a 0/1 prediction.
    """
    rows = scoring_columns(requests)
    usable = (
        F.col("op_unique_carrier").isNotNull()
        & F.col("origin").isNotNull()
        & F.col("dest").isNotNull()
        & F.col("dep_hour").isNotNull()
        & F.col("distance").isNotNull()
    )
    scored = bundle_model.transform(rows.withColumn("_usable", usable))
    p1 = F.when(F.col("_usable"), vector_to_array("probability")[1])
    return scored.select("request_id", p1.alias("probability")).withColumn(
        "prediction", F.when(F.col("probability").isNotNull(), F.when(F.col("probability") > 0.5, 1).otherwise(0))
    )
