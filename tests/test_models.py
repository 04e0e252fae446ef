"""Late-departure models: split laws, fitted state, metrics and persistence.

Models are never pinned to coefficients or trees; the checks are laws that
any correct fit satisfies, plus metrics recomputed independently.
"""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tarmac import queries as q
from tarmac.models import features as feat
from tarmac.models import training
from tarmac.sources.tables import read_table
from tests.conftest import tables_dir

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def folder():
    return tables_dir(FOLDER)


def rank_sum_auc(scores, labels) -> float:
    """Exact ROC area with ties counting half, from average ranks."""
    df = pd.DataFrame({"s": scores, "y": labels})
    ranks = df["s"].rank(method="average")
    pos = int(df["y"].sum())
    neg = len(df) - pos
    return float((ranks[df["y"] == 1].sum() - pos * (pos + 1) / 2) / (pos * neg))


def test_split_is_disjoint_and_complete(spark, folder):
    rows = feat.model_rows(read_table(spark, folder, "flight_records"))
    sizes = {r.split: r for r in q.train_test_split(spark, folder).collect()}
    assert sizes["train"].n_rows + sizes["test"].n_rows == rows.count()
    both = rows.groupBy("flight_id").agg(F.count_distinct("split").alias("k")).where("k > 1")
    assert both.count() == 0
    assert 0.75 < sizes["train"].n_rows / rows.count() < 0.85


def test_category_index_matches_fitted_indexer(spark, folder):
    state = q._state(spark, folder)
    labels = dict(zip(["origin", "dest", "op_unique_carrier"], feat.indexer_of(state.features).labelsArray))
    table = q.category_index(spark, folder).collect()
    for column, values in labels.items():
        got = {r.value: r.idx for r in table if r.column_name == column}
        assert got.pop(None) == len(values)
        assert got == {v: i for i, v in enumerate(values)}


def test_origin_mean_is_fitted_on_training_rows_only(spark, folder):
    flights = read_table(spark, folder, "flight_records")
    base = feat.origin_mean_train_only(feat.model_rows(flights))
    # Give every test flight an absurd delay: the fitted means must not move.
    shifted = flights.withColumn(
        "dep_delay",
        F.when(feat.split_of("flight_id") == "test", F.lit(5000.0)).otherwise(F.col("dep_delay")),
    )
    moved = feat.origin_mean_train_only(feat.model_rows(shifted))
    a = sorted((r.origin or "", r.avg_delay_origin, r.n_train) for r in base.collect())
    b = sorted((r.origin or "", r.avg_delay_origin, r.n_train) for r in moved.collect())
    assert a == b


def test_feature_vectors_use_the_fitted_origin_means(spark, folder):
    means = {r.origin: r.avg_delay_origin for r in q.origin_mean_train_only(spark, folder).collect()}
    state = q._state(spark, folder)
    vec = feat.feature_vectors(state.rows.select("*"), state.features).join(
        state.rows.select("flight_id", "loaded_at", "origin"), ["flight_id", "loaded_at"]
    )
    sample = vec.limit(2000).collect()
    for r in sample:
        want = means.get(r.origin, means[None]) if r.split == "test" else means[r.origin]
        assert math.isclose(r.features[6], want, rel_tol=1e-9, abs_tol=1e-9)


def test_scales_match_the_fitted_scaler(spark, folder):
    state = q._state(spark, folder)
    fitted = next(s for s in state.features.stages if hasattr(s, "std")).std.toArray()
    scales = {r.position: r for r in q.feature_scales(spark, folder).collect()}
    for i, s in enumerate(fitted):
        assert math.isclose(scales[i].std, s, rel_tol=1e-9)
    vec = q.feature_vectors(spark, folder).limit(500).collect()
    scaled = q.scaled_features(spark, folder).limit(500).collect()
    for v, w in zip(vec, scaled):
        assert (v.flight_id, v.loaded_at) == (w.flight_id, w.loaded_at)
        for i in range(7):
            want = 0.0 if fitted[i] == 0 else v.features[i] / fitted[i]
            assert math.isclose(w.scaled[i], want, rel_tol=1e-9, abs_tol=1e-12)


def test_logistic_coefficients_are_finite_and_repeatable(spark, folder):
    terms = q.logistic_delay_model(spark, folder).collect()
    assert [t.term for t in sorted(terms, key=lambda t: t.position)][0] == "intercept"
    assert len(terms) == 8 and all(math.isfinite(t.coefficient) for t in terms)
    again = training.logistic().fit(q._state(spark, folder).train)
    first = {t.position: t.coefficient for t in terms}
    assert math.isclose(again.intercept, first[-1], rel_tol=1e-4)
    for i, c in enumerate(again.coefficients.toArray()):
        assert math.isclose(c, first[i], rel_tol=1e-4, abs_tol=1e-8)


def test_small_forest_shape(spark, folder):
    trees = q.forest_delay_model(spark, folder).collect()
    assert [t.tree_id for t in trees] == list(range(10))
    assert all(t.depth <= 5 and 1 <= t.n_nodes <= 63 for t in trees)


def test_cross_validation_and_best_params(spark, folder):
    grid = q.forest_cross_validation(spark, folder).collect()
    assert [(g.num_trees, g.max_depth) for g in grid] == [(10, 5), (10, 10), (20, 5), (20, 10)]
    assert all(0 <= g.mean_auc <= 1 for g in grid)
    best = q.best_forest_params(spark, folder).first()
    top = max(grid, key=lambda g: (g.mean_auc, -g.combo))
    assert (best.num_trees, best.max_depth, best.best_mean_auc) == (top.num_trees, top.max_depth, top.mean_auc)
    imp = q.forest_feature_importance(spark, folder).collect()
    assert abs(sum(r.importance for r in imp) - 1.0) < 1e-9 and all(r.importance >= 0 for r in imp)


def test_batch_scores(spark, folder):
    scores = q.batch_scores(spark, folder)
    test_rows = q._state(spark, folder).test.count()
    assert scores.count() == 2 * test_rows
    lr = scores.where("model = 'logistic'").toPandas()
    assert ((lr.probability >= 0) & (lr.probability <= 1)).all()
    assert np.allclose(lr.probability, 1 / (1 + np.exp(-lr.raw_score)), rtol=1e-12, atol=1e-15)
    assert ((lr.probability > 0.5).astype(int) == lr.prediction).all()
    rf = scores.where("model = 'forest'").toPandas()
    assert ((rf.probability >= 0) & (rf.probability <= 1)).all()


def test_training_job_and_saved_bundles(spark, folder):
    out = {r.model: r for r in q.training_job(spark, folder).collect()}
    assert set(out) == {"logistic", "forest"}
    for r in out.values():
        assert r.test_auc > 0.55 and 0 <= r.test_accuracy <= 1 and 0.5 <= r.majority_rate <= 1
    model_dir = q._state(spark, folder).extra["model_dir"]
    assert os.path.isdir(os.path.join(model_dir, "logistic")) and os.path.isdir(os.path.join(model_dir, "forest_cv"))
    saved = q.save_logistic_model(spark, folder).first()
    assert saved.n_checked == saved.n_equal == q._state(spark, folder).test.count()
    cv = q.save_cv_model(spark, folder).first()
    assert cv.n_combos == 4 and cv.mean_aucs_equal


def test_scoring_requests(spark, folder):
    scored = q.flight_scoring_job(spark, folder)
    requests = read_table(spark, folder, "score_requests")
    assert scored.count() == requests.count() == scored.select("request_id").distinct().count()
    joined = scored.join(requests, "request_id")
    rows = scored.join(feat.scoring_columns(requests), "request_id").collect()
    for r in rows:
        unusable = None in (r.op_unique_carrier, r.origin, r.dest, r.dep_hour, r.distance)
        if unusable:
            assert r.probability is None and r.prediction is None
        else:
            assert 0 <= r.probability <= 1 and r.prediction == int(r.probability > 0.5)
    # Requests with equal feature inputs get equal probabilities.
    keys = ["op_unique_carrier", "origin", "dest", "distance", "dep_hour", "fl_month"]
    spread = (
        scored.join(feat.scoring_columns(requests), "request_id")
        .where(F.col("probability").isNotNull())
        .groupBy(*keys)
        .agg((F.max("probability") - F.min("probability")).alias("d"))
    )
    assert spread.where("d > 1e-12").count() == 0
    assert joined.count() == requests.count()


def test_quick_training_job(spark, folder):
    out = {r.model: r for r in q.quick_training_job(spark, folder).collect()}
    assert set(out) == {"logistic", "forest"}
    for r in out.values():
        assert r.input_rows <= 200_000 and 0 <= r.test_accuracy <= 1 and r.test_rows > 0


def test_feature_fit_state(spark, folder):
    sizes = {r.stage: r.n_values for r in q.feature_fit_state(spark, folder).collect()}
    index = q.category_index(spark, folder)
    assert sizes["index"] == index.count()
    assert sizes["origin_mean"] == q.origin_mean_train_only(spark, folder).count()
    assert sizes["scale"] == 7


def test_failed_save_raises(spark, folder):
    state = q._state(spark, folder, logistic=True)
    blocker = os.path.join(tempfile.mkdtemp(prefix="blocked-"), "file")
    with open(blocker, "w") as fh:
        fh.write("not a folder\n")
    with pytest.raises(Exception):
        training.save_model(training.bundle(state, state.logistic), os.path.join(blocker, "model"))


def test_fitting_on_all_rows_lets_test_delays_in(spark, folder):
    flights = read_table(spark, folder, "flight_records")
    leaky = training.prepare(flights, fit_on="all")
    try:
        train_only = q._state(spark, folder)
        a = train_only.test.select(vector_to_array("features_unscaled")[6].alias("m"))
        b = leaky.test.select(vector_to_array("features_unscaled")[6].alias("m"))
        assert sorted(r.m for r in a.collect()) != sorted(r.m for r in b.collect())
    finally:
        leaky.release()


def test_origin_means_are_looked_up_by_place(spark):
    rows = [("a", 10.0), ("a", 20.0), ("b", 6.0)]
    train = spark.createDataFrame(
        [("X", origin, "d", 100.0, "0530", datetime.date(2020, 1, 1), delay) for origin, delay in rows],
        "op_unique_carrier string, origin string, dest string, distance double, crs_dep_time string, fl_date date, dep_delay double",
    )
    fitted = feat.fit_feature_stages(train)
    scored = fitted.transform(train.unionByName(train.limit(1).withColumn("origin", F.lit("unseen"))))
    got = {row.origin: row.avg_delay_origin for row in scored.collect()}
    assert (got["a"], got["b"], got["unseen"]) == (15.0, 6.0, 12.0)
    # No search through all origins for every row.
    assert "element_at" not in scored._jdf.queryExecution().optimizedPlan().toString()


def test_training_set_has_one_part_per_core_until_it_is_large(spark, folder, monkeypatch):
    rows = spark.range(1000).withColumnRenamed("id", "flight_id")
    cores = spark.sparkContext.defaultParallelism
    for most, parts in ((1000, cores), (10, max(cores, 100))):
        monkeypatch.setattr(training, "PART_ROWS", most)
        kept = training.for_fits(rows)
        assert kept.rdd.getNumPartitions() == parts
        kept.unpersist()


def test_every_core_gets_the_same_number_of_parts(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(training, "PART_ROWS", 100)
    kept = training.for_fits(spark.range(100 * cores + 1).withColumnRenamed("id", "flight_id"))
    assert kept.rdd.getNumPartitions() == 2 * cores
    kept.unpersist()


def test_large_training_sets_are_fitted_one_model_at_a_time(spark, monkeypatch):
    asked = []

    class Recorder(training.CrossValidator):
        def fit(self, dataset):
            asked.append(self.getParallelism())

    monkeypatch.setattr(training, "CrossValidator", Recorder)
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(100).selectExpr("id AS flight_id", "id AS features", "id % 2 AS is_delayed")
    for parts in (cores, 2 * cores):
        training.cross_validate_forest(rows.repartition(parts))
    assert asked == [training.CV_PARALLELISM, 1]


def test_vectors_are_made_once_for_scales_and_fits(spark, folder, monkeypatch):
    kept = []
    fit = feat.StandardScaler.fit
    monkeypatch.setattr(feat.StandardScaler, "fit", lambda self, rows: kept.append(rows.storageLevel.useMemory) or fit(self, rows))
    state = training.prepare(read_table(spark, folder, "flight_records"))
    assert kept == [True]
    tables = list(state.kept)
    state.release()
    assert not any(table.storageLevel.useMemory for table in tables)
