"""Trials of the logistic model: what each may learn from, and known answers."""

from __future__ import annotations

import datetime as dt
from multiprocessing.pool import ThreadPool

import pytest
from pyspark.sql import functions as F

from tarmac import queries as q
from tarmac.models import training, trials
from tarmac.models.training import model_metrics
from tarmac.sources.schemas import FLIGHT_RECORDS
from tarmac.sources.tables import read_table
from tests.conftest import tables_dir


def _flights(spark, rows):
    """Made-up reports from (month, hour, late)."""
    blank = dict.fromkeys(FLIGHT_RECORDS.fieldNames())
    made = [
        blank | {
            "flight_id": i, "fl_date": dt.date(2024, month, 1 + i % 28), "op_unique_carrier": "AA", "fl_num": i, "origin": "JFK",
            "dest": "LAX", "crs_dep_time": f"{hour}00", "dep_delay": 60.0 if late else 0.0, "distance": 300.0, "loaded_at": dt.datetime(2025, 1, 1),
        }
        for i, (month, hour, late) in enumerate(rows)
    ]
    return spark.createDataFrame([tuple(row.values()) for row in made], FLIGHT_RECORDS)


def _month(month):
    """Nine of ten evening flights are late, nine of ten morning flights on time."""
    return [(month, 20, True)] * 9 + [(month, 8, True)] + [(month, 20, False)] + [(month, 8, False)] * 9


def test_walk_forward_known_scores(spark):
    one_label = [(4, 8, False), (4, 20, False)]
    rows = trials.walk_forward_backtest(_flights(spark, _month(1) + _month(2) + one_label)).orderBy("test_month").collect()
    assert [r.test_month for r in rows] == [dt.date(2024, 2, 1), dt.date(2024, 4, 1)]
    assert (rows[0].train_rows, rows[0].test_rows, rows[0].test_accuracy, rows[0].majority_rate) == (20, 20, 0.9, 0.5)
    assert rows[0].test_auc == pytest.approx(0.9)
    assert (rows[1].train_rows, rows[1].test_rows, rows[1].test_auc, rows[1].test_accuracy, rows[1].majority_rate) == (40, 2, None, 0.5, 1.0)


def test_walk_forward_without_two_labels_or_months(spark):
    on_time = [(1, 8, False)] * 3
    row = trials.walk_forward_backtest(_flights(spark, on_time + [(2, 8, True), (2, 9, False)])).first()
    assert (row.train_rows, row.test_rows, row.test_auc, row.test_accuracy, row.majority_rate) == (3, 2, None, None, 0.5)
    assert trials.walk_forward_backtest(_flights(spark, on_time)).count() == 0
    assert trials.walk_forward_backtest(_flights(spark, [])).count() == 0


def test_later_months_change_no_earlier_result(spark):
    flights = read_table(spark, tables_dir("sf0.001"), "flight_records")
    until_april = {r.test_month: r for r in trials.walk_forward_backtest(flights.where("fl_date < '2024-05-01'")).collect()}
    whole = {r.test_month: r for r in trials.walk_forward_backtest(flights).collect()}
    assert len(until_april) == 3 and len(whole) == 11
    for month, row in until_april.items():
        assert (whole[month].train_rows, whole[month].test_rows, whole[month].majority_rate) == (row.train_rows, row.test_rows, row.majority_rate)
        assert whole[month].test_auc == pytest.approx(row.test_auc, abs=1e-3)
        assert whole[month].test_accuracy == pytest.approx(row.test_accuracy, abs=1e-3)


def test_feature_choices_share_rows_and_hold_the_trained_model(spark):
    folder = tables_dir("sf0.01")
    rows = {(r.hour_source, r.fit_on): r for r in q.feature_choice_comparison(spark, folder).collect()}
    assert set(rows) == {("hhmm", "train"), ("hhmm", "all"), ("date", "train"), ("date", "all")}
    assert len({(r.train_rows, r.test_rows, r.majority_rate) for r in rows.values()}) == 1
    state = q._state(spark, folder, logistic=True)
    _, n_train, n_test, auc, accuracy, majority = model_metrics(state, "logistic", state.logistic)
    own = rows["hhmm", "train"]
    assert (own.train_rows, own.test_rows) == (n_train, n_test)
    assert own.majority_rate == pytest.approx(majority)
    assert own.test_auc == pytest.approx(auc, abs=1e-3)
    assert own.test_accuracy == pytest.approx(accuracy, abs=2e-3)
    # Without the hour the model knows less.
    assert rows["date", "train"].test_auc < own.test_auc


def test_feature_choices_without_rows(spark):
    rows = trials.feature_choice_comparison(_flights(spark, [])).where(F.col("test_auc").isNull()).collect()
    assert len(rows) == 4 and {r.train_rows for r in rows} == {0}


def test_large_tables_are_tried_one_model_at_a_time(spark, monkeypatch):
    pools = []

    def pool(size):
        pools.append(size)
        return ThreadPool(size)

    monkeypatch.setattr(trials, "ThreadPool", pool)
    flights = _flights(spark, _month(1) + _month(2))
    cores = spark.sparkContext.defaultParallelism
    for part_rows in (40, max(1, 40 // (cores + 1))):
        monkeypatch.setattr(training, "PART_ROWS", part_rows)
        assert trials.walk_forward_backtest(flights).first().test_accuracy == 0.9
    assert pools == [trials.PARALLEL_FITS, 1]
