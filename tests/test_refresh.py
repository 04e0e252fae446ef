"""The monthly model refresh and restated reports: what is kept and what changes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel

from tarmac.models import refresh
from tarmac.plans import restatements
from tarmac.sources.tables import read_table
from tests.conftest import tables_dir
from tests.test_trials import _flights, _month


def _misleading(month):
    """Like ``_month``, but it is the morning flights that are late."""
    return [(month, 8, True)] * 9 + [(month, 20, True)] + [(month, 8, False)] + [(month, 20, False)] * 9


def _weights(model):
    return model.stages[-1].coefficients.toArray().tolist()


def test_better_model_replaces_the_served_one(spark, tmp_path):
    folder = str(tmp_path / "models")
    rows = _misleading(1) + _month(2) * 3 + _month(3)
    served, new = refresh.refresh_model(_flights(spark, rows), folder).collect()
    assert tuple(served) == ("served", 20, 20, pytest.approx(0.1), False)
    assert tuple(new) == ("new", 80, 20, pytest.approx(0.9), True)
    kept = _weights(refresh.load_served(spark, folder))
    # Repeated, the new model is no better than the one it became, and stays out.
    served, new = refresh.refresh_model(_flights(spark, rows), folder).collect()
    assert served.chosen and not new.chosen and served.train_rows == new.train_rows == 80
    assert _weights(refresh.load_served(spark, folder)) == kept


def test_failed_save_leaves_the_served_model(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "models")
    refresh.refresh_model(_flights(spark, _month(1) + _month(2) + _month(3)), folder)
    kept = _weights(refresh.load_served(spark, folder))

    def no_space(self):
        raise OSError("no space left")

    monkeypatch.setattr(PipelineModel, "write", no_space)
    with pytest.raises(OSError):
        refresh.refresh_model(_flights(spark, _misleading(1) + _misleading(3) * 5 + _misleading(4)), folder)
    assert _weights(refresh.load_served(spark, folder)) == kept


def test_refresh_without_months_or_labels(spark, tmp_path):
    def run(name, rows):
        return [tuple(r) for r in refresh.refresh_model(_flights(spark, rows), str(tmp_path / name)).collect()]

    assert run("none", []) == [("served", 0, 0, None, True), ("new", 0, 0, None, False)]
    assert run("one", _month(1)) == [("served", 0, 20, None, True), ("new", 0, 20, None, False)]
    assert run("two", _month(1) + _month(2)) == [("served", 0, 20, None, False), ("new", 20, 20, pytest.approx(0.9), True)]
    on_time = [(1, 8, False)] * 3
    assert run("label", on_time + _month(2) + _month(3)) == [("served", 3, 20, None, False), ("new", 23, 20, pytest.approx(0.9), True)]
    assert run("test", _month(1) + _month(2) + [(3, 8, False)]) == [("served", 20, 1, None, True), ("new", 40, 1, None, False)]


def test_restated_figures(spark):
    def figures(*rows):
        return spark.createDataFrame(rows, restatements.PUBLICATION_SCHEMA)

    first = figures(("a", "x", 1.0), ("a", None, 2.0), ("a", "gone", 3.0), ("b", "x", 0.1 + 0.2), ("b", "zero", 0.0))
    second = figures(("a", "x", 1.5), ("a", None, 2.0), ("b", "x", 0.3), ("b", "zero", 0.0), ("b", None, 4.0))
    changes = {tuple(r) for r in restatements.restated_figures(first, second).collect()}
    assert changes == {("a", "x", 1.0, 1.5, "changed"), ("a", "gone", 3.0, None, "dropped"), ("b", None, None, 4.0, "added")}


def test_publications_are_kept(spark, tmp_path):
    flights, revisions = (read_table(spark, tables_dir("odd"), name) for name in ("flight_records", "delay_revisions"))
    after_all = str(dt.datetime(2100, 1, 1))
    twice = flights.unionAll(flights), revisions.unionAll(revisions)
    assert restatements.report_restatement_job(*twice, str(tmp_path / "same"), after_all).count() == 0
    first = restatements.published(spark, str(tmp_path / "same"), "first")
    assert first.count() > 0
    with pytest.raises(AnalysisException):
        restatements.publish(first, str(tmp_path / "same"), "first")
