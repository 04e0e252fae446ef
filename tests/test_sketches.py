"""Approximate summaries checked against exact answers computed in pandas."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tarmac import queries as q
from tarmac.operators import sketches
from tarmac.sources.tables import read_table
from tests.conftest import tables_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return tables_dir(request.param)


@pytest.fixture(scope="module")
def pdf(spark, folder):
    return read_table(spark, folder, "flight_records").select(
        "op_unique_carrier", "dep_delay", "tail_num", "origin", "dest"
    ).toPandas()


def _key(v):
    return "<null>" if v is None else v


def _groups(pdf, column):
    return pdf.assign(_k=pdf[column].fillna("<null>")).groupby("_k")


def test_approx_percentiles_within_rank_error(spark, folder, pdf):
    got = {_key(r.op_unique_carrier): r for r in q.approx_delay_percentiles(spark, folder).collect()}
    vals = pdf[pdf.dep_delay.notna()]
    for key, g in _groups(vals, "op_unique_carrier"):
        s = g.dep_delay.sort_values().reset_index(drop=True)
        n = len(s)
        r = got[key]
        assert r.n_values == n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(p * n)
            ranks = s.index[s == v] + 1
            assert len(ranks) > 0, "returned value must be one of the carrier's values"
            lo, hi = ranks.min(), ranks.max()
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_exact_percentiles(spark, folder, pdf):
    got = {_key(r.op_unique_carrier): r for r in q.exact_delay_percentiles(spark, folder).collect()}
    vals = pdf[pdf.dep_delay.notna()]
    for key, g in _groups(vals, "op_unique_carrier"):
        s = g.dep_delay.sort_values().tolist()
        n = len(s)
        for pct, v in ((50, got[key].p50), (90, got[key].p90), (99, got[key].p99)):
            assert v == s[-(-pct * n // 100) - 1]


def test_approx_distinct_tails(spark, folder, pdf):
    got = {_key(r.op_unique_carrier): r for r in q.approx_distinct_tails(spark, folder).collect()}
    rows = pdf[pdf.tail_num.notna()]
    for key, g in _groups(rows, "op_unique_carrier"):
        exact = g.tail_num.nunique()
        assert got[key].n_rows == len(g)
        if exact < 100:
            assert got[key].approx_tails == exact
        else:
            assert abs(got[key].approx_tails - exact) <= 0.05 * exact


def _check_heavy_hitters(out, pdf):
    rows = pdf[pdf.origin.notna() & pdf.dest.notna()]
    n = len(rows)
    exact = rows.groupby(["origin", "dest"]).size()
    got = {(r.origin, r.dest): r.est_rows for r in out.collect()}
    for route, count in exact.items():
        if count >= 0.005 * n:
            assert route in got
        if count < 0.0025 * n:
            assert route not in got
    for route, est in got.items():
        assert abs(est - exact[route]) <= 0.0025 * n


def test_route_heavy_hitters(spark, folder, pdf):
    _check_heavy_hitters(q.route_heavy_hitters(spark, folder), pdf)


def test_route_heavy_hitters_on_skewed_routes(spark):
    # Made-up routes: one route carries a third of all rows, a few others 1%.
    ids = spark.range(30000)
    origin = F.when(F.col("id") % 3 == 0, F.lit("HUB")).otherwise(F.concat(F.lit("A"), (F.col("id") % 97).cast("string")))
    dest = F.when(F.col("id") % 3 == 0, F.lit("DST")).otherwise(F.concat(F.lit("B"), (F.col("id") % 89).cast("string")))
    flights = ids.select(origin.alias("origin"), dest.alias("dest"))
    out = sketches.route_heavy_hitters(flights)
    _check_heavy_hitters(out, flights.toPandas())
    assert ("HUB", "DST") in {(r.origin, r.dest) for r in out.collect()}


def test_sampled_delay_rate_bound(spark, folder, pdf):
    out = q.sampled_delay_rate(spark, folder).collect()
    delayed = (pdf.dep_delay.fillna(0) > 15).astype(int)
    exact = pd.Series(delayed.values, index=pdf.op_unique_carrier.fillna("<null>")).groupby(level=0).mean()
    for r in out:
        p = exact[_key(r.op_unique_carrier)]
        bound = 4 * math.sqrt(p * (1 - p) / r.n_sampled) + 1 / r.n_sampled
        assert abs(r.est_rate / 100 - p) <= bound
