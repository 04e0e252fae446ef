"""Deduplication and correction merge: hand-built cases and laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac import queries as q
from tarmac.operators import revisions
from tarmac.sources.schemas import DELAY_REVISIONS, FLIGHT_RECORDS
from tarmac.sources.tables import read_table
from tests.compare import same_rows
from tests.conftest import tables_dir

D = dt.date(2024, 5, 1)


def t(day, hour=0):
    return dt.datetime(2024, 5, day, hour)


def flight(fid, loaded, dep):
    # Made-up flight report for the tests.
    return (fid, D, "AA", 1, "N1", "AAA", "BBB", "1200", dep, dep, 60.0, 500.0,
            None, None, None, None, None, None, loaded)


def revision(rid, fid, kind, at, dep):
    # Made-up correction for the tests.
    return (rid, fid, kind, at, dep, dep, 1.0, 2.0, 3.0, 4.0, 5.0, None)


@pytest.fixture(scope="module")
def small(spark):
    flights = spark.createDataFrame(
        [
            flight(1, t(2), 10.0), flight(1, t(3), 12.0), flight(1, t(3), 12.0),  # re-report + copy
            flight(2, t(2), 30.0),
            flight(3, t(2), 40.0),
            flight(4, t(10), 50.0),
        ],
        FLIGHT_RECORDS,
    )
    revs = spark.createDataFrame(
        [
            revision(10, 1, " Update ", t(4), 99.0),
            revision(11, 1, "update", t(5), 77.0),
            revision(11, 1, "update", t(5), 77.0),  # redelivered copy
            revision(20, 2, "DELETE", t(4), None),
            revision(30, 3, "update", t(6), 1.0),
            revision(31, 3, "delete", t(6), None),  # same time, larger id wins
            revision(40, 4, "update", t(5), 5.0),  # issued before the report loaded
            revision(50, 9, "update", t(5), 5.0),  # unknown flight
        ],
        DELAY_REVISIONS,
    )
    return flights, revs


def test_dedup_keeps_latest_report(small):
    flights, _ = small
    rows = {r.flight_id: r for r in revisions.flight_dedup(flights).collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert rows[1].dep_delay == 12.0


def test_revision_latest(small):
    _, revs = small
    rows = {r.flight_id: r for r in revisions.revision_latest(revs).collect()}
    assert rows[1].revision_id == 11 and rows[1].n_revisions == 2 and rows[1].change_type == "update"
    assert rows[3].revision_id == 31 and rows[3].change_type == "delete"


def test_revision_merge(small):
    flights, revs = small
    rows = {r.flight_id: r for r in revisions.revision_merge(flights, revs).collect()}
    assert set(rows) == {1, 4}  # 2 and 3 deleted, 9 unknown
    assert rows[1].dep_delay == 77.0 and rows[1].carrier_delay == 1.0
    assert rows[4].dep_delay == 50.0  # revision older than the report


def test_orphans(small):
    flights, revs = small
    assert [r.revision_id for r in revisions.orphan_revisions(revs, flights).collect()] == [50]


def test_rereports(small):
    flights, _ = small
    rows = revisions.rereport_changes(flights).collect()
    assert [(r.flight_id, r.n_reports, r.first_dep_delay, r.last_dep_delay, r.changed) for r in rows] == [
        (1, 2, 10.0, 12.0, True)
    ]
    dup = revisions.duplicate_deliveries(flights).first()
    assert (dup.n_rows, dup.n_flights, dup.n_exact_repeats, dup.n_rereported_flights, dup.n_changed_flights) == (
        6, 4, 1, 1, 1)


def test_laws_on_real_tables(spark):
    folder = tables_dir("odd")
    flights = read_table(spark, folder, "flight_records")
    revs = read_table(spark, folder, "delay_revisions")
    dedup = revisions.flight_dedup(flights)
    assert dedup.count() == flights.select("flight_id").distinct().count()
    ok, why = same_rows(revisions.flight_dedup(dedup).collect(), dedup.collect())
    assert ok, why
    merged = revisions.revision_merge(flights, revs)
    again = revisions.apply_revisions(merged, revisions.revision_latest(revs))
    ok, why = same_rows(again.collect(), merged.collect())
    assert ok, why
    assert merged.groupBy("flight_id").count().where(F.col("count") > 1).count() == 0


def test_merged_reports_cover_four_reports(spark):
    out = q.merged_delay_reports(spark, tables_dir("sf0.01"))
    assert {r.report for r in out.select("report").distinct().collect()} == {
        "top_carriers", "hourly_delays", "distance_rate", "delay_cause_breakdown"}
