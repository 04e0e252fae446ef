"""The delay reports on hand-built edge rows, with their expected values."""

from __future__ import annotations

import pytest

from tarmac.operators import cleaning, reports
from tests.edge_rows import edge_flights


@pytest.fixture(scope="module")
def clean(spark):
    return cleaning.clean_flights(edge_flights(spark))


def test_top_carriers(clean):
    got = [(r.position, r.op_unique_carrier, r.avg_dep_delay_min, r.total_delayed_flights)
           for r in reports.top_carriers(clean).collect()]
    assert got == [(1, "DL", 60.0, 1), (2, "UA", 37.5, 2), (3, "AA", 15.5, 2), (4, None, 1.0, 1)]


def test_hourly_delays(clean):
    got = {r.dep_hour: r.delay_count for r in reports.hourly_delays(clean).collect()}
    assert got == {None: 1, 14: 2, 24: 1}


def test_distance_rate(clean):
    got = {r.distance_group: (r.total_delayed, r.total_flights, r.delay_rate)
           for r in reports.distance_rate(clean).collect()}
    assert got == {
        "Medium Haul (500-2000 mi)": (3, 3, 100.0),
        "Long Haul (> 2000 mi)": (1, 2, 50.0),
        "Short Haul (< 500 mi)": (0, 3, 0.0),
    }


def test_delay_cause_breakdown_counts_winning_minutes_only(clean):
    got = {r.primary_delay_cause: r.total_delay_minutes for r in reports.delay_cause_breakdown(clean).collect()}
    assert got == {"Late Aircraft": 50.0, "Weather": 20.0, "Carrier": 10.0}


def test_cause_share_adds_to_100(clean):
    shares = reports.cause_share(reports.delay_cause_breakdown(clean)).collect()
    assert abs(sum(r.percentage for r in shares) - 100.0) < 1e-9


def test_origin_avg_delay_includes_early_and_missing(spark):
    training = cleaning.training_rows(edge_flights(spark))
    got = {r.origin: r.avg_delay_origin for r in reports.origin_avg_delay(training).collect()}
    assert got == {"ATL": 30.0, "JFK": 8.0, "ORD": 37.5}


def test_origin_enrich_keeps_every_row(spark):
    training = cleaning.training_rows(edge_flights(spark))
    enriched = reports.origin_enrich(training)
    assert enriched.count() == training.count()
    assert enriched.where("avg_delay_origin IS NULL").count() == 0


def test_clean_flights_types_and_fills(clean):
    row = {r.flight_id: r for r in clean.collect()}
    assert row[6].air_time == 120 and row[6].dep_hour is None
    assert row[4].dep_delay == 0.0 and row[4].is_delayed == 0 and row[4].dep_hour == 0
    assert row[5].distance_group == "Long Haul (> 2000 mi)" and row[5].primary_delay_cause == "Carrier"
    assert "fl_num" not in clean.columns and "tail_num" not in clean.columns


def test_report_invariants(spark, clean):
    hourly = sum(r.delay_count for r in reports.hourly_delays(clean).collect())
    rate = reports.distance_rate(clean).collect()
    assert hourly == sum(r.total_delayed for r in rate)
    assert sum(r.total_flights for r in rate) == clean.count()


def test_reports_do_not_depend_on_partitioning(spark):
    from tarmac.sources.tables import read_table
    from tests.compare import same_rows
    from tests.conftest import tables_dir

    flights = read_table(spark, tables_dir("odd"), "flight_records")
    shuffled = flights.repartition(13)
    for build in (
        lambda f: reports.top_carriers(cleaning.clean_flights(f)),
        lambda f: reports.distance_rate(cleaning.clean_flights(f)),
        lambda f: reports.rolling_origin_delay_7d(f),
        lambda f: reports.origin_traffic_share(f),
        lambda f: reports.carrier_on_time_rank(f, read_table(spark, tables_dir("odd"), "carriers")),
    ):
        ok, why = same_rows(build(flights).collect(), build(shuffled).collect())
        assert ok, why
