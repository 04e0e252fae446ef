"""Physical plan shapes that matter at scale."""

from __future__ import annotations

import pytest

from tarmac import queries as q
from tarmac.operators import cleaning, revisions
from tarmac.sources.tables import read_table
from tests.conftest import tables_dir

FOLDER = "sf0.01"

REPORT_QUERIES = [
    "top_carriers", "hourly_delays", "distance_rate", "delay_cause_breakdown", "cause_share",
    "all_cause_minutes", "monthly_delay_trend", "carrier_month_rates", "route_delay_rates",
    "top_delay_origins", "region_delay_report", "origin_traffic_share", "carrier_hour_counts",
    "arr_dep_delay_correlation", "air_time_profile", "cancellation_summary", "carrier_on_time_rank",
    "rolling_origin_delay_7d", "hub_hourly_profile", "late_loaded_rows", "clean_flights",
    "typed_flights", "data_quality_report", "key_variants", "unknown_airports", "scheduled_hour",
    "flight_dedup", "revision_merge", "duplicate_deliveries", "exact_delay_percentiles",
    "approx_delay_percentiles", "approx_distinct_tails", "tail_daily_rotations",
    "hourly_delay_rate", "carrier_cause_mix", "delay_propagation",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_no_python_in_report_plans(spark, name):
    plan = plan_of(getattr(q, name)(spark, tables_dir(FOLDER)))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"


def test_top_carriers_is_a_distributed_top_k(spark):
    assert "TakeOrderedAndProject" in plan_of(q.top_carriers(spark, tables_dir(FOLDER)))


def test_top_carriers_reads_two_columns(spark):
    plan = plan_of(q.top_carriers(spark, tables_dir(FOLDER)))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert schema.count(":") == 2 and "op_unique_carrier" in schema and "dep_delay" in schema


@pytest.mark.parametrize("name", ["region_delay_report", "carrier_hour_counts", "carrier_on_time_rank"])
def test_reference_lists_are_broadcast(spark, name):
    assert "BroadcastHashJoin" in plan_of(getattr(q, name)(spark, tables_dir(FOLDER)))


def test_dedup_combines_rows_in_one_shuffle(spark):
    flights = read_table(spark, tables_dir(FOLDER), "flight_records")
    plan = plan_of(revisions.flight_dedup(flights))
    assert "partial_max_by" in plan
    assert plan.count("Exchange ") == 1
    merged = plan_of(revisions.revision_merge(flights, read_table(spark, tables_dir(FOLDER), "delay_revisions")))
    for plan in (plan, merged):
        for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in plan


def test_loaded_at_range_reaches_the_scan(spark):
    flights = read_table(spark, tables_dir(FOLDER), "flight_records")
    df = flights.where("loaded_at > timestamp_ntz'2024-03-01 00:00:00' AND loaded_at <= timestamp_ntz'2024-04-01 00:00:00'")
    assert "PushedFilters: [IsNotNull(loaded_at), GreaterThan(loaded_at" in plan_of(df)


def test_origin_enrich_broadcasts_the_lookup(spark):
    training = cleaning.training_rows(read_table(spark, tables_dir(FOLDER), "flight_records"))
    from tarmac.operators import reports

    assert "BroadcastHashJoin" in plan_of(reports.origin_enrich(training))
