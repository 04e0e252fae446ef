"""Rare values that reports, sketches and written tables must keep right."""

from __future__ import annotations

import datetime

import pytest

from tarmac import functions
from tarmac.operators import reports, revisions, sketches
from tarmac.plans import reporting
from tarmac.sources.csv import read_csv_report, write_csv_report
from tarmac.sources.schemas import FLIGHT_RECORDS
from tarmac.streaming import jobs


def test_hour_of_the_smallest_integer(spark):
    rows = spark.createDataFrame([("-9223372036854775808",), ("1430",), ("-5",)], "t string")
    assert [r[0] for r in rows.select(functions.hhmm_hour("t")).collect()] == [None, 14, -1]
    sql = functions.flights.hhmm_hour_spark_sql("t")
    assert [r[0] for r in rows.selectExpr(sql).collect()] == [None, 14, -1]


def test_sketch_counts_empty_tail_numbers(spark):
    rows = spark.createDataFrame([("AA", ""), ("AA", "N1"), ("AA", "N2"), ("AA", None)], "op_unique_carrier string, tail_num string")
    assert sketches.approx_distinct_tails(rows).first()["approx_tails"] == 3


@pytest.mark.parametrize("parts", [1, 4])
def test_correlation_of_constant_delays_is_null(spark, parts):
    rows = [("AA", 5.1, float(i)) for i in range(9)] + [("BB", float(i), 2.0 * i) for i in range(9)]
    rows = spark.createDataFrame(rows, "op_unique_carrier string, dep_delay double, arr_delay double").repartition(parts)
    found = {r["op_unique_carrier"]: r["correlation"] for r in reports.arr_dep_delay_correlation(rows).collect()}
    assert found["AA"] is None
    assert found["BB"] == pytest.approx(1.0)


def test_reports_keep_padded_empty_and_missing_text(spark, tmp_path):
    names = [" AA", "BB ", "", None]
    report = spark.createDataFrame([(i, n, 1.5, 2) for i, n in enumerate(names)], reporting.REPORT_SCHEMAS["top_carriers"])
    write_csv_report(report, str(tmp_path / "r"), [report["position"]])
    back = read_csv_report(spark, str(tmp_path / "r"), report.schema).orderBy("position").collect()
    assert [r["op_unique_carrier"] for r in back] == names


def _flights(spark, *rows: dict):
    base = dict.fromkeys(FLIGHT_RECORDS.names) | {
        "flight_id": 1, "fl_date": datetime.date(2024, 1, 5), "fl_num": 7, "op_unique_carrier": "AA", "origin": "AAA", "dest": "BBB",
        "crs_dep_time": "0900", "dep_delay": 20.0, "distance": 400.0, "carrier_delay": 20.0, "loaded_at": datetime.datetime(2024, 1, 7),
    }
    return spark.createDataFrame([tuple((base | row)[name] for name in FLIGHT_RECORDS.names) for row in rows], FLIGHT_RECORDS)


def test_all_four_reports_read_back_as_written(spark, tmp_path):
    flights = _flights(spark, {}, {"flight_id": 2, "op_unique_carrier": "BB", "dep_delay": 5.0}, {"flight_id": 3, "dep_delay": 40.0, "crs_dep_time": None})
    written = reporting.write_analysis_reports(flights, str(tmp_path)).collect()
    tables = {r["report"]: [tuple(x) for x in reporting.report_readback(spark, r["path"], reporting.REPORT_SCHEMAS[r["report"]]).collect()] for r in written}
    assert tables["top_carriers"] == [(1, "AA", 30.0, 2), (2, "BB", 5.0, 1)]
    assert tables["hourly_delays"] == [(None, 1), (9, 1)]
    assert [row[1:3] for row in tables["distance_rate"]] == [(2, 3)]
    assert [row[1] for row in tables["delay_cause_breakdown"]] == [40.0]


def test_repaired_rows_leave_quarantine(spark, tmp_path):
    tables, out = str(tmp_path / "in"), str(tmp_path / "out")
    for time, bad in (("14:30", 1), ("1430", 0)):
        _flights(spark, {"crs_dep_time": time}, {"flight_id": 2}).write.mode("overwrite").parquet(f"{tables}/flight_records.parquet")
        counts = {r["outcome"]: r["n_rows"] for r in reporting.flight_ingest(spark, tables, out).collect()}
        assert counts == {"clean": 2 - bad, "bad_time": bad, "missing_key": 0}
        assert spark.read.schema("reason string").parquet(f"{out}/quarantine").count() == bad


def test_stream_without_bad_rows_reports_zeros(spark, tmp_path):
    source = str(tmp_path / "in")
    _flights(spark, {}).write.parquet(source)
    stream = spark.readStream.schema(FLIGHT_RECORDS).parquet(source)
    for query in jobs.ingest(stream, str(tmp_path / "out"), str(tmp_path / "state"), {"availableNow": True}):
        query.awaitTermination()
    assert {r["outcome"]: r["n_rows"] for r in jobs.ingest_outcomes(spark, str(tmp_path / "out")).collect()} == {"clean": 1, "bad_time": 0, "missing_key": 0}


def test_days_of_a_stream_are_flight_dates_in_any_time_zone(spark, tmp_path):
    source = str(tmp_path / "in")
    for i, day in enumerate((datetime.date(2024, 1, 5), datetime.date(2024, 2, 20))):
        _flights(spark, {"fl_date": day}).write.parquet(f"{source}/{i}")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        stream = spark.readStream.schema(FLIGHT_RECORDS).option("recursiveFileLookup", True).parquet(source)
        jobs.watermark_daily_delays(stream, str(tmp_path / "out"), str(tmp_path / "state"), trigger={"availableNow": True}).awaitTermination()
        found = spark.read.schema("fl_date date").parquet(str(tmp_path / "out")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r["fl_date"] for r in found] == [datetime.date(2024, 1, 5)]


def test_deduplication_sorts_rows_once_and_reads_what_it_needs(spark, tmp_path):
    _flights(spark, {}).write.parquet(str(tmp_path / "f"))
    flights = spark.read.parquet(str(tmp_path / "f"))
    plan = revisions.flight_dedup(flights)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
    plan = revisions.tail_daily_rotations(flights)._jdf.queryExecution().executedPlan().toString()
    assert "nas_delay" not in plan
