"""Batch jobs: report folders, read-back, ingest and incremental refresh."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tarmac import queries as q
from tarmac.operators import cleaning, reports
from tarmac.plans import reporting
from tarmac.sources.csv import new_null_marker, read_flights_csv
from tarmac.sources.schemas import FLIGHT_RECORDS
from tarmac.sources.tables import read_table
from tests.compare import same_rows
from tests.conftest import tables_dir

FOLDER = "sf0.01"


def test_analysis_job_writes_and_replaces(spark):
    out = tempfile.mkdtemp(prefix="analysis-")
    first = {r.report: (r.n_rows, r.path) for r in reporting.analysis_job(spark, tables_dir(FOLDER), out).collect()}
    second = {r.report: (r.n_rows, r.path) for r in reporting.analysis_job(spark, tables_dir(FOLDER), out).collect()}
    assert first == second
    clean = q.clean_flights(spark, tables_dir(FOLDER))
    expected = reporting.analysis_reports(clean)
    for name, (n, path) in second.items():
        back = spark.read.schema(expected[name].schema).option("header", True).csv(path)
        assert back.count() == n
        ok, why = same_rows(back.collect(), expected[name].collect())
        assert ok, f"{name}: {why}"


def test_readback(spark):
    out = tempfile.mkdtemp(prefix="readback-")
    reporting.analysis_job(spark, tables_dir(FOLDER), out)
    folder = os.path.join(out, "top_carriers")
    back = reporting.ordered_top_carriers(
        reporting.report_readback(spark, folder, reporting.REPORT_SCHEMAS["top_carriers"])
    )
    want = q.top_carriers(spark, tables_dir(FOLDER))
    assert [tuple(r) for r in back.orderBy("position").collect()] == [tuple(r) for r in want.orderBy("position").collect()]


def test_readback_missing_folder_is_an_error(spark):
    with pytest.raises(Exception):
        reporting.report_readback(spark, "/nonexistent/tarmac/report", reporting.REPORT_SCHEMAS["top_carriers"]).collect()


def test_readback_header_only_part_gives_no_rows(spark):
    folder = tempfile.mkdtemp(prefix="header-only-")
    with open(os.path.join(folder, "part-00000.csv"), "w") as fh:
        fh.write("position,op_unique_carrier,avg_dep_delay_min,total_delayed_flights\n")
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("ignored\n")
    assert reporting.report_readback(spark, folder, reporting.REPORT_SCHEMAS["top_carriers"]).count() == 0


def test_flight_ingest(spark):
    out = tempfile.mkdtemp(prefix="ingest-")
    flights = read_table(spark, tables_dir("odd"), "flight_records")
    counts = {r.outcome: r.n_rows for r in reporting.flight_ingest(spark, tables_dir("odd"), out).collect()}
    assert sum(counts.values()) == flights.count()
    written = spark.read.parquet(os.path.join(out, "flights"))
    good = cleaning.valid_rows(flights)
    want = cleaning.clean_flights(good)
    assert written.count() == counts["clean"]
    ok, why = same_rows(written.select(*want.columns).collect(), want.collect())
    assert ok, why
    bad = spark.read.parquet(os.path.join(out, "quarantine"))
    assert bad.count() == counts["bad_time"] + counts["missing_key"]
    # A rerun replaces the months it writes instead of appending to them.
    reporting.flight_ingest(spark, tables_dir("odd"), out)
    assert spark.read.parquet(os.path.join(out, "flights")).count() == counts["clean"]


def test_incremental_refresh_equals_full_report_and_is_repeatable(spark):
    flights = read_table(spark, tables_dir(FOLDER), "flight_records")
    state = os.path.join(tempfile.mkdtemp(prefix="refresh-"), "state")
    cutoffs = ["2024-04-01 00:00:00.000000", "2024-09-01 00:00:00.000000", "2030-01-01 00:00:00.000000"]
    reporting.incremental_monthly_refresh(spark, flights, state, cutoffs[0])
    reporting.incremental_monthly_refresh(spark, flights, state, cutoffs[1])
    reporting.incremental_monthly_refresh(spark, flights, state, cutoffs[1])  # repeated run
    final = reporting.incremental_monthly_refresh(spark, flights, state, cutoffs[2])
    want = reports.monthly_delay_trend(flights)
    ok, why = same_rows(final.collect(), want.collect())
    assert ok, why


def test_capped_input_is_the_smallest_keys(spark):
    capped = q.capped_input(spark, tables_dir(FOLDER), n=1000)
    want = read_table(spark, tables_dir(FOLDER), "flight_records").orderBy("flight_id", "loaded_at").limit(1000)
    ok, why = same_rows(capped.collect(), want.collect())
    assert ok, why


def test_unusual_text_survives_reports_and_raw_csv(spark, tmp_path):
    # Carrier codes are made up for the test.
    codes = ["\\N", "", None, 'a"b', 'a\\"', "line\nbreak", "two\r\nlines", " x ", ",", "\\"]
    first = read_table(spark, tables_dir(FOLDER), "flight_records").first().asDict()
    rows = [tuple((first | {"op_unique_carrier": code, "dep_delay": 20.0 + i, "origin": code}).values()) for i, code in enumerate(codes)]
    flights = spark.createDataFrame(rows, FLIGHT_RECORDS)
    written = {row.report: row for row in reporting.write_analysis_reports(flights, f"{tmp_path}/reports").collect()}
    assert written["top_carriers"].n_rows == len(codes)
    back = reporting.report_readback(spark, written["top_carriers"].path, reporting.REPORT_SCHEMAS["top_carriers"])
    assert [row.op_unique_carrier for row in back.orderBy("position").collect()] == codes[::-1]
    text = flights.select(*[F.col(c).cast("string").alias(c) for c in flights.columns])
    text.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{tmp_path}/raw")
    ok, why = same_rows(read_flights_csv(spark, f"{tmp_path}/raw", null_value=new_null_marker(), multi_line=True).collect(), flights.collect())
    assert ok, why


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("n", [1, 1000, 20000])
def test_smallest_rows_is_exact(spark, folder, n):
    from tarmac.operators.common import smallest_rows

    flights = read_table(spark, tables_dir(folder), "flight_records")
    # A tiny sample budget forces the cut-off search to refine itself.
    got = smallest_rows(flights, n, ["flight_id", "loaded_at"], sample_rows=500)
    want = flights.orderBy("flight_id", "loaded_at").limit(n)
    ok, why = same_rows(got.collect(), want.collect())
    assert ok, why


def test_command_line_jobs(spark):
    from tarmac.cli import run

    out = tempfile.mkdtemp(prefix="cli-")
    reports_out = os.path.join(out, "reports")
    assert run(["analysis", "--tables", tables_dir(FOLDER), "--out", reports_out], spark).count() == 4
    assert run(["ingest", "--tables", tables_dir(FOLDER), "--out", os.path.join(out, "ingest")], spark).count() == 3
    q_out = os.path.join(out, "q")
    assert run(["query", "hourly_delays", "--tables", tables_dir(FOLDER), "--out", q_out], spark).count() > 0
    with pytest.raises(SystemExit):
        run(["query", "no_such_query", "--tables", tables_dir(FOLDER), "--out", q_out], spark)
    # The same reports from a CSV export of the table.
    csv_in = os.path.join(out, "flights_csv")
    read_table(spark, tables_dir(FOLDER), "flight_records").write.option("header", True).csv(csv_in)
    from_csv = {r.report: r.n_rows for r in run(["analysis", "--csv", csv_in, "--out", os.path.join(out, "r2")], spark).collect()}
    from_tables = {r.report: r.n_rows for r in run(["analysis", "--tables", tables_dir(FOLDER), "--out", reports_out], spark).collect()}
    assert from_csv == from_tables
    # Score with a saved bundle, and refresh the monthly report.
    bundle = q._saved_logistic_bundle(spark, tables_dir(FOLDER))
    scores = run(["score", "--tables", tables_dir(FOLDER), "--model", bundle, "--out", os.path.join(out, "s")], spark)
    assert scores.count() == read_table(spark, tables_dir(FOLDER), "score_requests").count()
    monthly = run(["refresh", "--tables", tables_dir(FOLDER), "--state", os.path.join(out, "m"),
                   "--cutoff", "2030-01-01 00:00:00.000000"], spark)
    assert monthly.count() == 12
