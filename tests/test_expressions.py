"""Edge cases of the column expressions."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tarmac.functions import (
    decimal_number,
    delayed_flag,
    distance_group,
    distance_miles,
    hhmm_hour,
    primary_cause,
    split_of,
)


def _one_column(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_hhmm_hour(spark):
    cases = {
        "0530": 5, "530": 5, "1430": 14, "5": 0, "-5": -1, "2400": 24, " 915 ": 9,
        "\t1200\n": 12, "+7": 0, "530.0": None, "14:30": None, "": None, "abc": None, None: None,
    }
    df = _one_column(spark, list(cases), "string").select("v", hhmm_hour("v").alias("h"))
    got = {r["v"]: r["h"] for r in df.collect()}
    assert got == cases


def test_decimal_number(spark):
    cases = {"0530": 530.0, "530.0": 530.0, " 12 ": 12.0, "-3.5": -3.5, "14:30": None, "": None,
             "1.5d": None, "inf": None, "NaN": None, "1e400": None, None: None}
    df = _one_column(spark, list(cases), "string").select("v", decimal_number("v").alias("d"))
    got = {r["v"]: r["d"] for r in df.collect()}
    assert got == cases


def test_distance_miles_truncates_toward_zero(spark):
    df = _one_column(spark, [120.9, -12.7, 500.0, float("nan"), None], "double")
    got = [r[0] for r in df.select(distance_miles("v")).collect()]
    assert got == [120, -12, 500, None, None]


def test_delayed_flag_threshold(spark):
    df = _one_column(spark, [15.0, 15.5, 16.0, None, -7.0], "double")
    assert [r[0] for r in df.select(delayed_flag("v")).collect()] == [0, 1, 1, 0, 0]


def test_distance_group_bounds(spark):
    df = _one_column(spark, [499, 500, 1999, 2000, None], "int")
    got = [r[0] for r in df.select(distance_group("v")).collect()]
    assert got == [
        "Short Haul (< 500 mi)",
        "Medium Haul (500-2000 mi)",
        "Medium Haul (500-2000 mi)",
        "Long Haul (> 2000 mi)",
        "Long Haul (> 2000 mi)",
    ]


def test_primary_cause_ties_go_to_earlier_cause(spark):
    rows = [
        (10.0, 10.0, 0.0, 0.0, 0.0),  # carrier/weather tie
        (0.0, 20.0, 20.0, 0.0, 0.0),  # weather/nas tie
        (None, None, None, None, None),  # no cause data
        (0.0, 0.0, 5.0, 0.0, 50.0),
        (1.0, None, 2.0, 3.0, None),  # one column missing
    ]
    schema = "carrier_delay double, weather_delay double, nas_delay double, security_delay double, late_aircraft_delay double"
    df = spark.createDataFrame(rows, schema)
    got = [r[0] for r in df.select(primary_cause()).collect()]
    assert got == ["Carrier", "Weather", "Carrier", "Late Aircraft", "Security"]


def test_split_is_repeatable_and_about_80_percent(spark):
    df = spark.range(20000).select(F.col("id").alias("flight_id"))
    a = df.select("flight_id", split_of().alias("s"))
    b = df.repartition(7).select("flight_id", split_of().alias("s2"))
    joined = a.join(b, "flight_id")
    assert joined.where(F.col("s") != F.col("s2")).count() == 0
    share = a.where(F.col("s") == "train").count() / 20000
    assert math.isclose(share, 0.8, abs_tol=0.02)


def test_hour_rule_as_spark_sql_matches_the_expression(spark):
    from tarmac.functions.flights import hhmm_hour_spark_sql
    from tarmac.sources.tables import read_table
    from tests.conftest import tables_dir

    texts = read_table(spark, tables_dir("odd"), "flight_records").select("crs_dep_time").distinct()
    made_up = spark.createDataFrame([("-5",), ("+7",), ("\t1200\n",), ("99999999999999999999",)], "crs_dep_time string")
    both = texts.unionByName(made_up).select(
        hhmm_hour("crs_dep_time").alias("a"), F.expr(hhmm_hour_spark_sql("crs_dep_time")).alias("b")
    )
    assert both.where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0
