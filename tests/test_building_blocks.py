"""Generic operators: casts, fills, filters, CSV round trip, stage factories."""

from __future__ import annotations

import os
import tempfile

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tarmac.models import features as feat
from tarmac.operators import cleaning, reports
from tarmac.sources.csv import read_csv_report, read_flights_csv, write_csv_report
from tarmac.sources.tables import read_table
from tests.compare import same_rows
from tests.conftest import tables_dir


def test_cast_columns(spark):
    df = spark.createDataFrame([("12.7", -12.7), ("x", float("nan")), (None, None)], "t string, d double")
    got = [tuple(r) for r in cleaning.cast_columns(df, {"t": "int", "d": "int"}).collect()]
    assert got == [(12, -12), (None, None), (None, None)]


def test_fill_minutes_replaces_null_and_nan(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (3.0,)], "m double")
    assert [r.m for r in cleaning.fill_minutes(df, ["m"]).collect()] == [0.0, 0.0, 3.0]


def test_filters_drops_and_renames(spark):
    df = spark.createDataFrame(
        [(1, None, "A"), (2, 0.0, None), (3, 16.0, "B"), (4, 5.0, "C")], "flight_id int, dep_delay double, origin string"
    )
    assert [r.flight_id for r in cleaning.filter_late(df).collect()] == [3, 4]
    assert [r.flight_id for r in cleaning.drop_null_keys(df, ["origin"]).collect()] == [1, 3, 4]
    labelled = df.withColumn("is_delayed", cleaning.delayed_flag())
    assert [r.flight_id for r in cleaning.filter_delayed(labelled).collect()] == [3]
    assert cleaning.drop_columns(df, ["origin", "absent"]).columns == ["flight_id", "dep_delay"]
    assert cleaning.rename_columns(df, {"dep_delay": "DEP_DELAY"}).columns == ["flight_id", "DEP_DELAY", "origin"]


def test_flight_csv_round_trip(spark):
    flights = read_table(spark, tables_dir("odd"), "flight_records")
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "flights")
    # Upper-case headers, as the source system writes them.
    (
        flights.toDF(*[c.upper() for c in flights.columns])
        .write.option("header", True)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "\\N")
        .csv(folder)
    )
    back = read_flights_csv(spark, folder, null_value="\\N")
    assert back.columns == flights.columns
    ok, why = same_rows(back.collect(), flights.collect())
    assert ok, why
    inferred = read_flights_csv(spark, folder, infer=True, null_value="\\N")
    assert inferred.columns == flights.columns and inferred.count() == flights.count()


def test_report_csv_round_trip_and_overwrite(spark):
    report = spark.createDataFrame([("b", 2.0), ("a", None), ("c", 1.0)], "k string, v double")
    folder = os.path.join(tempfile.mkdtemp(prefix="report-"), "r")
    assert write_csv_report(report, folder) == 3
    assert write_csv_report(report.limit(1), folder) == 1  # replaced, not appended
    back = read_csv_report(spark, folder, report.schema)
    assert back.count() == 1
    ordered = reports.sort_report(report, "v", descending=True, tiebreak="k").collect()
    assert [r.k for r in ordered] == ["b", "c", "a"]


def test_index_categories_small_case(spark):
    train = spark.createDataFrame([("b",), ("b",), ("c",), ("a",), (None,)], "origin string")
    model = Pipeline(stages=[feat.index_categories(["origin"])]).fit(train)
    test = spark.createDataFrame([("b",), ("a",), ("c",), ("z",), (None,)], "origin string")
    assert [r.origin_idx for r in model.transform(test).collect()] == [0.0, 1.0, 2.0, 3.0, 3.0]


def test_constant_slot_scales_to_zero(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (4.0, 5.0)], "a double, b double")
    stages = Pipeline(stages=[feat.assemble_features(["a", "b"]), feat.scale_features()]).fit(df)
    scaled = [r[0] for r in stages.transform(df).select(vector_to_array("features")).collect()]
    assert all(row[1] == 0.0 for row in scaled)


def test_random_split_is_disjoint_and_complete(spark):
    rows = feat.model_rows(read_table(spark, tables_dir("sf0.01"), "flight_records")).withColumn(
        "k", F.monotonically_increasing_id()
    ).cache()
    train, test = feat.random_split(rows)
    assert train.count() + test.count() == rows.count()
    assert train.join(test, "k").count() == 0
    rows.unpersist()


def test_hour_from_date_is_zero(spark):
    rows = feat.model_rows(read_table(spark, tables_dir("sf0.01"), "flight_records"), hour_source="date")
    assert rows.agg(F.max("dep_hour")).first()[0] == 0


def test_csv_text_comes_back_unchanged(spark):
    # Rows made up for this test.
    texts = ["0530", " 915 ", "", None, 'say "late"', "a,b", "two\nlines", "Zürich", "back\\slash"]
    rows = spark.createDataFrame([(str(i), t, "soon" if i else "5") for i, t in enumerate(texts)], "FLIGHT_ID string, Crs_Dep_Time string, fl_num string")
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-text-"), "flights")
    exact = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}
    rows.repartition(3).write.options(**exact).option("header", True).csv(folder)
    back = read_flights_csv(spark, folder, null_value="\\N", multi_line=True)
    got = {r.flight_id: (r.crs_dep_time, r.fl_num) for r in back.collect()}
    assert got == {i: (t, None if i else 5) for i, t in enumerate(texts)}
