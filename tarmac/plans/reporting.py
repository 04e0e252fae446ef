"""Batch jobs that write delay reports and cleaned tables.

Each job takes input and output locations as arguments.  Outputs are
replaced, never appended twice: report folders are overwritten whole,
partitioned tables by the partitions written, and the incremental report
keeps one committed state per run so a failed run can simply be repeated.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tarmac.functions import delayed_flag, filled
from tarmac.functions.flights import FLIGHTS_DERIVED_SQL, FLIGHTS_WITH_CAUSE_SQL
from tarmac.operators.cleaning import clean_flights, with_validation
from tarmac.operators.common import ranked_top, with_rate
from tarmac.operators.reports import (
    CAUSE_SHARE_SQL,
    DISTANCE_RATE_SQL,
    HOURLY_DELAYS_SQL,
    MONTHLY_DELAY_TREND_SQL,
    TOP_CARRIERS_SQL,
    cause_share,
)
from tarmac.operators.revisions import REVISION_MERGE_SQL, revision_merge
from tarmac.sources.csv import read_csv_report, write_csv_report
from tarmac.sources.tables import read_table
from tarmac.workspace import cut_lineage

def report_order(name: str) -> list:
    """Row order of each written analysis report."""
    return {
        "top_carriers": [F.col("position").asc()],
        "hourly_delays": [F.col("dep_hour").asc_nulls_first()],
        "distance_rate": [F.col("delay_rate").desc(), F.col("distance_group").asc()],
        "delay_cause_breakdown": [F.col("total_delay_minutes").desc(), F.col("primary_delay_cause").asc()],
    }[name]

# Declared schemas for reading written reports back.
REPORT_SCHEMAS = {
    "top_carriers": StructType(
        [
            StructField("position", IntegerType()),
            StructField("op_unique_carrier", StringType()),
            StructField("avg_dep_delay_min", DoubleType()),
            StructField("total_delayed_flights", LongType()),
        ]
    ),
    "hourly_delays": StructType([StructField("dep_hour", IntegerType()), StructField("delay_count", LongType())]),
    "distance_rate": StructType(
        [
            StructField("distance_group", StringType()),
            StructField("total_delayed", LongType()),
            StructField("total_flights", LongType()),
            StructField("delay_rate", DoubleType()),
        ]
    ),
    "delay_cause_breakdown": StructType(
        [StructField("primary_delay_cause", StringType()), StructField("total_delay_minutes", DoubleType())]
    ),
}


def report_totals(clean: DataFrame) -> DataFrame:
    """Flights and minutes per combination of all that the four reports group
    by: a few thousand rows, whatever the number of flights."""
    keys = ["op_unique_carrier", "dep_hour", "distance_group", "primary_delay_cause", "is_delayed"]
    return clean.groupBy(*keys, (F.col("dep_delay") > 0).alias("late")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("dep_delay").alias("dep_minutes"), F.sum("max_delay_min").alias("cause_minutes")
    )


def analysis_reports(clean: DataFrame) -> dict[str, DataFrame]:
    """The four delay reports over one cleaned table, keyed by report name.

    The table is read once, into totals that feed all four.
    """
    totals = cut_lineage(report_totals(clean))
    delayed = totals.where("is_delayed = 1")
    carriers = totals.where("late").groupBy("op_unique_carrier").agg(
        (F.sum("dep_minutes") / F.sum("n")).alias("avg_dep_delay_min"), F.sum("n").alias("total_delayed_flights")
    )
    order = [F.col("avg_dep_delay_min").desc(), F.col("op_unique_carrier").asc_nulls_last()]
    groups = totals.groupBy("distance_group").agg(
        F.sum(F.when(F.col("is_delayed") == 1, F.col("n")).otherwise(0)).alias("total_delayed"), F.sum("n").alias("total_flights")
    )
    return {
        "top_carriers": ranked_top(carriers, order, 10),
        "hourly_delays": delayed.groupBy("dep_hour").agg(F.sum("n").alias("delay_count")),
        "distance_rate": with_rate(groups, "total_delayed", "total_flights"),
        "delay_cause_breakdown": delayed.groupBy("primary_delay_cause").agg(F.sum("cause_minutes").alias("total_delay_minutes")),
    }


def write_report(report: DataFrame, path: str, order=None) -> int:
    """Write a report folder (see :func:`tarmac.sources.csv.write_csv_report`)."""
    return write_csv_report(report, path, order)


def analysis_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Clean ``flight_records`` of a table folder once and write the four
    delay reports as CSV under ``out_dir``.

    Returns one row per report: its name, row count and folder.
    """
    return write_analysis_reports(read_table(spark, tables_dir, "flight_records"), out_dir)


def write_analysis_reports(flights: DataFrame, out_dir: str) -> DataFrame:
    """Clean raw flight reports once and write the four delay reports as CSV
    folders ``<out_dir>/<report>``, each replacing its earlier output.
    """
    spark = flights.sparkSession
    written = []
    for name, report in analysis_reports(clean_flights(flights)).items():
        path = os.path.join(out_dir, name)
        written.append((name, write_report(report, path, report_order(name)), path))
    schema = StructType(
        [
            StructField("report", StringType()),
            StructField("n_rows", LongType()),
            StructField("path", StringType()),
        ]
    )
    return spark.createDataFrame(written, schema)


def chart_data(spark: SparkSession, reports_dir: str) -> DataFrame:
    """The values of the four reports' charts in drawing order, from the folders
    that :func:`write_analysis_reports` wrote.

    Charts 1 to 4 show carriers by mean delay, hours in order, haul classes by
    delay rate, and causes by their percentage of all minutes; a NULL label or
    hour comes last among equals.  Raises an error when a folder is missing.
    """
    read = {name: read_csv_report(spark, os.path.join(reports_dir, name), schema) for name, schema in REPORT_SCHEMAS.items()}
    shares = cause_share(read["delay_cause_breakdown"])
    # Chart, label, value, and what the chart's rows fall by.
    charts = [
        (1, read["top_carriers"], "op_unique_carrier", "avg_dep_delay_min", F.col("avg_dep_delay_min")),
        (2, read["hourly_delays"], "dep_hour", "delay_count", -F.col("dep_hour")),
        (3, read["distance_rate"], "distance_group", "delay_rate", F.col("delay_rate")),
        (4, shares, "primary_delay_cause", "percentage", F.col("total_delay_minutes")),
    ]
    rows = [
        report.select(
            F.lit(chart).alias("chart"), F.col(label).cast("string").alias("label"),
            F.col(value).cast("double").alias("value"), falling.cast("double").alias("falling"),
        )
        for chart, report, label, value, falling in charts
    ]
    order = Window.partitionBy("chart").orderBy(F.col("falling").desc_nulls_last(), F.col("label").asc_nulls_last())
    return reduce(DataFrame.unionByName, rows).select("chart", F.row_number().over(order).alias("position"), "label", "value")


def report_readback(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """A written report folder as one table (see :func:`tarmac.sources.csv.read_csv_report`)."""
    return read_csv_report(spark, folder, schema)


def ordered_top_carriers(report: DataFrame) -> DataFrame:
    """Number a top-carriers table by mean delay, then code (NULL last)."""
    order = [F.col("avg_dep_delay_min").desc(), F.col("op_unique_carrier").asc_nulls_last()]
    return report.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"),
        "op_unique_carrier",
        "avg_dep_delay_min",
        "total_delayed_flights",
    )


def flight_ingest(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Validate raw reports, quarantine bad ones and write clean ones by month.

    Clean rows go to ``<out_dir>/flights`` partitioned by ``fl_month``; bad
    rows, unchanged plus ``reason``, to ``<out_dir>/quarantine``, also by
    month.  A run replaces both tables whole, so that no row repaired since
    the last run stays in quarantine.  Returns the rows per outcome.
    """
    validated = with_validation(read_table(spark, tables_dir, "flight_records"))
    bad = validated.where(F.col("reason").isNotNull())
    good = clean_flights(validated.where(F.col("reason").isNull()).drop("reason"))
    (
        bad.withColumn("fl_month", F.month("fl_date"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("fl_month")
        .parquet(os.path.join(out_dir, "quarantine"))
    )
    (
        good.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("fl_month")
        .parquet(os.path.join(out_dir, "flights"))
    )
    return outcome_counts(validated)


def outcome_counts(validated: DataFrame) -> DataFrame:
    """Rows per validation outcome ('clean', 'bad_time', 'missing_key'),
    zero counts included, in one aggregation that reads only the validated
    columns."""
    one = validated.agg(
        F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("clean"),
        F.count(F.when(F.col("reason") == "bad_time", F.lit(1))).alias("bad_time"),
        F.count(F.when(F.col("reason") == "missing_key", F.lit(1))).alias("missing_key"),
    )
    rows = F.array(
        *[F.struct(F.lit(k).alias("outcome"), F.col(k).alias("n_rows")) for k in ("clean", "bad_time", "missing_key")]
    )
    return one.select(F.inline(rows))


# --- incremental monthly report -------------------------------------------

_STATE_COLUMNS = ["fl_month", "n_flights", "n_delayed", "sum_dep_delay"]

# Stored monthly sums; ``run_cutoff`` is the partition of the run that wrote
# them, kept as text (``YYYY-MM-DD HH:MM:SS.ffffff``) so it sorts by time.
STATE_SCHEMA = StructType(
    [
        StructField("fl_month", IntegerType()),
        StructField("n_flights", LongType()),
        StructField("n_delayed", LongType()),
        StructField("sum_dep_delay", DoubleType()),
        StructField("run_cutoff", StringType()),
    ]
)


def cutoff_text(value) -> str:
    """A cut-off time in the fixed, sortable text form the state uses."""
    return value.strftime("%Y-%m-%d %H:%M:%S.%f")


def _read_state(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.schema(STATE_SCHEMA).parquet(state_dir)


def monthly_partials(flights: DataFrame) -> DataFrame:
    """Additive monthly sums: flights, delayed flights, filled delay minutes."""
    return flights.groupBy(F.month("fl_date").alias("fl_month")).agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.sum(delayed_flag()).cast("bigint").alias("n_delayed"),
        F.sum(filled("dep_delay")).alias("sum_dep_delay"),
    )


def monthly_report_from_state(state: DataFrame) -> DataFrame:
    return state.select(
        "fl_month",
        "n_flights",
        "n_delayed",
        (F.lit(100.0) * F.col("n_delayed") / F.col("n_flights")).alias("delay_rate"),
        (F.col("sum_dep_delay") / F.col("n_flights")).alias("avg_dep_delay"),
    )


def _last_cutoff(spark: SparkSession, state_dir: str, before: str) -> str | None:
    """The latest committed run's cut-off earlier than ``before``."""
    try:
        return _read_state(spark, state_dir).where(F.col("run_cutoff") < before).agg(F.max("run_cutoff")).first()[0]
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def incremental_monthly_refresh(
    spark: SparkSession, flights: DataFrame, state_dir: str, cutoff: str
) -> DataFrame:
    """One refresh run: fold reports loaded after the previous cut-off and up
    to ``cutoff`` into the stored monthly sums, and return the report.

    ``cutoff`` is text in :func:`cutoff_text` form.  The state table holds
    one partition per committed run (``run_cutoff``);
    a run reads the newest partition below its own cut-off, adds only the
    new rows (the ``loaded_at`` range is pushed into the scan) and commits
    its own partition.  A failed run commits nothing; repeating a run
    overwrites its partition with the same values.
    """
    prev = _last_cutoff(spark, state_dir, cutoff)
    new_rows = flights.where(F.col("loaded_at") <= F.lit(cutoff).cast("timestamp_ntz"))
    if prev is not None:
        new_rows = new_rows.where(F.col("loaded_at") > F.lit(prev).cast("timestamp_ntz"))
        base = _read_state(spark, state_dir).where(F.col("run_cutoff") == prev).select(*_STATE_COLUMNS)
        parts = base.unionByName(monthly_partials(new_rows))
    else:
        parts = monthly_partials(new_rows)
    state = parts.groupBy("fl_month").agg(
        F.sum("n_flights").cast("bigint").alias("n_flights"),
        F.sum("n_delayed").cast("bigint").alias("n_delayed"),
        F.sum("sum_dep_delay").alias("sum_dep_delay"),
    )
    (
        state.withColumn("run_cutoff", F.lit(cutoff))
        .coalesce(1)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_cutoff")
        .parquet(state_dir)
    )
    stored = _read_state(spark, state_dir).where(F.col("run_cutoff") == cutoff)
    return monthly_report_from_state(stored.select(*_STATE_COLUMNS))


def merged_delay_reports(flights: DataFrame, revisions: DataFrame) -> DataFrame:
    """The four delay reports over the current flight state, as long rows."""
    reports = analysis_reports(clean_flights(revision_merge(flights, revisions)))
    keyed = [
        ("top_carriers", "op_unique_carrier", "avg_dep_delay_min"),
        ("hourly_delays", "dep_hour", "delay_count"),
        ("distance_rate", "distance_group", "delay_rate"),
        ("delay_cause_breakdown", "primary_delay_cause", "total_delay_minutes"),
    ]
    parts = [
        reports[name].select(
            F.lit(name).alias("report"),
            F.col(key).cast("string").alias("group_key"),
            F.col(value).cast("double").alias("value"),
        )
        for name, key, value in keyed
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- reference SQL (DuckDB) for the checks ---------------------------------

MERGED_DELAY_REPORTS_SQL = f"""
WITH f AS ({FLIGHTS_WITH_CAUSE_SQL.replace("FROM flight_records", f"FROM ({REVISION_MERGE_SQL})")}),
top AS (SELECT op_unique_carrier, avg(d_dep) AS v FROM f WHERE d_dep > 0 GROUP BY op_unique_carrier
        ORDER BY v DESC, op_unique_carrier ASC NULLS LAST LIMIT 10)
SELECT 'top_carriers' AS report, op_unique_carrier AS group_key, v AS value FROM top
UNION ALL
SELECT 'hourly_delays', CAST(d_hour AS VARCHAR), CAST(count(*) AS DOUBLE) FROM f WHERE d_delayed = 1 GROUP BY d_hour
UNION ALL
SELECT 'distance_rate', d_group, 100.0 * sum(d_delayed) / count(*) FROM f GROUP BY d_group
UNION ALL
SELECT 'delay_cause_breakdown', d_cause, sum(d_max) FROM f WHERE d_delayed = 1 GROUP BY d_cause
"""

# Rows per validation outcome, zero counts included.
FLIGHT_INGEST_SQL = f"""
WITH v AS (
  SELECT CASE WHEN crs_dep_time IS NOT NULL AND d_hour IS NULL THEN 'bad_time'
              WHEN op_unique_carrier IS NULL OR origin IS NULL OR dest IS NULL THEN 'missing_key'
              ELSE 'clean' END AS outcome
  FROM ({FLIGHTS_DERIVED_SQL})),
o AS (SELECT * FROM (VALUES ('clean'), ('bad_time'), ('missing_key')) t(outcome))
SELECT o.outcome, count(v.outcome) AS n_rows FROM o LEFT JOIN v ON v.outcome = o.outcome GROUP BY o.outcome
"""

# Reading the top-carriers folder back gives the report's own rows.
REPORT_READBACK_SQL = TOP_CARRIERS_SQL

CHART_DATA_SQL = f"""
SELECT 1 AS chart, position, op_unique_carrier AS label, avg_dep_delay_min AS value FROM ({TOP_CARRIERS_SQL})
UNION ALL
SELECT 2, CAST(row_number() OVER (ORDER BY dep_hour NULLS LAST) AS INTEGER), CAST(dep_hour AS VARCHAR), delay_count FROM ({HOURLY_DELAYS_SQL})
UNION ALL
SELECT 3, CAST(row_number() OVER (ORDER BY delay_rate DESC NULLS LAST, distance_group NULLS LAST) AS INTEGER), distance_group, delay_rate
FROM ({DISTANCE_RATE_SQL})
UNION ALL
SELECT 4, CAST(row_number() OVER (ORDER BY total_delay_minutes DESC NULLS LAST, primary_delay_cause NULLS LAST) AS INTEGER),
       primary_delay_cause, percentage
FROM ({CAUSE_SHARE_SQL})
"""

# After a run past the last load, the stored report is the full-table one.
INCREMENTAL_MONTHLY_REFRESH_SQL = MONTHLY_DELAY_TREND_SQL
