"""Typing, cleaning, labelling and validation of raw flight reports.

Two cleaning profiles exist because the reports and the models need
different things: the reports keep every row (NULL codes are groups of their
own) and fill missing minutes with 0, while model training keeps only rows
whose carrier, origin and destination are known.  Every operator keeps
repeated rows; deduplication is a separate, explicit step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import (
    date_hour,
    date_month,
    decimal_number,
    delayed_flag,
    distance_group,
    distance_miles,
    filled,
    hhmm_hour,
    max_cause_minutes,
    primary_cause,
)
from tarmac.functions.flights import FLIGHTS_WITH_CAUSE_SQL
from tarmac.sources.schemas import CAUSE_COLUMNS

# Identifier and cancellation columns the delay reports do not use.
REPORT_DROPPED_COLUMNS = ["fl_num", "tail_num", "cancellation_code"]

# Codes a training row must have.
KEY_COLUMNS = ["op_unique_carrier", "origin", "dest"]


# --- generic building blocks ------------------------------------------------


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns to new types; malformed values become NULL, not errors.

    Text and doubles cast to whole-number types truncate toward zero.
    """
    out = {}
    for name, dtype in types.items():
        c = F.col(name)
        if dtype in ("int", "bigint", "smallint", "tinyint") and dict(df.dtypes)[name] == "string":
            c = decimal_number(c)  # "12.7" -> 12.7 -> 12
        out[name] = c.try_cast(dtype)
    return df.withColumns(out)


def drop_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Remove columns; names the table lacks are ignored."""
    return df.drop(*columns)


def fill_minutes(df: DataFrame, columns: list[str], value: float = 0.0) -> DataFrame:
    """Read missing minutes (NULL or NaN) in ``columns`` as ``value``."""
    return df.withColumns(
        {c: F.when(F.col(c).isNull() | F.isnan(c), F.lit(value)).otherwise(F.col(c)) for c in columns}
    )


def drop_null_keys(df: DataFrame, columns: list[str] = KEY_COLUMNS) -> DataFrame:
    """Remove rows where any of ``columns`` is NULL."""
    return df.dropna(how="any", subset=columns)


def filter_late(df: DataFrame, minutes: float = 0) -> DataFrame:
    """Rows whose departure delay, NULL read as 0, is above ``minutes``."""
    return df.where(filled("dep_delay") > F.lit(minutes))


def filter_delayed(df: DataFrame, label: str = "is_delayed") -> DataFrame:
    """Rows whose late-departure label is 1."""
    return df.where(F.col(label) == 1)


def rename_columns(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """Give columns new names, e.g. report names for aggregate columns."""
    return df.withColumnsRenamed(names)


# --- flight-report profiles ------------------------------------------------


def typed_flights(flights: DataFrame) -> DataFrame:
    """Give raw reports their analysis types.

    ``crs_dep_time`` becomes a double (NULL unless the trimmed text is a
    finite decimal number); ``distance`` and ``air_time`` become whole ints,
    truncated toward zero.  Row count and column order are unchanged.
    """
    return flights.withColumns(
        {
            "crs_dep_time": decimal_number("crs_dep_time"),
            "air_time": distance_miles("air_time"),
            "distance": distance_miles("distance"),
        }
    )


def clean_flights(flights: DataFrame) -> DataFrame:
    """Clean reports for the delay reports, keeping every row.

    Drops identifier columns, fills missing minutes with 0, truncates
    distance and air time, and adds the label, hour, month, haul class and
    primary delay cause.  Codes are left exactly as delivered.
    """
    causes = [c for c, _ in CAUSE_COLUMNS]
    return flights.select(
        "flight_id",
        "fl_date",
        "op_unique_carrier",
        "origin",
        "dest",
        "crs_dep_time",
        filled("dep_delay").alias("dep_delay"),
        filled("arr_delay").alias("arr_delay"),
        distance_miles("air_time").alias("air_time"),
        distance_miles("distance").alias("distance"),
        *[filled(c).alias(c) for c in causes],
        "loaded_at",
        delayed_flag("dep_delay").alias("is_delayed"),
        hhmm_hour("crs_dep_time").alias("dep_hour"),
        F.month("fl_date").alias("fl_month"),
        distance_group(distance_miles("distance")).alias("distance_group"),
        max_cause_minutes().alias("max_delay_min"),
        primary_cause().alias("primary_delay_cause"),
    )


def training_rows(flights: DataFrame, hour_source: str = "hhmm", keep: tuple[str, ...] = ()) -> DataFrame:
    """Labelled rows usable for model training: all three codes known.

    Empty or padded codes are kept as delivered; only NULL codes drop a row.
    ``dep_hour`` comes from the scheduled HHMM time; ``hour_source="date"``
    takes the hour of ``fl_date`` instead (0 for a plain date).  ``keep``
    names raw columns to carry along.
    """
    hour = date_hour("fl_date") if hour_source == "date" else hhmm_hour("crs_dep_time")
    return drop_null_keys(flights).select(
        "flight_id",
        "loaded_at",
        "fl_date",
        "op_unique_carrier",
        "origin",
        "dest",
        "distance",
        hour.alias("dep_hour"),
        date_month("fl_date").alias("fl_month"),
        filled("dep_delay").alias("dep_delay"),
        delayed_flag("dep_delay").alias("is_delayed"),
        *keep,
    )


def late_departures(flights: DataFrame, minutes: float = 0) -> DataFrame:
    """Reports that left more than ``minutes`` late (NULL delay as 0)."""
    return filter_late(flights, minutes).select("flight_id", "loaded_at", "op_unique_carrier", "dep_delay")


def delayed_flights(flights: DataFrame) -> DataFrame:
    """Reports labelled delayed, with their hour and primary delay cause."""
    return flights.where(delayed_flag("dep_delay") == 1).select(
        "flight_id",
        "loaded_at",
        "op_unique_carrier",
        "dep_delay",
        hhmm_hour("crs_dep_time").alias("dep_hour"),
        max_cause_minutes().alias("max_delay_min"),
        primary_cause().alias("primary_delay_cause"),
    )


def with_validation(flights: DataFrame) -> DataFrame:
    """Add ``reason``: why a report fails validation, NULL when it passes.

    ``bad_time`` when a scheduled time is given but yields no hour, else
    ``missing_key`` when a carrier, origin or destination is NULL.
    """
    bad_time = F.col("crs_dep_time").isNotNull() & hhmm_hour("crs_dep_time").isNull()
    missing_key = F.col("op_unique_carrier").isNull() | F.col("origin").isNull() | F.col("dest").isNull()
    return flights.withColumn(
        "reason",
        F.when(bad_time, F.lit("bad_time")).when(missing_key, F.lit("missing_key")),
    )


def quarantine_rows(flights: DataFrame) -> DataFrame:
    """Reports that fail validation, unchanged, with their reason."""
    return with_validation(flights).where(F.col("reason").isNotNull())


def valid_rows(flights: DataFrame) -> DataFrame:
    """Reports that pass validation, unchanged."""
    return with_validation(flights).where(F.col("reason").isNull()).drop("reason")


# --- reference SQL (DuckDB) for the checks ---------------------------------

TYPED_FLIGHTS_SQL = """
SELECT flight_id, fl_date, op_unique_carrier, fl_num, tail_num, origin, dest,
  CASE WHEN regexp_full_match(trim(crs_dep_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                              '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST(trim(crs_dep_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE))
       THEN TRY_CAST(trim(crs_dep_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END
    AS crs_dep_time,
  dep_delay, arr_delay,
  TRY_CAST(trunc(air_time) AS INTEGER) AS air_time,
  TRY_CAST(trunc(distance) AS INTEGER) AS distance,
  carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay,
  cancellation_code, loaded_at
FROM flight_records
"""

CLEAN_FLIGHTS_SQL = f"""
SELECT flight_id, fl_date, op_unique_carrier, origin, dest, crs_dep_time,
  d_dep AS dep_delay, coalesce(arr_delay, 0) AS arr_delay,
  TRY_CAST(trunc(air_time) AS INTEGER) AS air_time, d_dist AS distance,
  d_c1 AS carrier_delay, d_c2 AS weather_delay, d_c3 AS nas_delay,
  d_c4 AS security_delay, d_c5 AS late_aircraft_delay, loaded_at,
  d_delayed AS is_delayed, d_hour AS dep_hour, d_month AS fl_month,
  d_group AS distance_group, d_max AS max_delay_min, d_cause AS primary_delay_cause
FROM ({FLIGHTS_WITH_CAUSE_SQL})
"""

TRAINING_ROWS_SQL = f"""
SELECT flight_id, loaded_at, fl_date, op_unique_carrier, origin, dest, distance,
  d_hour AS dep_hour, d_month AS fl_month, d_dep AS dep_delay, d_delayed AS is_delayed
FROM ({FLIGHTS_WITH_CAUSE_SQL})
WHERE op_unique_carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
"""

LATE_DEPARTURES_SQL = """
SELECT flight_id, loaded_at, op_unique_carrier, dep_delay
FROM flight_records WHERE coalesce(dep_delay, 0) > 0
"""

DELAYED_FLIGHTS_SQL = f"""
SELECT flight_id, loaded_at, op_unique_carrier, dep_delay, d_hour AS dep_hour,
  d_max AS max_delay_min, d_cause AS primary_delay_cause
FROM ({FLIGHTS_WITH_CAUSE_SQL}) WHERE d_delayed = 1
"""

QUARANTINE_ROWS_SQL = f"""
SELECT * EXCLUDE (reason), reason FROM (
  SELECT flight_id, fl_date, op_unique_carrier, fl_num, tail_num, origin, dest, crs_dep_time,
    dep_delay, arr_delay, air_time, distance, carrier_delay, weather_delay, nas_delay,
    security_delay, late_aircraft_delay, cancellation_code, loaded_at,
    CASE WHEN crs_dep_time IS NOT NULL AND d_hour IS NULL THEN 'bad_time'
         WHEN op_unique_carrier IS NULL OR origin IS NULL OR dest IS NULL THEN 'missing_key' END AS reason
  FROM ({FLIGHTS_WITH_CAUSE_SQL}))
WHERE reason IS NOT NULL
"""

CAPPED_INPUT_SQL = """
SELECT * FROM flight_records ORDER BY flight_id, loaded_at LIMIT 200000
"""
