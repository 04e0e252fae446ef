"""Declared schemas of the input tables.

Reading with a declared schema skips inference, fixes the column types the
operators rely on, and lets the parquet reader prune columns it does not
need.  All columns are nullable, as delivered.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One row per delivered flight report.
FLIGHT_RECORDS = _schema(
    ("flight_id", LongType()),
    ("fl_date", DateType()),
    ("op_unique_carrier", StringType()),
    ("fl_num", IntegerType()),
    ("tail_num", StringType()),
    ("origin", StringType()),
    ("dest", StringType()),
    ("crs_dep_time", StringType()),
    ("dep_delay", DoubleType()),
    ("arr_delay", DoubleType()),
    ("air_time", DoubleType()),
    ("distance", DoubleType()),
    ("carrier_delay", DoubleType()),
    ("weather_delay", DoubleType()),
    ("nas_delay", DoubleType()),
    ("security_delay", DoubleType()),
    ("late_aircraft_delay", DoubleType()),
    ("cancellation_code", StringType()),
    ("loaded_at", TimestampNTZType()),
)

# Correction feed: full after-images of delay minutes, or deletes.
DELAY_REVISIONS = _schema(
    ("revision_id", LongType()),
    ("flight_id", LongType()),
    ("change_type", StringType()),
    ("revised_at", TimestampNTZType()),
    ("dep_delay", DoubleType()),
    ("arr_delay", DoubleType()),
    ("carrier_delay", DoubleType()),
    ("weather_delay", DoubleType()),
    ("nas_delay", DoubleType()),
    ("security_delay", DoubleType()),
    ("late_aircraft_delay", DoubleType()),
    ("source_note", StringType()),
)

# Upcoming flights to be scored by the late-departure model.
SCORE_REQUESTS = _schema(
    ("request_id", LongType()),
    ("requested_at", TimestampNTZType()),
    ("fl_date", DateType()),
    ("op_unique_carrier", StringType()),
    ("fl_num", IntegerType()),
    ("origin", StringType()),
    ("dest", StringType()),
    ("crs_dep_time", StringType()),
    ("distance", DoubleType()),
)

AIRPORTS = _schema(
    ("airport_code", StringType()),
    ("airport_name", StringType()),
    ("city", StringType()),
    ("region", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("utc_offset_min", IntegerType()),
)

CARRIERS = _schema(
    ("carrier_code", StringType()),
    ("carrier_name", StringType()),
)

TABLE_SCHEMAS = {
    "flight_records": FLIGHT_RECORDS,
    "delay_revisions": DELAY_REVISIONS,
    "score_requests": SCORE_REQUESTS,
    "airports": AIRPORTS,
    "carriers": CARRIERS,
}

# The five delay-cause columns, in the order that breaks ties between them,
# with the label each one carries in the reports.
CAUSE_COLUMNS = [
    ("carrier_delay", "Carrier"),
    ("weather_delay", "Weather"),
    ("nas_delay", "NAS (System)"),
    ("security_delay", "Security"),
    ("late_aircraft_delay", "Late Aircraft"),
]

DELAY_COLUMNS = ["dep_delay", "arr_delay"] + [c for c, _ in CAUSE_COLUMNS]
