"""Data-quality profiles of the input tables.

These answer "what does the delivered data look like?" before any report
trusts it: schemas and row counts, missing and distinct values, codes that
are spelled several ways or missing from the airport list, how late rows
arrive, and which scoring requests cannot be scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import (
    canonical_code,
    delayed_flag,
    distance_group,
    distance_miles,
    filled,
    hhmm_hour,
    primary_cause,
    trim_space,
)
from tarmac.operators.common import small_side, unpivot_codes
from tarmac.functions.flights import FLIGHTS_WITH_CAUSE_SQL, WHITE_SPACE_SQL, hour_sql
from tarmac.sources.schemas import CAUSE_COLUMNS, FLIGHT_RECORDS
from tarmac.workspace import cut_lineage

CODE_COLUMNS = ["op_unique_carrier", "origin", "dest"]


def table_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: place, type, nullability, row count."""
    parts = []
    for name, df in tables.items():
        columns = F.array(
            *[
                F.struct(
                    F.lit(name).alias("table_name"),
                    F.lit(f.name).alias("column_name"),
                    F.lit(i + 1).alias("position"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.lit(f.nullable).alias("nullable"),
                )
                for i, f in enumerate(df.schema.fields)
            ]
        )
        parts.append(
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.inline(columns), "n_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def data_quality_report(flights: DataFrame) -> DataFrame:
    """Per column: rows, NULLs and exact distinct non-NULL values.

    Each column is profiled by its own aggregation over a one-column scan,
    deduplicated map-side before its shuffle; the per-column results are
    unioned, so the columns are profiled in parallel and no row is
    replicated once per column.
    """
    parts = []
    for c in flights.columns:
        parts.append(
            flights.select(c).agg(
                F.lit(c).alias("column_name"),
                F.count(F.lit(1)).alias("n_rows"),
                F.count(F.when(F.col(c).isNull(), F.lit(1))).alias("n_null"),
                F.count_distinct(F.col(c)).alias("n_distinct"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_variants(flights: DataFrame) -> DataFrame:
    """Codes written several ways that differ only in case or surrounding spaces."""
    spellings = (
        unpivot_codes(flights, CODE_COLUMNS)
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("canonical", canonical_code("value"))
    )
    return (
        spellings.groupBy("column_name", "canonical")
        .agg(
            F.count(F.lit(1)).alias("n_spellings"),
            F.sum("n").cast("bigint").alias("n_rows"),
            F.sum(F.when(F.col("value") != F.col("canonical"), F.col("n")).otherwise(F.lit(0)))
            .cast("bigint")
            .alias("n_non_canonical"),
        )
        .where(F.col("n_spellings") >= 2)
    )


_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def unknown_airports(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Origin and destination codes missing from the airport list, and whether
    trimming spaces and upper-casing ASCII letters would make them match."""
    codes = (
        unpivot_codes(flights, ["origin", "dest"], value="code")
        .where(F.col("code").isNotNull())
        .groupBy("column_name", "code")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    listed = small_side(airports.select("airport_code"))
    unknown = codes.join(listed, codes["code"] == listed["airport_code"], "left_anti")
    fixed = unknown.withColumn("fixed", F.translate(trim_space("code"), _LOWER, _UPPER))
    listed2 = small_side(airports.select(F.col("airport_code").alias("match_code")))
    return fixed.join(listed2, fixed["fixed"] == listed2["match_code"], "left").select(
        "column_name", "code", "n_rows", F.col("match_code").isNotNull().alias("fixable")
    )


def scheduled_hour(flights: DataFrame) -> DataFrame:
    """Every distinct raw scheduled-time text with its hour and row count."""
    return (
        flights.groupBy("crs_dep_time")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("crs_dep_time", hhmm_hour("crs_dep_time").alias("dep_hour"), "n_rows")
    )


def distance_groups(flights: DataFrame) -> DataFrame:
    """Rows per haul class and the whole-mile range each class holds."""
    miles = distance_miles("distance")
    return flights.groupBy(distance_group(miles).alias("distance_group")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("distance").isNull(), F.lit(1))).alias("n_null_distance"),
        F.min(miles).alias("min_distance"),
        F.max(miles).alias("max_distance"),
    )


def primary_causes(flights: DataFrame) -> DataFrame:
    """How often each cause wins on delayed reports, and how many had no cause data."""
    no_cause = F.lit(True)
    for c, _ in CAUSE_COLUMNS:
        no_cause = no_cause & (filled(c) == 0)
    return (
        flights.where(delayed_flag() == 1)
        .groupBy(primary_cause().alias("primary_delay_cause"))
        .agg(
            F.count(F.lit(1)).alias("n_flights"),
            F.count(F.when(no_cause, F.lit(1))).alias("n_no_cause"),
        )
    )


def score_request_check(requests: DataFrame, known_origins: DataFrame) -> DataFrame:
    """Requests per problem that would stop or skew scoring; zero counts kept.

    ``known_origins`` holds one ``origin`` column: the origins the model was
    trained on.  A repeat is a request matching an earlier (smaller id)
    request on the schedule columns, NULLs equal, so a group of k equal
    requests holds k - 1 repeats; counting them needs only per-group sizes,
    combined map-side, however large one group is.
    """
    key_cols = ["fl_date", "op_unique_carrier", "fl_num", "origin", "dest", "crs_dep_time"]
    seen = small_side(cut_lineage(known_origins.select(F.col("origin").alias("known_origin")).distinct()))
    flagged = requests.join(seen, requests["origin"] == seen["known_origin"], "left").select(
        (F.col("op_unique_carrier").isNull() | F.col("origin").isNull() | F.col("dest").isNull()).alias(
            "null_key"
        ),
        hhmm_hour("crs_dep_time").isNull().alias("bad_time"),
        F.col("distance").isNull().alias("null_distance"),
        (F.col("origin").isNotNull() & F.col("known_origin").isNull()).alias("unseen_origin"),
    )
    issues = ["null_key", "bad_time", "null_distance", "unseen_origin"]
    one = flagged.agg(*[F.count(F.when(F.col(i), F.lit(1))).alias(i) for i in issues])
    repeats = (
        requests.groupBy(*key_cols)
        .agg(F.count(F.lit(1)).alias("k"))
        .select(F.coalesce(F.sum(F.col("k") - 1), F.lit(0)).cast("bigint"))
        .scalar()
    )
    rows = F.array(
        *[F.struct(F.lit(i).alias("issue"), F.col(i).alias("n_requests")) for i in issues],
        F.struct(F.lit("repeat_request").alias("issue"), repeats.alias("n_requests")),
    )
    return one.select(F.inline(rows))


# --- reference SQL (DuckDB) for the checks ---------------------------------

_F = f"({FLIGHTS_WITH_CAUSE_SQL})"

DATA_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, count(*) AS n_rows, count(*) - count({f.name}) AS n_null, "
    f"count(DISTINCT {f.name}) AS n_distinct FROM flight_records"
    for f in FLIGHT_RECORDS.fields
)

KEY_VARIANTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, upper(trim({c}, {WHITE_SPACE_SQL})) AS canonical,
       count(DISTINCT {c}) AS n_spellings, count(*) AS n_rows,
       count(*) FILTER (WHERE {c} <> upper(trim({c}, {WHITE_SPACE_SQL}))) AS n_non_canonical
FROM flight_records WHERE {c} IS NOT NULL GROUP BY 2 HAVING count(DISTINCT {c}) >= 2"""
    for c in CODE_COLUMNS
)

UNKNOWN_AIRPORTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, {c} AS code, count(*) AS n_rows,
       bool_or(upper(trim({c}, {WHITE_SPACE_SQL})) IN (SELECT airport_code FROM airports)) AS fixable
FROM flight_records WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT airport_code FROM airports)
GROUP BY {c}"""
    for c in ("origin", "dest")
)

SCHEDULED_HOUR_SQL = f"""
SELECT crs_dep_time, {hour_sql("crs_dep_time")} AS dep_hour, count(*) AS n_rows
FROM flight_records GROUP BY crs_dep_time
"""

DISTANCE_GROUPS_SQL = f"""
SELECT d_group AS distance_group, count(*) AS n_rows,
       count(*) FILTER (WHERE distance IS NULL) AS n_null_distance,
       min(d_dist) AS min_distance, max(d_dist) AS max_distance
FROM {_F} GROUP BY d_group
"""

PRIMARY_CAUSES_SQL = f"""
SELECT d_cause AS primary_delay_cause, count(*) AS n_flights,
       count(*) FILTER (WHERE d_c1 = 0 AND d_c2 = 0 AND d_c3 = 0 AND d_c4 = 0 AND d_c5 = 0) AS n_no_cause
FROM {_F} WHERE d_delayed = 1 GROUP BY d_cause
"""

SCORE_REQUEST_CHECK_SQL = f"""
WITH known AS (SELECT DISTINCT origin FROM flight_records
               WHERE op_unique_carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL),
r AS (
  SELECT *,
    row_number() OVER (PARTITION BY fl_date, op_unique_carrier, fl_num, origin, dest, crs_dep_time
                       ORDER BY request_id) AS rn
  FROM score_requests),
flags AS (
  SELECT (op_unique_carrier IS NULL OR origin IS NULL OR dest IS NULL) AS null_key,
         ({hour_sql("crs_dep_time")}) IS NULL AS bad_time,
         distance IS NULL AS null_distance,
         origin IS NOT NULL AND origin NOT IN (SELECT origin FROM known) AS unseen_origin,
         rn > 1 AS repeat_request
  FROM r)
SELECT 'null_key' AS issue, count(*) FILTER (WHERE null_key) AS n_requests FROM flags
UNION ALL SELECT 'bad_time', count(*) FILTER (WHERE bad_time) FROM flags
UNION ALL SELECT 'null_distance', count(*) FILTER (WHERE null_distance) FROM flags
UNION ALL SELECT 'unseen_origin', count(*) FILTER (WHERE unseen_origin) FROM flags
UNION ALL SELECT 'repeat_request', count(*) FILTER (WHERE repeat_request) FROM flags
"""

_SUMMARY_TABLES = ["flight_records", "delay_revisions", "score_requests", "airports", "carriers"]

# Column metadata of the five input tables, with Spark's type names.
TABLE_SUMMARY_SQL = f"""
WITH c AS (
  SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS position,
         CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        ELSE lower(data_type) END AS data_type,
         true AS nullable
  FROM information_schema.columns
  WHERE table_name IN ({", ".join(f"'{t}'" for t in _SUMMARY_TABLES)})),
n AS ({" UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS n_rows FROM {t}" for t in _SUMMARY_TABLES)})
SELECT c.table_name, c.column_name, c.position, c.data_type, c.nullable, n.n_rows
FROM c JOIN n ON n.table_name = c.table_name
"""
