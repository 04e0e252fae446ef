"""Deduplication of redelivered reports and merging of the correction feed.

Flight reports can arrive several times: exact copies, and re-reports of a
flight with a later ``loaded_at``.  Corrections arrive separately as full
after-images of the delay minutes, or deletes.  All of these reduce to
"latest row per key", expressed as a ``max_by`` aggregation: it is combined
map-side, so a flight with many reports costs one row per task, and the
result comes out hash-partitioned by ``flight_id``, ready for the merge join
without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import delayed_flag, filled, hhmm_hour, trim_space

REVISED_COLUMNS = [
    "dep_delay",
    "arr_delay",
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
]


def latest_per_key(df: DataFrame, key: str, order) -> DataFrame:
    """The row with the greatest ``order`` for each ``key``, all columns kept.

    Few rows repeat a key, so rows are shuffled before they are combined:
    that takes one sort instead of one on each side of the shuffle.
    """
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    return df.repartition(key).groupBy(key).agg(F.max_by(row, order).alias("_row")).select("_row.*").select(*cols)


def flight_dedup(flights: DataFrame) -> DataFrame:
    """One row per flight: its report with the latest ``loaded_at``."""
    return latest_per_key(flights, "flight_id", F.col("loaded_at"))


def normalized_change_type(c="change_type"):
    return F.lower(trim_space(c))


def revision_latest(revisions: DataFrame) -> DataFrame:
    """The winning correction per flight (latest ``revised_at``, ties to the
    larger ``revision_id``) and how many distinct revisions the flight got.

    Redelivered revision rows are identical, so they neither change the
    winner nor the distinct count.
    """
    cols = ["revision_id", "change_type", "revised_at"] + REVISED_COLUMNS
    row = F.struct(*[F.col(c) for c in cols])
    order = F.struct(F.col("revised_at"), F.col("revision_id"))
    return (
        revisions.groupBy("flight_id")
        .agg(F.max_by(row, order).alias("w"), F.count_distinct("revision_id").alias("n_revisions"))
        .select(
            "flight_id",
            F.col("w.revision_id").alias("revision_id"),
            normalized_change_type("w.change_type").alias("change_type"),
            F.col("w.revised_at").alias("revised_at"),
            *[F.col(f"w.{c}").alias(c) for c in REVISED_COLUMNS],
            "n_revisions",
        )
    )


def apply_revisions(base: DataFrame, winners: DataFrame) -> DataFrame:
    """Apply one winning revision per flight to one row per flight.

    A winner applies only when it was issued after the base row was
    loaded: an update replaces the delay minutes (NULLs included), a delete
    removes the flight.  Winners for unknown flights are ignored.
    """
    w = winners.select(
        "flight_id",
        F.col("change_type").alias("_change"),
        F.col("revised_at").alias("_revised_at"),
        *[F.col(c).alias(f"_new_{c}") for c in REVISED_COLUMNS],
    )
    joined = base.join(w, "flight_id", "left")
    applies = F.col("_revised_at").isNotNull() & (F.col("_revised_at") > F.col("loaded_at"))
    kept = joined.where(~(applies & (F.col("_change") == F.lit("delete"))))
    is_update = applies & (F.col("_change") == F.lit("update"))
    out = kept.withColumns(
        {c: F.when(is_update, F.col(f"_new_{c}")).otherwise(F.col(c)) for c in REVISED_COLUMNS}
    )
    return out.select(*base.columns)


def revision_merge(flights: DataFrame, revisions: DataFrame) -> DataFrame:
    """Current state of every flight: deduplicated, corrected, deletes removed.

    Rerunning the merge on its own output with the same revisions changes
    nothing: ``loaded_at`` is kept, so the same winners apply again with the
    same values.
    """
    return apply_revisions(flight_dedup(flights), revision_latest(revisions))


def orphan_revisions(revisions: DataFrame, flights: DataFrame) -> DataFrame:
    """Revisions naming a flight that was never delivered, one row per revision."""
    known = flights.select("flight_id")
    return (
        revisions.join(known, "flight_id", "left_anti")
        .dropDuplicates(["revision_id"])
        .select("revision_id", "flight_id", "revised_at", "change_type")
    )


def _per_load(flights: DataFrame) -> DataFrame:
    """One row per (flight_id, loaded_at): reports equal in both are copies."""
    return flights.groupBy("flight_id", "loaded_at").agg(
        F.count(F.lit(1)).alias("copies"), F.first("dep_delay", ignorenulls=False).alias("dep_delay")
    )


def rereport_changes(flights: DataFrame) -> DataFrame:
    """Flights delivered again later, with first and last reported delay."""
    loads = _per_load(flights)
    order = F.col("loaded_at")
    per_flight = loads.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min_by(F.struct("dep_delay"), order).alias("_first"),
        F.max_by(F.struct("dep_delay"), order).alias("_last"),
    )
    return per_flight.where(F.col("n_reports") >= 2).select(
        "flight_id",
        "n_reports",
        "first_loaded_at",
        "last_loaded_at",
        F.col("_first.dep_delay").alias("first_dep_delay"),
        F.col("_last.dep_delay").alias("last_dep_delay"),
        (~F.col("_first.dep_delay").eqNullSafe(F.col("_last.dep_delay"))).alias("changed"),
    )


def duplicate_deliveries(flights: DataFrame) -> DataFrame:
    """One-row measure of redelivery: exact repeats and re-reported flights.

    Reports equal in (flight_id, loaded_at) are copies, so the distinct rows
    are the distinct (flight_id, loaded_at) pairs; everything else follows
    from one row per flight.
    """
    order = F.col("loaded_at")
    per_flight = _per_load(flights).groupBy("flight_id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("loads"),
        F.min_by(F.struct("dep_delay"), order).alias("_first"),
        F.max_by(F.struct("dep_delay"), order).alias("_last"),
    )
    rereported = F.col("loads") >= 2
    changed = rereported & ~F.col("_first.dep_delay").eqNullSafe(F.col("_last.dep_delay"))
    return per_flight.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_flights"),
        F.coalesce(F.sum(F.col("rows") - F.col("loads")), F.lit(0)).cast("bigint").alias("n_exact_repeats"),
        F.count(F.when(rereported, F.lit(1))).alias("n_rereported_flights"),
        F.count(F.when(changed, F.lit(1))).alias("n_changed_flights"),
    )


def tail_daily_rotations(flights: DataFrame) -> DataFrame:
    """Per aircraft and day over deduplicated flights: legs, delayed legs,
    span of scheduled hours and total delay."""
    hour = hhmm_hour("crs_dep_time")
    columns = ["flight_id", "loaded_at", "tail_num", "fl_date", "crs_dep_time", "dep_delay"]
    return (
        flight_dedup(flights.select(*columns))
        .where(F.col("tail_num").isNotNull())
        .groupBy("tail_num", "fl_date")
        .agg(
            F.count(F.lit(1)).alias("n_legs"),
            F.sum(delayed_flag()).cast("bigint").alias("n_delayed"),
            F.min(hour).alias("first_hour"),
            F.max(hour).alias("last_hour"),
            F.sum(filled("dep_delay")).alias("total_dep_delay"),
        )
    )


# --- reference SQL (DuckDB) for the checks ---------------------------------

_FLIGHT_COLUMNS = (
    "flight_id, fl_date, op_unique_carrier, fl_num, tail_num, origin, dest, crs_dep_time, "
    "dep_delay, arr_delay, air_time, distance, carrier_delay, weather_delay, nas_delay, "
    "security_delay, late_aircraft_delay, cancellation_code, loaded_at"
)

FLIGHT_DEDUP_SQL = f"""
SELECT {_FLIGHT_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY loaded_at DESC) AS rn FROM flight_records)
WHERE rn = 1
"""

REVISION_LATEST_SQL = """
WITH r AS (SELECT DISTINCT * FROM delay_revisions),
ranked AS (SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY revised_at DESC, revision_id DESC) AS rn,
                  count(DISTINCT revision_id) OVER (PARTITION BY flight_id) AS n_revisions
           FROM r)
SELECT flight_id, revision_id, lower(trim(change_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))
         AS change_type,
       revised_at, dep_delay, arr_delay, carrier_delay, weather_delay, nas_delay, security_delay,
       late_aircraft_delay, n_revisions
FROM ranked WHERE rn = 1
"""

REVISION_MERGE_SQL = f"""
WITH b AS ({FLIGHT_DEDUP_SQL}), w AS ({REVISION_LATEST_SQL}),
j AS (SELECT b.*, w.change_type AS w_type, w.revised_at AS w_at,
             w.dep_delay AS w_dep, w.arr_delay AS w_arr, w.carrier_delay AS w_c1, w.weather_delay AS w_c2,
             w.nas_delay AS w_c3, w.security_delay AS w_c4, w.late_aircraft_delay AS w_c5,
             coalesce(w.revised_at > b.loaded_at, false) AS applies
      FROM b LEFT JOIN w ON w.flight_id = b.flight_id)
SELECT flight_id, fl_date, op_unique_carrier, fl_num, tail_num, origin, dest, crs_dep_time,
  CASE WHEN applies AND w_type = 'update' THEN w_dep ELSE dep_delay END AS dep_delay,
  CASE WHEN applies AND w_type = 'update' THEN w_arr ELSE arr_delay END AS arr_delay,
  air_time, distance,
  CASE WHEN applies AND w_type = 'update' THEN w_c1 ELSE carrier_delay END AS carrier_delay,
  CASE WHEN applies AND w_type = 'update' THEN w_c2 ELSE weather_delay END AS weather_delay,
  CASE WHEN applies AND w_type = 'update' THEN w_c3 ELSE nas_delay END AS nas_delay,
  CASE WHEN applies AND w_type = 'update' THEN w_c4 ELSE security_delay END AS security_delay,
  CASE WHEN applies AND w_type = 'update' THEN w_c5 ELSE late_aircraft_delay END AS late_aircraft_delay,
  cancellation_code, loaded_at
FROM j WHERE NOT (applies AND w_type = 'delete')
"""

ORPHAN_REVISIONS_SQL = """
SELECT DISTINCT revision_id, flight_id, revised_at, change_type FROM delay_revisions
WHERE flight_id NOT IN (SELECT flight_id FROM flight_records)
"""

REREPORT_CHANGES_SQL = """
WITH l AS (SELECT DISTINCT flight_id, loaded_at, dep_delay FROM flight_records),
g AS (SELECT flight_id, count(*) AS n_reports, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
      FROM l GROUP BY flight_id HAVING count(*) >= 2)
SELECT g.flight_id, g.n_reports, g.first_loaded_at, g.last_loaded_at,
       a.dep_delay AS first_dep_delay, z.dep_delay AS last_dep_delay,
       a.dep_delay IS DISTINCT FROM z.dep_delay AS changed
FROM g JOIN l a ON a.flight_id = g.flight_id AND a.loaded_at = g.first_loaded_at
       JOIN l z ON z.flight_id = g.flight_id AND z.loaded_at = g.last_loaded_at
"""

DUPLICATE_DELIVERIES_SQL = f"""
SELECT (SELECT count(*) FROM flight_records) AS n_rows,
       (SELECT count(DISTINCT flight_id) FROM flight_records) AS n_flights,
       (SELECT count(*) FROM flight_records) - (SELECT count(*) FROM (SELECT DISTINCT * FROM flight_records))
         AS n_exact_repeats,
       (SELECT count(*) FROM ({REREPORT_CHANGES_SQL})) AS n_rereported_flights,
       (SELECT count(*) FROM ({REREPORT_CHANGES_SQL}) WHERE changed) AS n_changed_flights
"""

TAIL_DAILY_ROTATIONS_SQL = f"""
WITH d AS ({FLIGHT_DEDUP_SQL})
SELECT tail_num, fl_date, count(*) AS n_legs,
       CAST(sum(CASE WHEN coalesce(dep_delay, 0) > 15 THEN 1 ELSE 0 END) AS BIGINT) AS n_delayed,
       min(h) AS first_hour, max(h) AS last_hour, sum(coalesce(dep_delay, 0)) AS total_dep_delay
FROM (SELECT *, CASE WHEN regexp_full_match(trim(crs_dep_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+')
                     THEN TRY_CAST(floor(TRY_CAST(trim(crs_dep_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) / 100) AS INTEGER) END AS h
      FROM d)
WHERE tail_num IS NOT NULL GROUP BY tail_num, fl_date
"""
