"""Native column expressions for flight reports.

All of these stay inside Spark's code generation: no Python runs per row.
Each takes and returns a ``Column`` so callers can compose them freely.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.sources.schemas import CAUSE_COLUMNS

# Characters removed from both ends of raw text fields.
WHITE_SPACE = " \t\n\r\f\u000b"

# Departure delay above this many minutes labels a flight as delayed.
DELAY_THRESHOLD = 15

# Haul classes: upper bounds (exclusive, on whole miles) and their labels.
SHORT_HAUL = "Short Haul (< 500 mi)"
MEDIUM_HAUL = "Medium Haul (500-2000 mi)"
LONG_HAUL = "Long Haul (> 2000 mi)"
HAUL_BOUNDS = (500, 2000)

# Salt that makes the hold-out split repeatable, and the hash prefix below
# which a flight is a training flight (about 80% of flights).
SPLIT_SALT = "42:"
SPLIT_CUTOFF = "cccd"

_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_CLOCK_TEXT = r"\A([0-9]{1,4}(\.0)?|[0-9]{1,2}:[0-9]{2})\z"
_CLOCK_TIME = r"\A([01][0-9]|2[0-3])[0-5][0-9]\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c) -> Column:
    """Text with surrounding white space removed."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def hhmm_hour(c) -> Column:
    """Hour of a raw HHMM text: floor(value / 100) for signed integer text.

    Anything else (decimals, ``14:30``, empty text, notes) gives NULL.  No
    range is checked, so ``2400`` gives 24 and ``-5`` gives -1.
    """
    t = trim_space(c)
    v = t.try_cast("bigint")
    # Exact floor division: v minus its non-negative remainder is a multiple of 100.
    whole = F.try_subtract(v, F.pmod(v, F.lit(100))) / F.lit(100)
    return F.when(t.rlike(_INTEGER_TEXT), whole.try_cast("int"))


def clock_time(c="crs_dep_time") -> Column:
    """Raw time of day (``530``, ``530.0``, `` 530 ``, ``5:30``) as ``0530``, else NULL."""
    text = trim_space(c)
    clock = F.lpad(F.regexp_replace(text, r"\.0\z|:", ""), 4, "0")
    return F.when(text.rlike(_CLOCK_TEXT) & clock.rlike(_CLOCK_TIME), clock)


def clock_minute(c="crs_dep_time") -> Column:
    """Minutes from midnight to a raw time of day, NULL if it isn't one."""
    clock = clock_time(c)
    return F.substring(clock, 1, 2).cast("int") * 60 + F.substring(clock, 3, 2).cast("int")


def date_hour(c="fl_date") -> Column:
    """Hour of a date or timestamp column (0 for a plain date)."""
    return F.hour(_col(c))


def date_month(c="fl_date") -> Column:
    """Month, 1 to 12, of a date or timestamp column."""
    return F.month(_col(c))


def decimal_number(c) -> Column:
    """Raw text read as a finite decimal number, else NULL."""
    t = trim_space(c)
    d = t.try_cast("double")
    return F.when(t.rlike(_DECIMAL_TEXT) & ~F.isnan(d) & (F.abs(d) < F.lit(float("inf"))), d)


def distance_miles(c) -> Column:
    """Distance (or any minutes value) truncated toward zero to an int."""
    return _col(c).try_cast("int")


def filled(c, value: float = 0.0) -> Column:
    """A minutes column with NULL read as ``value``."""
    return F.coalesce(_col(c), F.lit(value))


def delayed_flag(dep_delay="dep_delay", threshold: float = DELAY_THRESHOLD) -> Column:
    """1 when the departure delay (NULL as 0) is above ``threshold``, else 0."""
    return F.when(filled(dep_delay) > F.lit(threshold), 1).otherwise(0)


def distance_group(distance_int, bounds=HAUL_BOUNDS) -> Column:
    """Haul class of a whole-mile distance; NULL falls through to long haul."""
    d = _col(distance_int)
    return (
        F.when(d < bounds[0], F.lit(SHORT_HAUL))
        .when(d < bounds[1], F.lit(MEDIUM_HAUL))
        .otherwise(F.lit(LONG_HAUL))
    )


def cause_minutes() -> list[Column]:
    """The five cause columns with NULL as 0, in tie-breaking order."""
    return [filled(c).alias(c) for c, _ in CAUSE_COLUMNS]


def max_cause_minutes() -> Column:
    """Largest of the five filled cause columns."""
    return F.greatest(*[filled(c) for c, _ in CAUSE_COLUMNS])


def primary_cause() -> Column:
    """Label of the first cause whose filled minutes equal the row maximum.

    Ties go to the earlier cause, so a row without cause data (five zeros)
    is attributed to the carrier.
    """
    top = max_cause_minutes()
    expr = None
    for c, label in CAUSE_COLUMNS:
        cond = filled(c) == top
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("Other/Unknown"))


def rate_percent(part, total) -> Column:
    """100 * part / total as a double, NULL when total is 0."""
    return F.try_divide(F.lit(100.0) * _col(part), _col(total))


def canonical_code(c) -> Column:
    """A code with surrounding white space removed and letters upper-cased."""
    return F.upper(trim_space(c))


def lag_days(fl_date="fl_date", loaded_at="loaded_at") -> Column:
    """Days from the flight date to the calendar date a report was loaded."""
    return F.datediff(F.to_date(_col(loaded_at)), _col(fl_date))


def split_of(flight_id="flight_id") -> Column:
    """'train' or 'test' from a salted hash of the flight id.

    The split depends only on the flight id, so it is the same on every run
    and partitioning, and all reports of one flight land on the same side.
    """
    digest = F.substring(F.md5(F.concat(F.lit(SPLIT_SALT), _col(flight_id).cast("string"))), 1, 4)
    return F.when(digest < F.lit(SPLIT_CUTOFF), F.lit("train")).otherwise(F.lit("test"))


# The HHMM hour rule as Spark SQL text, for pipeline stages that must carry
# the rule with them when saved (see tarmac.models.features).
_SPARK_TRIMMED = "btrim({c}, concat(' ', char(9), char(10), char(11), char(12), char(13)))"


def hhmm_hour_spark_sql(column: str = "crs_dep_time") -> str:
    t = _SPARK_TRIMMED.format(c=column)
    v = f"try_cast({t} AS BIGINT)"
    return f"CASE WHEN {t} RLIKE '^[+-]?[0-9]+$' THEN try_cast(try_subtract({v}, pmod({v}, 100)) / 100 AS INT) END"


# --- the same rules in plain SQL -------------------------------------------
#
# Reference SQL (DuckDB dialect) for the expressions above, used to check the
# queries against an independent engine.  FLIGHTS_DERIVED_SQL adds, to every
# flight_records row: d_dep (dep_delay, NULL as 0), d_delayed (the label),
# d_hour, d_month, d_dist (whole miles), d_group, the five filled cause
# minutes d_c1..d_c5, d_max and d_cause.

WHITE_SPACE_SQL = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def hour_sql(column: str) -> str:
    t = f"trim({column}, {WHITE_SPACE_SQL})"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') "
        f"THEN TRY_CAST(floor(TRY_CAST({t} AS BIGINT) / 100) AS INTEGER) END"
    )


def clock_minute_sql(column: str = "crs_dep_time") -> str:
    t = f"trim({column}, {WHITE_SPACE_SQL})"
    hhmm = (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,4}}(\\.0)?') THEN CAST(split_part({t}, '.', 1) AS INTEGER) "
        f"WHEN regexp_full_match({t}, '[0-9]{{1,2}}:[0-5][0-9]') THEN CAST(replace({t}, ':', '') AS INTEGER) END"
    )
    return f"CASE WHEN ({hhmm}) < 2400 AND ({hhmm}) % 100 < 60 THEN ({hhmm}) // 100 * 60 + ({hhmm}) % 100 END"


def split_sql(column: str = "flight_id") -> str:
    return (
        f"CASE WHEN substr(md5('{SPLIT_SALT}' || CAST({column} AS VARCHAR)), 1, 4) < '{SPLIT_CUTOFF}' "
        "THEN 'train' ELSE 'test' END"
    )


FLIGHTS_DERIVED_SQL = f"""
SELECT *,
  coalesce(dep_delay, 0) AS d_dep,
  CASE WHEN coalesce(dep_delay, 0) > {DELAY_THRESHOLD} THEN 1 ELSE 0 END AS d_delayed,
  {hour_sql("crs_dep_time")} AS d_hour,
  CAST(month(fl_date) AS INTEGER) AS d_month,
  TRY_CAST(trunc(distance) AS INTEGER) AS d_dist,
  CASE WHEN TRY_CAST(trunc(distance) AS INTEGER) < {HAUL_BOUNDS[0]} THEN '{SHORT_HAUL}'
       WHEN TRY_CAST(trunc(distance) AS INTEGER) < {HAUL_BOUNDS[1]} THEN '{MEDIUM_HAUL}'
       ELSE '{LONG_HAUL}' END AS d_group,
  coalesce(carrier_delay, 0) AS d_c1,
  coalesce(weather_delay, 0) AS d_c2,
  coalesce(nas_delay, 0) AS d_c3,
  coalesce(security_delay, 0) AS d_c4,
  coalesce(late_aircraft_delay, 0) AS d_c5,
  greatest(coalesce(carrier_delay, 0), coalesce(weather_delay, 0), coalesce(nas_delay, 0),
           coalesce(security_delay, 0), coalesce(late_aircraft_delay, 0)) AS d_max
FROM flight_records
"""

FLIGHTS_WITH_CAUSE_SQL = f"""
SELECT *,
  CASE WHEN d_c1 = d_max THEN 'Carrier' WHEN d_c2 = d_max THEN 'Weather'
       WHEN d_c3 = d_max THEN 'NAS (System)' WHEN d_c4 = d_max THEN 'Security'
       WHEN d_c5 = d_max THEN 'Late Aircraft' ELSE 'Other/Unknown' END AS d_cause
FROM ({FLIGHTS_DERIVED_SQL})
"""

# Model rows: known codes, hour and distance, with their split.
MODEL_ROWS_SQL = f"""
SELECT *, {split_sql()} AS d_split
FROM ({FLIGHTS_DERIVED_SQL})
WHERE op_unique_carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
  AND d_hour IS NOT NULL AND distance IS NOT NULL
"""
