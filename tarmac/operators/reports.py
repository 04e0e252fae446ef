"""Delay reports over flight reports.

The four analysis reports (top carriers, hourly delays, distance rate, cause
breakdown) read the output of :func:`tarmac.operators.cleaning.clean_flights`
so one cleaned projection feeds all of them.  The other reports read raw
flight reports and derive only what they need, so Catalyst prunes the scan
to their columns.  Every report is a hash aggregation with partial
(map-side) aggregation, which also absorbs skew from hub airports and large
carriers; joins with the airport and carrier lists happen after
aggregation, on a few hundred rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import (
    delayed_flag,
    distance_group,
    distance_miles,
    filled,
    hhmm_hour,
    max_cause_minutes,
    primary_cause,
)
from tarmac.operators.common import (
    counts_with_delayed,
    join_lookup,
    ranked_top,
    small_side,
    with_rate,
)
from tarmac.functions.flights import FLIGHTS_WITH_CAUSE_SQL
from tarmac.sources.schemas import CAUSE_COLUMNS


def sort_report(report: DataFrame, column: str, descending: bool = False, tiebreak: str | None = None) -> DataFrame:
    """Order a report on one column, either direction, with an optional
    ascending tie-breaker (NULLs last); used after reading a report back,
    since stored part files carry no order."""
    key = F.col(column).desc_nulls_last() if descending else F.col(column).asc_nulls_last()
    order = [key] + ([F.col(tiebreak).asc_nulls_last()] if tiebreak else [])
    return report.orderBy(*order)


# --- the four analysis reports (input: clean_flights) ---------------------


def top_carriers(clean: DataFrame, k: int = 10, minutes: float = 0) -> DataFrame:
    """Carriers with the highest mean delay among flights that left late at all.

    Late means a (filled) departure delay above ``minutes``; the count
    includes delays of 1 to 15 minutes.  Ties go to the smaller code, NULL
    last.
    """
    agg = (
        clean.where(F.col("dep_delay") > F.lit(minutes))
        .groupBy("op_unique_carrier")
        .agg(
            F.avg("dep_delay").alias("avg_dep_delay_min"),
            F.count(F.lit(1)).alias("total_delayed_flights"),
        )
    )
    order = [F.col("avg_dep_delay_min").desc(), F.col("op_unique_carrier").asc_nulls_last()]
    return ranked_top(agg, order, k)


def hourly_delays(clean: DataFrame) -> DataFrame:
    """Delayed departures per scheduled hour; a NULL hour is its own row."""
    return (
        clean.where(F.col("is_delayed") == 1)
        .groupBy("dep_hour")
        .agg(F.count(F.lit(1)).alias("delay_count"))
    )


def distance_rate(clean: DataFrame) -> DataFrame:
    """Delayed count, total and percentage per haul class, over all reports."""
    agg = clean.groupBy("distance_group").agg(
        F.sum("is_delayed").cast("bigint").alias("total_delayed"),
        F.count(F.lit(1)).alias("total_flights"),
    )
    return with_rate(agg, "total_delayed", "total_flights")


def delay_cause_breakdown(clean: DataFrame) -> DataFrame:
    """Minutes of delayed flights, each flight's winning cause only."""
    return (
        clean.where(F.col("is_delayed") == 1)
        .groupBy("primary_delay_cause")
        .agg(F.sum("max_delay_min").alias("total_delay_minutes"))
    )


def cause_share(breakdown: DataFrame) -> DataFrame:
    """Each cause's percentage of all primary-cause minutes.

    The grand total is a scalar subquery over the (five-row) breakdown.
    """
    total = breakdown.select(F.sum("total_delay_minutes")).scalar()
    return breakdown.withColumn(
        "percentage",
        F.when(total != 0, F.lit(100.0) * F.col("total_delay_minutes") / total),
    )


# --- reports over raw flight reports --------------------------------------


def all_cause_minutes(flights: DataFrame) -> DataFrame:
    """Per cause: all its minutes on delayed flights beside its primary share."""
    delayed = flights.where(delayed_flag() == 1)
    top = max_cause_minutes()
    winner = primary_cause()
    aggs = []
    for c, label in CAUSE_COLUMNS:
        aggs.append(F.sum(filled(c)).alias(f"t_{c}"))
        aggs.append(F.sum(F.when(winner == F.lit(label), top).otherwise(F.lit(0.0))).alias(f"p_{c}"))
    one = delayed.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(label).alias("cause"),
                F.coalesce(F.col(f"t_{c}"), F.lit(0.0)).alias("total_minutes"),
                F.coalesce(F.col(f"p_{c}"), F.lit(0.0)).alias("primary_minutes"),
            )
            for c, label in CAUSE_COLUMNS
        ]
    )
    return one.select(F.inline(rows))


def monthly_delay_trend(flights: DataFrame) -> DataFrame:
    """Flights, delayed share and mean (filled) delay per month of the year."""
    agg = flights.groupBy(F.month("fl_date").alias("fl_month")).agg(
        *counts_with_delayed(delayed_flag()),
        F.avg(filled("dep_delay")).alias("avg_dep_delay"),
    )
    return with_rate(agg).select("fl_month", "n_flights", "n_delayed", "delay_rate", "avg_dep_delay")


def carrier_month_rates(flights: DataFrame) -> DataFrame:
    """Delayed share per carrier (as delivered) and month."""
    agg = flights.groupBy("op_unique_carrier", F.month("fl_date").alias("fl_month")).agg(
        *counts_with_delayed(delayed_flag())
    )
    return with_rate(agg)


def route_delay_rates(flights: DataFrame) -> DataFrame:
    """Delayed share, mean delay and distance per ordered (origin, dest) route."""
    agg = (
        flights.where(F.col("origin").isNotNull() & F.col("dest").isNotNull())
        .groupBy("origin", "dest")
        .agg(
            *counts_with_delayed(delayed_flag()),
            F.avg(filled("dep_delay")).alias("avg_dep_delay"),
            F.max("distance").alias("distance"),
        )
    )
    return with_rate(agg).select(
        "origin", "dest", "n_flights", "n_delayed", "delay_rate", "avg_dep_delay", "distance"
    )


def top_delay_origins(flights: DataFrame, k: int = 10) -> DataFrame:
    """Origins with the highest delayed share; ties by volume, then code."""
    agg = with_rate(
        flights.where(F.col("origin").isNotNull())
        .groupBy("origin")
        .agg(*counts_with_delayed(delayed_flag()))
    )
    order = [F.col("delay_rate").desc(), F.col("n_flights").desc(), F.col("origin").asc()]
    return ranked_top(agg, order, k)


def region_delay_report(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Delayed share per region of the origin airport; unmatched codes form a NULL row.

    Flights are first reduced to one row per origin code, so the join with
    the airport list touches only distinct codes.
    """
    per_origin = flights.groupBy("origin").agg(*counts_with_delayed(delayed_flag()))
    codes = small_side(airports.select(F.col("airport_code"), F.col("region")))
    joined = per_origin.join(codes, per_origin["origin"] == codes["airport_code"], "left")
    agg = joined.groupBy("region").agg(
        F.sum("n_flights").cast("bigint").alias("n_flights"),
        F.sum("n_delayed").cast("bigint").alias("n_delayed"),
        F.count("airport_code").alias("n_airports"),
    )
    return with_rate(agg).select("region", "n_flights", "n_delayed", "delay_rate", "n_airports")


def origin_traffic_share(flights: DataFrame) -> DataFrame:
    """Departures per origin, its share of all reports, and its volume rank."""
    per_origin = flights.groupBy("origin").agg(F.count(F.lit(1)).alias("n_flights"))
    # The total comes from the same pre-aggregate, so the scan is shared.
    total = per_origin.select(F.sum("n_flights")).scalar()
    # One row per origin code: the ranking window sees a bounded number of rows.
    order = Window.orderBy(F.col("n_flights").desc(), F.col("origin").asc_nulls_last())
    return per_origin.select(
        "origin",
        "n_flights",
        (F.lit(100.0) * F.col("n_flights") / total).alias("share"),
        F.row_number().over(order).alias("rank"),
    )


def carrier_hour_counts(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Delayed departures per carrier and scheduled hour, with carrier names."""
    agg = (
        flights.where(delayed_flag() == 1)
        .groupBy("op_unique_carrier", hhmm_hour("crs_dep_time").alias("dep_hour"))
        .agg(F.count(F.lit(1)).alias("delay_count"))
    )
    names = small_side(carriers.select("carrier_code", "carrier_name"))
    return agg.join(names, agg["op_unique_carrier"] == names["carrier_code"], "left").select(
        "op_unique_carrier", "dep_hour", "carrier_name", "delay_count"
    )


def _correlation(x: str, y: str):
    """Pearson correlation, NULL where either column is constant."""
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(varies, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)))


def arr_dep_delay_correlation(flights: DataFrame) -> DataFrame:
    """Pearson correlation of arrival on departure delay, per carrier and overall."""
    pairs = flights.where(F.col("dep_delay").isNotNull() & F.col("arr_delay").isNotNull())
    measures = [
        F.count(F.lit(1)).alias("n_pairs"),
        _correlation("dep_delay", "arr_delay").alias("correlation"),
        F.avg(F.col("arr_delay") - F.col("dep_delay")).alias("mean_gain"),
    ]
    per_carrier = pairs.groupBy("op_unique_carrier").agg(*measures).select(
        F.lit("carrier").alias("scope"), "op_unique_carrier", "n_pairs", "correlation", "mean_gain"
    )
    overall = pairs.agg(*measures).select(
        F.lit("all").alias("scope"),
        F.lit(None).cast("string").alias("op_unique_carrier"),
        "n_pairs",
        "correlation",
        "mean_gain",
    )
    return per_carrier.unionByName(overall)


def air_time_profile(flights: DataFrame) -> DataFrame:
    """Air time and implied speed per haul class."""
    airborne = flights.where(F.col("air_time") > 0)
    speed = F.col("distance") / (F.col("air_time") / F.lit(60.0))
    return airborne.groupBy(distance_group(distance_miles("distance")).alias("distance_group")).agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.avg("air_time").alias("avg_air_time"),
        F.min("air_time").alias("min_air_time"),
        F.max("air_time").alias("max_air_time"),
        F.avg(speed).alias("avg_speed_mph"),
    )


def cancellation_summary(flights: DataFrame) -> DataFrame:
    """Cancelled flights per carrier and reason, as a share of the carrier's reports."""
    per_code = flights.groupBy("op_unique_carrier", "cancellation_code").agg(
        F.count(F.lit(1)).alias("n")
    )
    # The carrier total is a window over the pre-aggregate: a handful of
    # (carrier, code) rows per carrier, never the raw reports.
    carrier_rows = F.sum("n").over(Window.partitionBy("op_unique_carrier"))
    return (
        per_code.withColumn("carrier_rows", carrier_rows)
        .where(F.col("cancellation_code").isNotNull())
        .select(
            "op_unique_carrier",
            "cancellation_code",
            F.col("n").alias("n_cancelled"),
            (F.lit(100.0) * F.col("n") / F.col("carrier_rows")).alias("share"),
        )
    )


def carrier_on_time_rank(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Carriers ranked by on-time share, equal shares sharing a rank."""
    agg = (
        flights.where(F.col("op_unique_carrier").isNotNull())
        .groupBy("op_unique_carrier")
        .agg(
            F.count(F.lit(1)).alias("n_flights"),
            F.sum(F.lit(1) - delayed_flag()).alias("n_on_time"),
        )
        .withColumn("on_time_rate", F.lit(100.0) * F.col("n_on_time") / F.col("n_flights"))
    )
    names = small_side(carriers.select("carrier_code", "carrier_name"))
    named = agg.join(names, agg["op_unique_carrier"] == names["carrier_code"], "left")
    # One row per carrier: the ranking window sees a bounded number of rows.
    order = Window.orderBy(F.col("on_time_rate").desc())
    return named.select(
        "op_unique_carrier",
        "carrier_name",
        "n_flights",
        "on_time_rate",
        F.dense_rank().over(order).alias("rank"),
    )


def rolling_origin_delay_7d(flights: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day delayed share per origin and flight date.

    Reports are first reduced to one row per (origin, day); the range
    window then runs per origin over at most one row per calendar day, so a
    hub airport costs no more than a small one.
    """
    daily = (
        flights.where(F.col("origin").isNotNull())
        .groupBy("origin", "fl_date")
        .agg(*counts_with_delayed(delayed_flag()))
        .withColumn("day", F.unix_date("fl_date"))
    )
    w = Window.partitionBy("origin").orderBy("day").rangeBetween(-(days - 1), 0)
    return daily.select(
        "origin",
        "fl_date",
        F.col("n_flights").alias("n_day"),
        F.sum("n_flights").over(w).cast("bigint").alias("n_7d"),
        F.sum("n_delayed").over(w).cast("bigint").alias("delayed_7d"),
    ).withColumn("rate_7d", F.lit(100.0) * F.col("delayed_7d") / F.col("n_7d"))


def hub_hourly_profile(flights: DataFrame) -> DataFrame:
    """Delayed share per scheduled hour at the busiest origin versus all others.

    Reports are reduced once to (origin, hour) counts; the hub (most reports,
    ties to the smaller code) is a scalar subquery over that pre-aggregate,
    and the profile sums it again by scope, so the table is scanned once.
    """
    per_origin_hour = flights.groupBy("origin", hhmm_hour("crs_dep_time").alias("dep_hour")).agg(
        *counts_with_delayed(delayed_flag())
    )
    hub = (
        per_origin_hour.where(F.col("origin").isNotNull())
        .groupBy("origin")
        .agg(F.sum("n_flights").alias("n"))
        .orderBy(F.col("n").desc(), F.col("origin").asc())
        .limit(1)
        .select("origin")
        .scalar()
    )
    scope = F.when(F.col("origin") == hub, F.lit("hub")).otherwise(F.lit("other"))
    agg = per_origin_hour.groupBy(scope.alias("scope"), "dep_hour").agg(
        F.sum("n_flights").cast("bigint").alias("n_flights"),
        F.sum("n_delayed").cast("bigint").alias("n_delayed"),
    )
    return with_rate(agg)


def carrier_report_named(top: DataFrame, carriers: DataFrame) -> DataFrame:
    """The top-carriers report with each carrier's published name."""
    names = small_side(carriers.select("carrier_code", "carrier_name"))
    return top.join(names, top["op_unique_carrier"] == names["carrier_code"], "left").select(
        "position", "op_unique_carrier", "carrier_name", "avg_dep_delay_min", "total_delayed_flights"
    )


def late_loaded_rows(flights: DataFrame, max_days: int = 7) -> DataFrame:
    """Per flight month: reports loaded more than ``max_days`` after the flight."""
    lag = F.datediff(F.to_date("loaded_at"), F.col("fl_date"))
    return flights.groupBy(F.month("fl_date").alias("fl_month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(lag > F.lit(max_days), F.lit(1))).alias("n_late"),
        F.max(lag).alias("max_lag_days"),
    )


def origin_avg_delay(training: DataFrame) -> DataFrame:
    """Mean filled departure delay per origin over training rows: the
    congestion feature.  Early departures and missing delays (as 0) count."""
    return training.groupBy("origin").agg(
        F.avg("dep_delay").alias("avg_delay_origin"), F.count(F.lit(1)).alias("n_flights")
    )


def origin_enrich(training: DataFrame) -> DataFrame:
    """Each training row with its origin's mean delay, row count unchanged.

    The per-origin means are a small lookup joined back onto every row;
    a window over origin would instead shuffle every row by origin, with a
    hub airport landing in one task.
    """
    lookup = origin_avg_delay(training).select("origin", "avg_delay_origin")
    return join_lookup(training, lookup, "origin").select(
        "flight_id", "loaded_at", "origin", "dep_delay", "is_delayed", "avg_delay_origin"
    )


def hourly_delay_rate(flights: DataFrame) -> DataFrame:
    """Reports, delayed reports and delayed share per scheduled hour.

    The hourly report counts delayed departures only; busy hours then look
    bad by volume alone.  The share separates volume from punctuality.
    """
    agg = flights.groupBy(hhmm_hour("crs_dep_time").alias("dep_hour")).agg(*counts_with_delayed(delayed_flag()))
    return with_rate(agg)


def carrier_cause_mix(clean: DataFrame) -> DataFrame:
    """Per carrier and primary cause: delayed flights, winning minutes, and
    the cause's share of the carrier's primary-cause minutes.

    The carrier total is a window over the (carrier, cause) pre-aggregate:
    at most five rows per carrier.
    """
    per_cause = (
        clean.where(F.col("is_delayed") == 1)
        .groupBy("op_unique_carrier", "primary_delay_cause")
        .agg(F.count(F.lit(1)).alias("n_flights"), F.sum("max_delay_min").alias("delay_minutes"))
    )
    carrier_total = F.sum("delay_minutes").over(Window.partitionBy("op_unique_carrier"))
    return per_cause.withColumn(
        "minutes_share", F.when(carrier_total != 0, F.lit(100.0) * F.col("delay_minutes") / carrier_total)
    )


# --- reference SQL (DuckDB) for the checks ---------------------------------

_F = f"({FLIGHTS_WITH_CAUSE_SQL})"

TOP_CARRIERS_SQL = f"""
WITH g AS (
  SELECT op_unique_carrier, avg(d_dep) AS avg_dep_delay_min, count(*) AS total_delayed_flights
  FROM {_F} WHERE d_dep > 0 GROUP BY op_unique_carrier)
SELECT CAST(row_number() OVER (ORDER BY avg_dep_delay_min DESC, op_unique_carrier ASC NULLS LAST) AS INTEGER)
         AS position,
       op_unique_carrier, avg_dep_delay_min, CAST(total_delayed_flights AS BIGINT) AS total_delayed_flights
FROM g ORDER BY position LIMIT 10
"""

HOURLY_DELAYS_SQL = f"""
SELECT d_hour AS dep_hour, count(*) AS delay_count FROM {_F} WHERE d_delayed = 1 GROUP BY d_hour
"""

DISTANCE_RATE_SQL = f"""
SELECT d_group AS distance_group, CAST(sum(d_delayed) AS BIGINT) AS total_delayed,
       count(*) AS total_flights, 100.0 * sum(d_delayed) / count(*) AS delay_rate
FROM {_F} GROUP BY d_group
"""

DELAY_CAUSE_BREAKDOWN_SQL = f"""
SELECT d_cause AS primary_delay_cause, sum(d_max) AS total_delay_minutes
FROM {_F} WHERE d_delayed = 1 GROUP BY d_cause
"""

CAUSE_SHARE_SQL = f"""
WITH b AS ({DELAY_CAUSE_BREAKDOWN_SQL})
SELECT primary_delay_cause, total_delay_minutes,
  CASE WHEN sum(total_delay_minutes) OVER () <> 0
       THEN 100.0 * total_delay_minutes / sum(total_delay_minutes) OVER () END AS percentage
FROM b
"""

CARRIER_REPORT_NAMED_SQL = f"""
SELECT t.position, t.op_unique_carrier, c.carrier_name, t.avg_dep_delay_min, t.total_delayed_flights
FROM ({TOP_CARRIERS_SQL}) t LEFT JOIN carriers c ON c.carrier_code = t.op_unique_carrier
"""

ALL_CAUSE_MINUTES_SQL = f"""
WITH d AS (SELECT * FROM {_F} WHERE d_delayed = 1),
causes AS (
  SELECT 'Carrier' AS cause, sum(d_c1) AS total_minutes FROM d
  UNION ALL SELECT 'Weather', sum(d_c2) FROM d
  UNION ALL SELECT 'NAS (System)', sum(d_c3) FROM d
  UNION ALL SELECT 'Security', sum(d_c4) FROM d
  UNION ALL SELECT 'Late Aircraft', sum(d_c5) FROM d),
prim AS (SELECT d_cause, sum(d_max) AS m FROM d GROUP BY d_cause)
SELECT cause, coalesce(total_minutes, 0) AS total_minutes, coalesce(m, 0) AS primary_minutes
FROM causes LEFT JOIN prim ON prim.d_cause = causes.cause
"""

MONTHLY_DELAY_TREND_SQL = f"""
SELECT d_month AS fl_month, count(*) AS n_flights, CAST(sum(d_delayed) AS BIGINT) AS n_delayed,
       100.0 * sum(d_delayed) / count(*) AS delay_rate, avg(d_dep) AS avg_dep_delay
FROM {_F} GROUP BY d_month
"""

CARRIER_MONTH_RATES_SQL = f"""
SELECT op_unique_carrier, d_month AS fl_month, count(*) AS n_flights,
       CAST(sum(d_delayed) AS BIGINT) AS n_delayed, 100.0 * sum(d_delayed) / count(*) AS delay_rate
FROM {_F} GROUP BY op_unique_carrier, d_month
"""

ROUTE_DELAY_RATES_SQL = f"""
SELECT origin, dest, count(*) AS n_flights, CAST(sum(d_delayed) AS BIGINT) AS n_delayed,
       100.0 * sum(d_delayed) / count(*) AS delay_rate, avg(d_dep) AS avg_dep_delay,
       max(distance) AS distance
FROM {_F} WHERE origin IS NOT NULL AND dest IS NOT NULL GROUP BY origin, dest
"""

TOP_DELAY_ORIGINS_SQL = f"""
WITH g AS (
  SELECT origin, count(*) AS n_flights, CAST(sum(d_delayed) AS BIGINT) AS n_delayed,
         100.0 * sum(d_delayed) / count(*) AS delay_rate
  FROM {_F} WHERE origin IS NOT NULL GROUP BY origin)
SELECT CAST(row_number() OVER (ORDER BY delay_rate DESC, n_flights DESC, origin ASC) AS INTEGER) AS position,
       origin, n_flights, n_delayed, delay_rate
FROM g ORDER BY position LIMIT 10
"""

REGION_DELAY_REPORT_SQL = f"""
WITH f AS (SELECT * FROM {_F})
SELECT a.region, count(*) AS n_flights, CAST(sum(f.d_delayed) AS BIGINT) AS n_delayed,
       100.0 * sum(f.d_delayed) / count(*) AS delay_rate, count(DISTINCT a.airport_code) AS n_airports
FROM f LEFT JOIN airports a ON a.airport_code = f.origin
GROUP BY a.region
"""

ORIGIN_TRAFFIC_SHARE_SQL = """
WITH g AS (SELECT origin, count(*) AS n_flights FROM flight_records GROUP BY origin)
SELECT origin, n_flights, 100.0 * n_flights / sum(n_flights) OVER () AS share,
       CAST(row_number() OVER (ORDER BY n_flights DESC, origin ASC NULLS LAST) AS INTEGER) AS rank
FROM g
"""

CARRIER_HOUR_COUNTS_SQL = f"""
WITH g AS (SELECT op_unique_carrier, d_hour AS dep_hour, count(*) AS delay_count
           FROM {_F} WHERE d_delayed = 1 GROUP BY op_unique_carrier, d_hour)
SELECT g.op_unique_carrier, g.dep_hour, c.carrier_name, g.delay_count
FROM g LEFT JOIN carriers c ON c.carrier_code = g.op_unique_carrier
"""

ARR_DEP_DELAY_CORRELATION_SQL = """
WITH p AS (SELECT * FROM flight_records WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL)
SELECT 'carrier' AS scope, op_unique_carrier, count(*) AS n_pairs,
       CASE WHEN count(*) >= 2 AND NOT isnan(corr(dep_delay, arr_delay)) THEN corr(dep_delay, arr_delay) END
         AS correlation,
       avg(arr_delay - dep_delay) AS mean_gain
FROM p GROUP BY op_unique_carrier
UNION ALL
SELECT 'all', CAST(NULL AS VARCHAR), count(*),
       CASE WHEN count(*) >= 2 AND NOT isnan(corr(dep_delay, arr_delay)) THEN corr(dep_delay, arr_delay) END,
       avg(arr_delay - dep_delay)
FROM p
"""

AIR_TIME_PROFILE_SQL = f"""
SELECT d_group AS distance_group, count(*) AS n_flights, avg(air_time) AS avg_air_time,
       min(air_time) AS min_air_time, max(air_time) AS max_air_time,
       avg(distance / (air_time / 60.0)) AS avg_speed_mph
FROM {_F} WHERE air_time > 0 GROUP BY d_group
"""

CANCELLATION_SUMMARY_SQL = """
WITH t AS (SELECT op_unique_carrier, count(*) AS n FROM flight_records GROUP BY op_unique_carrier),
c AS (SELECT op_unique_carrier, cancellation_code, count(*) AS n_cancelled
      FROM flight_records WHERE cancellation_code IS NOT NULL GROUP BY ALL)
SELECT c.op_unique_carrier, c.cancellation_code, c.n_cancelled, 100.0 * c.n_cancelled / t.n AS share
FROM c JOIN t ON t.op_unique_carrier IS NOT DISTINCT FROM c.op_unique_carrier
"""

CARRIER_ON_TIME_RANK_SQL = f"""
WITH g AS (SELECT op_unique_carrier, count(*) AS n_flights,
                  100.0 * sum(1 - d_delayed) / count(*) AS on_time_rate
           FROM {_F} WHERE op_unique_carrier IS NOT NULL GROUP BY op_unique_carrier)
SELECT g.op_unique_carrier, c.carrier_name, g.n_flights, g.on_time_rate,
       CAST(dense_rank() OVER (ORDER BY g.on_time_rate DESC) AS INTEGER) AS rank
FROM g LEFT JOIN carriers c ON c.carrier_code = g.op_unique_carrier
"""

ROLLING_ORIGIN_DELAY_7D_SQL = f"""
WITH d AS (SELECT origin, fl_date, count(*) AS n_day, sum(d_delayed) AS k
           FROM {_F} WHERE origin IS NOT NULL GROUP BY origin, fl_date),
w AS (SELECT origin, fl_date, n_day,
             sum(n_day) OVER (PARTITION BY origin ORDER BY fl_date
                              RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS n_7d,
             sum(k) OVER (PARTITION BY origin ORDER BY fl_date
                          RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS delayed_7d
      FROM d)
SELECT origin, fl_date, n_day, CAST(n_7d AS BIGINT) AS n_7d, CAST(delayed_7d AS BIGINT) AS delayed_7d,
       100.0 * delayed_7d / n_7d AS rate_7d
FROM w
"""

HUB_HOURLY_PROFILE_SQL = f"""
WITH hub AS (SELECT origin FROM flight_records WHERE origin IS NOT NULL
             GROUP BY origin ORDER BY count(*) DESC, origin ASC LIMIT 1)
SELECT CASE WHEN f.origin = (SELECT origin FROM hub) THEN 'hub' ELSE 'other' END AS scope,
       d_hour AS dep_hour, count(*) AS n_flights, CAST(sum(d_delayed) AS BIGINT) AS n_delayed,
       100.0 * sum(d_delayed) / count(*) AS delay_rate
FROM {_F} f GROUP BY ALL
"""

LATE_LOADED_ROWS_SQL = """
SELECT CAST(month(fl_date) AS INTEGER) AS fl_month, count(*) AS n_rows,
       count(*) FILTER (WHERE date_diff('day', fl_date, CAST(loaded_at AS DATE)) > 7) AS n_late,
       CAST(max(date_diff('day', fl_date, CAST(loaded_at AS DATE))) AS INTEGER) AS max_lag_days
FROM flight_records GROUP BY ALL
"""

ORIGIN_AVG_DELAY_SQL = """
SELECT origin, avg(coalesce(dep_delay, 0)) AS avg_delay_origin, count(*) AS n_flights
FROM flight_records
WHERE op_unique_carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
GROUP BY origin
"""

ORIGIN_ENRICH_SQL = f"""
WITH t AS (SELECT * FROM {_F}
           WHERE op_unique_carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL)
SELECT t.flight_id, t.loaded_at, t.origin, t.d_dep AS dep_delay, t.d_delayed AS is_delayed,
       m.avg_delay_origin
FROM t LEFT JOIN ({ORIGIN_AVG_DELAY_SQL}) m ON m.origin = t.origin
"""

CARRIER_CAUSE_MIX_SQL = f"""
WITH g AS (SELECT op_unique_carrier, d_cause AS primary_delay_cause, count(*) AS n_flights,
                  sum(d_max) AS delay_minutes
           FROM {_F} WHERE d_delayed = 1 GROUP BY op_unique_carrier, d_cause)
SELECT *, CASE WHEN sum(delay_minutes) OVER (PARTITION BY op_unique_carrier) <> 0
               THEN 100.0 * delay_minutes / sum(delay_minutes) OVER (PARTITION BY op_unique_carrier) END
            AS minutes_share
FROM g
"""

HOURLY_DELAY_RATE_SQL = f"""
SELECT d_hour AS dep_hour, count(*) AS n_flights, CAST(sum(d_delayed) AS BIGINT) AS n_delayed,
       100.0 * sum(d_delayed) / count(*) AS delay_rate
FROM {_F} GROUP BY d_hour
"""
