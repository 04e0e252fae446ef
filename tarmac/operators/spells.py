"""Runs of days on which an airport's departures were delayed far more than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import delayed_flag, rate_percent

MIN_FLIGHTS = 10
TIMES_USUAL = 2


def airport_disruption_spells(flights: DataFrame, min_flights: int = MIN_FLIGHTS, times_usual: float = TIMES_USUAL) -> DataFrame:
    """The longest runs of consecutive disrupted days per origin.

    A day is disrupted when it has ``min_flights`` reports or more, at least one
    delayed, and a delayed share of at least ``times_usual`` times the origin's
    share over the whole table.  Reports are first reduced to one row per origin
    and day, so a busy hub costs its days, not its flights.  Reports without an
    origin are left out.
    """
    days = flights.where("origin IS NOT NULL").groupBy("origin", "fl_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum(delayed_flag()).alias("delayed")
    )
    origin = Window.partitionBy("origin")
    days = days.withColumns({"all_n": F.sum("n").over(origin), "all_delayed": F.sum("delayed").over(origin)})
    # Shares compared by cross-multiplication, so that exact equality counts.
    above = F.col("delayed").cast("double") * F.col("all_n") >= F.col("all_delayed").cast("double") * F.col("n") * F.lit(times_usual)
    disrupted = days.where((F.col("n") >= min_flights) & (F.col("delayed") > 0) & above)
    # Days of one run are all equally far ahead of their row number.
    run = F.date_sub("fl_date", F.row_number().over(origin.orderBy("fl_date")))
    spells = disrupted.withColumn("run", run).groupBy("origin", "run").agg(
        F.min("fl_date").alias("first_day"), F.max("fl_date").alias("last_day"), F.count(F.lit(1)).cast("int").alias("n_days"),
        F.sum("n").alias("n_flights"), F.sum("delayed").alias("n_delayed"), F.first("all_n").alias("all_n"), F.first("all_delayed").alias("all_delayed"),
    )
    return spells.select(
        "origin", "first_day", "last_day", "n_days", "n_flights", "n_delayed",
        rate_percent("all_delayed", "all_n").alias("usual_rate"), rate_percent("n_delayed", "n_flights").alias("spell_rate"),
    )


# Reference SQL (DuckDB) for the checks: a spell starts on a disrupted day after one that isn't.
AIRPORT_DISRUPTION_SPELLS_SQL = """
WITH u AS (SELECT origin, count(*) AS an, count(*) FILTER (WHERE dep_delay > 15) AS ad FROM flight_records WHERE origin IS NOT NULL GROUP BY origin),
d AS (SELECT origin, fl_date, an, ad, count(*) AS n, count(*) FILTER (WHERE dep_delay > 15) AS dn
      FROM flight_records JOIN u USING (origin) GROUP BY ALL HAVING count(*) >= 10 AND dn > 0 AND dn * an >= 2 * ad * n),
s AS (SELECT d.*, (SELECT max(a.fl_date) FROM d a WHERE a.origin = d.origin AND a.fl_date <= d.fl_date
        AND NOT EXISTS (SELECT 1 FROM d b WHERE b.origin = a.origin AND b.fl_date = a.fl_date - 1)) AS first_day FROM d)
SELECT origin, first_day, max(fl_date) AS last_day, CAST(count(*) AS INTEGER) AS n_days, CAST(sum(n) AS BIGINT) AS n_flights,
       CAST(sum(dn) AS BIGINT) AS n_delayed, 100.0 * ad / an AS usual_rate, 100.0 * sum(dn) / sum(n) AS spell_rate
FROM s GROUP BY origin, first_day, an, ad
"""
