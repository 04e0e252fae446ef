"""Where and when departures are delayed more than usual."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import delayed_flag, distance_group, distance_miles, hhmm_hour
from tarmac.functions.flights import FLIGHTS_DERIVED_SQL
from tarmac.operators.common import counts_with_delayed, join_lookup, with_rate
from tarmac.workspace import cut_lineage

CONDITIONS = ["op_unique_carrier", "dep_hour", "distance_group", "region"]
SHIFT_SCHEMA = "op_unique_carrier string, shift_date date, rate_before double, rate_after double"


def _with_region(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """``flights`` with the region of their origin, NULL for unlisted codes."""
    return join_lookup(flights, airports.select(F.col("airport_code").alias("origin"), "region"), "origin")


def delay_cube(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Delayed share by carrier, region and month, with all subtotals.

    A column that a subtotal runs over is NULL and has its flag set, which
    tells it from a code that is missing.  Reports are counted once per
    combination before the subtotals are added up from these.
    """
    keys = ["op_unique_carrier", "region", "fl_month"]
    origins = flights.groupBy("op_unique_carrier", "origin", F.month("fl_date").alias("fl_month")).agg(*counts_with_delayed(delayed_flag()))
    counts = _with_region(origins, airports)
    flags = {"all_carriers": keys[0], "all_regions": keys[1], "all_months": keys[2]}
    cube = counts.cube(*keys).agg(
        *[(F.grouping(key) == 1).alias(flag) for flag, key in flags.items()], F.sum("n_flights").alias("n_flights"), F.sum("n_delayed").alias("n_delayed")
    )
    # An empty table still has a grand total; it is no row that occurs.
    return with_rate(cube.where("n_flights > 0"))


def delay_condition_sets(flights: DataFrame, airports: DataFrame, min_support: float = 0.005, min_lift: float = 1.25) -> DataFrame:
    """Sets of one to four conditions under which departures are delayed unusually often.

    A condition is a carrier, a departure hour, a haul class or a region; a
    missing value is none.  A set is reported when it holds at least
    ``min_support`` of all delayed reports, and its delayed share is at least
    ``min_lift`` times that of all reports.  As support only falls when a
    condition is added, sets are extended step by step, and only those that
    were frequent enough.
    """
    reports = flights.select("op_unique_carrier", hhmm_hour("crs_dep_time").alias("dep_hour"), distance_group(distance_miles("distance")).alias("distance_group"), "origin", delayed_flag().alias("delayed"))
    by_origin = reports.groupBy("op_unique_carrier", "dep_hour", "distance_group", "origin").agg(*counts_with_delayed(F.col("delayed")))
    counts = cut_lineage(_with_region(by_origin, airports).groupBy(*CONDITIONS).agg(F.sum("n_flights").alias("n_flights"), F.sum("n_delayed").alias("n_delayed")))
    n_flights, n_delayed = counts.agg(F.sum("n_flights"), F.sum("n_delayed")).first()
    found, frequent = [], {(): None}
    for size in range(1, len(CONDITIONS) + 1):
        for columns in combinations(CONDITIONS, size):
            rows = counts.dropna(subset=list(columns))
            for known in combinations(columns, size - 1):
                if frequent[known] is not None:
                    rows = rows.join(frequent[known], list(known), "left_semi")
            sets = rows.groupBy(*columns).agg(F.sum("n_flights").alias("n_flights"), F.sum("n_delayed").alias("n_delayed"))
            sets = sets.where((F.col("n_delayed") >= 1) & (F.col("n_delayed") >= F.lit(min_support) * (n_delayed or 0)))
            # At most 1 / min_support sets pass for each choice of columns.
            sets = cut_lineage(sets)
            frequent[columns] = F.broadcast(sets.select(*columns)) if min_support >= 1e-6 else sets.select(*columns)
            found.append(sets.select(*[(F.col(c) if c in columns else F.lit(None).cast(counts.schema[c].dataType)).alias(c) for c in CONDITIONS], "n_flights", "n_delayed"))
    every = found[0]
    for sets in found[1:]:
        every = every.union(sets)
    lift = F.col("n_delayed") * F.lit(n_flights) / (F.col("n_flights") * F.lit(n_delayed))
    return every.withColumn("lift", lift).where(F.col("lift") >= min_lift)


def _shifts(days: pd.DataFrame, min_days: int, penalty: float) -> pd.DataFrame:
    """The cheapest division of one carrier's days into periods of steady rates."""
    days = days.sort_values("fl_date", ignore_index=True)
    d = len(days)
    n, x = (np.concatenate([[0], np.cumsum(days[c].to_numpy(np.float64))]) for c in ("n_flights", "n_delayed"))
    share = x[-1] / n[-1]
    step = penalty * share * (1 - share) * np.log(d)
    # The squared differences of zeros and ones from their mean m add up to x - x * m.
    cost = np.full(d + 1, np.inf)
    cost[0], periods, starts = -step, np.zeros(d + 1, np.int64), [()] * (d + 1)
    for end in range(min_days, d + 1):
        begin = np.flatnonzero(np.isfinite(cost[: end - min_days + 1]))
        delayed = x[end] - x[begin]
        total = cost[begin] + step + delayed - delayed**2 / (n[end] - n[begin])
        best = total.min()
        ties = begin[total <= best + 1e-9 * max(1.0, abs(best))]
        periods[end], starts[end] = min((periods[b] + 1, (*starts[b], int(b))) for b in ties)
        cost[end] = best
    edges = [*starts[d], d]
    rates = [100 * (x[b] - x[a]) / (n[b] - n[a]) for a, b in zip(edges, edges[1:])]
    return pd.DataFrame({"op_unique_carrier": days["op_unique_carrier"][0], "shift_date": days["fl_date"][edges[1:-1]].to_numpy(), "rate_before": rates[:-1], "rate_after": rates[1:]})


def delay_level_shifts(flights: DataFrame, min_days: int = 28, penalty: float = 3.0) -> DataFrame:
    """Dates on which a carrier's usual delayed share moved to a lasting new level.

    A carrier's days are divided into periods of at least ``min_days``, so that
    reports differ least from their period's share; each further period costs
    ``penalty`` times the variance of all reports times the logarithm of the
    number of days.  Ties go to fewer periods, then to earlier starts.  Reports
    are counted per carrier and day first, so one task sees a few hundred or
    thousand rows of a carrier, however many reports there are.
    """
    days = flights.groupBy("op_unique_carrier", "fl_date").agg(*counts_with_delayed(delayed_flag()))
    return days.groupBy("op_unique_carrier").applyInPandas(
        lambda own: _shifts(own, min_days, penalty) if len(own) >= 2 * min_days else pd.DataFrame(columns=["op_unique_carrier", "shift_date", "rate_before", "rate_after"]),
        SHIFT_SCHEMA,
    )


def carrier_adjusted_delays(flights: DataFrame) -> DataFrame:
    """Delayed departures of each carrier against what is usual for reports from
    the same airports at the same hours.

    ``delay_ratio`` is above 1 for a carrier that is delayed more often than
    others, and itself, usually are there.  Reports without carrier are left out.
    """
    place = ["origin", "dep_hour"]
    counts = flights.where(F.col("op_unique_carrier").isNotNull()).groupBy("op_unique_carrier", "origin", hhmm_hour("crs_dep_time").alias("dep_hour")).agg(*counts_with_delayed(delayed_flag()))
    counts = cut_lineage(counts)
    usual = counts.groupBy(*[F.col(c).alias(f"at_{c}") for c in place]).agg((F.sum("n_delayed") / F.sum("n_flights")).alias("share"))
    same = F.col("origin").eqNullSafe(F.col("at_origin")) & F.col("dep_hour").eqNullSafe(F.col("at_dep_hour"))
    totals = counts.join(usual, same).groupBy("op_unique_carrier").agg(
        F.sum("n_flights").alias("n_flights"), F.sum("n_delayed").alias("n_delayed"), F.sum(F.col("n_flights") * F.col("share")).alias("expected_delayed")
    )
    return totals.withColumn("delay_ratio", F.try_divide("n_delayed", "expected_delayed"))


# --- reference SQL (DuckDB) for the checks ---------------------------------

DELAY_CUBE_SQL = f"""
SELECT op_unique_carrier, region, d_month AS fl_month, grouping(op_unique_carrier) = 1 AS all_carriers,
       grouping(region) = 1 AS all_regions, grouping(d_month) = 1 AS all_months,
       count(*) AS n_flights, CAST(sum(d_delayed) AS BIGINT) AS n_delayed, 100.0 * sum(d_delayed) / count(*) AS delay_rate
FROM ({FLIGHTS_DERIVED_SQL}) LEFT JOIN airports ON airport_code = origin
GROUP BY CUBE (op_unique_carrier, region, d_month)
"""

DELAY_CONDITION_SETS_SQL = f"""
WITH f AS (SELECT op_unique_carrier, d_hour AS dep_hour, d_group AS distance_group, region, d_delayed
           FROM ({FLIGHTS_DERIVED_SQL}) LEFT JOIN airports ON airport_code = origin),
c AS (SELECT op_unique_carrier, dep_hour, distance_group, region, count(*) AS n_flights, CAST(sum(d_delayed) AS BIGINT) AS n_delayed,
             grouping(op_unique_carrier) = 1 OR op_unique_carrier IS NOT NULL AS ok1, grouping(dep_hour) = 1 OR dep_hour IS NOT NULL AS ok2,
             grouping(distance_group) = 1 OR distance_group IS NOT NULL AS ok3, grouping(region) = 1 OR region IS NOT NULL AS ok4,
             grouping(op_unique_carrier, dep_hour, distance_group, region) AS g
      FROM f GROUP BY CUBE (op_unique_carrier, dep_hour, distance_group, region))
SELECT op_unique_carrier, dep_hour, distance_group, region, n_flights, n_delayed,
       n_delayed / n_flights / (SELECT avg(d_delayed) FROM f) AS lift
FROM c WHERE g < 15 AND ok1 AND ok2 AND ok3 AND ok4 AND n_delayed >= 1 AND n_delayed >= 0.005 * (SELECT sum(d_delayed) FROM f)
  AND lift >= 1.25
"""

CARRIER_ADJUSTED_DELAYS_SQL = f"""
WITH f AS (SELECT op_unique_carrier, d_delayed, avg(d_delayed) OVER (PARTITION BY origin, d_hour) AS usual
           FROM ({FLIGHTS_DERIVED_SQL}) WHERE op_unique_carrier IS NOT NULL)
SELECT op_unique_carrier, count(*) AS n_flights, CAST(sum(d_delayed) AS BIGINT) AS n_delayed, sum(usual) AS expected_delayed,
       sum(d_delayed) / nullif(sum(usual), 0) AS delay_ratio
FROM f GROUP BY op_unique_carrier
"""
