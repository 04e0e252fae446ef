"""Exact and approximate distribution summaries for large inputs.

The approximate versions run in one pass with bounded memory per group
(quantile and distinct-count sketches merged map-side), so a carrier
holding a third of all reports costs the same per task as a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import delayed_flag
from tarmac.operators.common import small_side

QUANTILES = (0.5, 0.9, 0.99)
PERCENTS = (50, 90, 99)


def exact_delay_percentiles(flights: DataFrame) -> DataFrame:
    """Exact p50/p90/p99 of departure delay per carrier (non-NULL delays only).

    The p-quantile is the value at rank ceil(p * n), computed in integer
    arithmetic.  Reports are first reduced to (carrier, delay value) counts,
    so the per-carrier running-count window spans distinct whole-minute
    delays, not rows: a carrier with a third of all reports costs no more
    than its number of distinct delay values.
    """
    values = (
        flights.where(F.col("dep_delay").isNotNull())
        .groupBy("op_unique_carrier", "dep_delay")
        .agg(F.count(F.lit(1)).alias("k"))
    )
    up_to = Window.partitionBy("op_unique_carrier").orderBy("dep_delay").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = values.withColumns(
        {
            "cum": F.sum("k").over(up_to),
            "n": F.sum("k").over(Window.partitionBy("op_unique_carrier")),
        }
    )
    picks = []
    for pct, name in zip(PERCENTS, ("p50", "p90", "p99")):
        target = F.floor((F.col("n") * pct + 99) / 100)
        picks.append(F.min(F.when(F.col("cum") >= target, F.col("dep_delay"))).alias(name))
    return ranked.groupBy("op_unique_carrier").agg(F.max("n").cast("bigint").alias("n_values"), *picks)


def approx_delay_percentiles(flights: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of departure delay per carrier.

    ``percentile_approx`` keeps a fixed-size quantile summary per group; its
    rank error is at most n / ``accuracy``.
    """
    rows = flights.where(F.col("dep_delay").isNotNull())
    q = F.percentile_approx("dep_delay", list(QUANTILES), accuracy)
    return (
        rows.groupBy("op_unique_carrier")
        .agg(F.count(F.lit(1)).alias("n_values"), q.alias("q"))
        .select(
            "op_unique_carrier",
            "n_values",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def approx_distinct_tails(flights: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct aircraft per carrier from an HLL sketch.

    The sketch holds a short exact list of hashes while a carrier has few
    aircraft, and switches to 2^``lg_config_k`` registers (about 1% error at
    the default) beyond that.  Sketches skip empty text, so each tail number
    gets a letter in front.
    """
    rows = flights.where(F.col("tail_num").isNotNull())
    return rows.groupBy("op_unique_carrier").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("t"), "tail_num"), lg_config_k)).alias("approx_tails"),
    )


def route_heavy_hitters(flights: DataFrame, share: float = 0.005) -> DataFrame:
    """Routes carrying at least ``share`` of all reports with known endpoints.

    Routes are bounded by the square of the airport count, so the per-route
    counts are a map-side-combined aggregation with small state; the counts
    returned are exact, which is within any error the report allows.
    """
    rows = flights.where(F.col("origin").isNotNull() & F.col("dest").isNotNull())
    per_route = rows.groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("est_rows"))
    total = per_route.select(F.sum("est_rows")).scalar()
    return per_route.where(F.col("est_rows") >= F.lit(share) * total)


def sampled_delay_rate(flights: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Delayed share per carrier estimated from a Bernoulli row sample."""
    sample = flights.sample(withReplacement=False, fraction=fraction, seed=seed)
    return sample.groupBy("op_unique_carrier").agg(
        F.count(F.lit(1)).alias("n_sampled"),
        (F.lit(100.0) * F.avg(delayed_flag())).alias("est_rate"),
    )


def daily_delay_summaries(flights: DataFrame, k: int = 2000) -> DataFrame:
    """One mergeable summary of the known departure delays per carrier and day.

    A KLL sketch keeps all values of a small group and a bounded sample of a
    large one; with the default ``k`` ranks are off by about 0.2 %.  Reports of
    a day change only that day's summaries.
    """
    rows = flights.where(F.col("dep_delay").isNotNull())
    return rows.groupBy("op_unique_carrier", "fl_date").agg(F.kll_sketch_agg_double("dep_delay", k).alias("summary"), F.count(F.lit(1)).alias("n_values"))


def calendar_periods(summaries: DataFrame) -> DataFrame:
    """Every calendar month and year that has summaries, with its first and last day."""
    month, year = F.trunc("fl_date", "month"), F.trunc("fl_date", "year")
    months = summaries.select(month.alias("period_start"), F.last_day("fl_date").alias("period_end"))
    years = summaries.select(year.alias("period_start"), F.date_sub(F.add_months(year, 12), 1).alias("period_end"))
    return months.union(years).distinct()


def period_delay_percentiles(summaries: DataFrame, periods: DataFrame | None = None) -> DataFrame:
    """Median, 90th and 99th percentile per carrier and period, from stored
    summaries alone.

    ``periods`` has ``period_start`` and ``period_end``, both included; they may
    overlap.  Without it, all calendar months and years are answered.  Periods
    without values give no row.
    """
    periods = small_side(calendar_periods(summaries) if periods is None else periods.select("period_start", "period_end").distinct())
    within = F.col("fl_date").between(F.col("period_start"), F.col("period_end"))
    merged = summaries.join(periods, within).groupBy("op_unique_carrier", "period_start", "period_end").agg(
        F.sum("n_values").alias("n_values"), F.kll_merge_agg_double("summary").alias("summary")
    )
    found = [F.kll_sketch_get_quantile_double("summary", F.lit(q)).alias(f"p{percent}") for q, percent in zip(QUANTILES, PERCENTS)]
    return merged.select("op_unique_carrier", "period_start", "period_end", "n_values", *found)


# --- reference SQL (DuckDB) for the checks ---------------------------------

EXACT_DELAY_PERCENTILES_SQL = """
WITH r AS (
  SELECT op_unique_carrier, dep_delay,
         row_number() OVER (PARTITION BY op_unique_carrier ORDER BY dep_delay) AS rn,
         count(*) OVER (PARTITION BY op_unique_carrier) AS n
  FROM flight_records WHERE dep_delay IS NOT NULL)
SELECT op_unique_carrier, max(n) AS n_values,
       min(dep_delay) FILTER (WHERE rn >= (n * 50 + 99) // 100) AS p50,
       min(dep_delay) FILTER (WHERE rn >= (n * 90 + 99) // 100) AS p90,
       min(dep_delay) FILTER (WHERE rn >= (n * 99 + 99) // 100) AS p99
FROM r GROUP BY op_unique_carrier
"""
