"""Aircraft rotations: how a late leg carries over to the next leg.

Late-arriving aircraft is the largest primary cause of departure delay, and
it arises when a delayed leg hands its aircraft late to the next one.  This
measures that hand-over directly on the current flight state: for each leg
after the first of an aircraft's day, whether the previous leg departed
delayed, and whether this one did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import clock_minute, delayed_flag, max_cause_minutes, primary_cause, trim_space
from tarmac.functions.flights import FLIGHTS_DERIVED_SQL, FLIGHTS_WITH_CAUSE_SQL, clock_minute_sql
from tarmac.operators.revisions import FLIGHT_DEDUP_SQL, flight_dedup
from tarmac.sources.schemas import CAUSE_COLUMNS
from tarmac.workspace import cut_lineage

_INTEGER_TEXT = r"^[+-]?[0-9]+$"

LATE_AIRCRAFT = dict(CAUSE_COLUMNS)["late_aircraft_delay"]
UNKNOWN = "Unknown"


def scheduled_minute(c="crs_dep_time"):
    """The raw HHMM text as an integer for ordering legs, NULL if not integer text."""
    t = trim_space(c)
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast("bigint"))


def delay_propagation(flights: DataFrame) -> DataFrame:
    """Per carrier: legs that follow an earlier leg of the same aircraft on the
    same day, split by whether that previous leg was delayed.

    Legs are the deduplicated flights with a tail number and an integer
    scheduled time, ordered by scheduled time then flight id within
    (tail_num, fl_date); the carrier is the one operating the leg.

    A placeholder tail number can stand for very many legs a day.  So legs
    are ordered per aircraft, day and scheduled time only; what passes from
    one time to the next is a row per time, with its first and last leg.
    """
    columns = ["flight_id", "loaded_at", "tail_num", "fl_date", "crs_dep_time", "dep_delay", "op_unique_carrier"]
    legs = (
        flight_dedup(flights.select(*columns))
        .where(F.col("tail_num").isNotNull())
        .select(
            "tail_num",
            "fl_date",
            "flight_id",
            "op_unique_carrier",
            scheduled_minute().alias("sched"),
            delayed_flag().alias("delayed"),
        )
        .where(F.col("sched").isNotNull())
        .repartition("tail_num", "fl_date", "sched")  # one shuffle for both uses below
    )
    same_time = Window.partitionBy("tail_num", "fl_date", "sched").orderBy("flight_id")
    within = legs.select("op_unique_carrier", "delayed", F.lag("delayed").over(same_time).alias("prev_delayed"))
    times = legs.groupBy("tail_num", "fl_date", "sched").agg(
        F.min_by(F.struct("op_unique_carrier", "delayed"), "flight_id").alias("first"),
        F.max_by("delayed", "flight_id").alias("last_delayed"),
    )
    day = Window.partitionBy("tail_num", "fl_date").orderBy("sched")
    between = times.select("first.*", F.lag("last_delayed").over(day).alias("prev_delayed"))
    pairs = within.unionByName(between).where(F.col("prev_delayed").isNotNull())
    after_late = F.col("prev_delayed") == 1
    agg = pairs.groupBy("op_unique_carrier").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count(F.when(after_late, F.lit(1))).alias("n_after_delayed"),
        F.count(F.when(after_late & (F.col("delayed") == 1), F.lit(1))).alias("n_delayed_after_delayed"),
        F.count(F.when(~after_late, F.lit(1))).alias("n_after_on_time"),
        F.count(F.when(~after_late & (F.col("delayed") == 1), F.lit(1))).alias("n_delayed_after_on_time"),
    )
    return agg.select(
        "op_unique_carrier",
        "n_pairs",
        "n_after_delayed",
        "n_delayed_after_delayed",
        F.try_divide(F.lit(100.0) * F.col("n_delayed_after_delayed"), F.col("n_after_delayed")).alias(
            "rate_after_delayed"
        ),
        "n_after_on_time",
        "n_delayed_after_on_time",
        F.try_divide(F.lit(100.0) * F.col("n_delayed_after_on_time"), F.col("n_after_on_time")).alias(
            "rate_after_on_time"
        ),
    )


def late_aircraft_root_causes(flights: DataFrame) -> DataFrame:
    """Delayed flights and their minutes by what first made the aircraft late.

    A delayed flight's root cause is its own primary cause.  Where that is the
    late aircraft, it is the root cause of the aircraft's flight before it that
    day, or unknown if that one wasn't delayed or isn't there.  Flights without a
    tail number or a clock time have no flight before them.

    A placeholder tail number can stand for very many flights a day.  So causes
    are handed on within each minute first, and then between the minutes of a
    day, of which only one row per cause is left.
    """
    causes = [column for column, _ in CAUSE_COLUMNS]
    current = flight_dedup(flights.select("flight_id", "loaded_at", "tail_num", "fl_date", "crs_dep_time", "dep_delay", *causes))
    delayed, late_aircraft = delayed_flag() == 1, primary_cause() == LATE_AIRCRAFT
    chained = F.col("tail_num").isNotNull() & clock_minute().isNotNull()
    legs = current.select(
        "flight_id",
        "fl_date",
        F.when(chained, F.col("tail_num")).alias("tail"),
        F.when(chained, clock_minute()).alias("minute"),
        F.when(~chained, F.col("flight_id")).alias("alone"),
        # NULL: the cause comes from the flight before.
        F.when(~delayed, UNKNOWN).when(~late_aircraft, primary_cause()).alias("cause"),
        (delayed & ~late_aircraft).alias("own"),
        (delayed & late_aircraft).alias("passed"),
        max_cause_minutes().alias("minutes"),
    )
    chain = ["tail", "fl_date", "alone"]
    same_minute = Window.partitionBy(*chain, "minute").orderBy("flight_id")
    totals = ["own_flights", "own_minutes", "passed_flights", "passed_minutes"]
    minutes = legs.withColumn("cause", F.last("cause", ignorenulls=True).over(same_minute)).groupBy(*chain, "minute", "cause").agg(
        F.max("flight_id").alias("last_id"),
        *[
            total.alias(f"{kind}_{name}")
            for kind in ("own", "passed")
            for name, total in [("flights", F.count_if(kind)), ("minutes", F.sum(F.when(F.col(kind), F.col("minutes")).otherwise(0.0)))]
        ],
    )
    # Within a minute, flights still without a cause come before all others.
    in_order = Window.partitionBy(*chain).orderBy("minute", "last_id")
    root = F.coalesce(F.last("cause", ignorenulls=True).over(in_order), F.lit(UNKNOWN))
    roots = minutes.withColumn("root_cause", root).groupBy("root_cause").agg(*[F.sum(name).alias(name) for name in totals])
    return roots.where("own_flights + passed_flights > 0")


def delay_hand_overs(flights: DataFrame) -> DataFrame:
    """How often a delayed flight ``from`` one airport is directly followed by the
    same aircraft's delayed flight from another (``to``) on the same day."""
    current = flight_dedup(flights.select("flight_id", "loaded_at", "tail_num", "fl_date", "crs_dep_time", "dep_delay", "origin"))
    spot = ["tail_num", "fl_date", "minute"]
    legs = (
        current.withColumn("minute", clock_minute())
        .where("origin IS NOT NULL AND tail_num IS NOT NULL AND minute IS NOT NULL")
        .select(*spot, "flight_id", F.struct("origin", (delayed_flag() == 1).alias("late")).alias("leg"))
        .repartition(*spot)  # one shuffle for both uses below
    )
    within = legs.select(F.lag("leg").over(Window.partitionBy(*spot).orderBy("flight_id")).alias("a"), F.col("leg").alias("b"))
    minutes = legs.groupBy(*spot).agg(F.min_by("leg", "flight_id").alias("b"), F.max_by("leg", "flight_id").alias("last"))
    between = minutes.select(F.lag("last").over(Window.partitionBy("tail_num", "fl_date").orderBy("minute")).alias("a"), "b")
    passed = within.unionByName(between).where("a.late AND b.late AND a.origin != b.origin")
    return passed.groupBy(F.col("a.origin").alias("from"), F.col("b.origin").alias("to")).agg(F.count(F.lit(1)).alias("n"))


def airport_delay_influence(flights: DataFrame, damping: float = 0.85, error: float = 4e-7, steps: int = 8) -> DataFrame:
    """Rank airports by the delay they pass on through aircraft rotations.

    An airport's ``influence`` is a share of all influence.  Each airport hands
    most of its own back to those that its late aircraft came from, by the number
    of hand-overs; the rest is spread evenly.  Only one row per pair of airports
    goes into the iterations, which run until no influence can be off by more
    than about twice ``error``, relatively.
    """
    pairs = cut_lineage(delay_hand_overs(flights))
    ends = F.array(
        F.struct(F.col("from").alias("origin"), F.col("n").alias("passed_on"), F.lit(0).cast("bigint").alias("received")),
        F.struct(F.col("to").alias("origin"), F.lit(0).cast("bigint").alias("passed_on"), F.col("n").alias("received")),
    )
    airports = cut_lineage(pairs.select(F.inline(ends)).groupBy("origin").agg(F.sum("passed_on").alias("passed_on"), F.sum("received").alias("received")))
    received = airports.select(F.col("origin").alias("to"), "received")
    links = cut_lineage(pairs.join(received, "to").select("from", "to", (F.col("n") * damping / F.col("received")).alias("share")))
    # What airports without late arrivals hand out evenly is the same for all, so
    # it only scales the scores: score = 1 + handed back, and shares are taken last.
    ones = airports.select("origin", F.lit(1.0).alias("score"))
    scores = airports.select("origin", F.lit(1 / (1 - damping)).alias("score"))
    left = damping**steps
    while True:
        new = scores
        for _ in range(steps):
            back = links.join(new, F.col("to") == F.col("origin")).select(F.col("from").alias("origin"), (F.col("share") * F.col("score")).alias("score"))
            new = back.unionByName(ones).groupBy("origin").agg(F.sum("score").alias("score"))
        new = cut_lineage(new)
        moved = new.join(scores.withColumnRenamed("score", "old"), "origin").agg(F.sum(F.abs(F.col("score") - F.col("old"))), F.sum("score")).first()
        scores = new
        # Each step leaves at most ``damping`` of the error, and scores are 1 or more.
        if (moved[0] or 0.0) * left / (1 - left) <= error:
            break
    return airports.join(scores, "origin").select("origin", "passed_on", "received", (F.col("score") / F.lit(moved[1])).alias("influence"))


# --- reference SQL (DuckDB) for the checks ---------------------------------

DELAY_PROPAGATION_SQL = f"""
WITH legs AS (
  SELECT tail_num, fl_date, flight_id, op_unique_carrier, d_delayed AS delayed,
         TRY_CAST(trim(crs_dep_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) AS sched
  FROM ({FLIGHTS_DERIVED_SQL.replace("FROM flight_records", f"FROM ({FLIGHT_DEDUP_SQL})")})
  WHERE tail_num IS NOT NULL
    AND regexp_full_match(trim(crs_dep_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+')),
pairs AS (
  SELECT op_unique_carrier, delayed,
         lag(delayed) OVER (PARTITION BY tail_num, fl_date ORDER BY sched, flight_id) AS prev_delayed
  FROM legs)
SELECT op_unique_carrier, count(*) AS n_pairs,
       count(*) FILTER (WHERE prev_delayed = 1) AS n_after_delayed,
       count(*) FILTER (WHERE prev_delayed = 1 AND delayed = 1) AS n_delayed_after_delayed,
       100.0 * count(*) FILTER (WHERE prev_delayed = 1 AND delayed = 1)
         / nullif(count(*) FILTER (WHERE prev_delayed = 1), 0) AS rate_after_delayed,
       count(*) FILTER (WHERE prev_delayed = 0) AS n_after_on_time,
       count(*) FILTER (WHERE prev_delayed = 0 AND delayed = 1) AS n_delayed_after_on_time,
       100.0 * count(*) FILTER (WHERE prev_delayed = 0 AND delayed = 1)
         / nullif(count(*) FILTER (WHERE prev_delayed = 0), 0) AS rate_after_on_time
FROM pairs WHERE prev_delayed IS NOT NULL GROUP BY op_unique_carrier
"""

# The cause is looked up flight by flight along each chain.
LATE_AIRCRAFT_ROOT_CAUSES_SQL = f"""
WITH RECURSIVE f AS (
  SELECT flight_id, d_delayed = 1 AS late, d_cause AS cause, d_max AS minutes, tail_num, fl_date, {clock_minute_sql()} AS t
  FROM ({FLIGHTS_WITH_CAUSE_SQL.replace("FROM flight_records", f"FROM ({FLIGHT_DEDUP_SQL})")})),
c AS (SELECT *, lag(flight_id) OVER (PARTITION BY tail_num, fl_date ORDER BY t, flight_id) AS before
      FROM f WHERE tail_num IS NOT NULL AND t IS NOT NULL),
r AS (
  SELECT f.flight_id, f.cause, f.minutes, CASE WHEN f.cause <> '{LATE_AIRCRAFT}' THEN f.cause WHEN b.late THEN NULL ELSE '{UNKNOWN}' END AS root, b.flight_id AS at
  FROM f LEFT JOIN c ON c.flight_id = f.flight_id LEFT JOIN f b ON b.flight_id = c.before WHERE f.late
  UNION ALL
  SELECT r.flight_id, r.cause, r.minutes, CASE WHEN a.cause <> '{LATE_AIRCRAFT}' THEN a.cause WHEN b.late THEN NULL ELSE '{UNKNOWN}' END, b.flight_id
  FROM r JOIN c a ON a.flight_id = r.at LEFT JOIN f b ON b.flight_id = a.before WHERE r.root IS NULL)
SELECT root AS root_cause, count(*) FILTER (WHERE cause <> '{LATE_AIRCRAFT}') AS own_flights,
       coalesce(sum(minutes) FILTER (WHERE cause <> '{LATE_AIRCRAFT}'), 0) AS own_minutes,
       count(*) FILTER (WHERE cause = '{LATE_AIRCRAFT}') AS passed_flights,
       coalesce(sum(minutes) FILTER (WHERE cause = '{LATE_AIRCRAFT}'), 0) AS passed_minutes
FROM r WHERE root IS NOT NULL GROUP BY root
"""

DELAY_HAND_OVERS_SQL = f"""
WITH f AS (SELECT *, {clock_minute_sql()} AS t FROM ({FLIGHT_DEDUP_SQL}) WHERE origin IS NOT NULL AND tail_num IS NOT NULL),
p AS (SELECT origin AS "to", dep_delay AS d, lag(origin) OVER w AS "from", lag(dep_delay) OVER w AS before
      FROM f WHERE t IS NOT NULL WINDOW w AS (PARTITION BY tail_num, fl_date ORDER BY t, flight_id))
SELECT "from", "to", count(*) AS n FROM p WHERE d > 15 AND before > 15 AND "from" <> "to" GROUP BY ALL
"""
