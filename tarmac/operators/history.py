"""Flight states over time, and records drawn from past flights.

A flight's state changes when a report or a correction of it arrives.  Keeping
every state with its period of validity lets an earlier report be reproduced,
and shows how figures move while late reports and corrections come in.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import delayed_flag, filled, rate_percent
from tarmac.operators.common import join_lookup, small_side, with_rate
from tarmac.operators.revisions import REVISED_COLUMNS, REVISION_MERGE_SQL, normalized_change_type, revision_merge
from tarmac.workspace import cut_lineage


def flight_versions(flights: DataFrame, revisions: DataFrame, keep: tuple[str, ...] = ("fl_date",)) -> DataFrame:
    """Every past state of each flight, with its period of validity.

    An event is a time at which a report or a correction of the flight
    arrived.  The state from then on is the newest report, with the minutes of
    the newest correction if that was issued later.  ``valid_to`` is the next
    event, NULL for the current state.  Nothing is known of a flight before its
    first report or while its newest correction deletes it.  Repeated rows
    change nothing.

    Columns: ``flight_id``, the report's columns named in ``keep``, ``valid_from``,
    ``valid_to``, ``source`` ('report' or 'revision': where the minutes come
    from) and the minutes.
    """
    report = F.struct(F.col("loaded_at").alias("at"), *keep, *REVISED_COLUMNS)
    change = F.struct(F.col("revised_at").alias("at"), "revision_id", normalized_change_type("change_type").alias("type"), *REVISED_COLUMNS)
    events = flights.select("flight_id", F.col("loaded_at").alias("valid_from"), report.alias("report")).unionByName(
        revisions.select("flight_id", F.col("revised_at").alias("valid_from"), change.alias("change")), allowMissingColumns=True
    )
    # One shuffle by flight serves both the events and the windows over them.
    events = events.repartition("flight_id").groupBy("flight_id", "valid_from").agg(
        F.max("report").alias("report"), F.max_by("change", "change.revision_id").alias("change")
    )
    order = Window.partitionBy("flight_id").orderBy("valid_from")
    states = events.select(
        "flight_id", "valid_from", F.lead("valid_from").over(order).alias("valid_to"),
        F.last("report", ignorenulls=True).over(order).alias("report"), F.last("change", ignorenulls=True).over(order).alias("change"),
    )
    applies = F.coalesce(F.col("change.at") > F.col("report.at"), F.lit(False))
    revised = applies & (F.col("change.type") == "update")
    known = F.col("report").isNotNull() & ~(applies & F.coalesce(F.col("change.type") == "delete", F.lit(False)))
    return states.where(known).select(
        "flight_id", *[f"report.{c}" for c in keep], "valid_from", "valid_to", F.when(revised, "revision").otherwise("report").alias("source"),
        *[F.when(revised, F.col(f"change.{c}")).otherwise(F.col(f"report.{c}")).alias(c) for c in REVISED_COLUMNS],
    )


def delay_rate_vintages(flights: DataFrame, revisions: DataFrame, max_lag: int = 12) -> DataFrame:
    """Each flight month's delayed share as it was known at later month starts.

    Lag 0 looks at a month from the first day of the next one.  States count
    by the month starts within their period, so flights are reduced to a few
    hundred groups before any month start is paired with them.
    """
    month = F.trunc("fl_date", "month").alias("flight_month")
    first, last = F.add_months(F.trunc("valid_from", "month"), 1), F.trunc("valid_to", "month")
    states = flight_versions(flights, revisions).groupBy(month, first.alias("first"), last.alias("last")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(delayed_flag()).alias("delayed")
    )
    lags = flights.select(month).distinct().withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(max_lag))))
    lags = lags.withColumn("as_of", F.add_months("flight_month", F.col("lag") + 1))
    states = small_side(cut_lineage(states.withColumnRenamed("flight_month", "of")))
    within = (F.col("of") == F.col("flight_month")) & (F.col("as_of") >= F.col("first")) & (F.col("last").isNull() | (F.col("as_of") <= F.col("last")))
    counts = lags.join(states, within, "left").groupBy("flight_month", "lag", "as_of").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_flights"), F.coalesce(F.sum("delayed"), F.lit(0)).cast("long").alias("n_delayed")
    )
    return with_rate(counts, total="n_flights")


def request_track_record(requests: DataFrame, flights: DataFrame, revisions: DataFrame) -> DataFrame:
    """The past delay record of each request's carrier on its route, beside that
    of the whole route.

    Codes match as they are stored.  Requests without past flights, or with a
    NULL code, get zero counts and NULL rates.
    """
    route, columns = ["origin", "dest"], ["flight_id", "loaded_at", "op_unique_carrier", "origin", "dest", "cancellation_code"]
    past = revision_merge(flights.select(*columns, *REVISED_COLUMNS), revisions)
    carriers = cut_lineage(past.groupBy("op_unique_carrier", *route).agg(
        F.count(F.lit(1)).alias("n_flights"), F.sum(delayed_flag()).alias("n_delayed"), F.count("cancellation_code").alias("n_cancelled")
    ))
    routes = carriers.groupBy(*route).agg(F.sum("n_flights").alias("route_flights"), F.sum("n_delayed").alias("route_delayed"))
    asked = requests.select("request_id", "op_unique_carrier", *route)
    found = join_lookup(join_lookup(asked, carriers, ["op_unique_carrier", *route]), routes, route)
    found = found.na.fill(0, ["n_flights", "n_delayed", "n_cancelled", "route_flights", "route_delayed"])
    rated = with_rate(with_rate(found), "route_delayed", "route_flights", "route_delay_rate")
    return rated.select("request_id", "n_flights", "n_delayed", "n_cancelled", "delay_rate", "route_flights", "route_delay_rate")


def point_in_time_features(requests: DataFrame, flights: DataFrame, revisions: DataFrame) -> DataFrame:
    """Each request's origin with its delay record as known at ``requested_at``.

    Every state of a flight adds to its origin's counts when it begins and is
    taken back when it ends, so a record at any time is a running sum.  The
    sums run within single days of an origin, on top of its sums up to that
    day; a busy airport is thus spread over many tasks.  Later reports and
    corrections can't reach an earlier request.

    Only flights with a carrier and a destination count, and codes match as
    they are stored.  Without such flights ``n_flights`` is 0 and the other
    two are NULL.
    """
    states = flight_versions(flights, revisions, keep=("op_unique_carrier", "origin", "dest")).dropna(subset=["op_unique_carrier", "origin", "dest"])
    record = {"n": F.lit(1), "minutes": filled("dep_delay"), "delayed": delayed_flag()}
    begun = states.select("origin", F.col("valid_from").alias("at"), *[c.alias(name) for name, c in record.items()])
    ended = states.where("valid_to IS NOT NULL").select("origin", F.col("valid_to").alias("at"), *[(-c).alias(name) for name, c in record.items()])
    changes = begun.union(ended).groupBy("origin", "at").agg(*[F.sum(name).alias(name) for name in record])
    asked = requests.select("request_id", "origin", F.col("requested_at").alias("at"))
    events = cut_lineage(changes.unionByName(asked, allowMissingColumns=True).withColumn("day", F.to_date("at")))
    earlier = Window.partitionBy("origin").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("origin", "day").agg(*[F.sum(name).alias(name) for name in record])
    days = days.select(F.col("origin").alias("of"), F.col("day").alias("on"), *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"before_{name}") for name in record])
    within = Window.partitionBy("origin", "day").orderBy("at")
    known = events.select("request_id", "origin", "day", *[F.coalesce(F.sum(name).over(within), F.lit(0)).alias(name) for name in record]).where("request_id IS NOT NULL")
    known = known.join(days, F.col("origin").eqNullSafe(F.col("of")) & F.col("day").eqNullSafe(F.col("on")))
    n, minutes, delayed = (F.col(name) + F.col(f"before_{name}") for name in record)
    return known.select("request_id", n.cast("long").alias("n_flights"), F.try_divide(minutes, n).alias("avg_delay_origin"), rate_percent(delayed, n).alias("delay_rate"))


def nowcast_delay_rate(flights: DataFrame, revisions: DataFrame, today: datetime.date | None = None, max_lag: int = 12) -> DataFrame:
    """Estimate every flight month's final delayed share from what is known today.

    Late reports and corrections still change young months.  How much the
    counts of earlier months grew from each lag to the next is applied to the
    newest known counts of a month, for all lags that it has still to pass
    (the chain-ladder method).

    ``today`` is by default the first day of the month after the latest flight.
    Months without a known flight are left out.
    """
    last = F.lit(today) if today else flights.agg(F.add_months(F.trunc(F.max("fl_date"), "month"), 1)).scalar()
    # A few rows per month from here on.
    known = cut_lineage(delay_rate_vintages(flights, revisions, max_lag).where(F.col("as_of") <= last).select("flight_month", "lag", "n_flights", "n_delayed"))
    later = Window.partitionBy("flight_month").orderBy("lag")
    counts = ["n_flights", "n_delayed"]
    steps = known.select("lag", *counts, *[F.lead(c).over(later).alias(f"next_{c}") for c in counts]).where("next_n_flights IS NOT NULL")
    growth = steps.groupBy("lag").agg(*[F.coalesce(F.try_divide(F.sum(f"next_{c}"), F.sum(c)), F.lit(1.0)).alias(c) for c in counts])
    newest = known.groupBy("flight_month").agg(F.max_by(F.struct("lag", *counts), "lag").alias("newest")).select("flight_month", "newest.*").where("n_flights > 0")
    ladder = growth.agg(F.collect_list(F.struct("lag", *counts))).scalar()
    longest = newest.agg(F.max("lag")).scalar()
    newest = newest.withColumns({"_ladder": ladder, "_longest": longest})

    def final(column):
        ahead = F.filter("_ladder", lambda step: (step["lag"] >= F.col("lag")) & (step["lag"] < F.col("_longest")))
        return F.aggregate(ahead, F.col(column).cast("double"), lambda total, step: total * step[column])

    estimated = newest.select(
        "flight_month", "lag", F.col("n_flights").alias("known_flights"), F.col("n_delayed").alias("known_delayed"),
        rate_percent("n_delayed", "n_flights").alias("known_rate"), final("n_flights").alias("est_flights"), final("n_delayed").alias("est_delayed"),
    )
    return with_rate(estimated, "est_delayed", "est_flights", "est_rate")


# --- reference SQL (DuckDB) for the checks ---------------------------------
#
# Each state is looked up anew among the rows that existed at its time.

_MINUTES_SQL = ", ".join(f"CASE WHEN revised THEN w.{c} ELSE b.{c} END AS {c}" for c in REVISED_COLUMNS)
_STATES_SQL = """
e AS (SELECT flight_id, loaded_at AS t FROM flight_records UNION SELECT flight_id, revised_at FROM delay_revisions),
p AS (SELECT *, lead(t) OVER (PARTITION BY flight_id ORDER BY t) AS t_next FROM e),
b AS (SELECT p.flight_id, p.t, p.t_next, max_by(f, f.loaded_at) AS b
      FROM p JOIN flight_records f ON f.flight_id = p.flight_id AND f.loaded_at <= p.t GROUP BY ALL),
w AS (SELECT p.flight_id, p.t, max_by(r, (r.revised_at, r.revision_id)) AS w
      FROM p JOIN delay_revisions r ON r.flight_id = p.flight_id AND r.revised_at <= p.t GROUP BY ALL),
s AS (SELECT b.*, w.w, coalesce(w.w.revised_at > b.b.loaded_at, false) AS applies,
             applies AND lower(trim(w.w.change_type)) = 'update' AS revised
      FROM b LEFT JOIN w ON w.flight_id = b.flight_id AND w.t = b.t)
"""

FLIGHT_VERSION_HISTORY_SQL = f"""
WITH {_STATES_SQL}
SELECT flight_id, t AS valid_from, t_next AS valid_to, CASE WHEN revised THEN 'revision' ELSE 'report' END AS source, {_MINUTES_SQL}
FROM s WHERE NOT coalesce(applies AND lower(trim(w.change_type)) = 'delete', false)
"""

DELAY_RATE_VINTAGES_SQL = f"""
WITH {_STATES_SQL},
k AS (SELECT b.fl_date AS fl_date, t, t_next, CASE WHEN revised THEN w.dep_delay ELSE b.dep_delay END AS dep_delay
      FROM s WHERE NOT coalesce(applies AND lower(trim(w.change_type)) = 'delete', false)),
m AS (SELECT DISTINCT CAST(date_trunc('month', fl_date) AS DATE) AS flight_month FROM flight_records),
l AS (SELECT flight_month, CAST(lag AS INTEGER) AS lag, CAST(flight_month + to_months(CAST(lag + 1 AS INTEGER)) AS DATE) AS as_of
      FROM m, range(13) r(lag))
SELECT flight_month, lag, as_of, count(t) AS n_flights, count(*) FILTER (WHERE dep_delay > 15) AS n_delayed,
       100.0 * count(*) FILTER (WHERE dep_delay > 15) / nullif(count(t), 0) AS delay_rate
FROM l LEFT JOIN k ON date_trunc('month', k.fl_date) = flight_month AND t < as_of AND (t_next IS NULL OR t_next >= as_of)
GROUP BY ALL
"""

REQUEST_TRACK_RECORD_SQL = f"""
WITH f AS ({REVISION_MERGE_SQL})
SELECT request_id, count(*) FILTER (WHERE same) AS n_flights, count(*) FILTER (WHERE same AND f.dep_delay > 15) AS n_delayed,
       count(f.cancellation_code) FILTER (WHERE same) AS n_cancelled,
       100.0 * count(*) FILTER (WHERE same AND f.dep_delay > 15) / nullif(count(*) FILTER (WHERE same), 0) AS delay_rate,
       count(f.flight_id) AS route_flights,
       100.0 * count(*) FILTER (WHERE f.dep_delay > 15) / nullif(count(f.flight_id), 0) AS route_delay_rate
FROM (SELECT r.request_id, f, coalesce(f.op_unique_carrier = r.op_unique_carrier, false) AS same
      FROM score_requests r LEFT JOIN f ON f.origin = r.origin AND f.dest = r.dest)
GROUP BY request_id
"""

POINT_IN_TIME_FEATURES_SQL = f"""
WITH {_STATES_SQL},
k AS (SELECT b.origin AS origin, t, t_next, coalesce(CASE WHEN revised THEN w.dep_delay ELSE b.dep_delay END, 0) AS dep_delay
      FROM s WHERE NOT coalesce(applies AND lower(trim(w.change_type)) = 'delete', false)
        AND b.op_unique_carrier IS NOT NULL AND b.dest IS NOT NULL)
SELECT request_id, count(t) AS n_flights, avg(dep_delay) AS avg_delay_origin,
       100.0 * count(*) FILTER (WHERE dep_delay > 15) / nullif(count(t), 0) AS delay_rate
FROM score_requests q LEFT JOIN k ON k.origin = q.origin AND t <= requested_at AND (t_next IS NULL OR t_next > requested_at)
GROUP BY request_id
"""

NOWCAST_DELAY_RATE_SQL = f"""
WITH v AS ({DELAY_RATE_VINTAGES_SQL}),
u AS (SELECT * FROM v WHERE as_of <= (SELECT date_trunc('month', max(fl_date)) + INTERVAL 1 MONTH FROM flight_records)),
g AS (SELECT a.lag, CASE WHEN sum(a.n_flights) > 0 THEN sum(b.n_flights) / sum(a.n_flights) ELSE 1 END AS gf,
             CASE WHEN sum(a.n_delayed) > 0 THEN sum(b.n_delayed) / sum(a.n_delayed) ELSE 1 END AS gd
      FROM u a JOIN u b ON b.flight_month = a.flight_month AND b.lag = a.lag + 1 GROUP BY a.lag),
n AS (SELECT u.* FROM u WHERE n_flights > 0 AND lag = (SELECT max(lag) FROM u o WHERE o.flight_month = u.flight_month)),
e AS (SELECT flight_month, n.lag AS lag, n_flights AS known_flights, n_delayed AS known_delayed, delay_rate AS known_rate,
             n_flights * coalesce(product(gf), 1) AS est_flights, n_delayed * coalesce(product(gd), 1) AS est_delayed
      FROM n LEFT JOIN g ON g.lag >= n.lag AND g.lag < (SELECT max(lag) FROM n)
      GROUP BY flight_month, n.lag, n_flights, n_delayed, delay_rate)
SELECT *, 100 * est_delayed / nullif(est_flights, 0) AS est_rate FROM e
"""
