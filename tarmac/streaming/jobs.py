"""Streaming jobs over flight reports, corrections and scoring requests.

Every job takes a streaming DataFrame (see
:func:`tarmac.sources.tables.stream_table`), a sink folder and a checkpoint
folder, starts one or more streaming queries and returns them.  A matching
``read_*`` function returns the sink's current table.  Jobs can be stopped
at any point and started again with the same checkpoint: offsets, state and
sink commits are all recovered from it, so no row is counted twice.

State is one row per key: running totals per carrier, hour or (carrier, day),
the newest revision per revised flight, the earliest report per flight.  No
micro-batch reads back what earlier ones wrote.
"""

from __future__ import annotations

import os
from contextlib import contextmanager

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tarmac.functions import delayed_flag, filled, hhmm_hour, lag_days
from tarmac.models.training import score_requests
from tarmac.operators.cleaning import clean_flights, with_validation
from tarmac.operators.revisions import REVISED_COLUMNS, apply_revisions, normalized_change_type
from tarmac.functions.flights import FLIGHTS_DERIVED_SQL
from tarmac.operators.reports import HOURLY_DELAYS_SQL
from tarmac.operators.revisions import REVISION_MERGE_SQL
from tarmac.plans.reporting import FLIGHT_INGEST_SQL
from tarmac.sources.schemas import DELAY_REVISIONS, FLIGHT_RECORDS
from tarmac.streaming.sinks import (
    latest_rows,
    read_changelog,
    run_available,
    write_changelog,
)

__all__ = ["run_available"]

AVAILABLE_NOW = {"availableNow": True}


def _start(writer, checkpoint_dir: str, trigger: dict | None, name: str | None = None):
    writer = writer.option("checkpointLocation", checkpoint_dir).trigger(**(trigger or AVAILABLE_NOW))
    if name:
        writer = writer.queryName(name)
    return writer.start()


# Keeps state on the executors' disks: with a key for every flight it outgrows
# their memory, where each micro-batch would also copy all of it.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]):
    """Session settings for the streaming queries started meanwhile, which keep them."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _changelog_query(agg: DataFrame, sink_dir: str, checkpoint_dir: str, trigger) -> StreamingQuery:
    """Run a streaming aggregation in update mode into a changelog sink."""
    writer = agg.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: write_changelog(batch, batch_id, sink_dir)
    )
    return _start(writer, checkpoint_dir, trigger)


def _read_latest(spark: SparkSession, sink_dir: str, schema: StructType, keys: list[str]) -> DataFrame:
    return latest_rows(read_changelog(spark, sink_dir, schema), keys)


# --- running totals --------------------------------------------------------

CARRIER_TOTALS = StructType(
    [
        StructField("op_unique_carrier", FLIGHT_RECORDS["op_unique_carrier"].dataType),
        StructField("n_flights", LongType()),
        StructField("n_delayed", LongType()),
        StructField("sum_dep_delay", FLIGHT_RECORDS["dep_delay"].dataType),
    ]
)


def carrier_totals(stream: DataFrame, sink_dir: str, checkpoint_dir: str, trigger=None) -> StreamingQuery:
    """Per carrier (as delivered): reports, delayed reports, filled delay minutes."""
    agg = stream.groupBy("op_unique_carrier").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.sum(delayed_flag()).cast("bigint").alias("n_delayed"),
        F.sum(filled("dep_delay")).alias("sum_dep_delay"),
    )
    return _changelog_query(agg, sink_dir, checkpoint_dir, trigger)


def read_carrier_totals(spark: SparkSession, sink_dir: str) -> DataFrame:
    return _read_latest(spark, sink_dir, CARRIER_TOTALS, ["op_unique_carrier"])


HOURLY = StructType([StructField("dep_hour", IntegerType()), StructField("delay_count", LongType())])


def hourly_delays(stream: DataFrame, sink_dir: str, checkpoint_dir: str, trigger=None) -> StreamingQuery:
    """Delayed departures per scheduled hour, updated per micro-batch."""
    agg = (
        stream.where(delayed_flag() == 1)
        .groupBy(hhmm_hour("crs_dep_time").alias("dep_hour"))
        .agg(F.count(F.lit(1)).alias("delay_count"))
    )
    return _changelog_query(agg, sink_dir, checkpoint_dir, trigger)


def read_hourly_delays(spark: SparkSession, sink_dir: str) -> DataFrame:
    return _read_latest(spark, sink_dir, HOURLY, ["dep_hour"])


DAILY = StructType(
    [
        StructField("op_unique_carrier", FLIGHT_RECORDS["op_unique_carrier"].dataType),
        StructField("fl_date", FLIGHT_RECORDS["fl_date"].dataType),
        StructField("n_flights", LongType()),
        StructField("n_delayed", LongType()),
    ]
)


def daily_carrier_delays(stream: DataFrame, sink_dir: str, checkpoint_dir: str, trigger=None) -> StreamingQuery:
    """Per (carrier, flight date): reports and delayed reports.

    Rows are grouped by flight date, not arrival, so a report loaded months
    late still updates its day; only the changed days are upserted.
    """
    agg = stream.groupBy("op_unique_carrier", "fl_date").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.sum(delayed_flag()).cast("bigint").alias("n_delayed"),
    )
    return _changelog_query(agg, sink_dir, checkpoint_dir, trigger)


def read_daily_carrier_delays(spark: SparkSession, sink_dir: str) -> DataFrame:
    return _read_latest(spark, sink_dir, DAILY, ["op_unique_carrier", "fl_date"])


def watermark_daily_delays(
    stream: DataFrame, sink_dir: str, checkpoint_dir: str, lateness: str = "7 days", trigger=None
) -> StreamingQuery:
    """Final daily counts per carrier, emitted once a day is closed.

    Event time is the flight date.  A day closes when the newest flight date
    seen is more than ``lateness`` past the day's end; its counts are then
    appended once, and reports for a closed day are dropped.
    """
    # The day's end as event time itself: a window's days would be those of UTC.
    events = stream.withColumn("event_time", F.date_add("fl_date", 1).cast("timestamp")).withWatermark(
        "event_time", lateness
    )
    agg = events.groupBy("event_time", "op_unique_carrier").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.sum(delayed_flag()).cast("bigint").alias("n_delayed"),
    )
    out = agg.select(
        "op_unique_carrier",
        F.date_sub(F.to_date("event_time"), 1).alias("fl_date"),
        "n_flights",
        "n_delayed",
    )
    writer = out.writeStream.outputMode("append").format("parquet").option("path", sink_dir)
    return _start(writer, checkpoint_dir, trigger)


# --- appends ---------------------------------------------------------------


def late_row_alerts(
    stream: DataFrame, sink_dir: str, checkpoint_dir: str, max_days: int = 7, trigger=None
) -> StreamingQuery:
    """Append one alert per arriving report loaded more than ``max_days``
    after its flight."""
    alerts = stream.select(
        "flight_id", "fl_date", "loaded_at", lag_days().alias("lag_days")
    ).where(F.col("lag_days") > F.lit(max_days))
    writer = alerts.writeStream.outputMode("append").format("parquet").option("path", sink_dir)
    return _start(writer, checkpoint_dir, trigger)


def ingest(stream: DataFrame, out_dir: str, checkpoint_dir: str, trigger=None) -> list[StreamingQuery]:
    """Continuous ingest: validate arriving reports, append clean ones to
    ``<out_dir>/flights`` and bad ones, unchanged plus their reason, to
    ``<out_dir>/quarantine``, both partitioned by flight month as the batch
    ingest writes them.  Each output is its own file-sink
    query with its own checkpoint, so each commits every batch exactly once."""
    validated = with_validation(stream)
    good = clean_flights(validated.where(F.col("reason").isNull()).drop("reason"))
    bad = validated.where(F.col("reason").isNotNull())
    q_good = _start(
        good.writeStream.outputMode("append")
        .format("parquet")
        .partitionBy("fl_month")
        .option("path", os.path.join(out_dir, "flights")),
        os.path.join(checkpoint_dir, "flights"),
        trigger,
    )
    q_bad = _start(
        bad.withColumn("fl_month", F.month("fl_date"))
        .writeStream.outputMode("append")
        .format("parquet")
        .partitionBy("fl_month")
        .option("path", os.path.join(out_dir, "quarantine")),
        os.path.join(checkpoint_dir, "quarantine"),
        trigger,
    )
    return [q_good, q_bad]


def ingest_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows per outcome in the ingest outputs, zero counts included."""
    # Declared columns, as an output without rows has no file to infer them from.
    clean = spark.read.schema("dep_delay double").parquet(os.path.join(out_dir, "flights"))
    bad = spark.read.schema("reason string").parquet(os.path.join(out_dir, "quarantine"))
    n_clean = clean.select(F.count(F.lit(1))).scalar()
    counts = bad.agg(
        F.count(F.when(F.col("reason") == "bad_time", F.lit(1))).alias("bad_time"),
        F.count(F.when(F.col("reason") == "missing_key", F.lit(1))).alias("missing_key"),
    )
    rows = F.array(
        F.struct(F.lit("clean").alias("outcome"), n_clean.alias("n_rows")),
        F.struct(F.lit("bad_time").alias("outcome"), F.col("bad_time").alias("n_rows")),
        F.struct(F.lit("missing_key").alias("outcome"), F.col("missing_key").alias("n_rows")),
    )
    return counts.select(F.inline(rows))


def request_scoring(
    stream: DataFrame, model_path: str, sink_dir: str, checkpoint_dir: str, trigger=None
) -> StreamingQuery:
    """Score arriving requests with a saved bundle, loaded once, and append
    the scores through the exactly-once file sink."""
    model = PipelineModel.load(model_path)
    scored = score_requests(model, stream)
    writer = scored.writeStream.outputMode("append").format("parquet").option("path", sink_dir)
    return _start(writer, checkpoint_dir, trigger)


# --- deduplication and corrections -----------------------------------------


def first_deliveries(stream: DataFrame, sink_dir: str, checkpoint_dir: str, trigger=None) -> StreamingQuery:
    """Pass each flight on once: its first delivered report.

    The earliest report per flight is streaming state, so a micro-batch costs
    what its own flights cost, however many were passed on before.  A later
    delivery of a flight logs the same report again, which changes nothing
    in the table that :func:`read_first_deliveries` returns.
    """
    row = F.struct(*[F.col(c) for c in stream.columns])
    earliest = stream.groupBy("flight_id").agg(F.min_by(row, F.col("loaded_at")).alias("_row")).select("_row.*")
    with _settings(stream.sparkSession, DISK_STATE):
        return _changelog_query(earliest, sink_dir, checkpoint_dir, trigger)


def read_first_deliveries(spark: SparkSession, sink_dir: str) -> DataFrame:
    return _read_latest(spark, sink_dir, FLIGHT_RECORDS, ["flight_id"])


CORRECTIONS = StructType(
    [DELAY_REVISIONS[c] for c in ["flight_id", "revision_id", "change_type", "revised_at", *REVISED_COLUMNS]]
)


def revision_upsert(revisions: DataFrame, sink_dir: str, checkpoint_dir: str, trigger=None) -> StreamingQuery:
    """Log the newest correction of every flight as corrections stream in.

    The winner per flight (latest ``revised_at``, ties to the larger
    ``revision_id``) is kept as streaming state, so arrival order, batch
    sizes and repeated revision rows do not matter.  A micro-batch writes only
    the winners it changed and never reads the flight table; they are merged
    into it by :func:`read_revised_flights`.
    """
    payload = F.struct(
        "revision_id", normalized_change_type("change_type").alias("change_type"), "revised_at", *REVISED_COLUMNS
    )
    winners = revisions.groupBy("flight_id").agg(F.max_by(payload, F.struct("revised_at", "revision_id")).alias("_row"))
    return _changelog_query(winners.select("flight_id", "_row.*"), sink_dir, checkpoint_dir, trigger)


def read_revised_flights(spark: SparkSession, base_flights: DataFrame, sink_dir: str) -> DataFrame:
    """Current flight table: ``base_flights`` (one row per flight) with the
    newest corrections applied."""
    return apply_revisions(base_flights, _read_latest(spark, sink_dir, CORRECTIONS, ["flight_id"]))


CORRECTION_MATCHES = StructType(
    [
        FLIGHT_RECORDS["flight_id"],
        FLIGHT_RECORDS["loaded_at"],
        *[DELAY_REVISIONS[c] for c in ["revision_id", "revised_at", "change_type"]],
    ]
)


def correction_matches(
    flights: DataFrame, revisions: DataFrame, sink_dir: str, checkpoint_dir: str, max_days: int = 60, lateness: str = "1 day", trigger=None
) -> StreamingQuery:
    """Match reports with the corrections issued within ``max_days`` of them,
    while both stream in, and append the matches.

    Both sides wait for each other as streaming state.  A report is forgotten
    once the slower of the two streams is past the last correction that it
    could match, allowing for rows that are late by ``lateness``; a correction
    once no report before it can still arrive.  :func:`read_first_corrections`
    picks the first match of each report, so repeated rows don't matter.
    """
    reports = flights.select("flight_id", "loaded_at", F.col("loaded_at").cast("timestamp").alias("_reported")).withWatermark("_reported", lateness)
    changes = revisions.select(
        F.col("flight_id").alias("_of"), "revision_id", "revised_at", normalized_change_type("change_type").alias("change_type"),
        F.col("revised_at").cast("timestamp").alias("_changed"),
    ).withWatermark("_changed", lateness)
    # Event times follow the session's clock, which may be set an hour forward or
    # back; they only bound the state, and the exact limits are checked as stored.
    matching = (
        (F.col("flight_id") == F.col("_of"))
        & (F.col("_changed") >= F.col("_reported") - F.expr("INTERVAL 1 DAY"))
        & (F.col("_changed") <= F.col("_reported") + F.make_interval(days=F.lit(max_days + 1)))
        & (F.col("revised_at") > F.col("loaded_at"))
        & (F.col("revised_at") <= F.col("loaded_at") + F.make_dt_interval(days=F.lit(max_days)))
    )
    matches = reports.join(changes, matching).select(*CORRECTION_MATCHES.names)
    writer = matches.writeStream.outputMode("append").format("parquet").option("path", sink_dir)
    return _start(writer, checkpoint_dir, trigger)


def read_first_corrections(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Each report's first correction (ties go to the larger ``revision_id``) and
    the whole days it took."""
    match = F.struct("revision_id", "revised_at", "change_type")
    first = F.min_by(match, F.struct("revised_at", -F.col("revision_id")))
    matches = spark.read.schema(CORRECTION_MATCHES).parquet(sink_dir).groupBy("flight_id", "loaded_at").agg(first.alias("_first"))
    days = F.timestamp_diff("DAY", F.col("loaded_at"), F.col("revised_at")).cast("int")
    return matches.select("flight_id", "loaded_at", "_first.*").withColumn("latency_days", days)


# --- reference SQL (DuckDB) for the checks ---------------------------------
#
# Once every row has arrived, each stream's table equals a batch query over
# the whole input table.

STREAMING_CARRIER_TOTALS_SQL = f"""
SELECT op_unique_carrier, count(*) AS n_flights, CAST(sum(d_delayed) AS BIGINT) AS n_delayed,
       sum(d_dep) AS sum_dep_delay
FROM ({FLIGHTS_DERIVED_SQL}) GROUP BY op_unique_carrier
"""

STREAMING_HOURLY_DELAYS_SQL = HOURLY_DELAYS_SQL

STREAMING_DAILY_CARRIER_DELAYS_SQL = f"""
SELECT op_unique_carrier, fl_date, count(*) AS n_flights, CAST(sum(d_delayed) AS BIGINT) AS n_delayed
FROM ({FLIGHTS_DERIVED_SQL}) GROUP BY op_unique_carrier, fl_date
"""

STREAMING_DEDUP_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY loaded_at) AS rn FROM flight_records)
WHERE rn = 1
"""

STREAMING_INGEST_SQL = FLIGHT_INGEST_SQL

STREAMING_REVISION_UPSERT_SQL = REVISION_MERGE_SQL

LATE_ROW_ALERTS_SQL = """
SELECT flight_id, fl_date, loaded_at, CAST(date_diff('day', fl_date, CAST(loaded_at AS DATE)) AS INTEGER) AS lag_days
FROM flight_records WHERE date_diff('day', fl_date, CAST(loaded_at AS DATE)) > 7
"""

CORRECTION_LATENCY_SQL = """
SELECT flight_id, loaded_at, revision_id, revised_at,
       lower(trim(change_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS change_type,
       CAST(floor(epoch(revised_at - loaded_at) / 86400) AS INTEGER) AS latency_days
FROM (SELECT f.flight_id, f.loaded_at, r.* EXCLUDE (flight_id),
             row_number() OVER (PARTITION BY f.flight_id, f.loaded_at ORDER BY revised_at, revision_id DESC) AS n
      FROM flight_records f JOIN delay_revisions r
        ON r.flight_id = f.flight_id AND revised_at > loaded_at AND revised_at <= loaded_at + INTERVAL 60 DAY)
WHERE n = 1
"""
