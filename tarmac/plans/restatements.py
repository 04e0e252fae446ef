"""Publish the delay reports in versions and list the figures that changed.

Late reports and corrections change figures that have been published already.
Each publication is kept as a version of its own, so that any two of them can
be compared later.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans.reporting import MERGED_DELAY_REPORTS_SQL, merged_delay_reports

# Figures closer than this, relatively, count as equal: sums of the same minutes
# in another order differ by less.
TOLERANCE = 1e-9

# What had come in by this time made up the first publication.
CUTOFF = "2025-01-01 00:00:00"

PUBLICATION_SCHEMA = "report string, group_key string, value double"


def known_before(rows: DataFrame, arrived: str, cutoff: str) -> DataFrame:
    """The rows that had arrived before ``cutoff``; those without a time hadn't."""
    return rows.where(F.col(arrived) < F.lit(cutoff).cast("timestamp_ntz"))


def publish(figures: DataFrame, store: str, version: str) -> None:
    """Store one publication.  Raises an error if the version exists, as what has
    been published never changes."""
    figures.coalesce(1).write.mode("errorifexists").parquet(os.path.join(store, version))


def published(spark: SparkSession, store: str, version: str) -> DataFrame:
    """The figures of one stored publication."""
    return spark.read.schema(PUBLICATION_SCHEMA).parquet(os.path.join(store, version))


def restated_figures(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """One row per figure that differs between two publications.

    ``change`` is 'added' or 'dropped' where only the later or only the earlier
    one has the figure, else 'changed'.  NULL group keys are equal.
    """
    old = earlier.select(F.struct("report", "group_key").alias("old_key"), F.col("value").alias("old_value"))
    new = later.select(F.struct("report", "group_key").alias("new_key"), F.col("value").alias("new_value"))
    key = F.coalesce("new_key", "old_key")
    change = F.when(F.col("old_key").isNull(), "added").when(F.col("new_key").isNull(), "dropped").otherwise("changed")
    both = F.col("old_value").isNotNull() & F.col("new_value").isNotNull()
    near = F.abs(F.col("old_value") - F.col("new_value")) <= TOLERANCE * F.greatest(F.abs("old_value"), F.abs("new_value"))
    same = (F.col("change") == "changed") & F.when(both, near).otherwise(F.col("old_value").eqNullSafe(F.col("new_value")))
    return (
        old.join(new, F.col("old_key").eqNullSafe(F.col("new_key")), "full")
        .select(key["report"].alias("report"), key["group_key"].alias("group_key"), "old_value", "new_value", change.alias("change"))
        .where(~same)
    )


def report_restatement_job(flights: DataFrame, revisions: DataFrame, store: str, cutoff: str = CUTOFF) -> DataFrame:
    """Publish the four delay reports as known at ``cutoff`` and as known now, and
    list the figures that changed.

    The publications are stored as ``<store>/first`` and ``<store>/restated``; the
    comparison reads both back.
    """
    spark = flights.sparkSession
    known = known_before(flights, "loaded_at", cutoff), known_before(revisions, "revised_at", cutoff)
    publish(merged_delay_reports(*known), store, "first")
    publish(merged_delay_reports(flights, revisions), store, "restated")
    return restated_figures(published(spark, store, "first"), published(spark, store, "restated"))


# --- reference SQL (DuckDB) for the checks ---------------------------------

_FIRST_SQL = MERGED_DELAY_REPORTS_SQL.replace(
    "FROM flight_records", f"FROM (SELECT * FROM flight_records WHERE loaded_at < TIMESTAMP '{CUTOFF}')"
).replace("FROM delay_revisions", f"FROM (SELECT * FROM delay_revisions WHERE revised_at < TIMESTAMP '{CUTOFF}')")

REPORT_RESTATEMENT_SQL = f"""
WITH a AS (SELECT *, true AS there FROM ({_FIRST_SQL})), b AS (SELECT *, true AS there FROM ({MERGED_DELAY_REPORTS_SQL}))
SELECT coalesce(b.report, a.report) AS report, coalesce(b.group_key, a.group_key) AS group_key,
       a.value AS old_value, b.value AS new_value,
       CASE WHEN a.there IS NULL THEN 'added' WHEN b.there IS NULL THEN 'dropped' ELSE 'changed' END AS change
FROM a FULL JOIN b ON a.report = b.report AND a.group_key IS NOT DISTINCT FROM b.group_key
WHERE a.there IS NULL OR b.there IS NULL OR abs(a.value - b.value) > {TOLERANCE} * greatest(abs(a.value), abs(b.value))
"""
