"""How far upcoming flights differ from the rows the model learnt from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import date_month, hhmm_hour
from tarmac.functions.flights import MODEL_ROWS_SQL, hour_sql
from tarmac.models.features import model_rows, train_part

CATEGORIES = ["op_unique_carrier", "origin", "dest", "dep_hour", "fl_month"]
FEATURES = [*CATEGORIES, "distance"]


def _value_counts(rows: DataFrame, name: str) -> DataFrame:
    """Rows per feature and value; numbers also as such, for their order."""
    values = [
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value"), (F.col(c) if c == "distance" else F.lit(None)).cast("double").alias("number"))
        for c in FEATURES
    ]
    return rows.select(F.inline(F.array(*values))).where("value IS NOT NULL").groupBy("feature", "value", "number").agg(F.count(F.lit(1)).alias(name))


def request_drift(requests: DataFrame, flights: DataFrame) -> DataFrame:
    """Per model feature: rows compared, requests with a value that no training
    row has, and the drift between both distributions, from 0 to 1.

    Drift is half the summed difference of the values' shares, and for the
    distance the largest difference between the cumulative shares.  It is NULL
    when one side has no rows; a NULL value leaves its request out for that
    feature only.  Both tables are reduced to counts per value before they meet.
    """
    asked = requests.withColumns({"dep_hour": hhmm_hour("crs_dep_time"), "fl_month": date_month("fl_date")})
    train = _value_counts(train_part(model_rows(flights)), "train").withColumn("asked", F.lit(0))
    counts = train.unionByName(_value_counts(asked, "asked").withColumn("train", F.lit(0)))
    counts = counts.groupBy("feature", "value", "number").agg(F.sum("train").alias("train"), F.sum("asked").alias("asked"))
    feature = Window.partitionBy("feature")
    up_to = feature.orderBy("number").rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def gap(window=None):
        sides = [F.sum(c).over(window) if window is not None else F.col(c) for c in ("train", "asked")]
        shares = [F.try_divide(side, F.sum(c).over(feature)) for side, c in zip(sides, ("train", "asked"), strict=True)]
        return F.abs(shares[0] - shares[1])

    gaps = counts.withColumns({"gap": gap(), "gap_up_to": gap(up_to)})
    drift = F.when(F.col("feature") == "distance", F.max("gap_up_to")).otherwise(F.sum("gap") / 2)
    compared = gaps.groupBy("feature").agg(
        F.sum("train").alias("n_train"), F.sum("asked").alias("n_requests"),
        F.sum(F.when(F.col("train") == 0, F.col("asked")).otherwise(0)).alias("n_unseen"), drift.alias("drift"),
    )
    # Features without any row are reported too.
    named = requests.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, FEATURES))).alias("feature"))
    return named.join(F.broadcast(compared), "feature", "left").na.fill(0, ["n_train", "n_requests", "n_unseen"])


# --- reference SQL (DuckDB) for the checks ---------------------------------

_VALUES = {c: (c, c) for c in ("op_unique_carrier", "origin", "dest")} | {
    "dep_hour": ("d_hour", hour_sql("crs_dep_time")),
    "fl_month": ("month(fl_date)", "month(fl_date)"),
}


def _category_sql(name: str, train: str, asked: str) -> str:
    return f"""
SELECT '{name}' AS feature, CAST(sum(t) AS BIGINT) AS n_train, CAST(sum(r) AS BIGINT) AS n_requests,
       CAST(coalesce(sum(r) FILTER (WHERE t = 0), 0) AS BIGINT) AS n_unseen, sum(abs(t / st - r / sr)) / 2 AS drift
FROM (SELECT coalesce(a.n, 0) AS t, coalesce(b.n, 0) AS r, sum(t) OVER () AS st, sum(r) OVER () AS sr
      FROM (SELECT {train} AS v, count(*) AS n FROM tr GROUP BY v) a
      FULL JOIN (SELECT {asked} AS v, count(*) AS n FROM score_requests GROUP BY v HAVING v IS NOT NULL) b ON a.v = b.v)"""


REQUEST_DRIFT_SQL = f"""
WITH tr AS (SELECT * FROM ({MODEL_ROWS_SQL}) WHERE d_split = 'train')
{" UNION ALL ".join(_category_sql(name, *sql) for name, sql in _VALUES.items())}
UNION ALL
SELECT 'distance', (SELECT count(*) FROM tr), (SELECT count(distance) FROM score_requests),
       (SELECT count(*) FROM score_requests WHERE distance NOT IN (SELECT distance FROM tr)),
       max(abs((SELECT count(*) FROM tr WHERE distance <= x) / (SELECT count(*) FROM tr)
             - (SELECT count(*) FROM score_requests WHERE distance <= x) / (SELECT count(distance) FROM score_requests)))
FROM (SELECT distance AS x FROM tr UNION SELECT distance FROM score_requests WHERE distance IS NOT NULL)
"""
