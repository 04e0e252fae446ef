"""Model rows, the repeatable hold-out split and the feature stages.

A model row is a training row (all three codes known) whose scheduled hour
and distance are known.  The split is a salted hash of ``flight_id``, so it
does not move when partitioning changes and every report of a flight lands
on the same side.  All feature state (category indexes, origin means, slot
scales) is fitted on training rows only, so test rows never leak into the
features.

Feature slots, in model order::

    origin_idx, dest_idx, op_unique_carrier_idx, distance, dep_hour,
    fl_month, avg_delay_origin

The category indexes number codes by falling training frequency (ties by
code); unseen codes share one extra index.  ``avg_delay_origin`` is the mean
filled departure delay of the origin on training rows, or the mean over all
training rows for an origin never seen in training.  Every slot is divided
by its training standard deviation, without centring.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    SQLTransformer,
    StandardScaler,
    StringIndexer,
    StringIndexerModel,
    TargetEncoder,
    TargetEncoderModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import hhmm_hour, split_of
from tarmac.functions.flights import MODEL_ROWS_SQL, hhmm_hour_spark_sql
from tarmac.operators.cleaning import training_rows
from tarmac.operators.common import unpivot_codes

CATEGORY_COLUMNS = ["op_unique_carrier", "origin", "dest"]
FEATURE_SLOTS = [
    "origin_idx",
    "dest_idx",
    "op_unique_carrier_idx",
    "distance",
    "dep_hour",
    "fl_month",
    "avg_delay_origin",
]
LABEL = "is_delayed"
# What the stages read of a row, when they are fitted.
STAGE_INPUTS = ["op_unique_carrier", "origin", "dest", "distance", "crs_dep_time", "fl_date", "dep_delay"]

# Inputs the assembler reads, in slot order.  Hour and month are derived by
# the first stage from the raw schedule columns, under their own names, so a
# saved unit scores raw rows and never depends on caller-computed columns.
ASSEMBLED_INPUTS = [
    "origin_idx",
    "dest_idx",
    "op_unique_carrier_idx",
    "distance",
    "_feature_hour",
    "_feature_month",
    "avg_delay_origin",
]


def model_rows(flights: DataFrame, hour_source: str = "hhmm") -> DataFrame:
    """Training rows with known hour and distance, tagged with their split.

    ``hour_source="date"`` takes the hour from ``fl_date`` instead of the
    scheduled HHMM time (see :func:`tarmac.operators.cleaning.training_rows`).
    """
    return (
        training_rows(flights, hour_source, keep=("crs_dep_time",))
        .where(F.col("dep_hour").isNotNull() & F.col("distance").isNotNull())
        .withColumn("split", split_of("flight_id"))
    )


def raw_model_rows(flights: DataFrame) -> DataFrame:
    """The same rows as :func:`model_rows`, as they were delivered."""
    codes = ["op_unique_carrier", "origin", "dest"]
    return flights.dropna(subset=[*codes, "distance"]).where(hhmm_hour("crs_dep_time").isNotNull())


def train_part(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("split") == "train")


def test_part(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("split") == "test")


def random_split(rows: DataFrame, weights=(0.8, 0.2), seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Seeded random split.  Membership depends on partitioning, so it is not
    repeatable across layouts; the hash split (``split`` column) is."""
    train, test = rows.randomSplit(list(weights), seed=seed)
    return train, test


def split_sizes(rows: DataFrame) -> DataFrame:
    """Rows, delayed rows and distinct flights per split."""
    return rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(LABEL).cast("bigint").alias("n_delayed"),
        F.count_distinct("flight_id").alias("n_flights"),
    )


def index_categories(columns=("origin", "dest", "op_unique_carrier")) -> StringIndexer:
    """Index codes from 0 by falling frequency, ties by code; unseen and NULL
    codes share the next index.  One pass fits every column."""
    return StringIndexer(
        inputCols=list(columns),
        outputCols=[f"{c}_idx" for c in columns],
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )


def schedule_parts(hour_source: str = "hhmm") -> SQLTransformer:
    """Derive the scheduled hour and month from raw ``crs_dep_time`` and
    ``fl_date``, as part of the saved stages (``hour_source="date"`` takes
    the hour of ``fl_date``)."""
    hour = "hour(fl_date)" if hour_source == "date" else hhmm_hour_spark_sql("crs_dep_time")
    return SQLTransformer(
        statement=f"SELECT *, {hour} AS _feature_hour, month(fl_date) AS _feature_month FROM __THIS__"
    )


def assemble_features(columns=tuple(ASSEMBLED_INPUTS)) -> VectorAssembler:
    """Pack the feature slots, in order, into one vector.

    "keep" lets rows with missing values be scored (as NaN) instead of
    failing; model rows never have them, and scoring masks them to NULL.
    """
    return VectorAssembler(inputCols=list(columns), outputCol="features_unscaled", handleInvalid="keep")


def scale_features() -> StandardScaler:
    """Divide every slot by its sample standard deviation, without centring."""
    return StandardScaler(inputCol="features_unscaled", outputCol="features", withStd=True, withMean=False)


def encode_origins() -> TargetEncoder:
    """Mean delay of the origin's training rows; that of all rows if it has none."""
    return TargetEncoder(
        inputCols=["origin_idx"],
        outputCols=["avg_delay_origin"],
        labelCol="dep_delay",
        targetType="continuous",
        smoothing=0.0,
        handleInvalid="keep",
    )


def origin_mean_lookup(encoder: TargetEncoderModel, indexes: DataFrame) -> SQLTransformer:
    """The fitted origin means as an array by ``origin_idx``.

    The encoder searches its whole list of origins for every row; a place in
    an array is found at once, however many origins there are.  ``indexes``
    has every ``origin_idx``, the one of unseen origins included.
    """
    means = [row.avg_delay_origin for row in sorted(encoder.transform(indexes).collect(), key=lambda row: row.origin_idx)]
    values = ", ".join("NULL" if mean is None else f"'{mean!r}'" for mean in means)
    return SQLTransformer(
        statement=f"SELECT *, CAST(array({values}) AS array<double>)[CAST(origin_idx AS int)] AS avg_delay_origin FROM __THIS__"
    )


def indexer_of(fitted: PipelineModel) -> StringIndexerModel:
    """The fitted category indexer of a feature (or bundle) pipeline."""
    return next(s for s in fitted.stages if isinstance(s, StringIndexerModel))


def fit_unscaled_stages(train_rows: DataFrame, hour_source: str = "hhmm") -> PipelineModel:
    """Fit the feature stages before scaling: schedule parts, indexes, origin
    mean, assembly."""
    codes = Pipeline(stages=[schedule_parts(hour_source), index_categories()]).fit(train_rows)
    indexed = codes.transform(train_rows)
    indexes = train_rows.sparkSession.range(len(indexer_of(codes).labelsArray[0]) + 1).select(F.col("id").cast("double").alias("origin_idx"))
    means = origin_mean_lookup(encode_origins().fit(indexed), indexes)
    return PipelineModel(stages=[*codes.stages, means, assemble_features()])


def fit_feature_stages(train_rows: DataFrame, hour_source: str = "hhmm") -> PipelineModel:
    """Fit all feature stages on training rows only, scaling included."""
    unscaled = fit_unscaled_stages(train_rows, hour_source)
    return PipelineModel(stages=[*unscaled.stages, scale_features().fit(unscaled.transform(train_rows))])


def scoring_columns(rows: DataFrame) -> DataFrame:
    """Raw schedule rows with their hour and month, for checking which
    requests can be scored (the stages derive their own copies)."""
    return rows.withColumns(
        {"dep_hour": hhmm_hour("crs_dep_time"), "fl_month": F.month("fl_date")}
    )


def feature_vectors(rows: DataFrame, fitted: PipelineModel) -> DataFrame:
    """Each model row's seven unscaled features as an array."""
    out = fitted.transform(rows)
    return out.select(
        "flight_id",
        "loaded_at",
        "split",
        LABEL,
        vector_to_array("features_unscaled").alias("features"),
    )


def scaled_features(rows: DataFrame, fitted: PipelineModel) -> DataFrame:
    """Each model row's feature array divided by the training deviations."""
    out = fitted.transform(rows)
    return out.select(
        "flight_id",
        "loaded_at",
        "split",
        LABEL,
        vector_to_array("features").alias("scaled"),
    )


def feature_scales(vectors: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of each slot over training rows."""
    train = train_part(vectors)
    aggs = []
    for i in range(len(FEATURE_SLOTS)):
        aggs.append(F.avg(F.col("features")[i]).alias(f"m{i}"))
        aggs.append(F.stddev_samp(F.col("features")[i]).alias(f"s{i}"))
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(name).alias("name"),
                F.col(f"m{i}").alias("mean"),
                F.col(f"s{i}").alias("std"),
            )
            for i, name in enumerate(FEATURE_SLOTS)
        ]
    )
    return train.agg(*aggs).select(F.inline(rows))


def category_index(rows: DataFrame) -> DataFrame:
    """Index of each code per category column, counted on training rows.

    One row per (column, value) with its index and training count, plus a
    NULL-value row per column carrying the shared index of unseen values.
    Codes per column are bounded by the airport and carrier lists, so the
    per-column numbering window is small.
    """
    counts = (
        unpivot_codes(train_part(rows), CATEGORY_COLUMNS)
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n_train"))
    )
    order = Window.partitionBy("column_name").orderBy(F.col("n_train").desc(), F.col("value").asc())
    indexed = counts.select(
        "column_name", "value", (F.row_number().over(order) - 1).cast("int").alias("idx"), "n_train"
    )
    unseen = counts.groupBy("column_name").agg(F.count(F.lit(1)).cast("int").alias("idx")).select(
        "column_name", F.lit(None).cast("string").alias("value"), "idx", F.lit(0).cast("bigint").alias("n_train")
    )
    return indexed.unionByName(unseen)


def origin_mean_train_only(rows: DataFrame) -> DataFrame:
    """Mean filled delay per origin on training rows, plus the NULL-origin
    fallback row (mean over all training rows) used for unseen origins."""
    train = train_part(rows)
    per_origin = train.groupBy("origin").agg(
        F.avg("dep_delay").alias("avg_delay_origin"), F.count(F.lit(1)).alias("n_train")
    )
    overall = train.agg(
        F.avg("dep_delay").alias("avg_delay_origin"), F.count(F.lit(1)).alias("n_train")
    ).select(F.lit(None).cast("string").alias("origin"), "avg_delay_origin", "n_train")
    return per_origin.unionByName(overall)


def origin_congestion_drift(rows: DataFrame) -> DataFrame:
    """Per origin and month of the training rows: the month's mean filled
    delay beside the origin's full training mean, showing how far the
    congestion feature (one value per origin) drifts over the season.

    The origin means are a window over the (origin, month) pre-aggregate,
    at most twelve rows per origin.
    """
    monthly = train_part(rows).groupBy("origin", "fl_month").agg(
        F.count(F.lit(1)).alias("n_train"), F.sum("dep_delay").alias("_sum")
    )
    per_origin = Window.partitionBy("origin")
    origin_mean = F.sum("_sum").over(per_origin) / F.sum("n_train").over(per_origin)
    return monthly.select(
        "origin",
        "fl_month",
        "n_train",
        (F.col("_sum") / F.col("n_train")).alias("month_mean"),
        origin_mean.alias("origin_mean"),
    ).withColumn("drift", F.col("month_mean") - F.col("origin_mean"))


def fitted_state_sizes(fitted: PipelineModel) -> list[tuple[str, int]]:
    """Sizes of the fitted state: indexed values (plus one unseen slot per
    column), origins with a mean (plus the fallback), and scaled slots."""
    labels = indexer_of(fitted).labelsArray
    n_index = sum(len(l) for l in labels) + len(labels)
    n_origin = len(labels[0]) + 1
    n_scale = len(next(s for s in fitted.stages if hasattr(s, "std")).std)
    return [("index", n_index), ("origin_mean", n_origin), ("scale", n_scale)]


# --- reference SQL (DuckDB) for the checks ---------------------------------

_M = f"({MODEL_ROWS_SQL})"

TRAIN_TEST_SPLIT_SQL = f"""
SELECT d_split AS split, count(*) AS n_rows, CAST(sum(d_delayed) AS BIGINT) AS n_delayed,
       count(DISTINCT flight_id) AS n_flights
FROM {_M} GROUP BY d_split
"""

CATEGORY_INDEX_SQL = f"""
WITH m AS (SELECT * FROM {_M} WHERE d_split = 'train'),
u AS (SELECT 'op_unique_carrier' AS column_name, op_unique_carrier AS value FROM m
      UNION ALL SELECT 'origin', origin FROM m
      UNION ALL SELECT 'dest', dest FROM m),
c AS (SELECT column_name, value, count(*) AS n_train FROM u GROUP BY column_name, value)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n_train DESC, value ASC) - 1 AS INTEGER) AS idx,
       n_train
FROM c
UNION ALL
SELECT column_name, CAST(NULL AS VARCHAR), CAST(count(*) AS INTEGER), CAST(0 AS BIGINT) FROM c GROUP BY column_name
"""

ORIGIN_MEAN_TRAIN_ONLY_SQL = f"""
WITH m AS (SELECT * FROM {_M} WHERE d_split = 'train')
SELECT origin, avg(d_dep) AS avg_delay_origin, count(*) AS n_train FROM m GROUP BY origin
UNION ALL
SELECT CAST(NULL AS VARCHAR), avg(d_dep), count(*) FROM m
"""

ORIGIN_CONGESTION_DRIFT_SQL = f"""
WITH m AS (SELECT origin, d_month AS fl_month, count(*) AS n_train, sum(d_dep) AS s
           FROM {_M} WHERE d_split = 'train' GROUP BY origin, d_month)
SELECT origin, fl_month, n_train, s / n_train AS month_mean,
       sum(s) OVER (PARTITION BY origin) / sum(n_train) OVER (PARTITION BY origin) AS origin_mean,
       s / n_train - sum(s) OVER (PARTITION BY origin) / sum(n_train) OVER (PARTITION BY origin) AS drift
FROM m
"""

# Unscaled model features per model row, from the SQL index and mean tables.
FEATURE_VECTORS_SQL = f"""
WITH m AS ({MODEL_ROWS_SQL}),
ci AS ({CATEGORY_INDEX_SQL}),
om AS ({ORIGIN_MEAN_TRAIN_ONLY_SQL})
SELECT m.flight_id, m.loaded_at, m.d_split AS split, m.d_delayed AS is_delayed,
  [CAST(coalesce(o.idx, (SELECT idx FROM ci WHERE column_name = 'origin' AND value IS NULL)) AS DOUBLE),
   CAST(coalesce(d.idx, (SELECT idx FROM ci WHERE column_name = 'dest' AND value IS NULL)) AS DOUBLE),
   CAST(coalesce(c.idx, (SELECT idx FROM ci WHERE column_name = 'op_unique_carrier' AND value IS NULL)) AS DOUBLE),
   m.distance, CAST(m.d_hour AS DOUBLE), CAST(m.d_month AS DOUBLE),
   coalesce(mo.avg_delay_origin, (SELECT avg_delay_origin FROM om WHERE origin IS NULL))] AS features
FROM m
LEFT JOIN ci o ON o.column_name = 'origin' AND o.value = m.origin
LEFT JOIN ci d ON d.column_name = 'dest' AND d.value = m.dest
LEFT JOIN ci c ON c.column_name = 'op_unique_carrier' AND c.value = m.op_unique_carrier
LEFT JOIN om mo ON mo.origin = m.origin
"""

FEATURE_SCALES_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i} AS INTEGER) AS position, '{name}' AS name, avg(features[{i + 1}]) AS mean, "
    f"stddev_samp(features[{i + 1}]) AS std FROM ({FEATURE_VECTORS_SQL}) WHERE split = 'train'"
    for i, name in enumerate(FEATURE_SLOTS)
)

SCALED_FEATURES_SQL = f"""
WITH v AS ({FEATURE_VECTORS_SQL}),
s AS (SELECT {", ".join(f"stddev_samp(features[{i + 1}]) AS s{i}" for i in range(len(FEATURE_SLOTS)))}
      FROM v WHERE split = 'train')
SELECT flight_id, loaded_at, split, is_delayed,
  [{", ".join(f"CASE WHEN (SELECT s{i} FROM s) = 0 THEN 0.0 ELSE features[{i + 1}] / (SELECT s{i} FROM s) END" for i in range(len(FEATURE_SLOTS)))}]
    AS scaled
FROM v
"""

# Majority rate, the hour rule and the origin-mean ROC area (ties half) on test rows.
BASELINE_METRICS_SQL = f"""
WITH t AS (SELECT * FROM ({FEATURE_VECTORS_SQL}) WHERE split = 'test'),
g AS (SELECT features[7] AS s, sum(is_delayed) AS p, count(*) - sum(is_delayed) AS n FROM t GROUP BY features[7]),
c AS (SELECT p, n, coalesce(sum(n) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM g)
SELECT (SELECT count(*) FROM t) AS test_rows,
       (SELECT greatest(avg(is_delayed), 1 - avg(is_delayed)) FROM t) AS majority_rate,
       (SELECT avg(CASE WHEN (CASE WHEN features[5] >= 15 THEN 1 ELSE 0 END) = is_delayed THEN 1.0 ELSE 0.0 END)
        FROM t) AS hour_rule_accuracy,
       CASE WHEN sum(p) = 0 OR sum(n) = 0 THEN NULL
            ELSE CAST(sum(p * (below + 0.5 * n)) AS DOUBLE) / (CAST(sum(p) AS DOUBLE) * sum(n)) END
         AS origin_mean_auc
FROM c
"""

# Sizes of the fitted state: indexed values plus unseen slots, origins plus
# the fallback, and the scaled slots.
FEATURE_FIT_STATE_SQL = f"""
SELECT 'index' AS stage, count(*) AS n_values FROM ({CATEGORY_INDEX_SQL})
UNION ALL SELECT 'origin_mean', count(*) FROM ({ORIGIN_MEAN_TRAIN_ONLY_SQL})
UNION ALL SELECT 'scale', CAST({len(FEATURE_SLOTS)} AS BIGINT)
"""
