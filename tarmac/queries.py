"""Named queries over a folder of input tables.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<table>.parquet`` with their declared schemas, and returns a
DataFrame.  Jobs that write output put it in a fresh folder under the
cluster's shared folder (``spark.checkpoint.dir``) and return what they
wrote.  The functions here only wire tables to operators; the work lives in
``tarmac.operators``, ``tarmac.plans``, ``tarmac.models`` and
``tarmac.streaming``.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.models import drift, refresh, training, trials
from tarmac.models import features as feat
from tarmac.operators import cleaning, history, patterns, profiling, repairs, reports, revisions, rotations, sketches, spells
from tarmac.operators.common import smallest_rows
from tarmac.plans import reporting, restatements, scoring
from tarmac.sources.tables import read_table, stream_input_table, table_version
from tarmac.streaming import jobs as streams
from tarmac.workspace import run_dir


def _flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flight_records")


def _written(table: DataFrame, job: str) -> DataFrame:
    """``table`` after writing it to a new folder of the job's."""
    path = os.path.join(run_dir(table.sparkSession, job), "table")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_flights(_flights(spark, tables_dir))


# --- cleaning and selections ----------------------------------------------


def typed_flights(spark, tables_dir):
    """Give raw reports their analysis types."""
    return cleaning.typed_flights(_flights(spark, tables_dir))


def clean_flights(spark, tables_dir):
    """Reports cleaned for the delay reports, every row kept: minutes filled,
    label, hour, month, haul class and primary cause added."""
    return _clean(spark, tables_dir)


def training_rows(spark, tables_dir):
    """Labelled rows usable for model training: all three codes known."""
    return cleaning.training_rows(_flights(spark, tables_dir))


def late_departures(spark, tables_dir):
    """Reports that left late at all: departure delay, NULL as 0, above 0."""
    return cleaning.late_departures(_flights(spark, tables_dir))


def delayed_flights(spark, tables_dir):
    """Reports labelled delayed, with their hour and primary delay cause."""
    return cleaning.delayed_flights(_flights(spark, tables_dir))


def quarantine_rows(spark, tables_dir):
    """Reports that fail validation, unchanged, with their reason."""
    return cleaning.quarantine_rows(_flights(spark, tables_dir))


def capped_input(spark, tables_dir, n: int = 200_000):
    """The ``n`` reports with the smallest (flight_id, loaded_at): a fixed,
    repeatable head for quick runs."""
    return smallest_rows(_flights(spark, tables_dir), n, ["flight_id", "loaded_at"])


# --- the analysis reports --------------------------------------------------


def top_carriers(spark, tables_dir):
    """Carriers with the highest mean delay among flights that left late at all."""
    return reports.top_carriers(_clean(spark, tables_dir))


def hourly_delays(spark, tables_dir):
    """Delayed departures per scheduled hour; a NULL hour is its own row."""
    return reports.hourly_delays(_clean(spark, tables_dir))


def distance_rate(spark, tables_dir):
    """Delayed count, total and percentage per haul class, over all reports."""
    return reports.distance_rate(_clean(spark, tables_dir))


def delay_cause_breakdown(spark, tables_dir):
    """Minutes of delayed flights, each flight's winning cause only."""
    return reports.delay_cause_breakdown(_clean(spark, tables_dir))


def cause_share(spark, tables_dir):
    """Each cause's percentage of all primary-cause minutes."""
    return reports.cause_share(reports.delay_cause_breakdown(_clean(spark, tables_dir)))


def carrier_report_named(spark, tables_dir):
    """The top-carriers report with each carrier's published name."""
    top = reports.top_carriers(_clean(spark, tables_dir))
    return reports.carrier_report_named(top, read_table(spark, tables_dir, "carriers"))


# --- further reports -------------------------------------------------------


def all_cause_minutes(spark, tables_dir):
    """Per cause: all its minutes on delayed flights beside its primary share."""
    return reports.all_cause_minutes(_flights(spark, tables_dir))


def monthly_delay_trend(spark, tables_dir):
    """Flights, delayed share and mean (filled) delay per month of the year."""
    return reports.monthly_delay_trend(_flights(spark, tables_dir))


def carrier_month_rates(spark, tables_dir):
    """Delayed share per carrier (as delivered) and month."""
    return reports.carrier_month_rates(_flights(spark, tables_dir))


def route_delay_rates(spark, tables_dir):
    """Delayed share, mean delay and distance per ordered (origin, dest) route."""
    return reports.route_delay_rates(_flights(spark, tables_dir))


def top_delay_origins(spark, tables_dir):
    """Origins with the highest delayed share; ties by volume, then code."""
    return reports.top_delay_origins(_flights(spark, tables_dir))


def region_delay_report(spark, tables_dir):
    """Delayed share per region of the origin airport; unmatched codes form a NULL row."""
    return reports.region_delay_report(
        _flights(spark, tables_dir), read_table(spark, tables_dir, "airports")
    )


def origin_traffic_share(spark, tables_dir):
    """Departures per origin, its share of all reports, and its volume rank."""
    return reports.origin_traffic_share(_flights(spark, tables_dir))


def carrier_hour_counts(spark, tables_dir):
    """Delayed departures per carrier and scheduled hour, with carrier names."""
    return reports.carrier_hour_counts(
        _flights(spark, tables_dir), read_table(spark, tables_dir, "carriers")
    )


def arr_dep_delay_correlation(spark, tables_dir):
    """Pearson correlation of arrival on departure delay, per carrier and overall."""
    return reports.arr_dep_delay_correlation(_flights(spark, tables_dir))


def air_time_profile(spark, tables_dir):
    """Air time and implied speed per haul class."""
    return reports.air_time_profile(_flights(spark, tables_dir))


def cancellation_summary(spark, tables_dir):
    """Cancelled flights per carrier and reason, as a share of the carrier's reports."""
    return reports.cancellation_summary(_flights(spark, tables_dir))


def carrier_on_time_rank(spark, tables_dir):
    """Carriers ranked by on-time share, equal shares sharing a rank."""
    return reports.carrier_on_time_rank(
        _flights(spark, tables_dir), read_table(spark, tables_dir, "carriers")
    )


def rolling_origin_delay_7d(spark, tables_dir):
    """Trailing seven-day delayed share per origin and flight date."""
    return reports.rolling_origin_delay_7d(_flights(spark, tables_dir))


def hub_hourly_profile(spark, tables_dir):
    """Delayed share per scheduled hour at the busiest origin versus all others."""
    return reports.hub_hourly_profile(_flights(spark, tables_dir))


def origin_avg_delay(spark, tables_dir):
    """Mean filled departure delay per origin over training rows: the congestion
    feature. Early departures and missing delays (as 0) count."""
    return reports.origin_avg_delay(cleaning.training_rows(_flights(spark, tables_dir)))


def origin_enrich(spark, tables_dir):
    """Each training row with its origin's mean delay, row count unchanged."""
    return reports.origin_enrich(cleaning.training_rows(_flights(spark, tables_dir)))


def hourly_delay_rate(spark, tables_dir):
    """Reports, delayed reports and delayed share per scheduled hour."""
    return reports.hourly_delay_rate(_flights(spark, tables_dir))


def carrier_cause_mix(spark, tables_dir):
    """Per carrier and primary cause: delayed flights, winning minutes, and the
    cause's share of the carrier's primary-cause minutes."""
    return reports.carrier_cause_mix(_clean(spark, tables_dir))


def delay_propagation(spark, tables_dir):
    """Per carrier: legs that follow an earlier leg of the same aircraft on the
    same day, split by whether that previous leg was delayed."""
    return rotations.delay_propagation(_flights(spark, tables_dir))


def late_loaded_rows(spark, tables_dir):
    """Per flight month: reports loaded more than a week after the flight, and the
    worst lag."""
    return reports.late_loaded_rows(_flights(spark, tables_dir))


# --- profiling -------------------------------------------------------------

INPUT_TABLES = ["flight_records", "delay_revisions", "score_requests", "airports", "carriers"]


def table_summary(spark, tables_dir):
    """One row per column of each table: place, type, nullability, row count."""
    tables = {name: read_table(spark, tables_dir, name) for name in INPUT_TABLES}
    return profiling.table_summary(tables)


def data_quality_report(spark, tables_dir):
    """Per column: rows, NULLs and exact distinct non-NULL values."""
    return profiling.data_quality_report(_flights(spark, tables_dir))


def key_variants(spark, tables_dir):
    """Codes written several ways that differ only in case or surrounding spaces."""
    return profiling.key_variants(_flights(spark, tables_dir))


def unknown_airports(spark, tables_dir):
    """Origin and destination codes missing from the airport list, and whether
    trimming spaces and upper-casing ASCII letters would make them match."""
    return profiling.unknown_airports(
        _flights(spark, tables_dir), read_table(spark, tables_dir, "airports")
    )


def scheduled_hour(spark, tables_dir):
    """Every distinct raw scheduled-time text with its hour and row count."""
    return profiling.scheduled_hour(_flights(spark, tables_dir))


def distance_groups(spark, tables_dir):
    """Rows per haul class and the whole-mile range each class holds."""
    return profiling.distance_groups(_flights(spark, tables_dir))


def primary_causes(spark, tables_dir):
    """How often each cause wins on delayed reports, and how many had no cause data."""
    return profiling.primary_causes(_flights(spark, tables_dir))


def score_request_check(spark, tables_dir):
    """Requests per problem that would stop or skew scoring; zero counts kept."""
    origins = cleaning.training_rows(_flights(spark, tables_dir)).select("origin")
    return profiling.score_request_check(read_table(spark, tables_dir, "score_requests"), origins)


# --- deduplication and corrections ----------------------------------------


def flight_dedup(spark, tables_dir):
    """One row per flight: its report with the latest ``loaded_at``, written as
    a table and read back."""
    return _written(revisions.flight_dedup(_flights(spark, tables_dir)), "flight_dedup")


def revision_latest(spark, tables_dir):
    """The winning correction per flight (latest ``revised_at``, ties to the larger
    ``revision_id``) and how many distinct revisions the flight got."""
    return revisions.revision_latest(read_table(spark, tables_dir, "delay_revisions"))


def revision_merge(spark, tables_dir):
    """Current state of every flight: deduplicated, corrected, deletes removed;
    written as a table and read back."""
    merged = revisions.revision_merge(_flights(spark, tables_dir), read_table(spark, tables_dir, "delay_revisions"))
    return _written(merged, "revision_merge")


def orphan_revisions(spark, tables_dir):
    """Revisions naming a flight that was never delivered, one row per revision."""
    return revisions.orphan_revisions(
        read_table(spark, tables_dir, "delay_revisions"), _flights(spark, tables_dir)
    )


def rereport_changes(spark, tables_dir):
    """Flights delivered again later, with first and last reported delay."""
    return revisions.rereport_changes(_flights(spark, tables_dir))


def duplicate_deliveries(spark, tables_dir):
    """One-row measure of redelivery: exact repeats and re-reported flights."""
    return revisions.duplicate_deliveries(_flights(spark, tables_dir))


def tail_daily_rotations(spark, tables_dir):
    """Per aircraft and day over deduplicated flights: legs, delayed legs, span of
    scheduled hours and total delay."""
    return revisions.tail_daily_rotations(_flights(spark, tables_dir))


def flight_version_history(spark, tables_dir):
    """Every past state of each flight's delay minutes with its period of
    validity, written as a table and read back."""
    versions = history.flight_versions(_flights(spark, tables_dir), read_table(spark, tables_dir, "delay_revisions"))
    return _written(versions.drop("fl_date"), "flight_version_history")


def delay_rate_vintages(spark, tables_dir):
    """Each flight month's delayed share as known at the following month starts."""
    return history.delay_rate_vintages(_flights(spark, tables_dir), read_table(spark, tables_dir, "delay_revisions"))


def request_track_record(spark, tables_dir):
    """Per scheduling request: the past delay record of its carrier on its route
    and of the whole route."""
    requests = read_table(spark, tables_dir, "score_requests")
    return history.request_track_record(requests, _flights(spark, tables_dir), read_table(spark, tables_dir, "delay_revisions"))


def point_in_time_features(spark, tables_dir):
    """Per scheduling request: its origin's delay record as it was known when the
    request was made."""
    requests = read_table(spark, tables_dir, "score_requests")
    return history.point_in_time_features(requests, _flights(spark, tables_dir), read_table(spark, tables_dir, "delay_revisions"))


def nowcast_delay_rate(spark, tables_dir):
    """Each flight month's final delayed share, estimated before all late reports
    and corrections are in."""
    return history.nowcast_delay_rate(_flights(spark, tables_dir), read_table(spark, tables_dir, "delay_revisions"))


def delay_cube(spark, tables_dir):
    """Delayed share by carrier, region and month, with every subtotal."""
    return patterns.delay_cube(_flights(spark, tables_dir), read_table(spark, tables_dir, "airports"))


def delay_condition_sets(spark, tables_dir):
    """Combinations of carrier, hour, haul class and region with unusually many delays."""
    return patterns.delay_condition_sets(_flights(spark, tables_dir), read_table(spark, tables_dir, "airports"))


def delay_level_shifts(spark, tables_dir):
    """Dates on which a carrier's usual delayed share changed for good."""
    return patterns.delay_level_shifts(_flights(spark, tables_dir))


def carrier_adjusted_delays(spark, tables_dir):
    """Each carrier's delayed departures against what is usual at its airports and hours."""
    return patterns.carrier_adjusted_delays(_flights(spark, tables_dir))


def request_drift_check(spark, tables_dir):
    """Per model feature, how far scheduling requests differ from the training rows."""
    return drift.request_drift(read_table(spark, tables_dir, "score_requests"), _flights(spark, tables_dir))


def airport_disruption_spells(spark, tables_dir):
    """Runs of days on which an origin's delayed share was at least twice its usual one."""
    return spells.airport_disruption_spells(_flights(spark, tables_dir))


def flight_code_repair(spark, tables_dir):
    """Reports with codes and scheduled times in one spelling, written as a table
    and read back."""
    airports, carriers = read_table(spark, tables_dir, "airports"), read_table(spark, tables_dir, "carriers")
    return _written(repairs.flight_code_repair(_flights(spark, tables_dir), airports, carriers), "flight_code_repair")


def merged_delay_reports(spark, tables_dir):
    """The four delay reports over the current flight state, as long rows."""
    return reporting.merged_delay_reports(
        _flights(spark, tables_dir), read_table(spark, tables_dir, "delay_revisions")
    )


def report_restatement_job(spark, tables_dir, cutoff: str = restatements.CUTOFF):
    """Publish the four delay reports as known at ``cutoff`` and as known now, and
    list every published figure that changed."""
    return restatements.report_restatement_job(
        _flights(spark, tables_dir), read_table(spark, tables_dir, "delay_revisions"), run_dir(spark, "report_restatement_job"), cutoff
    )


# --- distribution summaries -------------------------------------------------


def exact_delay_percentiles(spark, tables_dir):
    """Exact p50/p90/p99 of departure delay per carrier (non-NULL delays only)."""
    return sketches.exact_delay_percentiles(_flights(spark, tables_dir))


def approx_delay_percentiles(spark, tables_dir):
    """Approximate p50/p90/p99 of departure delay per carrier."""
    return sketches.approx_delay_percentiles(_flights(spark, tables_dir))


def mergeable_delay_percentiles(spark, tables_dir):
    """Delay percentiles of every month and year, answered from one stored summary
    per carrier and day."""
    return sketches.period_delay_percentiles(_written(sketches.daily_delay_summaries(_flights(spark, tables_dir)), "mergeable_delay_percentiles"))


def approx_distinct_tails(spark, tables_dir):
    """Approximate distinct aircraft per carrier from an HLL sketch."""
    return sketches.approx_distinct_tails(_flights(spark, tables_dir))


def route_heavy_hitters(spark, tables_dir):
    """Routes carrying at least 0.5% of the reports with known endpoints, with
    their counts."""
    return sketches.route_heavy_hitters(_flights(spark, tables_dir))


def sampled_delay_rate(spark, tables_dir):
    """Delayed share per carrier estimated from a Bernoulli row sample."""
    return sketches.sampled_delay_rate(_flights(spark, tables_dir))


# --- batch jobs ----------------------------------------------------------------


def analysis_job(spark, tables_dir):
    """Clean ``flight_records`` of a table folder once and write the four delay
    reports as CSV under ``out_dir``."""
    return reporting.analysis_job(spark, tables_dir, run_dir(spark, "analysis_job"))


def report_readback(spark, tables_dir):
    """Write the analysis reports, then read the top-carriers folder back as one
    numbered table."""
    out = run_dir(spark, "report_readback")
    reporting.analysis_job(spark, tables_dir, out)
    folder = os.path.join(out, "top_carriers")
    back = reporting.report_readback(spark, folder, reporting.REPORT_SCHEMAS["top_carriers"])
    return reporting.ordered_top_carriers(back)


def chart_data_job(spark, tables_dir):
    """Write the analysis reports, then read all four back as the values of their
    charts, in drawing order."""
    out = run_dir(spark, "chart_data_job")
    reporting.analysis_job(spark, tables_dir, out)
    return reporting.chart_data(spark, out)


def flight_ingest(spark, tables_dir):
    """Validate raw reports, quarantine bad ones and write clean ones by month."""
    return reporting.flight_ingest(spark, tables_dir, run_dir(spark, "flight_ingest"))


def incremental_monthly_refresh(spark, tables_dir, runs: int = 3):
    """Refresh the monthly report in ``runs`` runs whose cut-offs split the
    ``loaded_at`` range evenly; the middle run is repeated to show that a
    repeated run counts nothing twice."""
    flights = _flights(spark, tables_dir)
    lo, hi = flights.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    state_dir = os.path.join(run_dir(spark, "incremental_monthly_refresh"), "state")
    if lo is None:
        return reporting.monthly_report_from_state(reporting.monthly_partials(flights))
    step = (hi - lo) / runs
    cutoffs = [(lo + step * (i + 1)) for i in range(runs)]
    cutoffs[-1] = hi
    texts = [reporting.cutoff_text(c) for c in cutoffs]
    order = texts[:-1] + [texts[len(texts) // 2], texts[-1]] if runs > 1 else texts
    result = None
    for cutoff in order:
        result = reporting.incremental_monthly_refresh(spark, flights, state_dir, cutoff)
    return result


# --- late-departure models -------------------------------------------------

# Training state shared by the model queries of one session, keyed by
# application, input folder and the table's modification time, so a session
# fits each model once per version of the input.  Only the latest is kept.
_TRAINED: dict[tuple, training.TrainedModels] = {}


def release_models(spark: SparkSession) -> None:
    """Forget the fitted models and free the tables kept for them."""
    for key in list(_TRAINED):
        state = _TRAINED.pop(key)
        if key[0] == spark.sparkContext.applicationId:
            state.release()


def _state(spark, tables_dir, logistic: bool = False, forest: bool = False) -> training.TrainedModels:
    key = (
        spark.sparkContext.applicationId,
        os.path.abspath(tables_dir),
        table_version(spark, tables_dir, "flight_records"),
    )
    state = _TRAINED.get(key)
    if state is None:
        release_models(spark)
        state = training.prepare(_flights(spark, tables_dir))
        _TRAINED[key] = state
    if logistic and state.logistic is None:
        training.fit_logistic(state)
    if forest and state.cv is None:
        training.fit_tuned_forest(state)
    return state


def _model_rows(spark, tables_dir):
    return feat.model_rows(_flights(spark, tables_dir))


def category_index(spark, tables_dir):
    """Index of each code per category column, counted on training rows."""
    return feat.category_index(_model_rows(spark, tables_dir))


def origin_mean_train_only(spark, tables_dir):
    """Mean filled delay per origin on training rows, plus the NULL-origin fallback
    row (mean over all training rows) used for unseen origins."""
    return feat.origin_mean_train_only(_model_rows(spark, tables_dir))


def train_test_split(spark, tables_dir):
    """Rows, delayed rows and distinct flights per split."""
    return feat.split_sizes(_model_rows(spark, tables_dir))


def feature_vectors(spark, tables_dir):
    """Each model row's seven unscaled features as an array."""
    state = _state(spark, tables_dir)
    return feat.feature_vectors(state.rows, state.features)


def feature_scales(spark, tables_dir):
    """Mean and sample standard deviation of each slot over training rows."""
    return feat.feature_scales(feature_vectors(spark, tables_dir))


def scaled_features(spark, tables_dir):
    """Each model row's feature array divided by the training deviations."""
    state = _state(spark, tables_dir)
    return feat.scaled_features(state.rows, state.features)


def feature_fit_state(spark, tables_dir):
    """Fit the feature stages on training rows, save them, reload them and
    check that the reloaded unit turns raw flight rows into the same arrays."""
    flights = _flights(spark, tables_dir)
    state = _state(spark, tables_dir)  # stages fitted once on training rows
    fitted = state.features
    path = training.save_model(fitted, os.path.join(run_dir(spark, "feature_fit_state"), "features"))
    reloaded = PipelineModel.load(path)
    # Raw rows with only the flight_records columns: the unit derives the rest.
    first = fitted.transform(feat.raw_model_rows(flights)).select(*flights.columns, vector_to_array("features").alias("_a"))
    both = reloaded.transform(first).select("_a", vector_to_array("features").alias("_b"))
    differing = both.where(F.col("_a") != F.col("_b")).count()
    if differing:
        raise RuntimeError(f"reloaded feature stages disagree on {differing} rows")
    return spark.createDataFrame(feat.fitted_state_sizes(reloaded), "stage string, n_values bigint")


def logistic_delay_model(spark, tables_dir):
    """Coefficients of the logistic late-departure model fitted on the scaled
    training features."""
    state = _state(spark, tables_dir, logistic=True)
    return training.coefficients_table(spark, state.logistic)


def forest_delay_model(spark, tables_dir):
    """Depth and node count of each tree of a small forest (10 trees, depth at most
    5)."""
    state = _state(spark, tables_dir)
    model = state.extra.get("small_forest")
    if model is None:
        model = training.forest(num_trees=10, max_depth=5).fit(state.train)
        state.extra["small_forest"] = model
    return training.tree_shapes(spark, model)


def forest_cross_validation(spark, tables_dir):
    """Mean three-fold ROC area of each forest grid combination."""
    state = _state(spark, tables_dir, forest=True)
    return spark.createDataFrame(
        training.grid_results(state.cv), "combo int, num_trees int, max_depth int, mean_auc double"
    )


def best_forest_params(spark, tables_dir):
    """Tree count and depth that cross-validation chose, with its mean ROC area."""
    state = _state(spark, tables_dir, forest=True)
    combo, trees, depth, auc = training.best_combo(training.grid_results(state.cv))
    return spark.createDataFrame([(trees, depth, auc)], "num_trees int, max_depth int, best_mean_auc double")


def forest_feature_importance(spark, tables_dir):
    """Each feature slot's share of impurity decrease in the tuned forest."""
    state = _state(spark, tables_dir, forest=True)
    return training.importance_table(spark, state.forest)


def _logistic_test_scores(spark, tables_dir):
    state = _state(spark, tables_dir, logistic=True)
    return training.score(state.logistic, state.test).select(
        "flight_id", "loaded_at", "is_delayed", "raw_score", F.col("p1").alias("probability"), "prediction"
    )


def batch_scores(spark, tables_dir):
    """Both models' raw score, probability and prediction for every test row."""
    state = _state(spark, tables_dir, logistic=True, forest=True)
    parts = []
    for name, model in (("logistic", state.logistic), ("forest", state.forest)):
        parts.append(
            training.score(model, state.test).select(
                "flight_id",
                "loaded_at",
                F.lit(name).alias("model"),
                "is_delayed",
                "raw_score",
                F.col("p1").alias("probability"),
                "prediction",
            )
        )
    return parts[0].unionByName(parts[1])


def origin_congestion_drift(spark, tables_dir):
    """Per origin and month of the training rows: the month's mean filled delay
    beside the origin's full training mean, showing how far the congestion
    feature (one value per origin) drifts over the season."""
    return feat.origin_congestion_drift(_model_rows(spark, tables_dir))


def training_job(spark, tables_dir):
    """Fit, evaluate and save both classifiers."""
    state = _state(spark, tables_dir, logistic=True, forest=True)
    model_dir = run_dir(spark, "training_job")
    state.extra["model_dir"] = model_dir
    return training.training_job(spark, None, model_dir, state)


def quick_training_job(spark, tables_dir):
    """Both classifiers with small fixed settings; hold-out accuracy only."""
    return training.quick_training_job(spark, capped_input(spark, tables_dir))


def walk_forward_backtest(spark, tables_dir):
    """The logistic model tested on each month after learning from earlier ones."""
    return trials.walk_forward_backtest(_flights(spark, tables_dir))


def model_refresh_job(spark, tables_dir):
    """Fit a logistic model on newer flights; it replaces the served one only if it
    predicts the latest month better."""
    return refresh.refresh_model(_flights(spark, tables_dir), run_dir(spark, "model_refresh_job"))


def feature_choice_comparison(spark, tables_dir):
    """Hold-out scores of the logistic model under four ways to make its features."""
    return trials.feature_choice_comparison(_flights(spark, tables_dir))


def _saved_logistic_bundle(spark, tables_dir) -> str:
    state = _state(spark, tables_dir, logistic=True)
    if "model_dir" in state.extra:  # training_job has saved it
        return os.path.join(state.extra["model_dir"], "logistic")
    path = state.extra.get("logistic_bundle")
    if path is None:
        path = training.save_model(
            training.bundle(state, state.logistic), os.path.join(run_dir(spark, "logistic_bundle"), "logistic")
        )
        state.extra["logistic_bundle"] = path
    return path


def flight_scoring_job(spark, tables_dir):
    """Score every scheduling request with the saved logistic bundle and
    write the scores; returns the written table."""
    out = run_dir(spark, "flight_scoring_job")
    return scoring.flight_scoring_job(spark, tables_dir, _saved_logistic_bundle(spark, tables_dir), out)


def save_logistic_model(spark, tables_dir):
    """Save the logistic bundle, reload it and rescore the raw test rows."""
    state = _state(spark, tables_dir, logistic=True)
    in_memory = training.bundle(state, state.logistic)
    path = training.save_model(in_memory, os.path.join(run_dir(spark, "save_logistic_model"), "logistic"))
    reloaded = PipelineModel.load(path)
    raw_test = feat.test_part(state.rows)
    # Score each raw test row with the in-memory bundle, then the same row
    # with the reloaded one, so the two probabilities sit side by side.
    first = in_memory.transform(raw_test).select(
        *raw_test.columns, vector_to_array("probability")[1].alias("p_mem")
    )
    both = reloaded.transform(first).select("p_mem", vector_to_array("probability")[1].alias("p_load"))
    row = both.agg(
        F.count(F.lit(1)).alias("n_checked"),
        F.count(F.when(F.abs(F.col("p_mem") - F.col("p_load")) <= 1e-12, F.lit(1))).alias("n_equal"),
    ).first()
    return spark.createDataFrame(
        [(path, int(row["n_checked"] or 0), int(row["n_equal"] or 0))], "path string, n_checked bigint, n_equal bigint"
    )


def save_cv_model(spark, tables_dir):
    """Save the cross-validation result with its feature stages and check
    that the reloaded mean AUCs are unchanged."""
    state = _state(spark, tables_dir, forest=True)
    path = training.save_model(training.bundle(state, state.cv), os.path.join(run_dir(spark, "save_cv_model"), "forest_cv"))
    reloaded = PipelineModel.load(path)
    before = list(state.cv.avgMetrics)
    after = list(reloaded.stages[-1].avgMetrics)
    return spark.createDataFrame([(path, len(after), before == after)], "path string, n_combos int, mean_aucs_equal boolean")


# --- aircraft rotations ----------------------------------------------------


def late_aircraft_root_causes(spark, tables_dir):
    """Delayed flights and minutes by what first made their aircraft late that day."""
    return rotations.late_aircraft_root_causes(_flights(spark, tables_dir))


def airport_delay_influence(spark, tables_dir):
    """Airports by how much delay they pass on through aircraft rotations."""
    return rotations.airport_delay_influence(_flights(spark, tables_dir))


# --- streaming jobs --------------------------------------------------------
#
# Each query runs its streaming job over the table with an available-now
# trigger, then starts it again from the same checkpoint (a restart that
# finds nothing new must change nothing), and returns the sink's table.


# Most bytes of reports in one micro-batch of the deduplication.  It works through
# every flight of a batch in a fixed number of tasks, so larger batches mean longer tasks.
DEDUP_BATCH_BYTES = 64 << 20


def _run_twice(start) -> None:
    for _ in range(2):
        queries = start()
        for query in queries if isinstance(queries, list) else [queries]:
            streams.run_available(query)


def _stream_dirs(spark, job: str) -> tuple[str, str]:
    base = run_dir(spark, job)
    return os.path.join(base, "sink"), os.path.join(base, "checkpoint")


def _flight_stream(spark, tables_dir, max_bytes: int | None = None):
    return stream_input_table(spark, tables_dir, "flight_records", max_bytes_per_trigger=max_bytes)


def streaming_carrier_totals(spark, tables_dir):
    """Per-carrier reports, delayed reports and delay minutes, kept current by a
    restartable stream."""
    sink, ck = _stream_dirs(spark, "streaming_carrier_totals")
    _run_twice(lambda: streams.carrier_totals(_flight_stream(spark, tables_dir), sink, ck))
    return streams.read_carrier_totals(spark, sink)


def streaming_hourly_delays(spark, tables_dir):
    """Delayed departures per scheduled hour, kept current by a restartable stream."""
    sink, ck = _stream_dirs(spark, "streaming_hourly_delays")
    _run_twice(lambda: streams.hourly_delays(_flight_stream(spark, tables_dir), sink, ck))
    return streams.read_hourly_delays(spark, sink)


def streaming_daily_carrier_delays(spark, tables_dir):
    """Per carrier and flight date, running report and delayed counts upserted by a
    restartable stream."""
    sink, ck = _stream_dirs(spark, "streaming_daily_carrier_delays")
    _run_twice(lambda: streams.daily_carrier_delays(_flight_stream(spark, tables_dir), sink, ck))
    return streams.read_daily_carrier_delays(spark, sink)


def watermark_daily_delays(spark, tables_dir):
    """Daily delayed counts per carrier, emitted once the stream is a week past the
    day."""
    sink, ck = _stream_dirs(spark, "watermark_daily_delays")
    _run_twice(lambda: streams.watermark_daily_delays(_flight_stream(spark, tables_dir), sink, ck))
    return spark.read.parquet(sink)


def late_row_alerts(spark, tables_dir):
    """One alert per arriving report loaded more than a week after its flight."""
    sink, ck = _stream_dirs(spark, "late_row_alerts")
    _run_twice(lambda: streams.late_row_alerts(_flight_stream(spark, tables_dir), sink, ck))
    return spark.read.parquet(sink)


def streaming_ingest(spark, tables_dir):
    """Streamed ingest: arriving reports validated, clean ones appended by month,
    bad ones quarantined; rows per outcome."""
    out, ck = _stream_dirs(spark, "streaming_ingest")
    _run_twice(lambda: streams.ingest(_flight_stream(spark, tables_dir), out, ck))
    return streams.ingest_outcomes(spark, out)


def streaming_dedup(spark, tables_dir):
    """Each flight's first delivered report, passed on once by a restartable
    stream."""
    sink, ck = _stream_dirs(spark, "streaming_dedup")
    _run_twice(lambda: streams.first_deliveries(_flight_stream(spark, tables_dir, DEDUP_BATCH_BYTES), sink, ck))
    return streams.read_first_deliveries(spark, sink)


def streaming_revision_upsert(spark, tables_dir):
    """Corrections streamed into the deduplicated flight table: the current state
    of every flight."""
    sink, ck = _stream_dirs(spark, "streaming_revision_upsert")
    base_dir = os.path.join(os.path.dirname(sink), "base")
    # The flight table the corrections merge into: one row per flight.
    revisions.flight_dedup(_flights(spark, tables_dir)).write.parquet(base_dir)
    base = spark.read.parquet(base_dir)
    revs = stream_input_table(spark, tables_dir, "delay_revisions")
    _run_twice(lambda: streams.revision_upsert(revs, sink, ck))
    return streams.read_revised_flights(spark, base, sink)


def streaming_request_scoring(spark, tables_dir):
    """Scheduling requests scored as they arrive with the saved logistic bundle."""
    sink, ck = _stream_dirs(spark, "streaming_request_scoring")
    model_path = _saved_logistic_bundle(spark, tables_dir)
    reqs = stream_input_table(spark, tables_dir, "score_requests")
    _run_twice(lambda: streams.request_scoring(reqs, model_path, sink, ck))
    return spark.read.parquet(sink)


def correction_latency_stream(spark, tables_dir):
    """Each report's first correction within 60 days, matched while both feeds
    stream in, and how long it took."""
    sink, ck = _stream_dirs(spark, "correction_latency_stream")
    _run_twice(lambda: streams.correction_matches(_flight_stream(spark, tables_dir), stream_input_table(spark, tables_dir, "delay_revisions"), sink, ck))
    return streams.read_first_corrections(spark, sink)
