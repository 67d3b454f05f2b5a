"""Jobs over a data folder: each takes ``(spark, folder)``, reads the tables it
needs from ``folder/<table>.parquet`` and returns a DataFrame.

They fix the parameters a scheduled run uses (cutoff 2026-03-05, ``L = 10``,
``k = 3``); the operators they call take every parameter explicitly.
"""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.functions.times import ntz
from driftwatch.functions.rows import with_row
from driftwatch.operators import detect, prepare, reports, series, topk
from driftwatch.plans import scoring
from driftwatch.session import materialize, read_table, run_folder
from driftwatch.sources import readings as src
from driftwatch.sources import sinks
from driftwatch.spec import SENSOR_FEATURES

CFG = scoring.ScoringConfig()
FEATURES = list(SENSOR_FEATURES)
READING_COLS = ["datetime", "compressor_id", *FEATURES]


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_readings")


def _scored_full(spark: SparkSession, folder: str, global_threshold: bool = False) -> DataFrame:
    """Scored windows, written once: most reports read them several times."""
    return materialize(scoring.score_baseline_full(_readings(spark, folder), CFG, global_threshold))


def _whole_runs(spark: SparkSession, folder: str, reread: bool = False) -> DataFrame:
    """Scored windows under the whole-run trigger, which is worked out before they leave their chunks."""
    return detect.trigger_whole_run(scoring.score_baseline_full(_readings(spark, folder), CFG, reread=reread), CFG.k, reread=reread)


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    return _scored_full(spark, folder).select(*scoring.scored_columns(CFG.spec))


# Scoring ------------------------------------------------------------------


def _score_and_store(spark: SparkSession, scored: DataFrame, batch_id: str) -> DataFrame:
    """Store every result table of written scored windows, and return the windows."""
    from driftwatch.plans import scheduled

    scored = scored.select(*scoring.scored_columns(CFG.spec))
    scheduled.store_batch(scored, run_folder(spark, "scored"), batch_id, datetime(2026, 3, 9), FEATURES, 10, CFG.spec.length)
    return scored


def score_batch_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Scored windows of the whole batch under the training-mean reconstructor.
    Predictions, reports and the flat table are stored under one batch id."""
    return _score_and_store(spark, _scored(spark, folder), "baseline")


def score_batch_global_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """As ``score_batch_baseline`` with one threshold: the batch's 95th percentile."""
    return _score_and_store(spark, _scored_full(spark, folder, global_threshold=True), "global-baseline")


# Preparation --------------------------------------------------------------


def scan_readings(spark: SparkSession, folder: str) -> DataFrame:
    return src.scan_readings(_readings(spark, folder), datetime(2026, 3, 4), datetime(2026, 3, 6))


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    return src.scan_table(spark, folder, "sensor_readings", ["datetime", "compressor_id"])


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.select_features_frame(spark, _readings(spark, folder))


def align_features(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.align_features(_readings(spark, folder), FEATURES, "error")


def impute_mean(spark: SparkSession, folder: str) -> DataFrame:
    df = prepare.align_features(_readings(spark, folder), FEATURES, "error")
    return prepare.impute_mean(df, FEATURES)


def fit_scaler(spark: SparkSession, folder: str) -> DataFrame:
    df = prepare.align_features(_readings(spark, folder), FEATURES, "error")
    df = prepare.nan_to_null(df, FEATURES).where(F.col("datetime") < ntz(CFG.cutoff))
    stats = prepare.batch_mean_and_scaler(df, FEATURES, F.lit(True))
    return prepare.scaler_from_row(stats, FEATURES)


def apply_scaler(spark: SparkSession, folder: str) -> DataFrame:
    raw = _readings(spark, folder)
    scaler = fit_scaler(spark, folder)
    clean = scoring.clean_readings(raw, CFG.spec)
    imputed, _ = scoring.fitted_scaler(clean, CFG)
    imputed = imputed.select(*READING_COLS)
    return prepare.apply_scaler(imputed, scaler, FEATURES).select(*READING_COLS)


def clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One trusted reading per device and time; rejected and conflicting rows are stored beside them."""
    from driftwatch.operators import trusted

    return trusted.clean_readings(_readings(spark, folder), run_folder(spark, "trusted"))


def encode_devices(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.encode_devices(_readings(spark, folder))


def one_hot_devices(spark: SparkSession, folder: str) -> DataFrame:
    raw = _readings(spark, folder)
    codes = prepare.encode_devices(raw)
    size = codes.count()
    out = prepare.one_hot_devices(raw.select(*READING_COLS), codes, size)
    return out.select("datetime", *FEATURES, "compressor_id_indicators")


def keep_known_devices(spark: SparkSession, folder: str) -> DataFrame:
    raw = _readings(spark, folder)
    known = prepare.known_devices(raw, CFG.cutoff)
    return prepare.keep_known_devices(raw, known).select("datetime", "compressor_id")


def unknown_devices(spark: SparkSession, folder: str) -> DataFrame:
    raw = _readings(spark, folder)
    return prepare.unknown_devices(raw, prepare.known_devices(raw, CFG.cutoff))


def fill_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return series.fill_gaps(scoring.clean_readings(_readings(spark, folder), CFG.spec), CFG.spec,
                            scoring.raw_order(CFG.spec), mode="both").select(*READING_COLS)


# Windows ------------------------------------------------------------------


def _ordered(spark: SparkSession, folder: str):
    return scoring.ordered_batch(_readings(spark, folder), CFG)


def sliding_windows(spark: SparkSession, folder: str) -> DataFrame:
    s = _ordered(spark, folder)
    w = series.window_rows(s, {"_steps": series.values_expr(FEATURES)})
    return w.select("compressor_id", "window_number", "start_datetime", "end_datetime",
                    F.flatten("_steps").alias("values"))


def sliding_windows_unkeyed(spark: SparkSession, folder: str) -> DataFrame:
    spec = CFG.spec
    scaled, _ = scoring.scaled_readings(_readings(spark, folder), CFG, keep_null_ids=True)
    order = [F.col(spec.time), F.col(spec.device).asc_nulls_first()] + scoring.raw_order(spec)[1:]
    s = series.order_series(scaled, spec, order, keyed=False)
    w = series.window_rows(s, {"_steps": series.values_expr(FEATURES), "_dev": F.last(F.col(spec.device))})
    return w.select(
        (F.col("window_number") + F.lit(spec.length - 1)).alias("data_point_index"),
        F.col("_dev").alias("compressor_id"),
        F.col("end_datetime").alias("datetime"),
        F.flatten("_steps").alias("values"),
    )


def sequence_index(spark: SparkSession, folder: str) -> DataFrame:
    s = _ordered(spark, folder)
    w = series.window_rows(s, {})
    return series.add_sequence_index(w, s).select("sequence_index", "compressor_id", "window_number", "end_datetime")


def validation_split(spark: SparkSession, folder: str) -> DataFrame:
    s = _ordered(spark, folder)
    w = series.window_rows(s, {})
    return series.validation_split(w, s, 0.8).select("compressor_id", "window_number", "split")


def reconstruction_error(spark: SparkSession, folder: str) -> DataFrame:
    s = _ordered(spark, folder)
    w = scoring.baseline_error_windows(s)
    return w.select("compressor_id", "window_number", "reconstruction_error", *[f"error_{f}" for f in FEATURES])


# Thresholds, flags, runs --------------------------------------------------


def _windows(spark: SparkSession, folder: str) -> DataFrame:
    windows, _ = scoring.indexed_baseline_windows(_readings(spark, folder), CFG)
    return windows


def threshold_per_device(spark: SparkSession, folder: str) -> DataFrame:
    return detect.threshold_per_device(_windows(spark, folder), CFG.cutoff)


def attach_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    return _scored_full(spark, folder).select("sequence_index", "compressor_id", "threshold", "from_device")


def flag_points(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder).select(
        "sequence_index", "reconstruction_error", "threshold", "is_anomaly_point", "anomaly_score"
    )


def consecutive_count(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder).select("sequence_index", "compressor_id", "is_anomaly_point", "consecutive_count")


def trigger_causal(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder).select("sequence_index", "consecutive_count", "triggered_anomaly")


def trigger_whole_run(spark: SparkSession, folder: str) -> DataFrame:
    return _whole_runs(spark, folder).select("sequence_index", "is_anomaly_point", "triggered_anomaly")


def anomaly_events(spark: SparkSession, folder: str) -> DataFrame:
    return detect.anomaly_events(_scored(spark, folder))


def device_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Devices whose error level has moved most since training."""
    return reports.device_drift_report(_scored(spark, folder), CFG.cutoff)


def fault_detection_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall of the detected events against the reported faults."""
    from driftwatch.operators import faults

    scored = _scored(spark, folder)
    return faults.fault_detection_quality(scored, detect.anomaly_events(scored), read_table(spark, folder, "fault_log"))


def alarm_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall against the reported faults for 25 pairs of alarm settings."""
    from driftwatch.operators import faults

    windows = _windows(spark, folder)
    train = windows.where(F.col("end_datetime") < ntz(CFG.cutoff)).groupBy("compressor_id")
    levels = train.agg(F.avg("reconstruction_error").alias("mean"), F.stddev_pop("reconstruction_error").alias("std"))
    fallback = detect.batch_percentile(windows, CFG.batch_percentile)
    log = read_table(spark, folder, "fault_log")
    return faults.alarm_tuning(windows, levels, fallback, log, (1, 1.5, 2, 2.5, 3), (1, 2, 3, 5, 10))


def evaluate_offline(spark: SparkSession, folder: str) -> DataFrame:
    """Events under the whole-run trigger. The detection summary, top scores and feature contributions are
    stored as tables, and the scored windows and the device report as CSV, all from one scoring."""
    whole = materialize(_whole_runs(spark, folder))
    scored, root = whole.select(*scoring.scored_columns(CFG.spec)), run_folder(spark, "evaluation")
    reported = {
        "detection_summary": reports.detection_summary(scored), "highest_scores": topk.highest_scores(scored, 5),
        "feature_contribution": reports.feature_contribution(scored, FEATURES),
    }
    sinks.save_bundle(reported, root)
    sinks.export_csv(scored, f"{root}/csv", reports.device_report(scored))
    return detect.anomaly_events(whole)


def anomalous_windows(spark: SparkSession, folder: str) -> DataFrame:
    """The scaled contents of the windows above their threshold.

    Readings are put in order once. Each window's flag is joined to its last reading, so contents, which are
    ``L`` times as large as the readings, are never shuffled.
    """
    s = _ordered(spark, folder)
    s = replace(s, rows=materialize(s.rows.select("datetime", "compressor_id", *FEATURES, series.ORD)))
    windows = materialize(series.add_sequence_index(scoring.baseline_error_windows(s), s))
    last = (F.col("window_number") + F.lit(CFG.spec.length - 1)).alias(series.ORD)
    points = scoring.score_windows(windows, s, CFG).where("is_anomaly_point").select("compressor_id", last, "sequence_index")
    flagged = replace(s, rows=s.rows.join(points, ["compressor_id", series.ORD], "left"))
    contents = series.window_rows(flagged, {"_steps": series.values_expr(FEATURES)}, keep=["sequence_index"])
    return contents.where("sequence_index is not null").select(
        "sequence_index", "compressor_id", "end_datetime", F.flatten("_steps").alias("values")
    )


# Reports ------------------------------------------------------------------


def training_error_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.training_error_profile(_windows(spark, folder), CFG.cutoff)


def threshold_percentile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.threshold_percentile(_windows(spark, folder), CFG.cutoff)


def threshold_percentile_approx(spark: SparkSession, folder: str) -> DataFrame:
    return reports.threshold_percentile_approx(_windows(spark, folder))


def detection_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.detection_summary(_scored(spark, folder))


def batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The batch's summary, appended to the summary table with its processing time."""
    path = run_folder(spark, "batch-summary")
    summary = reports.batch_summary(_scored(spark, folder), "baseline", CFG.spec.length)
    summary.withColumn("processed_at", ntz(datetime(2026, 3, 9))).write.mode("append").parquet(path)
    return sinks.read_batch(spark, path, "baseline").select(*summary.columns)


def device_batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.device_batch_summary(_scored(spark, folder))


def device_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.device_report(_scored(spark, folder))


def feature_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return reports.feature_statistics(_scored(spark, folder), FEATURES)


def device_feature_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return reports.device_feature_statistics(_scored(spark, folder), FEATURES)


def feature_contribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.feature_contribution(_scored(spark, folder), FEATURES)


def device_feature_contribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.device_feature_contribution(_scored(spark, folder), FEATURES)


def event_root_cause(spark: SparkSession, folder: str) -> DataFrame:
    return detect.event_root_cause(_scored(spark, folder), FEATURES)


def top_features(spark: SparkSession, folder: str) -> DataFrame:
    return topk.top_features(_scored(spark, folder), FEATURES)


def top_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return topk.top_anomalies(_scored(spark, folder), FEATURES, 10)


def top_anomalies_per_device(spark: SparkSession, folder: str) -> DataFrame:
    return topk.top_anomalies_per_device(_scored(spark, folder), FEATURES, 5)


def highest_scores(spark: SparkSession, folder: str) -> DataFrame:
    return topk.highest_scores(_scored(spark, folder), 5)


# Table facts --------------------------------------------------------------


def profile_table(spark: SparkSession, folder: str) -> DataFrame:
    return src.profile_table(spark, _readings(spark, folder))


def device_counts(spark: SparkSession, folder: str) -> DataFrame:
    return src.device_counts(_readings(spark, folder))


def percent_of_total(spark: SparkSession, folder: str) -> DataFrame:
    return src.percent_of_total(_readings(spark, folder), "compressor_id", 2)


def new_data_probe(spark: SparkSession, folder: str) -> DataFrame:
    return src.new_data_probe(_readings(spark, folder), datetime(2026, 3, 8), datetime(2026, 3, 9))


def earliest_readings(spark: SparkSession, folder: str) -> DataFrame:
    return src.earliest_readings(_readings(spark, folder), 1000, "CMP-HQ-01")


# Sinks --------------------------------------------------------------------


def write_predictions(spark: SparkSession, folder: str) -> DataFrame:
    path = run_folder(spark, "predictions")
    return sinks.write_predictions(_scored(spark, folder), path, "baseline", datetime(2026, 3, 9), FEATURES)


def write_flat_results(spark: SparkSession, folder: str) -> DataFrame:
    path = run_folder(spark, "flat-results")
    return sinks.write_flat_results(_scored(spark, folder), path, datetime(2026, 3, 9), FEATURES, "append")


def export_results(spark: SparkSession, folder: str) -> DataFrame:
    return sinks.export_results(_scored(spark, folder), run_folder(spark, "export"), "scored_windows")


def export_csv(spark: SparkSession, folder: str) -> DataFrame:
    scored = _whole_runs(spark, folder, reread=True).select(*scoring.scored_columns(CFG.spec))
    return sinks.export_csv(scored, run_folder(spark, "csv"), reports.device_report(scored))


def scoring_run(spark: SparkSession, folder: str) -> DataFrame:
    """One scheduled run over the batch: score once, store predictions, top
    anomalies, feature statistics, per-device and batch summaries and the flat
    table; returns the stored batch summary."""
    from driftwatch.plans import scheduled

    return scheduled.store_batch(_scored(spark, folder), run_folder(spark, "scoring-run"), "scheduled",
                                 datetime(2026, 3, 9), FEATURES, 10, CFG.spec.length)


def model_tables(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.baseline_bundle_roundtrip(_readings(spark, folder), run_folder(spark, "bundle"), CFG)


# Keyed state ----------------------------------------------------------------


def session_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    from driftwatch.operators import state

    return state.session_snapshot(read_table(spark, folder, "session_changes"))


def session_expiry(spark: SparkSession, folder: str) -> DataFrame:
    from driftwatch.operators import state

    return state.session_expiry(read_table(spark, folder, "session_changes"), datetime(2026, 3, 5, 12, 0))


def merge_records(spark: SparkSession, folder: str) -> DataFrame:
    """Merged checkpoint records, written as a new snapshot and read back."""
    from driftwatch.operators import state

    path = run_folder(spark, "records")
    state.merge_records(read_table(spark, folder, "agent_checkpoints")).write.parquet(path)
    return spark.read.parquet(path)


def record_history(spark: SparkSession, folder: str) -> DataFrame:
    from driftwatch.operators import state

    return state.record_history(state.merge_records(read_table(spark, folder, "agent_checkpoints")))


def append_record_writes(spark: SparkSession, folder: str) -> DataFrame:
    """Channel writes appended to the writes table; returns the appended rows."""
    from driftwatch.operators import state

    path = run_folder(spark, "record-writes")
    state.record_writes(read_table(spark, folder, "checkpoint_writes")).write.mode("append").parquet(path)
    return spark.read.parquet(path)


# Signals --------------------------------------------------------------------


def resample(spark: SparkSession, folder: str) -> DataFrame:
    from driftwatch.operators import signals

    return signals.resample(_readings(spark, folder), 60)


def signal_features(spark: SparkSession, folder: str) -> DataFrame:
    from driftwatch.operators import signals

    return signals.signal_features(_readings(spark, folder))


def typed_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    from driftwatch.operators import signals

    return signals.typed_anomalies(_readings(spark, folder))


# Assets and maintenance ----------------------------------------------------------


def _assets(spark: SparkSession, folder: str) -> DataFrame:
    from driftwatch.sources import assets

    return assets.clean_assets(read_table(spark, folder, "asset_readings"))


def ingest_asset_readings(spark: SparkSession, folder: str) -> DataFrame:
    from driftwatch.sources import assets

    root = run_folder(spark, "assets")
    return assets.ingest_asset_readings(
        read_table(spark, folder, "asset_readings"), root + "/asset_readings", root + "/asset_rejects", "append"
    )


def query_timeseries(spark: SparkSession, folder: str) -> DataFrame:
    from driftwatch.sources import assets

    parsed, _ = assets.parse_asset_readings(read_table(spark, folder, "asset_readings"))
    return assets.query_timeseries(
        parsed, " AST-HQ-0001 ", datetime(2026, 3, 3), datetime(2026, 3, 3, 23, 59), ["timestamp", "vibration_mm_s"]
    )


def asset_health(spark: SparkSession, folder: str) -> DataFrame:
    from driftwatch.operators import maintenance

    return maintenance.asset_health(_assets(spark, folder), read_table(spark, folder, "asset_meta"))


def remaining_life(spark: SparkSession, folder: str) -> DataFrame:
    from driftwatch.operators import maintenance

    return maintenance.remaining_life(_assets(spark, folder), read_table(spark, folder, "service_plans"),
                                      datetime(2026, 3, 9), 7.1)


def maintenance_dates(spark: SparkSession, folder: str) -> DataFrame:
    from datetime import date

    from driftwatch.operators import maintenance

    plans = read_table(spark, folder, "service_plans")
    life = maintenance.remaining_life(_assets(spark, folder), plans, datetime(2026, 3, 9), 7.1)
    return maintenance.maintenance_dates(life, plans, date(2026, 3, 9))


def draft_work_orders(spark: SparkSession, folder: str) -> DataFrame:
    """One work order per asset for the services due on 9 March, stored as a table."""
    from datetime import date

    from driftwatch.operators import maintenance

    orders = maintenance.draft_work_orders(
        maintenance_dates(spark, folder), read_table(spark, folder, "service_plans"), asset_health(spark, folder), date(2026, 3, 9)
    )
    return materialize(orders)


def inventory_shortfall(spark: SparkSession, folder: str) -> DataFrame:
    from driftwatch.operators import maintenance

    return maintenance.inventory_shortfall(read_table(spark, folder, "part_reservations"),
                                           read_table(spark, folder, "part_stock"))


def purchase_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Parts to order for all task lists together."""
    from driftwatch.operators import maintenance

    return maintenance.purchase_requests(read_table(spark, folder, "part_reservations"), read_table(spark, folder, "part_stock"))


# Text -----------------------------------------------------------------------


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    from driftwatch.functions import text

    return text.clean_text(read_table(spark, folder, "assistant_replies"))


def trim_to_sentence(spark: SparkSession, folder: str) -> DataFrame:
    from driftwatch.functions import text

    return text.trim_to_sentence(read_table(spark, folder, "assistant_replies"))


def token_budget(spark: SparkSession, folder: str) -> DataFrame:
    from driftwatch.functions import text

    return text.token_budget(read_table(spark, folder, "assistant_replies"))


def exact_token_budget(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """As ``token_budget``, counted by a tokenizer file; by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    from driftwatch.functions import text

    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return text.token_budget(read_table(spark, folder, "assistant_replies"), tokenizer=tokenizer)


def keyword_filter(spark: SparkSession, folder: str) -> DataFrame:
    from driftwatch.functions import text

    return text.keyword_filter(read_table(spark, folder, "assistant_replies"), "vent")


# Incremental and streaming ----------------------------------------------------


def incremental_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Daily increments from 2026-03-02 to 2026-03-09 with a fresh state folder."""
    from datetime import timedelta

    from driftwatch.plans import increments

    marks = [datetime(2026, 3, 2) + timedelta(days=i) for i in range(8)]
    return increments.run_incremental(_readings(spark, folder), run_folder(spark, "incremental"), marks, 100, CFG)


def streaming_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly buckets kept from the readings stream (12 hour watermark)."""
    from driftwatch.session import ship_package
    from driftwatch.streaming import jobs as streams

    ship_package(spark)
    return streams.streaming_resample(spark, f"{folder}/sensor_readings.parquet", run_folder(spark, "stream-resample"))


def streaming_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Scored windows kept from the readings stream with per-device carry state."""
    from driftwatch.session import ship_package
    from driftwatch.streaming import jobs as streams

    ship_package(spark)
    return streams.streaming_scoring(spark, f"{folder}/sensor_readings.parquet", run_folder(spark, "stream-scoring"), CFG)


# Sequence autoencoders -------------------------------------------------------------


def _store(spark: SparkSession, folder: str, kind: str):
    """The models of a data folder, under the shared checkpoint folder."""
    from hashlib import sha256

    from driftwatch.model.store import ModelStore
    from driftwatch.session import checkpoint_root

    return ModelStore(spark, f"{checkpoint_root(spark)}/models/{kind}-{sha256(folder.encode()).hexdigest()[:16]}")


def _global(spark: SparkSession, folder: str):
    """The global autoencoder in service; the first job that needs it trains it."""
    from driftwatch.model import service

    store = _store(spark, folder, "global")
    return store.load() or service.train_global(store, _readings(spark, folder), CFG)


def _by_device(spark: SparkSession, folder: str):
    """The device-aware model in service; the first job that needs it trains it."""
    from driftwatch.model import service

    store = _store(spark, folder, "device")
    return store.load() or service.train_device_aware(store, _readings(spark, folder), CFG)


def training_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per-epoch losses of the stored global autoencoder."""
    return _global(spark, folder).table("history").orderBy("epoch")


def train_global_model(spark: SparkSession, folder: str) -> DataFrame:
    """The stored parts of the global autoencoder with their rows, and its threshold."""
    stored = _global(spark, folder)
    out = None
    for name in ("weights", "scaler", "features", "threshold", "history"):
        part = stored.table(name).select(F.lit(name).alias("part")).groupBy("part").agg(F.count(F.lit(1)).alias("rows"))
        out = part if out is None else out.unionByName(part)
    return with_row(out, stored.table("threshold"))


def reconstruct_global(spark: SparkSession, folder: str) -> DataFrame:
    """Every window through the stored global autoencoder."""
    from driftwatch.model import service

    return service.reconstruct(_global(spark, folder), _readings(spark, folder), CFG, with_values=True).select(
        "sequence_index", "compressor_id", "window_number", "reconstruction", "reconstruction_error")


def score_batch_global(spark: SparkSession, folder: str) -> DataFrame:
    """Windows scored by the stored global autoencoder against the batch's own
    95th percentile; all result tables are stored under one batch id."""
    from driftwatch.model import service

    scored = service.score(_global(spark, folder), _readings(spark, folder), CFG, stored_threshold=False)
    return _score_and_store(spark, materialize(scored), "global")


def periodic_retraining(spark: SparkSession, folder: str) -> DataFrame:
    """The global autoencoder retrained for each day from 4 to 8 March and promoted where it does better."""
    from datetime import date

    from driftwatch.model import service
    from driftwatch.model.store import ModelStore
    from driftwatch.model.train import TrainConfig

    days = [date(2026, 3, d) for d in range(4, 9)]
    # Each candidate continues from the weights in service, so it settles within a few epochs. It trains on all
    # earlier windows: the next day is its test, so none are held back.
    daily = TrainConfig(epochs=20, patience=3, train_share=1.0)
    store = ModelStore(spark, run_folder(spark, "retraining"))
    return service.retrain_daily(store, _readings(spark, folder), days, CFG, daily)


def train_device_aware_model(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's code, threshold and training windows in the stored device-aware model."""
    return _by_device(spark, folder).devices().select("compressor_id", "code", "threshold", "windows")


def reconstruct_routed(spark: SparkSession, folder: str) -> DataFrame:
    """Each window of a known device through its own decoder."""
    from driftwatch.model import service

    return service.reconstruct(_by_device(spark, folder), _readings(spark, folder), CFG, with_values=True).select(
        "sequence_index", "compressor_id", "code", "window_number", "reconstruction", "reconstruction_error")


def score_batch_device_aware(spark: SparkSession, folder: str) -> DataFrame:
    """Known devices' windows scored by their stored decoders and thresholds;
    all result tables are stored under one batch id."""
    from driftwatch.model import service

    scored = service.score(_by_device(spark, folder), _readings(spark, folder), CFG)
    return _score_and_store(spark, materialize(scored), "device-aware")


def add_device(spark: SparkSession, folder: str) -> DataFrame:
    """Decoders and thresholds for devices that the stored model doesn't know, from their first 1,000 windows.

    From then on the model in service scores these devices too. Returns every device added so far.
    """
    from driftwatch.model import service

    stored = _by_device(spark, folder)
    service.add_devices(_store(spark, folder, "device"), service.baseline_windows(stored, _readings(spark, folder), CFG, 1000))
    return _by_device(spark, folder).devices().where("added").select("compressor_id", "code", "threshold", "windows")


def scheduled_fleet_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Four daily runs from 5 March on, each scored by the stored network, with decoders for devices new to it."""
    from datetime import timedelta

    from driftwatch.model.train import TrainConfig
    from driftwatch.plans import fleet

    marks = [CFG.cutoff + timedelta(days=i) for i in range(1, 5)]
    return fleet.score_fleet(_readings(spark, folder), run_folder(spark, "fleet"), marks, CFG, TrainConfig(epochs=20, patience=5))


# Search -----------------------------------------------------------------------------


def hybrid_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best manual passages for each search of the fixed list."""
    from driftwatch.operators import search

    return search.hybrid_search(read_table(spark, folder, "manual_chunks"), read_table(spark, folder, "search_queries"))
