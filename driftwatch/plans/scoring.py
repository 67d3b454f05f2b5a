"""Batch scoring of compressor readings.

readings -> align (fail on a missing feature) -> drop null ids -> NaN to null
-> impute with the batch mean -> scaler fitted on rows before the cutoff ->
ordinals per device -> sliding windows -> reconstruction errors -> thresholds
-> points -> run counts -> triggers.

The stand-in reconstructor predicts each feature's training mean, which is 0
after scaling, so the window errors are sliding-frame means of squared scaled
values and never leave the JVM. A trained network replaces only the error
step (see ``driftwatch.model.train``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.functions.times import ntz
from driftwatch.functions.rows import with_row
from driftwatch.operators import detect, prepare, series
from driftwatch.session import keep, materialize
from driftwatch.spec import SENSOR_FEATURES, SeriesSpec

DEFAULT_CUTOFF = datetime(2026, 3, 5)


@dataclass(frozen=True)
class ScoringConfig:
    cutoff: datetime = DEFAULT_CUTOFF
    k: int = 3
    batch_percentile: float = 0.95
    spec: SeriesSpec = SeriesSpec()


def raw_order(spec: SeriesSpec) -> list[Column]:
    """Time, then the raw feature values in column order, nulls first."""
    return [F.col(spec.time)] + [F.col(f"_raw_{f}").asc_nulls_first() for f in spec.features]


def clean_readings(readings: DataFrame, spec: SeriesSpec = SeriesSpec(), keep_null_ids: bool = False) -> DataFrame:
    """Model columns in order, NaN as null, raw copies kept for row ordering."""
    df = prepare.align_features(readings, spec.features, "error", keep=(spec.time, spec.device))
    if not keep_null_ids:
        df = df.where(F.col(spec.device).isNotNull())
    df = prepare.nan_to_null(df, spec.features)
    return df.withColumns({f"_raw_{f}": F.col(f) for f in spec.features})


def fitted_scaler(clean: DataFrame, cfg: ScoringConfig) -> tuple[DataFrame, DataFrame]:
    """Impute with the batch mean, then fit the scaler on rows before the cutoff.

    Both statistics come from one aggregation pass (see
    ``prepare.batch_mean_and_scaler``), then one broadcast row is applied.
    """
    spec = cfg.spec
    stats = prepare.batch_mean_and_scaler(clean, spec.features, F.col(spec.time) < ntz(cfg.cutoff))
    imputed = with_row(clean, stats).withColumns(
        {f: F.coalesce(F.col(f), F.col(f"mean_{f}")) for f in spec.features}
    )
    return imputed, prepare.scaler_from_row(stats, spec.features)


def scaled_readings(readings: DataFrame, cfg: ScoringConfig = ScoringConfig(), keep_null_ids: bool = False):
    """Rows ready for windowing, plus the fitted scaler (long form)."""
    spec = cfg.spec
    clean = clean_readings(readings, spec, keep_null_ids)
    imputed, scaler = fitted_scaler(clean, cfg)
    scaled = imputed.withColumns(
        {
            f: F.coalesce((F.col(f) - F.col(f"fit_mean_{f}")) / F.col(f"fit_scale_{f}"), F.lit(0.0))
            for f in spec.features
        }
    )
    drop = [f"{p}_{f}" for f in spec.features for p in ("mean", "fit_mean", "fit_scale")]
    return scaled.drop(*drop), scaler


def scale_with(clean: DataFrame, stats: DataFrame, spec: SeriesSpec) -> DataFrame:
    """``clean`` rows imputed and scaled by statistics fitted before (one row, see ``prepare.batch_mean_and_scaler``)."""
    cols = {}
    for f in spec.features:
        filled = F.coalesce(F.col(f), F.col(f"mean_{f}"))
        cols[f] = F.coalesce((filled - F.col(f"fit_mean_{f}")) / F.col(f"fit_scale_{f}"), F.lit(0.0))
    drop = [f"{p}_{f}" for f in spec.features for p in ("mean", "fit_mean", "fit_scale")]
    return with_row(clean, stats).withColumns(cols).drop(*drop)


def ordered(scaled: DataFrame, cfg: ScoringConfig = ScoringConfig(), keyed: bool = True) -> series.OrderedSeries:
    return series.order_series(scaled, cfg.spec, raw_order(cfg.spec), keyed=keyed)


def ordered_readings(clean: DataFrame, stats: DataFrame, cfg: ScoringConfig = ScoringConfig()) -> series.OrderedSeries:
    """``clean`` rows in order, imputed and scaled by ``stats``.

    They are scaled after they were put in order, so only raw values are shuffled for that: half as
    many columns, and shorter numbers.
    """
    spec = cfg.spec
    order = [F.col(spec.time)] + [F.col(f).asc_nulls_first() for f in spec.features]
    s = series.order_series(clean.drop(*[f"_raw_{f}" for f in spec.features]), spec, order)
    return replace(s, rows=scale_with(s.rows, stats, spec))


def baseline_error_windows(s: series.OrderedSeries, with_values: bool = False) -> DataFrame:
    """Windows with the stand-in reconstruction errors (and optionally values)."""
    spec = s.spec
    exprs = series.squared_mean_exprs(spec.features)
    if with_values:
        exprs["_steps"] = series.values_expr(spec.features)
    w = series.window_rows(s, exprs)
    total = sum((F.col(c) for c in spec.error_columns), F.lit(0.0))
    w = w.withColumn("reconstruction_error", total / F.lit(len(spec.features)))
    if with_values:
        w = w.withColumn("values", F.flatten("_steps")).drop("_steps")
    return w


def device_thresholds(windows: DataFrame, cfg: ScoringConfig) -> DataFrame:
    return detect.threshold_per_device(windows, cfg.cutoff, cfg.spec.device)


def score_windows(
    windows: DataFrame,
    s: series.OrderedSeries,
    cfg: ScoringConfig = ScoringConfig(),
    thresholds: DataFrame | None = None,
    global_threshold: bool = False,
    reread: bool = False,
) -> DataFrame:
    """Thresholds, flags, run counts and the causal trigger over error windows.

    With ``reread``, for a result that is read more than once, the tables with a row per device or
    chunk are written once. The windows themselves are not.
    """
    dev = cfg.spec.device
    if "sequence_index" not in windows.columns:
        windows = series.add_sequence_index(windows, s)
    fallback = detect.batch_percentile(windows, cfg.batch_percentile)
    if reread:
        fallback = materialize(fallback)
    if global_threshold:
        empty = windows.select(dev).where(F.lit(False)).withColumn("threshold", F.lit(None).cast("double"))
        out = detect.attach_thresholds(windows, empty, fallback, dev)
    else:
        if thresholds is None:
            thresholds = device_thresholds(windows, cfg)
        if reread:
            thresholds = materialize(thresholds)
        out = detect.attach_thresholds(windows, thresholds, fallback, dev)
    out = detect.flag_points(out)
    out = detect.consecutive_count(out, dev, reread=reread)
    return detect.trigger_causal(out, cfg.k)


SCORED_COLUMNS = [
    "sequence_index",
    "compressor_id",
    "start_datetime",
    "end_datetime",
    "reconstruction_error",
    *[f"error_{f}" for f in SENSOR_FEATURES],
    "threshold",
    "is_anomaly_point",
    "anomaly_score",
    "consecutive_count",
    "triggered_anomaly",
]


def scored_columns(spec: SeriesSpec) -> list[str]:
    return [
        "sequence_index",
        spec.device,
        "start_datetime",
        "end_datetime",
        "reconstruction_error",
        *spec.error_columns,
        "threshold",
        "is_anomaly_point",
        "anomaly_score",
        "consecutive_count",
        "triggered_anomaly",
    ]


def no_windows(spark: SparkSession, columns: Sequence[str], device: str = "compressor_id") -> DataFrame:
    """An empty frame of scored windows with the types that ``columns`` have in a full one."""
    types = {device: "string", **dict.fromkeys(("start_datetime", "end_datetime"), "timestamp_ntz")}
    types |= dict.fromkeys(("sequence_index", "window_number", "consecutive_count"), "bigint")
    types |= dict.fromkeys(("is_anomaly_point", "triggered_anomaly", "decoder_added"), "boolean")
    return spark.createDataFrame([], ", ".join(f"`{c}` {types.get(c, 'double')}" for c in columns))


def ordered_batch(
    readings: DataFrame, cfg: ScoringConfig = ScoringConfig(), stats: DataFrame | None = None
) -> series.OrderedSeries:
    """A batch's rows in order, scaled by statistics of the batch itself (``stats``, if they are known already)."""
    clean = clean_readings(readings, cfg.spec)
    if stats is None:
        stats = prepare.batch_mean_and_scaler(clean, cfg.spec.features, F.col(cfg.spec.time) < ntz(cfg.cutoff))
    return ordered_readings(clean, stats, cfg)


def indexed_baseline_windows(readings: DataFrame, cfg: ScoringConfig = ScoringConfig(), stats: DataFrame | None = None):
    """Error windows with their sequence index, computed once because thresholds, the batch
    percentile and run counts all read them. They stay dealt out by chunk, as run counts need them."""
    s = ordered_batch(readings, cfg, stats)
    windows = series.add_sequence_index(baseline_error_windows(s), s)
    return keep(windows), s


def score_baseline_full(
    readings: DataFrame, cfg: ScoringConfig = ScoringConfig(), global_threshold: bool = False, reread: bool = False
) -> DataFrame:
    """Scored windows keeping the chunk and window number columns."""
    windows, s = indexed_baseline_windows(readings, cfg)
    return score_windows(windows, s, cfg, global_threshold=global_threshold, reread=reread)


def score_baseline(readings: DataFrame, cfg: ScoringConfig = ScoringConfig(), global_threshold: bool = False) -> DataFrame:
    """Scored windows of a batch under the stand-in reconstructor."""
    return score_baseline_full(readings, cfg, global_threshold).select(*scored_columns(cfg.spec))


def baseline_bundle(readings: DataFrame, cfg: ScoringConfig = ScoringConfig()) -> dict[str, DataFrame]:
    """The stand-in model bundle: scaler, device codes with thresholds, and the
    settings that scoring needs."""
    spec = cfg.spec
    clean = clean_readings(readings, spec)
    _, scaler = fitted_scaler(clean, cfg)
    windows, _ = indexed_baseline_windows(readings, cfg)
    thresholds = device_thresholds(windows, cfg).select(spec.device, "threshold")
    codes = prepare.encode_devices(clean, spec.device)
    devices = codes.join(thresholds, on=spec.device, how="left")
    spark = readings.sparkSession
    settings = spark.createDataFrame(
        [("sequence_length", str(spec.length)), ("consecutive_threshold", str(cfg.k)),
         ("train_end", cfg.cutoff.isoformat()), ("features", ",".join(spec.features))],
        "key string, value string",
    )
    return {"scaler": scaler, "devices": devices, "settings": settings}


def bundle_rows(parts: dict[str, DataFrame], device: str = "compressor_id") -> DataFrame:
    """Scaler and device parts of a bundle as one long frame."""
    sc = parts["scaler"].select(
        F.lit("scaler").alias("part"), F.col("position").cast("int"), F.col("feature").alias("name"),
        F.col("mean").cast("double"), F.col("scale").cast("double"),
        F.lit(None).cast("int").alias("code"), F.lit(None).cast("double").alias("threshold"),
    )
    dv = parts["devices"].select(
        F.lit("device").alias("part"), F.lit(None).cast("int").alias("position"), F.col(device).alias("name"),
        F.lit(None).cast("double").alias("mean"), F.lit(None).cast("double").alias("scale"),
        F.col("code").cast("int"), F.col("threshold").cast("double"),
    )
    return sc.unionByName(dv)


def baseline_bundle_roundtrip(readings: DataFrame, folder: str, cfg: ScoringConfig = ScoringConfig()) -> DataFrame:
    """Fit, save each part as a table, reload, and return the reloaded rows."""
    from driftwatch.sources.sinks import load_bundle, save_bundle

    parts = baseline_bundle(readings, cfg)
    save_bundle(parts, folder)
    loaded = load_bundle(readings.sparkSession, folder, list(parts))
    return bundle_rows(loaded, cfg.spec.device)
