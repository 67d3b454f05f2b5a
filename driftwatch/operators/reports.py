"""Reports over scored windows: run summaries, per-device and per-feature
statistics, feature contributions and error profiles.

Every report is a grouped aggregate (partial aggregation before the shuffle);
medians and percentiles use ``exact_percentiles``, which never gathers a whole
group into one task. Per-feature reports unpivot the ``error_<f>`` columns
into a long (feature, error) form so one aggregate handles all features.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.functions.times import ntz
from driftwatch.functions.rows import with_row
from driftwatch.operators.stats import exact_percentiles


def _left_one_row(left: DataFrame, right: DataFrame) -> DataFrame:
    """Attach a frame of at most one row to a one-row frame, keeping ``left``
    when ``right`` is empty."""
    return with_row(left, right)


def _pct(part: str, whole: str):
    return F.when(F.col(whole) > 0, F.lit(100.0) * F.col(part) / F.col(whole))


def detection_summary(scored: DataFrame) -> DataFrame:
    """One row: counts and rates of points and triggers, error and score
    statistics, and the span of triggered window ends."""
    base = scored.agg(
        F.count(F.lit(1)).alias("windows"),
        F.count(F.when(F.col("is_anomaly_point"), 1)).alias("points"),
        F.count(F.when(F.col("triggered_anomaly"), 1)).alias("triggered"),
        F.avg("reconstruction_error").alias("error_mean"),
        F.stddev_samp("reconstruction_error").alias("error_std"),
        F.min("reconstruction_error").alias("error_min"),
        F.max("reconstruction_error").alias("error_max"),
        F.avg("anomaly_score").alias("score_mean"),
        F.max("anomaly_score").alias("score_max"),
        F.min(F.when(F.col("triggered_anomaly"), F.col("end_datetime"))).alias("first_triggered"),
        F.max(F.when(F.col("triggered_anomaly"), F.col("end_datetime"))).alias("last_triggered"),
    )
    err_med = exact_percentiles(scored, "reconstruction_error", {"error_median": 0.5})
    score_med = exact_percentiles(scored, "anomaly_score", {"score_median": 0.5})
    out = _left_one_row(_left_one_row(base, err_med), score_med)
    return out.select(
        "windows",
        "points",
        _pct("points", "windows").alias("point_pct"),
        "triggered",
        _pct("triggered", "windows").alias("triggered_pct"),
        "error_mean",
        "error_median",
        "error_std",
        "error_min",
        "error_max",
        "score_mean",
        "score_median",
        "score_max",
        "first_triggered",
        "last_triggered",
    )


def batch_summary(
    scored: DataFrame, batch_id: str, sequence_length: int = 10, device: str = "compressor_id"
) -> DataFrame:
    """One row per batch: size, triggered count and rate, error and score
    levels, time span, devices, settings and the thresholds in use.

    ``per_compressor_thresholds`` is a JSON object built from one row per
    device (the per-device table is small; its size is the device count).
    """
    per_dev = scored.groupBy(device).agg(F.first("threshold", ignorenulls=True).alias("t")).where(
        F.col(device).isNotNull()
    )
    thr_json = per_dev.agg(
        F.when(
            F.count(F.lit(1)) > 0,
            F.to_json(F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col(device), F.col("t")))))),
        ).alias("per_compressor_thresholds")
    )
    base = scored.agg(
        F.count(F.lit(1)).alias("total_sequences"),
        F.count(F.when(F.col("triggered_anomaly"), 1)).alias("anomalies_detected"),
        F.avg("reconstruction_error").alias("avg_reconstruction_error"),
        F.max("reconstruction_error").alias("max_reconstruction_error"),
        F.coalesce(F.avg(F.when(F.col("triggered_anomaly"), F.col("anomaly_score"))), F.lit(0.0)).alias(
            "avg_anomaly_score"
        ),
        F.min("start_datetime").alias("data_start_time"),
        F.max("end_datetime").alias("data_end_time"),
        F.countDistinct(device).alias("unique_compressors"),
        F.avg("threshold").alias("threshold"),
    )
    out = with_row(base, thr_json)
    return out.select(
        F.lit(batch_id).alias("batch_id"),
        "total_sequences",
        "anomalies_detected",
        F.when(
            F.col("total_sequences") > 0, F.lit(100.0) * F.col("anomalies_detected") / F.col("total_sequences")
        )
        .otherwise(F.lit(0.0))
        .alias("anomaly_rate"),
        "avg_reconstruction_error",
        "max_reconstruction_error",
        "avg_anomaly_score",
        "data_start_time",
        "data_end_time",
        "unique_compressors",
        F.lit(sequence_length).cast("int").alias("sequence_length"),
        "threshold",
        "per_compressor_thresholds",
    )


def device_batch_summary(scored: DataFrame, device: str = "compressor_id") -> DataFrame:
    """Per device: windows, triggered count and rate, error levels and the
    threshold of its first window."""
    g = scored.groupBy(device).agg(
        F.count(F.lit(1)).alias("total_sequences"),
        F.count(F.when(F.col("triggered_anomaly"), 1)).alias("anomalies_detected"),
        F.avg("reconstruction_error").alias("avg_reconstruction_error"),
        F.max("reconstruction_error").alias("max_reconstruction_error"),
        F.min_by("threshold", "sequence_index").alias("threshold"),
    )
    return g.select(
        device,
        "total_sequences",
        "anomalies_detected",
        _pct("anomalies_detected", "total_sequences").alias("anomaly_rate"),
        "avg_reconstruction_error",
        "max_reconstruction_error",
        "threshold",
    )


def device_report(scored: DataFrame, device: str = "compressor_id") -> DataFrame:
    """Per non-null device: windows, points, triggers, rates and error and
    score levels over all its windows."""
    g = (
        scored.where(F.col(device).isNotNull())
        .groupBy(device)
        .agg(
            F.count(F.lit(1)).alias("windows"),
            F.count(F.when(F.col("is_anomaly_point"), 1)).alias("points"),
            F.count(F.when(F.col("triggered_anomaly"), 1)).alias("triggered"),
            F.avg("reconstruction_error").alias("error_mean"),
            F.max("reconstruction_error").alias("error_max"),
            F.avg("anomaly_score").alias("score_mean"),
            F.max("anomaly_score").alias("score_max"),
        )
    )
    return g.select(
        device,
        "windows",
        "points",
        "triggered",
        _pct("triggered", "windows").alias("triggered_pct"),
        _pct("points", "windows").alias("point_pct"),
        "error_mean",
        "error_max",
        "score_mean",
        "score_max",
    )


def feature_errors_long(scored: DataFrame, features: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``error_<f>`` into rows of (keep..., position, feature_name, error)."""
    entries = F.array(
        *[
            F.struct(F.lit(i).alias("position"), F.lit(f).alias("feature_name"), F.col(f"error_{f}").cast("double").alias("error"))
            for i, f in enumerate(features)
        ]
    )
    return scored.select(*keep, F.inline(entries))


def feature_statistics(scored: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature over non-null errors: mean, sample std, min, max, median,
    95th percentile and count."""
    long = feature_errors_long(scored, features).where(F.col("error").isNotNull())
    g = long.groupBy("position", "feature_name").agg(
        F.avg("error").alias("mean_error"),
        F.stddev_samp("error").alias("std_error"),
        F.min("error").alias("min_error"),
        F.max("error").alias("max_error"),
        F.count(F.lit(1)).alias("sample_count"),
    )
    pct = exact_percentiles(long, "error", {"median_error": 0.5, "p95_error": 0.95}, keys=["feature_name"])
    out = g.join(pct, on="feature_name", how="left")
    return out.orderBy("position").select(
        "feature_name", "mean_error", "std_error", "min_error", "max_error", "median_error", "p95_error", "sample_count"
    )


def device_feature_statistics(scored: DataFrame, features: Sequence[str], device: str = "compressor_id") -> DataFrame:
    """Per device and feature over non-null errors: mean, sample std, max,
    95th percentile and count."""
    long = feature_errors_long(scored, features, keep=[device]).where(F.col("error").isNotNull())
    g = long.groupBy(device, "position", "feature_name").agg(
        F.avg("error").alias("mean_error"),
        F.stddev_samp("error").alias("std_error"),
        F.max("error").alias("max_error"),
        F.count(F.lit(1)).alias("sample_count"),
    )
    pct = exact_percentiles(long, "error", {"p95_error": 0.95}, keys=[device, "feature_name"])
    out = g.join(pct, on=[device, "feature_name"], how="left")
    return out.select(device, "feature_name", "mean_error", "std_error", "max_error", "p95_error", "sample_count")


def _contribution_long(g: DataFrame, features: Sequence[str], keys: Sequence[str]) -> DataFrame:
    entries = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(f).alias("feature_name"),
                F.col(f"_a{i}").alias("triggered_mean"),
                F.coalesce(F.col(f"_n{i}"), F.lit(0.0)).alias("normal_mean"),
            )
            for i, f in enumerate(features)
        ]
    )
    long = g.select(*keys, F.inline(entries))
    tot = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    long = long.withColumn("_sum_a", F.sum("triggered_mean").over(tot))
    long = long.withColumn("increase_ratio", F.col("triggered_mean") / (F.col("normal_mean") + F.lit(1e-10)))
    long = long.withColumn(
        "contribution_pct", F.when(F.col("_sum_a") != 0, F.lit(100.0) * F.col("triggered_mean") / F.col("_sum_a"))
    )
    rank_w = (Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))).orderBy(
        F.col("contribution_pct").desc_nulls_last(), F.col("position")
    )
    return long.withColumn("rank", F.row_number().over(rank_w).cast("int"))


def _contribution_aggs(features: Sequence[str]):
    trig = F.col("triggered_anomaly")
    aggs = [F.count(F.when(trig, 1)).alias("_trig")]
    for i, f in enumerate(features):
        aggs.append(F.avg(F.when(trig, F.col(f"error_{f}"))).alias(f"_a{i}"))
        aggs.append(F.avg(F.when(~trig, F.col(f"error_{f}"))).alias(f"_n{i}"))
    return aggs


def feature_contribution(scored: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank features by their mean error in triggered windows against the
    others. One aggregation pass; the ranking runs over one row per feature."""
    g = scored.agg(*_contribution_aggs(features)).where(F.col("_trig") > 0)
    long = _contribution_long(g, features, [])
    return long.orderBy("rank").select(
        "feature_name",
        "triggered_mean",
        "normal_mean",
        "increase_ratio",
        "contribution_pct",
        (F.col("contribution_pct") > F.lit(100.0 / len(features))).alias("above_average"),
        "rank",
    )


def device_feature_contribution(
    scored: DataFrame, features: Sequence[str], device: str = "compressor_id", top: int = 5
) -> DataFrame:
    """Per device with a triggered window, its ``top`` features by contribution."""
    g = scored.groupBy(device).agg(*_contribution_aggs(features)).where(F.col("_trig") > 0)
    long = _contribution_long(g, features, [device])
    return long.where(F.col("rank") <= top).select(device, "feature_name", "increase_ratio", "contribution_pct", "rank")


def training_error_profile(windows: DataFrame, train_end, error: str = "reconstruction_error") -> DataFrame:
    """Errors of windows ending before ``train_end``: count, mean, population
    std, min, max, 95th and 99th percentiles."""
    train = windows.where(F.col("end_datetime") < ntz(train_end))
    base = train.agg(
        F.count(F.lit(1)).alias("windows"),
        F.avg(error).alias("mean"),
        F.stddev_pop(error).alias("std"),
        F.min(error).alias("min"),
        F.max(error).alias("max"),
    )
    pct = exact_percentiles(train, error, {"p95": 0.95, "p99": 0.99})
    return _left_one_row(base, pct).select("windows", "mean", "std", "min", "max", "p95", "p99")


def threshold_percentile(windows: DataFrame, train_end, error: str = "reconstruction_error") -> DataFrame:
    """Two global thresholds: the 99th percentile of training-window errors and
    the 95th percentile over the whole batch."""
    train = windows.where(F.col("end_datetime") < ntz(train_end))
    p99 = exact_percentiles(train, error, {"threshold": 0.99}).select(F.lit("train_p99").alias("name"), "threshold")
    p95 = exact_percentiles(windows, error, {"threshold": 0.95}).select(F.lit("batch_p95").alias("name"), "threshold")
    return p99.unionByName(p95)


def threshold_percentile_approx(
    windows: DataFrame, device: str = "compressor_id", p: float = 0.95, accuracy: int = 1000,
    error: str = "reconstruction_error",
) -> DataFrame:
    """Per device, an approximate ``p`` percentile (rank error at most
    ``1 / accuracy`` of the device's windows) from a mergeable sketch."""
    return windows.groupBy(device).agg(
        F.count(F.lit(1)).alias("windows"),
        F.percentile_approx(error, F.lit(p), accuracy).alias("p95"),
    )


def anomalies_by_device(predictions: DataFrame, start, end, device: str = "compressor_id") -> DataFrame:
    """Stored triggered predictions with ``start <= timestamp <= end``, per
    device: count, score levels, mean threshold, first and last time."""
    rows = predictions.where(
        F.col("triggered_anomaly")
        & (F.col("timestamp") >= ntz(start))
        & (F.col("timestamp") <= ntz(end))
    )
    g = rows.groupBy(device).agg(
        F.count(F.lit(1)).alias("anomaly_count"),
        F.avg("anomaly_score").alias("avg_score"),
        F.max("anomaly_score").alias("max_score"),
        F.avg("threshold").alias("avg_threshold"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    return g.orderBy(F.col("anomaly_count").desc(), F.col(device))


def device_drift_report(scored: DataFrame, train_end: datetime, device: str = "compressor_id") -> DataFrame:
    """Per device of the latest batch: how far its mean error has moved from its
    training windows', in their standard deviations, ranked from the highest.

    Windows that end before ``train_end`` are training, the others the batch.
    Without training windows, or if all their errors are equal, there is no drift.
    """
    error, train = F.col("reconstruction_error"), F.col("end_datetime") < ntz(train_end)
    each = scored.groupBy(device).agg(
        F.count_if(train).alias("train_windows"), F.count_if(~train).alias("batch_windows"),
        F.avg(F.when(train, error)).alias("train_mean"), F.stddev_pop(F.when(train, error)).alias("train_std"),
        F.avg(F.when(~train, error)).alias("batch_mean"),
    ).where("batch_windows > 0")
    moved = each.withColumn("drift", F.when(F.col("train_std") > 0, (F.col("batch_mean") - F.col("train_mean")) / F.col("train_std")))
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("drift"), device)).cast("bigint")
    return moved.withColumn("drift_rank", F.when(F.col("drift").isNotNull(), rank))
