"""Feature preparation: clean, select, align, impute, scale and encode devices.

Statistics are one-row (or one-row-per-feature) aggregates; they are joined
back with an explicit broadcast, which is safe because their size is bounded
by the feature count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwatch.functions.times import ntz
from driftwatch.functions.rows import with_row
from driftwatch.spec import SENSOR_FEATURES


def nan_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Turn NaN into null, so Spark treats it as missing like pandas does."""
    return df.withColumns({c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in columns})


def conform_columns(df: DataFrame, run_time) -> DataFrame:
    """Canonical ``event_time`` and ``compressor_id`` from candidate names.

    Time is the first present of ``timestamp``, ``datetime`` and
    ``end_timestamp``, else ``run_time``; the device is ``compressor_id``,
    else ``CompressorID``, else the text ``Unknown``. Other columns pass.
    """
    cols = df.columns
    time_src = next((c for c in ("timestamp", "datetime", "end_timestamp") if c in cols), None)
    dev_src = next((c for c in ("compressor_id", "CompressorID") if c in cols), None)
    time_col = F.col(time_src).cast("timestamp_ntz") if time_src else ntz(run_time)
    dev_col = F.col(dev_src).cast("string") if dev_src else F.lit("Unknown")
    rest = [c for c in cols if c not in {time_src, dev_src, "event_time"}]
    return df.select(time_col.alias("event_time"), dev_col.alias("compressor_id"), *rest)


def select_features(df: DataFrame, device: str = "compressor_id") -> list[str]:
    """Every numeric column except the device id, in table order."""
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name != device
    ]


def select_features_frame(spark: SparkSession, df: DataFrame, device: str = "compressor_id") -> DataFrame:
    names = select_features(df, device)
    return spark.createDataFrame(
        [(i, n) for i, n in enumerate(names)], "position int, feature string"
    )


def align_features(
    df: DataFrame,
    features: Sequence[str] = SENSOR_FEATURES,
    missing: str = "error",
    keep: Sequence[str] = ("datetime", "compressor_id"),
) -> DataFrame:
    """Put features in model order; an absent one raises or becomes raw 0.0."""
    if missing not in ("error", "zero"):
        raise ValueError("missing must be 'error' or 'zero'")
    absent = [f for f in features if f not in df.columns]
    if absent and missing == "error":
        raise ValueError(f"missing feature columns: {absent}")
    cols = [F.col(k) for k in keep]
    for f in features:
        cols.append(F.col(f).cast("double").alias(f) if f in df.columns else F.lit(0.0).alias(f))
    return df.select(*cols)


def column_means(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row: the mean of each feature over its non-null values."""
    return df.agg(*[F.avg(f).alias(f"mean_{f}") for f in features])


def impute_with(df: DataFrame, means: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fill nulls from a one-row frame of means (broadcast; one row)."""
    joined = with_row(df, means)
    return joined.withColumns(
        {f: F.coalesce(F.col(f), F.col(f"mean_{f}")) for f in features}
    ).drop(*[f"mean_{f}" for f in features])


def impute_mean(df: DataFrame, features: Sequence[str] = SENSOR_FEATURES) -> DataFrame:
    """Fill null and NaN features with the column mean over the whole frame."""
    clean = nan_to_null(df, features)
    return impute_with(clean, column_means(clean, features), features)


def fit_scaler(df: DataFrame, features: Sequence[str] = SENSOR_FEATURES) -> DataFrame:
    """Per feature: position, name, mean and population std (1 when 0 or null).

    One partial aggregate per partition, then a single one-row merge.
    """
    stats = df.agg(
        *[F.avg(f).alias(f"m{i}") for i, f in enumerate(features)],
        *[F.stddev_pop(f).alias(f"s{i}") for i, f in enumerate(features)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(f).alias("feature"),
                F.col(f"m{i}").alias("mean"),
                F.when((F.col(f"s{i}").isNull()) | (F.col(f"s{i}") == 0), F.lit(1.0))
                .otherwise(F.col(f"s{i}"))
                .alias("scale"),
            )
            for i, f in enumerate(features)
        ]
    )
    return stats.select(F.inline(rows))


def batch_mean_and_scaler(df: DataFrame, features: Sequence[str], train: Column) -> DataFrame:
    """One row: each feature's batch mean, and the scaler fitted on the
    ``train`` rows after nulls were filled with that batch mean.

    The filled training column is two groups: its ``c`` non-null values (mean
    ``m``, population variance ``v``) and ``n - c`` copies of the batch mean
    ``M``. Chan's merge of the two groups gives the mean and population std of
    the filled column exactly and stably, so one pass suffices:
    ``mean = (c*m + (n-c)*M) / n`` and
    ``var = (c*v + (m - M)^2 * c * (n-c) / n) / n``.
    Columns: ``mean_<f>``, ``fit_mean_<f>``, ``fit_scale_<f>``.
    """
    aggs = [F.count(F.when(train, F.lit(1))).alias("_n")]
    for i, f in enumerate(features):
        x = F.col(f)
        xt = F.when(train, x)
        aggs += [
            F.avg(x).alias(f"mean_{f}"),
            F.count(xt).alias(f"_c{i}"),
            F.avg(xt).alias(f"_m{i}"),
            F.var_pop(xt).alias(f"_v{i}"),
        ]
    raw = df.agg(*aggs)
    cols = []
    n = F.col("_n").cast("double")
    for i, f in enumerate(features):
        c = F.col(f"_c{i}").cast("double")
        m = F.col(f"_m{i}")
        big_m = F.col(f"mean_{f}")
        m0 = F.coalesce(m, F.lit(0.0))
        v0 = F.coalesce(F.col(f"_v{i}"), F.lit(0.0))
        mean = F.when(c == n, m).otherwise((c * m0 + (n - c) * big_m) / n)
        var = F.when(c == n, F.col(f"_v{i}")).otherwise(
            (c * v0 + (m0 - big_m) * (m0 - big_m) * c * (n - c) / n) / n
        )
        std = F.sqrt(var)
        cols += [
            big_m.alias(f"mean_{f}"),
            F.when(n > 0, mean).alias(f"fit_mean_{f}"),
            F.when(std.isNull() | (std == 0), F.lit(1.0)).otherwise(std).alias(f"fit_scale_{f}"),
        ]
    return raw.select(*cols)


def scaler_from_row(stats: DataFrame, features: Sequence[str]) -> DataFrame:
    """The long scaler form (position, feature, mean, scale) of a fitted row."""
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(f).alias("feature"),
                F.col(f"fit_mean_{f}").alias("mean"),
                F.col(f"fit_scale_{f}").alias("scale"),
            )
            for i, f in enumerate(features)
        ]
    )
    return stats.select(F.inline(rows))


def scaler_row(scaler: DataFrame, features: Sequence[str]) -> DataFrame:
    """Pivot a long scaler (feature, mean, scale) into one wide row."""
    aggs = []
    for f in features:
        aggs.append(F.max(F.when(F.col("feature") == f, F.col("mean"))).alias(f"mean_{f}"))
        aggs.append(F.max(F.when(F.col("feature") == f, F.col("scale"))).alias(f"scale_{f}"))
    return scaler.agg(*aggs)


def apply_scaler(df: DataFrame, scaler: DataFrame, features: Sequence[str] = SENSOR_FEATURES) -> DataFrame:
    """``(x - mean) / scale``; a null mean or a null value scales to 0."""
    joined = with_row(df, scaler_row(scaler, features))
    out = joined.withColumns(
        {
            f: F.coalesce((F.col(f) - F.col(f"mean_{f}")) / F.col(f"scale_{f}"), F.lit(0.0))
            for f in features
        }
    )
    return out.drop(*[f"mean_{f}" for f in features], *[f"scale_{f}" for f in features])


def encode_devices(df: DataFrame, device: str = "compressor_id") -> DataFrame:
    """Code each distinct non-null device by its 0-based rank in code-point order.

    The distinct set has one row per device; the rank is a global window over
    that small table only.
    """
    devices = df.select(device).where(F.col(device).isNotNull()).distinct()
    w = Window.orderBy(F.col(device).cast("binary"))
    return devices.select(device, (F.row_number().over(w) - 1).cast("int").alias("code"))


def one_hot_devices(
    df: DataFrame, codes: DataFrame, vocabulary_size: int, device: str = "compressor_id"
) -> DataFrame:
    """Replace the device column by a 0/1 indicator array over a saved vocabulary."""
    joined = df.join(codes.select(device, "code"), on=device, how="left")
    ind = F.transform(
        F.sequence(F.lit(0), F.lit(vocabulary_size - 1)),
        lambda i: F.when(i == F.col("code"), F.lit(1.0)).otherwise(F.lit(0.0)),
    ) if vocabulary_size > 0 else F.array().cast("array<double>")
    return joined.withColumn("compressor_id_indicators", ind).drop(device, "code")


def known_devices(df: DataFrame, cutoff, device: str = "compressor_id", time: str = "datetime") -> DataFrame:
    """Devices with at least one reading before ``cutoff`` (the fit period)."""
    return (
        df.where((F.col(time) < ntz(cutoff)) & F.col(device).isNotNull())
        .select(device)
        .distinct()
    )


def keep_known_devices(df: DataFrame, known: DataFrame, device: str = "compressor_id") -> DataFrame:
    """Rows of devices the model knows (a left-semi join on the exact id).

    Raises when no row remains; the emptiness check reads at most one row.
    """
    out = df.join(known.select(device), on=device, how="left_semi")
    if out.isEmpty():
        raise ValueError("no readings of known devices remain")
    return out


def unknown_devices(df: DataFrame, known: DataFrame, device: str = "compressor_id") -> DataFrame:
    """Distinct non-null devices of a batch that the model does not know."""
    present = df.select(device).where(F.col(device).isNotNull()).distinct()
    return present.join(known.select(device), on=device, how="left_anti")
