"""Thresholds, point flags, run counts, triggers and anomaly events.

Scored windows are partitioned by (device, chunk). Run counts are computed
inside each chunk with a window function and corrected by a carry: the last
normal window of all earlier chunks of the device, taken from a small
per-chunk summary table. No step puts a whole device into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.functions.times import ntz, ntz_micros
from driftwatch.functions.rows import with_row
from driftwatch.operators.series import CHUNK
from driftwatch.operators.stats import exact_percentiles
from driftwatch.session import materialize


def threshold_per_device(
    windows: DataFrame, train_end, device: str = "compressor_id", n_std: float = 2.0, error: str = "reconstruction_error"
) -> DataFrame:
    """Mean + ``n_std`` population std of each device's errors over windows ending before ``train_end``."""
    train = windows.where(F.col("end_datetime") < ntz(train_end))
    return train.groupBy(device).agg(
        (F.avg(error) + F.lit(n_std) * F.stddev_pop(error)).alias("threshold"),
        F.count(F.lit(1)).alias("windows"),
    )


def batch_percentile(windows: DataFrame, p: float = 0.95, error: str = "reconstruction_error") -> DataFrame:
    """One row, ``fallback``: the linear ``p`` percentile of all errors of the batch."""
    return exact_percentiles(windows, error, {"fallback": p})


def attach_thresholds(
    windows: DataFrame, thresholds: DataFrame, fallback: DataFrame, device: str = "compressor_id"
) -> DataFrame:
    """Each window gets its device's threshold, else the batch fallback.

    ``thresholds`` has one row per device and is broadcast: a shuffle by device would put all windows of a
    device into one task. ``fallback`` is one row.
    """
    t = thresholds.select(device, F.col("threshold").alias("_dev_threshold"))
    out = with_row(windows.join(F.broadcast(t), on=device, how="left"), fallback.select("fallback"))
    out = out.withColumn("from_device", F.col("_dev_threshold").isNotNull())
    out = out.withColumn("threshold", F.coalesce(F.col("_dev_threshold"), F.col("fallback")))
    return out.drop("_dev_threshold", "fallback")


def flag_points(windows: DataFrame, error: str = "reconstruction_error") -> DataFrame:
    """``is_anomaly_point = error > threshold``; ``anomaly_score = error / threshold``.

    A null error or threshold is not a point; a zero threshold gives a null score.
    """
    point = F.coalesce(F.col(error) > F.col("threshold"), F.lit(False))
    score = F.when(F.col("threshold") != 0, F.col(error) / F.col("threshold"))
    return windows.withColumn("is_anomaly_point", point).withColumn("anomaly_score", score)


def consecutive_count(
    windows: DataFrame,
    device: str = "compressor_id",
    order: str = "window_number",
    chunk: str = CHUNK,
    initial: DataFrame | None = None,
    reread: bool = False,
) -> DataFrame:
    """1-based position in the device's current run of points, else 0.

    ``windows`` carries a chunk column; runs that cross chunks are continued
    through the per-chunk carry of the last normal window, which is broadcast: it has
    one row for thousands of windows. ``initial`` (device,
    ``last_normal``) continues runs from an earlier increment of the same series.
    With ``reread``, the carry is written once instead of being worked out for every reading of the result.
    """
    normal_pos = F.when(~F.col("is_anomaly_point"), F.col(order))
    w_local = Window.partitionBy(device, chunk).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = windows.withColumn("_last_normal", F.max(normal_pos).over(w_local))
    per_chunk = windows.groupBy(device, chunk).agg(F.max(normal_pos).alias("_chunk_normal"))
    carry = per_chunk.withColumn(
        "_carry",
        F.max("_chunk_normal").over(
            Window.partitionBy(device).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).drop("_chunk_normal")
    if reread:
        carry = materialize(carry)
    out = local.join(F.broadcast(carry), on=[device, chunk], how="inner")
    fallback = [F.lit(-1)]
    if initial is not None:
        out = out.join(F.broadcast(initial.select(device, F.col("last_normal").alias("_init"))), on=device, how="left")
        fallback = [F.col("_init"), F.lit(-1)]
    count = F.col(order) - F.coalesce(F.col("_last_normal"), F.col("_carry"), *fallback)
    return out.withColumn("consecutive_count", count.cast("long")).drop("_last_normal", "_carry", "_init")


def trigger_causal(windows: DataFrame, k: int = 3) -> DataFrame:
    """Triggered once the run has reached ``k`` windows."""
    return windows.withColumn("triggered_anomaly", F.col("consecutive_count") >= F.lit(k))


def run_start(order: str = "window_number") -> Column:
    """Position of the first window of the current run (points only)."""
    return F.when(F.col("is_anomaly_point"), F.col(order) - F.col("consecutive_count") + 1)


def trigger_whole_run(
    windows: DataFrame, k: int = 3, device: str = "compressor_id", order: str = "window_number", chunk: str = CHUNK,
    reread: bool = False,
) -> DataFrame:
    """Every window of a run that reaches ``k`` is triggered, its first ones too.

    A window below ``k`` looks ahead for its run's ``k``-th window, in its chunk or in later ones, of
    which a small table has the first such window. Windows that are still dealt out by chunk stay there.
    With ``reread``, that table is written once instead of being worked out for every reading of the result.
    """
    reached = F.when(F.col("consecutive_count") == F.lit(k), F.col(order))
    ahead = Window.partitionBy(device, chunk).orderBy(order).rowsBetween(0, max(k - 1, 0))
    later = Window.partitionBy(device).orderBy(chunk).rowsBetween(1, Window.unboundedFollowing)
    firsts = windows.groupBy(device, chunk).agg(F.min(reached).alias("_first")).withColumn("_later", F.min("_first").over(later)).drop("_first")
    if reread:
        firsts = materialize(firsts)
    out = windows.withColumn("_next", F.min(reached).over(ahead)).join(F.broadcast(firsts), on=[device, chunk])
    kth = F.col(order) + F.lit(k) - F.col("consecutive_count")
    whole = (F.col("consecutive_count") >= F.lit(k)) | (F.coalesce("_next", "_later") == kth)
    return out.withColumn("triggered_anomaly", F.col("is_anomaly_point") & F.coalesce(whole, F.lit(False))).drop("_next", "_later")


def anomaly_events(scored: DataFrame, device: str = "compressor_id") -> DataFrame:
    """Triggered windows of a device with consecutive indexes form one event.

    Triggered windows of one run are contiguous, so the event key is the run
    start; events are numbered per device over the (small) event table.
    """
    trig = scored.where(F.col("triggered_anomaly")).withColumn("_run", run_start("sequence_index"))
    ev = trig.groupBy(device, "_run").agg(
        F.min("sequence_index").alias("first_index"),
        F.max("sequence_index").alias("last_index"),
        F.min_by("start_datetime", "sequence_index").alias("start_datetime"),
        F.max_by("end_datetime", "sequence_index").alias("end_datetime"),
        F.count(F.lit(1)).alias("window_count"),
        F.max("anomaly_score").alias("max_score"),
    )
    ev = ev.withColumn(
        "event_number", F.row_number().over(Window.partitionBy(device).orderBy("first_index")).cast("int")
    )
    dur = (ntz_micros(F.col("end_datetime")) - ntz_micros(F.col("start_datetime"))) / F.lit(1e6)
    return ev.select(
        device,
        "event_number",
        "first_index",
        "last_index",
        "start_datetime",
        "end_datetime",
        "window_count",
        dur.cast("double").alias("duration_seconds"),
        "max_score",
    )


def event_root_cause(scored: DataFrame, features, device: str = "compressor_id") -> DataFrame:
    """Per event (as in ``anomaly_events``), the feature with the largest mean
    error inside it (ties by feature order) and its share of the summed means."""
    trig = scored.where(F.col("triggered_anomaly")).withColumn("_run", run_start("sequence_index"))
    ev = trig.groupBy(device, "_run").agg(
        F.min("sequence_index").alias("first_index"),
        *[F.avg(F.col(f"error_{f}")).alias(f"_m{i}") for i, f in enumerate(features)],
    )
    entries = F.filter(
        F.array(
            *[
                F.struct((-F.col(f"_m{i}")).alias("neg"), F.lit(i).alias("pos"), F.lit(f).alias("name"), F.col(f"_m{i}").alias("m"))
                for i, f in enumerate(features)
            ]
        ),
        lambda e: e["m"].isNotNull(),
    )
    ev = ev.withColumn("_e", F.array_sort(entries))
    total = F.aggregate(F.col("_e"), F.lit(0.0), lambda acc, e: acc + e["m"])
    ev = ev.withColumn(
        "event_number", F.row_number().over(Window.partitionBy(device).orderBy("first_index")).cast("int")
    )
    top = F.get(F.col("_e"), 0)
    return ev.select(
        device,
        "event_number",
        top["name"].alias("top_feature"),
        F.when(total != 0, top["m"] / total).alias("top_share"),
    )
