"""Ordered series and sliding windows that scale to very long, skewed devices.

A plain ``Window.partitionBy(device)`` puts each device in one task, so one
device holding a third of all rows would stall a job. Instead:

1. Each device's time is cut into buckets sized from its own density
   (about ``bucket_rows`` rows per bucket). Rows are numbered inside their
   (device, bucket) and the small table of bucket counts is prefix-summed, which
   gives every row its exact 0-based ordinal within the device.
2. Ordinals are grouped into chunks of ``chunk_rows``. The last ``L - 1`` rows of
   each chunk are copied into the next one as context, so every window of ``L``
   consecutive rows lies wholly inside one (device, chunk) partition. As long as
   ``chunk_rows >= L - 1`` this is exact however sparse the data.

Window functions then run per (device, chunk): bounded task sizes, no collect,
and the baseline errors stay JVM-side as sliding-frame aggregates.

Tables with one row per device are broadcast to the readings. Joined by a shuffle, they would
put each device's readings into one task, and Spark would leave them there for every later step.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.functions.times import ntz_micros
from driftwatch.spec import SeriesSpec

ORD = "_ord"
CHUNK = "_chunk"
HOME = "_home"
UNKEYED = "_series"


@dataclass
class OrderedSeries:
    """Rows with their ordinal in the device, and one row of counts per device."""

    rows: DataFrame
    devices: DataFrame  # device, n
    spec: SeriesSpec
    device_col: str


def time_buckets(df: DataFrame, dev: str, spec: SeriesSpec) -> tuple[DataFrame, DataFrame]:
    """``df`` with ``_bucket``, about ``spec.bucket_rows`` rows of a device that are next to each other in time;
    and each device's row count ``n``.

    A bucket's width comes from the span of the middle 90% of a device's rows, so a few wrong clocks, however
    far off, don't widen it: they get buckets of their own.
    """
    t = ntz_micros(F.col(spec.time))
    span = F.percentile_approx(t, [0.05, 0.95], 1000)
    stats = df.groupBy(dev).agg(F.count(F.lit(1)).alias("n"), span.alias("_span"))
    width = F.ceil((F.col("_span")[1] - F.col("_span")[0] + 1) * F.lit(spec.bucket_rows) / (F.col("n") * 0.9)).cast("long")
    joined = df.join(F.broadcast(stats.select(dev, F.col("_span")[0].alias("_t0"), width.alias("_width"))), on=dev, how="inner")
    bucket = F.floor((t - F.col("_t0")) / F.col("_width")).cast("long")
    return joined.withColumn("_bucket", bucket).drop("_t0", "_width"), stats.select(dev, "n")


def order_series(df: DataFrame, spec: SeriesSpec, order: Sequence[Column], keyed: bool = True) -> OrderedSeries:
    """Give every row its 0-based ordinal within its device under ``order``.

    ``order`` must be a total order within a device for results to be
    deterministic; rows that are equal in every ordering column are copies, so
    their relative order does not change any result.
    """
    dev = spec.device if keyed else UNKEYED
    rows, devices = time_buckets(df if keyed else df.withColumn(UNKEYED, F.lit(0)), dev, spec)

    counts = rows.groupBy(dev, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    counts = counts.withColumn(
        "_boff",
        F.coalesce(
            F.sum("_bn").over(
                Window.partitionBy(dev).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_bn")

    local = F.row_number().over(Window.partitionBy(dev, "_bucket").orderBy(*order))
    numbered = rows.withColumn("_local", local)
    # The counts go to where the rows are; otherwise the rows would move to the counts, device by device.
    numbered = numbered.join(counts.repartition(dev, "_bucket"), on=[dev, "_bucket"], how="inner")
    numbered = numbered.withColumn(ORD, (F.col("_boff") + F.col("_local") - 1).cast("long")).drop(
        "_boff", "_local", "_bucket"
    )
    return OrderedSeries(numbered, devices, spec, dev)


def chunk_with_context(series: OrderedSeries) -> DataFrame:
    """Assign chunks and copy each chunk's last ``L - 1`` rows into the next."""
    spec = series.spec
    size = max(spec.chunk_rows, spec.length - 1, 1)
    ctx = spec.length - 1
    chunk = F.floor(F.col(ORD) / F.lit(size)).cast("long")
    pos = F.col(ORD) - chunk * F.lit(size)
    targets = (
        F.when(pos >= F.lit(size - ctx), F.array(F.struct(chunk.alias("c"), F.lit(True).alias("h")),
                                                   F.struct((chunk + 1).alias("c"), F.lit(False).alias("h"))))
        .otherwise(F.array(F.struct(chunk.alias("c"), F.lit(True).alias("h"))))
        if ctx > 0
        else F.array(F.struct(chunk.alias("c"), F.lit(True).alias("h")))
    )
    exploded = series.rows.withColumn("_t", F.explode(targets))
    return exploded.withColumn(CHUNK, F.col("_t.c")).withColumn(HOME, F.col("_t.h")).drop("_t")


def frame(series: OrderedSeries) -> Window:
    """The ``L``-row frame ending at the current row, within one chunk."""
    ctx = series.spec.length - 1
    return Window.partitionBy(series.device_col, CHUNK).orderBy(ORD).rowsBetween(-ctx, 0)


def window_rows(series: OrderedSeries, exprs: Mapping[str, Column], keep: Sequence[str] = ()) -> DataFrame:
    """One row per full window: device, chunk, window_number, start and end time.

    ``exprs`` are aggregate expressions evaluated over the window's ``L`` rows.
    ``keep`` names columns taken from the window's last row.
    """
    spec = series.spec
    chunked = chunk_with_context(series)
    w = frame(series)
    t = spec.time
    cols = [
        F.col(series.device_col),
        F.col(CHUNK),
        F.col(HOME),
        F.col(ORD),
        (F.col(ORD) - F.lit(spec.length - 1)).alias("window_number"),
        F.first(F.col(t)).over(w).alias("start_datetime"),
        F.col(t).alias("end_datetime"),
        *[F.col(k) for k in keep],
        *[e.over(w).alias(name) for name, e in exprs.items()],
    ]
    out = chunked.select(*cols)
    return out.where(F.col(HOME) & (F.col(ORD) >= F.lit(spec.length - 1))).drop(HOME, ORD)


def values_expr(features: Sequence[str]) -> Column:
    """Time-major flat values of a window: collect each step's feature array."""
    return F.collect_list(F.array(*[F.col(f).cast("double") for f in features]))


def flatten_values(c: Column) -> Column:
    return F.flatten(c)


def squared_mean_exprs(features: Sequence[str]) -> dict[str, Column]:
    """Per feature, the mean of squared values over the window frame.

    With a reconstruction that predicts 0 for every scaled value this is the
    feature's reconstruction error.
    """
    return {f"error_{f}": F.avg(F.col(f) * F.col(f)) for f in features}


def device_window_offsets(series: OrderedSeries) -> DataFrame:
    """Per device: window count and the sequence index of its first window.

    The ordering window runs over the per-device table (one row per device).
    """
    L = series.spec.length
    dev = series.device_col
    d = series.devices.withColumn("windows", F.greatest(F.col("n") - F.lit(L - 1), F.lit(0)).cast("long"))
    w = Window.orderBy(F.col(dev)).rowsBetween(Window.unboundedPreceding, -1)
    return d.withColumn("seq_offset", F.coalesce(F.sum("windows").over(w), F.lit(0)).cast("long"))


def add_sequence_index(windows: DataFrame, series: OrderedSeries) -> DataFrame:
    """Dense 0-based index over the batch in (device, window) order."""
    dev = series.device_col
    offs = device_window_offsets(series).select(dev, "seq_offset")
    out = windows.join(F.broadcast(offs), on=dev, how="inner")
    return out.withColumn("sequence_index", (F.col("seq_offset") + F.col("window_number")).cast("long")).drop(
        "seq_offset"
    )


def validation_split(windows: DataFrame, series: OrderedSeries, train_share: float = 0.8) -> DataFrame:
    """First ``floor(share * W)`` windows of a device train, the rest validate."""
    dev = series.device_col
    counts = device_window_offsets(series).select(dev, "windows")
    out = windows.join(F.broadcast(counts), on=dev, how="inner")
    cut = F.floor(F.col("windows") * F.lit(train_share))
    return out.withColumn(
        "split", F.when(F.col("window_number") < cut, F.lit("train")).otherwise(F.lit("validation"))
    ).drop("windows")


def fill_gaps(
    df: DataFrame, spec: SeriesSpec, order: Sequence[Column], mode: str = "both", features: Sequence[str] | None = None
) -> DataFrame:
    """Fill null features along each device's ordered rows.

    ``forward``: a null takes the latest earlier non-null value of the device.
    ``both``: leading nulls left after that take the device's first non-null
    value. Rows are chunked by ordinal; each chunk fills locally and takes a
    carry (the last non-null value of all earlier chunks) from a small
    per-chunk summary, so no device is filled in a single task.
    """
    if mode not in ("forward", "both"):
        raise ValueError("mode must be 'forward' or 'both'")
    features = list(features or spec.features)
    s = order_series(df, spec, order)
    dev = s.device_col
    size = max(spec.chunk_rows, 1)
    rows = s.rows.withColumn(CHUNK, F.floor(F.col(ORD) / F.lit(size)).cast("long"))
    w_local = Window.partitionBy(dev, CHUNK).orderBy(ORD).rowsBetween(Window.unboundedPreceding, 0)
    local = rows.withColumns({f"_l_{f}": F.last(F.col(f), ignorenulls=True).over(w_local) for f in features})
    pos = lambda f: F.when(F.col(f).isNotNull(), F.col(ORD))
    per_chunk = rows.groupBy(dev, CHUNK).agg(
        *[F.max_by(F.col(f), pos(f)).alias(f"_c_{f}") for f in features],
        *[F.min_by(F.col(f), pos(f)).alias(f"_f_{f}") for f in features if mode == "both"],
    )
    chunks = Window.partitionBy(dev).orderBy(CHUNK)
    before = chunks.rowsBetween(Window.unboundedPreceding, -1)
    everywhere = chunks.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    outside = {f: [F.last(F.col(f"_c_{f}"), ignorenulls=True).over(before)] for f in features}
    if mode == "both":
        outside = {f: [*c, F.first(F.col(f"_f_{f}"), ignorenulls=True).over(everywhere)] for f, c in outside.items()}
    carry = per_chunk.select(dev, CHUNK, *[F.coalesce(*c).alias(f"_k_{f}") for f, c in outside.items()])
    out = local.join(carry.repartition(dev, CHUNK), on=[dev, CHUNK], how="inner")
    fills = {f: F.coalesce(F.col(f"_l_{f}"), F.col(f"_k_{f}")) for f in features}
    drop = [f"_{side}_{f}" for side in "lk" for f in features]
    return out.withColumns(fills).drop(*drop, CHUNK, ORD)
