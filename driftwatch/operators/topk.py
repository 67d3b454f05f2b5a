"""Top-k reports: worst features per window and the highest-scoring windows.

Global top-k uses ``orderBy(...).limit(k)``, which Spark plans as a per-partition
top-k followed by one small merge. Per-device top-k first keeps the best ``k``
of every (device, salt) slice, so a hot device is ranked in several tasks, then
ranks the few survivors per device. Full ranks inside groups (``rank_in_groups``)
come from range-partitioned slices and per-slice offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.session import materialize


def top_feature_exprs(features: Sequence[str], n: int = 3) -> list[Column]:
    """Names and errors of the ``n`` largest non-null feature errors of a row,
    ties broken by feature order."""
    entries = F.array(
        *[
            F.struct(
                (-F.col(f"error_{f}").cast("double")).alias("neg"),
                F.lit(i).alias("pos"),
                F.lit(f).alias("name"),
                F.col(f"error_{f}").cast("double").alias("err"),
            )
            for i, f in enumerate(features)
        ]
    )
    ranked = F.array_sort(F.filter(entries, lambda e: e["err"].isNotNull()))
    out = []
    for k in range(n):
        out.append(F.get(ranked, k)["name"].alias(f"top_feature_{k + 1}"))
        out.append(F.get(ranked, k)["err"].alias(f"top_feature_{k + 1}_error"))
    return out


def top_features(scored: DataFrame, features: Sequence[str]) -> DataFrame:
    return scored.select("sequence_index", *top_feature_exprs(features))


def _rank_small(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Number rows of an already bounded frame (at most k rows per task)."""
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_anomalies(scored: DataFrame, features: Sequence[str], k: int = 10, device: str = "compressor_id") -> DataFrame:
    """The ``k`` triggered windows with the highest score, ranked from 1."""
    order = [F.col("anomaly_score").desc_nulls_last(), F.col("sequence_index").asc()]
    best = scored.where(F.col("triggered_anomaly")).orderBy(*order).limit(k)
    ranked = _rank_small(best, order)
    return ranked.select(
        "rank",
        device,
        F.col("end_datetime").alias("timestamp"),
        "sequence_index",
        "anomaly_score",
        "reconstruction_error",
        *top_feature_exprs(features),
    )


def top_anomalies_per_device(
    scored: DataFrame, features: Sequence[str], k: int = 5, device: str = "compressor_id", salts: int = 32
) -> DataFrame:
    """The ``k`` best triggered windows of each device, then ranked across devices."""
    order = [F.col("anomaly_score").desc_nulls_last(), F.col("sequence_index").asc()]
    trig = scored.where(F.col("triggered_anomaly"))
    best = top_k_in_groups(trig, [device], order, k, "sequence_index", "_r", salts).drop("_r")
    ranked = _rank_small(best, order)
    return ranked.select(
        "rank",
        device,
        F.col("end_datetime").alias("timestamp"),
        "sequence_index",
        "anomaly_score",
        "reconstruction_error",
        *top_feature_exprs(features),
        F.col("threshold").alias("threshold_used"),
    )


def highest_scores(scored: DataFrame, k: int = 5, device: str = "compressor_id") -> DataFrame:
    """The ``k`` highest scores of a run, only when some window triggered."""
    order = [F.col("anomaly_score").desc_nulls_last(), F.col("sequence_index").asc()]
    any_trig = scored.where(F.col("triggered_anomaly")).select(F.lit(1).alias("_any")).limit(1).scalar()
    best = scored.orderBy(*order).limit(k).where(any_trig.isNotNull())
    return _rank_small(best, order).select(
        "rank", "sequence_index", device, "end_datetime", "anomaly_score", "triggered_anomaly"
    )


def recent_batches(summaries: DataFrame, limit: int = 10) -> DataFrame:
    """The latest ``limit`` batch summaries by processing time, newest first."""
    return summaries.orderBy(F.col("processed_at").desc(), F.col("batch_id").desc()).limit(limit).select(
        "batch_id", "processed_at", "total_sequences", "anomalies_detected"
    )


def rank_in_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rank", slices: int | None = None
) -> DataFrame:
    """1-based position of every row within its group of ``keys`` under ``order``.

    ``order`` must be a total order inside a group. Rows are range-partitioned
    on (keys, order), so a group larger than one slice spans several tasks;
    the partitioned rows are written once under the shared checkpoint folder,
    which fixes each row's slice. Rows are numbered inside each (slice, group),
    and a small table of per-(slice, group) counts, prefix-summed per group,
    gives each slice's offset. No group is ever sorted in a single task.
    """
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(keys)
    parted = materialize(df.repartitionByRange(n, *[F.col(k) for k in keys], *order).withColumn(
        "_slice", F.spark_partition_id()
    ))
    local = parted.withColumn("_local", F.row_number().over(Window.partitionBy("_slice", *keys).orderBy(*order)))
    counts = parted.groupBy(*keys, "_slice").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_slice", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    ranked = local.join(offsets, on=[*keys, "_slice"], how="inner")
    return ranked.withColumn(name, (F.col("_off") + F.col("_local")).cast("long")).drop("_slice", "_local", "_off")


def top_k_in_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, tiebreak: str, name: str = "rank",
    salts: int = 32,
) -> DataFrame:
    """The best ``k`` rows of every group, ranked from 1: each (group, salt)
    slice keeps its best ``k`` first, so a hot group is cut in several tasks."""
    keys = list(keys)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(tiebreak), F.lit(salts)))
    first = salted.withColumn("_r", F.row_number().over(Window.partitionBy(*keys, "_salt").orderBy(*order)))
    first = first.where(F.col("_r") <= k).drop("_r", "_salt")
    ranked = first.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("int"))
    return ranked.where(F.col(name) <= k)
