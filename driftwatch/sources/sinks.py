"""Result sinks: predictions, the flat results table, exports, CSV, retention
and the model bundle.

Tables are Parquet folders. Predictions are partitioned by processing date and
batch id and written with dynamic partition overwrite, so a retried batch
replaces exactly its own partitions and leaves every other batch alone. Row
counts for write confirmations come from ``DataFrame.observe`` during the
write itself, so nothing is computed twice.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from hashlib import sha256

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwatch.functions.times import ntz
from driftwatch.session import checkpoint_root, run_folder

PREDICTION_FIELDS = (
    "sequence_index",
    "reconstruction_error",
    "threshold",
    "is_anomaly_point",
    "triggered_anomaly",
    "anomaly_score",
    "consecutive_count",
)


def _finite_or_null(c):
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(math.inf)), c)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def prediction_rows(scored: DataFrame, features: Sequence[str], batch_id: str, processed_at: datetime,
                    device: str = "compressor_id") -> DataFrame:
    """Stored form of scored windows: flags, scores, per-feature errors (NaN as
    null), window end as ``timestamp`` and the batch tags."""
    errs = []
    for f in features:
        c = f"error_{f}"
        errs.append((_finite_or_null(F.col(c).cast("double")) if c in scored.columns else F.lit(None).cast("double")).alias(c))
    pa = ntz(processed_at)
    return scored.select(
        *PREDICTION_FIELDS,
        *errs,
        F.col("end_datetime").alias("timestamp"),
        F.col(device).alias("compressor_id"),
        F.lit(batch_id).alias("batch_id"),
        pa.alias("processed_at"),
        F.to_date(pa).alias("processed_date"),
    )


def keep_first_date(rows: DataFrame, path: str, batch_id: str) -> DataFrame:
    """``rows`` under the processing date that the batch is already stored under, if it is.

    A retry on a later day then replaces the batch's partition instead of adding one.
    """
    if not path_exists(rows.sparkSession, path):
        return rows
    stored = read_batch(rows.sparkSession, path, batch_id).agg(F.min("processed_date")).first()[0]
    return rows if stored is None else rows.withColumn("processed_date", F.lit(str(stored)).cast("date"))


def write_partitioned(df: DataFrame, path: str, partitions: Sequence[str] = ("processed_date", "batch_id")) -> None:
    """Write with dynamic partition overwrite: only the partitions present in
    ``df`` are replaced."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def write_predictions(
    scored: DataFrame, path: str, batch_id: str, processed_at: datetime, features: Sequence[str]
) -> DataFrame:
    """Store a batch's windows (idempotent per batch) and return them as stored."""
    rows = prediction_rows(scored, features, batch_id, processed_at)
    write_partitioned(keep_first_date(rows, path, batch_id), path)
    return read_batch(rows.sparkSession, path, batch_id).drop("processed_date")


def read_batch(spark: SparkSession, path: str, batch_id: str) -> DataFrame:
    """One batch of a partitioned result table (partition-pruned).

    Folder names carry no types; the batch id stays text even if it looks like a date or a number.
    """
    stored = spark.read.parquet(path).schema
    fields = [T.StructField(f.name, T.StringType() if f.name == "batch_id" else f.dataType) for f in stored]
    return spark.read.schema(T.StructType(fields)).parquet(path).where(F.col("batch_id") == F.lit(batch_id))


def batch_results(spark: SparkSession, path: str, batch_id: str) -> DataFrame:
    """The stored predictions of one batch."""
    return read_batch(spark, path, batch_id).select(
        "sequence_index", "compressor_id", "timestamp", "reconstruction_error", "triggered_anomaly"
    )


FLAT_DOUBLES = ("reconstruction_error", "threshold", "anomaly_score")


def write_flat_results(
    scored: DataFrame, path: str, analysis_time: datetime, features: Sequence[str], mode: str = "append"
) -> DataFrame:
    """Append (or replace) the flat results table with integer flags,
    non-finite and null doubles as 0, and ids continuing the stored maximum.

    Scored windows carry a dense ``sequence_index``; ids are the stored
    maximum plus one plus the window's offset from the batch's first index, so
    no global row numbering (a single task) is needed.
    """
    if mode not in ("append", "replace"):
        raise ValueError("mode must be 'append' or 'replace'")
    spark = scored.sparkSession
    base = 0
    if mode == "append" and path_exists(spark, path):
        got = spark.read.parquet(path).agg(F.max("id")).first()[0]
        base = int(got or 0)
    zero = lambda c: F.coalesce(_finite_or_null(F.col(c).cast("double")), F.lit(0.0))
    first = scored.agg(F.min("sequence_index")).first()[0]
    first = int(first) if first is not None else 0
    out = scored.select(
        (F.lit(base + 1) + F.col("sequence_index") - F.lit(first)).cast("long").alias("id"),
        "sequence_index",
        zero("reconstruction_error").alias("reconstruction_error"),
        zero("threshold").alias("threshold"),
        F.col("is_anomaly_point").cast("int").alias("is_anomaly_point"),
        F.col("triggered_anomaly").cast("int").alias("triggered_anomaly"),
        zero("anomaly_score").alias("anomaly_score"),
        "consecutive_count",
        F.col("end_datetime").alias("event_timestamp"),
        F.col("start_datetime").alias("event_timestamp_start"),
        "compressor_id",
        ntz(analysis_time).alias("analysis_timestamp"),
        *[zero(f"error_{f}").alias(f"error_{f}") for f in features],
    )
    out.write.mode("append" if mode == "append" else "overwrite").parquet(path)
    return spark.read.parquet(path)


def clean_name(name: str) -> str:
    """Spaces to ``_``; anything outside letters, digits and ``_`` dropped."""
    return re.sub(r"[^A-Za-z0-9_]", "", name.replace(" ", "_"))


def clean_frame(df: DataFrame) -> DataFrame:
    """First of duplicate names kept, names cleaned, doubles finite (NaN and
    infinities to 0, null kept) and booleans as 0/1 ints."""
    first = {name: i for i, name in reversed(list(enumerate(df.columns)))}
    placed = df.toDF(*[f"_{i}" for i in range(len(df.columns))])  # a repeated name can't be selected
    cols = []
    for i, f in enumerate(df.schema.fields):
        if first[f.name] != i:
            continue
        c = F.col(f"_{i}")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(c.isNull(), F.lit(None).cast("double")).when(
                F.isnan(c) | (F.abs(c) == F.lit(math.inf)), F.lit(0.0)
            ).otherwise(c.cast("double"))
        elif isinstance(f.dataType, T.BooleanType):
            c = c.cast("int")
        cols.append(c.alias(clean_name(f.name)))
    return placed.select(*cols)


def export_results(df: DataFrame, root: str, table_name: str, mode: str = "replace") -> DataFrame:
    """Write a cleaned frame to ``root/<table_name>``, read back the count and
    check it against the rows written (counted while writing)."""
    if mode not in ("replace", "append"):
        raise ValueError("mode must be 'replace' or 'append'")
    spark = df.sparkSession
    name = clean_name(table_name)
    if not name:
        raise ValueError("empty table name after cleaning")
    path = os.path.join(root, name)
    before = spark.read.parquet(path).count() if mode == "append" and path_exists(spark, path) else 0
    obs = Observation("export")
    clean_frame(df).observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(
        "overwrite" if mode == "replace" else "append"
    ).parquet(path)
    written = int(obs.get["rows"])
    back = spark.read.parquet(path).count()
    if back != before + written:
        raise RuntimeError(f"{name}: wrote {written} rows but read back {back - before}")
    return spark.createDataFrame([(name, back)], "table_name string, row_count bigint")


def export_csv(scored: DataFrame, folder: str, report: DataFrame | None = None) -> DataFrame:
    """Scored windows as CSV with a header (ISO times) and, when given, the
    per-device report as a second CSV. Returns (kind, data_rows) per file."""
    spark = scored.sparkSession
    out = []
    for kind, frame in (("windows", scored), ("device_report", report)):
        if frame is None:
            continue
        obs = Observation(kind)
        frame.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("header", True).option(
            "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
        ).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(os.path.join(folder, kind))
        out.append((kind, int(obs.get["rows"])))
    return spark.createDataFrame(out, "kind string, data_rows bigint")


def apply_retention(
    spark: SparkSession,
    tables: Mapping[str, str],
    now: datetime,
    days_to_keep: int = 90,
    partitions: Mapping[str, Sequence[str]] | None = None,
    count_table: str = "predictions",
) -> DataFrame:
    """Remove rows with ``processed_at < now - days_to_keep`` from every listed
    result table. The flat results table is never passed here.

    A table is rewritten only when it holds expired rows. Kept rows are first staged in the
    checkpoint folder and noted there, so a job that stops while it rewrites a
    table loses nothing: the next call finishes from the staged rows. Returns the number of
    prediction rows removed.
    """
    cutoff = ntz(now - timedelta(days=days_to_keep))
    partitions = partitions or {}
    deleted = 0
    for name, path in tables.items():
        parts, notes = list(partitions.get(name, ())), f"{checkpoint_root(spark)}/retention/{sha256(path.encode()).hexdigest()[:16]}"
        note = lambda staged, done, at=notes: spark.createDataFrame([(staged, done)], "staged string, done boolean").write.mode("append").parquet(at)
        if path_exists(spark, notes):
            open_ = spark.read.parquet(notes).groupBy("staged").agg(F.max("done").alias("done")).where("not done").collect()
            for r in open_:  # at most one: a call finishes what is open before it starts anew
                _rewrite(spark.read.parquet(r["staged"]), path, parts)
                note(r["staged"], True)
        if not path_exists(spark, path):
            continue
        df = spark.read.parquet(path)
        n_old = df.where(F.col("processed_at") < cutoff).count()
        if name == count_table:
            deleted = n_old
        if n_old == 0:
            continue
        staged = run_folder(spark, "kept")
        df.where(F.col("processed_at") >= cutoff).write.parquet(staged)
        note(staged, False)
        _rewrite(spark.read.parquet(staged), path, parts)
        note(staged, True)
    return spark.createDataFrame([(deleted,)], "predictions_deleted bigint")


def _rewrite(rows: DataFrame, path: str, partitions: Sequence[str]) -> None:
    writer = rows.write.mode("overwrite")
    (writer.partitionBy(*partitions) if partitions else writer).parquet(path)


def save_bundle(parts: Mapping[str, DataFrame], folder: str) -> None:
    """Write each part of a model bundle as its own table."""
    for name, df in parts.items():
        df.write.mode("overwrite").parquet(os.path.join(folder, name))


def load_bundle(spark: SparkSession, folder: str, names: Sequence[str]) -> dict[str, DataFrame]:
    return {n: spark.read.parquet(os.path.join(folder, n)) for n in names}
