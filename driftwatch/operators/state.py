"""Keyed state rebuilt from change logs: assistant sessions and agent
checkpoint records.

Each log is reduced per key with ``max_by`` / ``min_by`` over the log's
increasing id. These are ordinary aggregates, so Spark combines them per
partition before the shuffle and a key written millions of times still costs
one small buffer per partition.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.functions.times import ntz
from driftwatch.operators import topk

VECTOR_SIZE = 1024
RECORD_KEY = ("thread_id", "checkpoint_ns", "checkpoint_id")


def latest_sessions(changes: DataFrame) -> DataFrame:
    """Per session, the change with the highest ``change_id``; deleted
    sessions have no row."""
    last = changes.groupBy("session_id").agg(
        F.max_by(F.struct("op", "context", "vector", "saved_at"), F.col("change_id")).alias("_last")
    )
    return last.where(F.col("_last.op") != F.lit("delete")).select(
        "session_id", "_last.context", "_last.vector", "_last.saved_at"
    )


def session_snapshot(changes: DataFrame, vector_size: int = VECTOR_SIZE) -> DataFrame:
    """Current state of every live session: id, md5 point id, context as
    stored, vector (zeros when missing) and save time."""
    zeros = F.array_repeat(F.lit(0.0).cast("float"), vector_size)
    return latest_sessions(changes).select(
        "session_id",
        F.md5(F.col("session_id")).alias("point_id"),
        "context",
        F.coalesce(F.col("vector"), zeros).alias("vector"),
        "saved_at",
    )


def session_expiry(changes: DataFrame, as_of: datetime, ttl: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Sessions as of ``as_of`` (changes saved later are ignored), each live
    while less than ``ttl`` has passed since its last save. Expired sessions
    read as an empty JSON object."""
    at = ntz(as_of)
    seen = changes.where(F.col("saved_at").isNull() | (F.col("saved_at") <= at))
    cur = latest_sessions(seen)
    limit = ntz(as_of - ttl)
    expired = F.col("saved_at").isNull() | (F.col("saved_at") <= limit)
    return cur.select(
        "session_id",
        expired.alias("expired"),
        F.when(expired, F.lit("{}")).otherwise(F.col("context")).alias("context_read"),
    )


def merge_records(puts: DataFrame) -> DataFrame:
    """Upsert puts on (thread, namespace, checkpoint id): the latest put's
    payloads and parent, the first put's creation time."""
    g = puts.groupBy(*RECORD_KEY).agg(
        F.max_by(
            F.struct("parent_checkpoint_id", "type", "checkpoint_data", "metadata_data"), F.col("put_id")
        ).alias("_last"),
        F.min_by("created_at", "put_id").alias("created_at"),
    )
    return g.select(
        *RECORD_KEY,
        "_last.parent_checkpoint_id",
        "_last.type",
        "_last.checkpoint_data",
        "_last.metadata_data",
        "created_at",
    )


def record_history(records: DataFrame, before: str | None = None, limit: int | None = None) -> DataFrame:
    """Versions per (thread, namespace), newest first (ties by id descending),
    ranked from 1 with the newest flagged. ``before`` keeps ids below it and
    ``limit`` keeps the first ranks."""
    df = records
    if before is not None:
        df = df.where(F.col("checkpoint_id") < F.lit(before))
    # A busy thread may hold a large share of all records, so versions are
    # ranked across range slices rather than in one task per thread.
    order = [F.col("created_at").desc(), F.col("checkpoint_id").desc()]
    out = topk.rank_in_groups(df.select(*RECORD_KEY, "created_at"), ["thread_id", "checkpoint_ns"], order, "version_rank")
    out = out.withColumn("version_rank", F.col("version_rank").cast("int")).select(*RECORD_KEY, "created_at", "version_rank")
    if limit is not None:
        out = out.where(F.col("version_rank") <= limit)
    return out.withColumn("latest", F.col("version_rank") == 1)


def record_writes(batches: DataFrame) -> DataFrame:
    """One row per channel write with its 0-based position; batches without a
    checkpoint id are skipped and empty lists give no rows."""
    kept = batches.where(F.col("checkpoint_id").isNotNull())
    exploded = kept.select(
        "write_id", "thread_id", "checkpoint_ns", "checkpoint_id", "task_id", F.posexplode("writes").alias("idx", "w")
    )
    return exploded.select(
        "write_id",
        "thread_id",
        "checkpoint_ns",
        "checkpoint_id",
        "task_id",
        F.col("idx").cast("int"),
        F.col("w.channel").alias("channel"),
        F.col("w.value").alias("value"),
    )
