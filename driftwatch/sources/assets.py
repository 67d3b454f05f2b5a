"""The raw asset feed: parse, quarantine, load and query.

Timestamps arrive as text ``M/D/YYYY H:MM``. They are validated with a regular
expression and built with ``try_make_timestamp_ntz``, so an impossible date
becomes null instead of failing the job under ANSI mode, and no time zone is
involved.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.functions.times import ntz

ASSET_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"
ASSET_COLUMNS = ("timestamp", "asset_id", "temperature_c", "vibration_mm_s", "anomaly")


def parse_asset_time(c: Column) -> Column:
    """``M/D/YYYY H:MM`` to ``timestamp_ntz`` (seconds 0), null when invalid."""
    part = lambda i: F.regexp_extract(c, ASSET_PATTERN, i).cast("int")
    ok = c.rlike(ASSET_PATTERN)
    ts = F.try_make_timestamp_ntz(part(3), part(1), part(2), part(4), part(5), F.lit(0))
    return F.when(ok, ts)


def parse_asset_readings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows and rejects (rows whose timestamp does not parse)."""
    typed = raw.withColumn("_ts", parse_asset_time(F.col("timestamp")))
    good = typed.where(F.col("_ts").isNotNull()).select(
        F.col("_ts").alias("timestamp"),
        F.col("asset_id"),
        F.col("temperature_c").cast("double"),
        F.col("vibration_mm_s").cast("double"),
        F.col("anomaly").cast("int"),
    )
    rejects = typed.where(F.col("_ts").isNull()).drop("_ts")
    return good, rejects


def ingest_asset_readings(raw: DataFrame, target: str, rejects_target: str, mode: str = "append") -> DataFrame:
    """Load parsed rows into ``target`` (created when absent; ``append`` or
    ``overwrite``) and quarantine unparsable rows under ``rejects_target``.
    Returns the loaded table as read back."""
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    good, rejects = parse_asset_readings(raw)
    good.write.mode(mode).parquet(target)
    rejects.write.mode(mode).parquet(rejects_target)
    return good.sparkSession.read.parquet(target)


def clean_assets(raw: DataFrame) -> DataFrame:
    """Parsed readings with the asset id trimmed of surrounding spaces."""
    good, _ = parse_asset_readings(raw)
    return good.withColumn("asset_id", F.trim(F.col("asset_id")))


def query_timeseries(
    readings: DataFrame,
    asset_id: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    signals: Sequence[str] = ("temperature_c", "vibration_mm_s"),
) -> DataFrame:
    """Selected signals of one asset between inclusive bounds, in time order.

    ``readings`` are parsed rows; the id is compared after trimming both
    sides and a blank id means all assets. The sort runs on ``timestamp``
    before the projection, so order holds even when time is not returned.
    """
    df = readings
    if asset_id is not None and asset_id.strip():
        df = df.where(F.trim(F.col("asset_id")) == F.lit(asset_id.strip()))
    if start is not None:
        df = df.where(F.col("timestamp") >= ntz(start))
    if end is not None:
        df = df.where(F.col("timestamp") <= ntz(end))
    for s in signals:
        if s not in ASSET_COLUMNS:
            raise ValueError(f"unknown signal: {s!r}")
    return df.orderBy("timestamp").select(*signals)
