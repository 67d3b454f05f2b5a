"""One trusted row per device and time from raw readings, with what was set aside."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.session import materialize
from driftwatch.spec import SENSOR_FEATURES

KEY = ["compressor_id", "datetime"]


def versions(readings: DataFrame, features: Sequence[str] = SENSOR_FEATURES) -> DataFrame:
    """Distinct readings: ids without surrounding spaces, empty ids and non-finite values as null, re-sends dropped."""
    device = F.trim("compressor_id")
    finite = lambda f: F.when(~F.isnan(f) & (F.abs(f) != math.inf), F.col(f)).cast("double").alias(f)
    return readings.select(
        F.when(device != "", device).alias("compressor_id"), "datetime", *[finite(f) for f in features]
    ).distinct()


def clean_readings(readings: DataFrame, folder: str, features: Sequence[str] = SENSOR_FEATURES) -> DataFrame:
    """Write ``clean``, ``rejected`` and ``conflicts`` under ``folder`` and return the clean table.

    Conflicting re-reads of one device and time become one row: each value is the mean of the distinct
    readings that have it, and ``versions`` counts them. Raw rows without a device id go to ``rejected``.
    ``conflicts`` keeps all raw rows of a device and time with several versions.
    """
    known = F.coalesce(F.trim("compressor_id"), F.lit("")) != ""
    readings.where(~known).write.mode("overwrite").parquet(f"{folder}/rejected")
    distinct = materialize(versions(readings.where(known), features))
    # Values are added up in their own order, so that the order of the input can't change a mean.
    ordered = lambda f: F.array_sort(F.collect_list(f))
    mean = lambda f: F.when(F.count(f) > 0, F.aggregate(ordered(f), F.lit(0.0), lambda s, x: s + x) / F.count(f)).alias(f)
    clean = distinct.groupBy(*KEY).agg(*[mean(f) for f in features], F.count("*").alias("versions"))
    clean.write.mode("overwrite").parquet(f"{folder}/clean")
    clean = readings.sparkSession.read.parquet(f"{folder}/clean")
    several = clean.where("versions > 1").select(F.col("compressor_id").alias("_device"), F.col("datetime").alias("_time"))
    same = (F.trim(readings["compressor_id"]) == F.col("_device")) & (readings["datetime"] == F.col("_time"))
    readings.join(several, same, "left_semi").write.mode("overwrite").parquet(f"{folder}/conflicts")
    return clean
