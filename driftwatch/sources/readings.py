"""Reading sources: range scans, CSV files, named tables and table profiles.

Filters are written on the scan so Spark pushes them into the Parquet reader
(row-group pruning on ``datetime`` and ``compressor_id``); projections list
only the needed columns so the read schema is pruned too.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwatch.functions.times import ntz
from driftwatch.functions.rows import with_row
from driftwatch.spec import SENSOR_FEATURES

READING_COLUMNS = ("datetime", "compressor_id", *SENSOR_FEATURES)
_SAFE_NAME = re.compile(r"^[A-Za-z0-9_.]+$")


def table_path(root: str, name: str) -> str:
    """The Parquet location of table ``name`` under a data folder."""
    return os.path.join(root, f"{name}.parquet")


def scan_readings(
    readings: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    device: str | None = None,
    time: str = "datetime",
    device_col: str = "compressor_id",
) -> DataFrame:
    """Readings with ``start <= time <= end``, optionally of one device (exact
    text), ordered by device (nulls last) then time. ``end`` defaults to now
    and ``start`` to seven days before ``end``."""
    end = end or datetime.now()
    start = start or (end - timedelta(days=7))
    cond = (F.col(time) >= ntz(start)) & (F.col(time) <= ntz(end))
    if device is not None:
        cond = cond & (F.col(device_col) == F.lit(device))
    cols = [c for c in READING_COLUMNS if c in readings.columns]
    return readings.where(cond).select(*cols).orderBy(F.col(device_col).asc_nulls_last(), F.col(time))


def _first_line(spark: SparkSession, file: str) -> str:
    """The first line of a text file, read by itself; compressed files by their ending, as Spark reads them."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
    stream = path.getFileSystem(conf).open(path)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
    lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
    try:
        return lines.readLine() or ""
    finally:
        lines.close()


def _files_by_header(spark: SparkSession, paths: Sequence[str]) -> list[list[str]]:
    """The files under ``paths``, those with the same first line together. Only first lines are read."""
    files = sorted(spark.read.text(list(paths)).inputFiles())
    with ThreadPoolExecutor(32) as pool:
        headers = list(pool.map(lambda f: _first_line(spark, f), files))
    groups: dict[str, list[str]] = {}
    for header, file in zip(headers, files, strict=True):
        groups.setdefault(header, []).append(unquote(file))
    groups.pop("", None)  # empty files
    return [groups[header] for header in sorted(groups)] or [list(paths)]


def scan_csv_readings(
    spark: SparkSession, paths: Sequence[str], features: Sequence[str] = SENSOR_FEATURES, time: str = "timestamp"
) -> DataFrame:
    """Read reading CSV files (header row, ISO times, empty cells as null).

    Each file is read with its own header and the files are unioned by column
    name, so a file lacking a column (for example the device id) gets nulls
    there. Numbers become doubles with NaN as null; output is sorted by time.
    """
    frames = [spark.read.option("header", True).option("inferSchema", False).csv(p) for p in _files_by_header(spark, paths)]
    df = frames[0]
    for f in frames[1:]:
        df = df.unionByName(f, allowMissingColumns=True)
    for c in (time, "compressor_id", *features):
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    num = {f: F.col(f).cast("double") for f in features}
    df = df.withColumns(num).withColumns({f: F.when(~F.isnan(F.col(f)), F.col(f)) for f in features})
    out = df.select(
        F.to_timestamp_ntz(F.col(time)).alias(time),
        F.when(F.col("compressor_id") != "", F.col("compressor_id")).alias("compressor_id"),
        *[F.col(f) for f in features],
    )
    return out.orderBy(time)


def check_name(name: str) -> str:
    if not isinstance(name, str) or not _SAFE_NAME.match(name):
        raise ValueError(f"unsafe name: {name!r}")
    return name


def scan_table(
    spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None, limit: int | None = None
) -> DataFrame:
    """Any table of a data folder, with optional columns and an unordered limit.

    Table and column names are checked against letters, digits, ``_`` and
    ``.`` before anything is read.
    """
    check_name(name)
    for c in columns or ():
        check_name(c)
    df = spark.read.parquet(table_path(root, name))
    if columns:
        df = df.select(*[F.col(c) for c in columns])
    if limit is not None:
        df = df.limit(int(limit))
    return df


def required_columns(df: DataFrame) -> set[str]:
    """Columns that every Parquet file under ``df`` declares as never null, which Spark itself doesn't tell.

    Reads footers, and stops at the first file after which no such column is left: mostly the first of all.
    """
    jvm, conf = df.sparkSession._jvm, df.sparkSession._jsc.hadoopConfiguration()
    parquet, left = jvm.org.apache.parquet.hadoop, None
    for file in df.inputFiles():
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        reader = parquet.ParquetFileReader.open(parquet.util.HadoopInputFile.fromPath(path, conf))
        schema = reader.getFooter().getFileMetaData().getSchema()
        reader.close()
        declared = [schema.getType(i) for i in range(schema.getFieldCount())]
        required = {t.getName() for t in declared if str(t.getRepetition()) == "REQUIRED"}
        left = required if left is None else left & required
        if not left:
            break
    return left or set()


def profile_table(spark: SparkSession, df: DataFrame, time: str = "datetime") -> DataFrame:
    """One row per column (position, name, Spark type, nullability as the Parquet files declare it)
    with the table's row count and time range on every row."""
    required = required_columns(df)
    meta = spark.createDataFrame(
        [(i, f.name, f.dataType.simpleString(), f.name not in required) for i, f in enumerate(df.schema.fields)],
        "position int, column_name string, data_type string, nullable boolean",
    )
    stats = df.agg(
        F.count(F.lit(1)).alias("row_count"), F.min(time).alias("min_time"), F.max(time).alias("max_time")
    )
    return with_row(meta, stats).orderBy("position")


def device_counts(df: DataFrame, device: str = "compressor_id") -> DataFrame:
    """Rows per device (null as its own group) and the distinct non-null device
    count on every row."""
    per = df.groupBy(device).agg(F.count(F.lit(1)).alias("rows"))
    n = per.agg(F.count(F.col(device)).alias("devices"))
    return with_row(per, n)


def percent_of_total(df: DataFrame, key: str = "compressor_id", decimals: int = 2) -> DataFrame:
    """Each group's share of all rows in percent, rounded half to even."""
    per = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    tot = per.agg(F.sum("rows").alias("_total"))
    out = with_row(per, tot)
    pct = F.when(F.col("_total") > 0, F.bround(F.lit(100.0) * F.col("rows") / F.col("_total"), decimals))
    return out.select(key, "rows", pct.alias("pct"))


def new_data_probe(df: DataFrame, mark: datetime, as_of: datetime, time: str = "datetime") -> DataFrame:
    """Readings with ``mark < time <= as_of``: their count and time span."""
    rows = df.where(
        (F.col(time) > ntz(mark)) & (F.col(time) <= ntz(as_of))
    )
    return rows.agg(
        F.count(F.lit(1)).alias("new_rows"), F.min(time).alias("min_time"), F.max(time).alias("max_time")
    )


def earliest_readings(
    df: DataFrame, n: int = 0, device: str | None = None, time: str = "datetime", device_col: str = "compressor_id"
) -> DataFrame:
    """The first ``n`` readings by time (all when ``n`` is 0), optionally of one
    device. A positive ``n`` is planned as a distributed top-k."""
    if device is not None:
        df = df.where(F.col(device_col) == F.lit(device))
    cols = [c for c in READING_COLUMNS if c in df.columns]
    out = df.select(*cols).orderBy(time)
    return out.limit(n) if n and n > 0 else out


def csv_schema_reading() -> T.StructType:
    return T.StructType(
        [T.StructField("timestamp", T.TimestampNTZType()), T.StructField("compressor_id", T.StringType())]
        + [T.StructField(f, T.DoubleType()) for f in SENSOR_FEATURES]
    )
