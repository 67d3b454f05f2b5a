"""Raw rows that need care: wrong clocks, differing CSV headers, re-sent and conflicting readings."""

import gzip
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from driftwatch.operators import series, trusted
from driftwatch.sources.readings import scan_csv_readings
from driftwatch.spec import SeriesSpec


def test_one_wrong_clock_leaves_buckets_small(spark):
    start = datetime(2026, 3, 2)
    times = [start + timedelta(seconds=30 * i) for i in range(1000)] + [datetime(1999, 1, 1)]
    df = spark.createDataFrame([("A", t) for t in times], "compressor_id string, datetime timestamp_ntz")
    spec = SeriesSpec(bucket_rows=50)
    rows, _ = series.time_buckets(df, "compressor_id", spec)
    assert rows.groupBy("_bucket").count().agg(F.max("count")).first()[0] <= 60
    ordered = series.order_series(df, spec, [F.col("datetime")]).rows.orderBy("datetime").collect()
    assert [r[series.ORD] for r in ordered] == list(range(1001))


def test_csv_files_with_other_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("timestamp,compressor_id,filter_dp\n2026-03-02T00:00:00,A,1.5\n")
    (tmp_path / "b.csv").write_text("filter_dp,timestamp\n2.5,2026-03-02T00:01:00\n")
    (tmp_path / "c d.csv.gz").write_bytes(gzip.compress(b"filter_dp,timestamp\n3.5,2026-03-02T00:02:00\n"))
    (tmp_path / "empty.csv").write_text("")
    got = scan_csv_readings(spark, [str(tmp_path)], ["filter_dp"]).collect()
    assert got.pop().filter_dp == 3.5
    assert [(r.compressor_id, r.filter_dp) for r in got] == [("A", 1.5), (None, 2.5)]


def test_trusted_readings(spark, tmp_path):
    t, nan = datetime(2026, 3, 2), float("nan")
    raw = [(" A", t, 1.0), ("A ", t, 1.0), ("A", t, 2.0), ("A", t, nan), ("B", t, nan), ("B", t, None), ("  ", t, 5.0), (None, t, 6.0)]
    df = spark.createDataFrame(raw, "compressor_id string, datetime timestamp_ntz, x double")
    got = {r.compressor_id: (r.x, r.versions) for r in trusted.clean_readings(df, str(tmp_path), ["x"]).collect()}
    assert got == {"A": (1.5, 3), "B": (None, 1)}
    assert spark.read.parquet(f"{tmp_path}/rejected").count() == 2
    assert spark.read.parquet(f"{tmp_path}/conflicts").count() == 4
