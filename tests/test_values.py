"""Values of reads, preparation, exports and stored results, worked out by hand or in plain Python."""

import csv
import glob
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftwatch import jobs
from driftwatch.operators import prepare, reports
from driftwatch.plans import scoring
from driftwatch.sources import readings, sinks

T0 = datetime(2026, 3, 5)
FEATURES = ["p", "q"]


@pytest.fixture(scope="module")
def scored(spark):
    """Made-up scored windows of two devices."""
    rows = [
        (i, d, T0 + timedelta(hours=i), T0 + timedelta(hours=i + 1), e, float("nan") if i == 1 else e / 2, None, 2.0, e > 2, e / 2, int(e > 2), e > 3)
        for i, (d, e) in enumerate([("a", 1.0), ("a", 4.0), ("b", 6.0), ("b", 3.0), ("b", 8.0)])
    ]
    schema = ("sequence_index long, compressor_id string, start_datetime timestamp_ntz, end_datetime timestamp_ntz, reconstruction_error double, "
              "error_p double, error_q double, threshold double, is_anomaly_point boolean, anomaly_score double, consecutive_count long, triggered_anomaly boolean")
    return spark.createDataFrame(rows, schema)


def test_conformed_columns(spark):
    one = spark.createDataFrame([("x", T0, 1.5)], "CompressorID string, end_timestamp timestamp_ntz, v double")
    assert prepare.conform_columns(one, None).first().asDict() == {"event_time": T0, "compressor_id": "x", "v": 1.5}
    none = prepare.conform_columns(one.select("v"), T0).first()
    assert (none.event_time, none.compressor_id) == (T0, "Unknown")
    both = one.withColumn("timestamp", F.lit("2026-03-01 00:00:00").cast("timestamp_ntz")).withColumn("compressor_id", F.lit("y"))
    first = prepare.conform_columns(both, None).first()
    assert (first.event_time, first.compressor_id) == (datetime(2026, 3, 1), "y")


def test_selected_features(spark):
    df = spark.createDataFrame([], "t timestamp_ntz, a int, compressor_id long, b double, c string, d decimal(5,2), e boolean")
    assert [tuple(r) for r in prepare.select_features_frame(spark, df).collect()] == [(0, "a"), (1, "b"), (2, "d")]


def test_profile_tells_required_columns(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    path = tmp_path / "a table.parquet"
    path.mkdir()
    fields = lambda required: pa.schema([pa.field("datetime", pa.timestamp("us"), nullable=False), pa.field("x", pa.int64(), nullable=not required)])
    for i, required in enumerate((True, False)):
        pq.write_table(pa.table({"datetime": [T0 + timedelta(days=i)], "x": [i]}, schema=fields(required)), path / f"{i}.parquet")
    got = readings.profile_table(spark, spark.read.parquet(str(path))).collect()
    span = (2, T0, T0 + timedelta(days=1))
    assert [tuple(r) for r in got] == [(0, "datetime", "timestamp_ntz", False, *span), (1, "x", "bigint", True, *span)]


def test_earliest_readings(spark):
    rows = [(T0 + timedelta(minutes=i % 7), "ab"[i % 2], float(i)) for i in range(20)]
    df = spark.createDataFrame(rows, "datetime timestamp_ntz, compressor_id string, filter_dp double")
    times = lambda *how: [r.datetime for r in readings.earliest_readings(df, *how).collect()]
    assert times(5) == sorted(t for t, _, _ in rows)[:5]
    assert times(0, "a") == sorted(t for t, d, _ in rows if d == "a")


def test_windows_over_the_whole_table(spark, small):
    scaled, _ = scoring.scaled_readings(spark.read.parquet(f"{small}/sensor_readings.parquet"), jobs.CFG, keep_null_ids=True)
    last = lambda x: (x is not None, x if x is not None else 0)
    rows = sorted(scaled.collect(), key=lambda r: (r.datetime, last(r.compressor_id)[0], r.compressor_id or "", *[last(r[f"_raw_{f}"]) for f in jobs.FEATURES]))
    got = {r.data_point_index: r for r in jobs.sliding_windows_unkeyed(spark, small).collect()}
    assert sorted(got) == list(range(9, len(rows)))
    for i in (9, 10, len(rows) // 2, len(rows) - 1):
        assert (got[i].compressor_id, got[i].datetime) == (rows[i].compressor_id, rows[i].datetime)
        assert np.allclose(got[i]["values"], [r[f] for r in rows[i - 9 : i + 1] for f in jobs.FEATURES])


def test_stored_results(spark, scored, tmp_path):
    path = str(tmp_path / "predictions")
    for batch in ("one", "two"):
        sinks.write_predictions(scored, path, batch, datetime(2026, 3, 9), FEATURES)
    one = sorted(sinks.batch_results(spark, path, "one").collect())
    assert [(r.sequence_index, r.compressor_id, r.reconstruction_error, r.triggered_anomaly) for r in one] == [
        (0, "a", 1.0, False), (1, "a", 4.0, True), (2, "b", 6.0, True), (3, "b", 3.0, False), (4, "b", 8.0, True)]
    # Both batches count; the window that ends at the upper bound does too.
    found = reports.anomalies_by_device(spark.read.parquet(path), T0, T0 + timedelta(hours=5)).collect()
    hour = lambda h: T0 + timedelta(hours=h)
    assert [tuple(r) for r in found] == [("b", 4, 3.5, 4.0, 2.0, hour(3), hour(5)), ("a", 2, 2.0, 2.0, 2.0, hour(2), hour(2))]
    assert [r[0] for r in reports.anomalies_by_device(spark.read.parquet(path), T0, hour(4)).collect()] == ["a", "b"]


def test_exports(spark, scored, tmp_path):
    odd = scored.select("sequence_index", "error_p", "is_anomaly_point", F.lit(float("inf")).alias("a b-c"), F.lit(1).alias("sequence_index"))
    assert tuple(sinks.export_results(odd, str(tmp_path), "my table!").first()) == ("my_table", 5)
    back = sorted(map(tuple, spark.read.parquet(f"{tmp_path}/my_table").select("sequence_index", "error_p", "is_anomaly_point", "a_bc").collect()))
    assert back == [(0, 0.5, 0, 0.0), (1, 0.0, 1, 0.0), (2, 3.0, 1, 0.0), (3, 1.5, 1, 0.0), (4, 4.0, 1, 0.0)]
    assert sinks.export_results(odd, str(tmp_path), "my table!", "append").first().row_count == 10

    counts = sinks.export_csv(scored, f"{tmp_path}/csv", scored.groupBy("compressor_id").count())
    assert {tuple(r) for r in counts.collect()} == {("windows", 5), ("device_report", 2)}
    rows = [r for f in glob.glob(f"{tmp_path}/csv/windows/*.csv") for r in csv.DictReader(open(f))]
    assert sorted((r["sequence_index"], r["end_datetime"], r["error_q"]) for r in rows)[0] == ("0", "2026-03-05T01:00:00.000000", "")


def test_retention_survives_a_stop_while_it_rewrites(spark, scored, tmp_path, monkeypatch):
    path, parts = str(tmp_path / "predictions"), {"predictions": ("processed_date", "batch_id")}
    for day in range(1, 6):
        sinks.write_predictions(scored, path, f"b{day}", datetime(2026, 3, day), FEATURES)
    clean = lambda: sinks.apply_retention(spark, {"predictions": path, "none": str(tmp_path / "none")}, datetime(2026, 3, 10), 7, parts)

    def lose(rows, path, partitions):
        rewrite(rows.limit(1), path, partitions)
        raise OSError("lost")

    rewrite = sinks._rewrite
    monkeypatch.setattr(sinks, "_rewrite", lose)
    with pytest.raises(OSError, match="lost"):
        clean()
    assert spark.read.parquet(path).count() == 1
    monkeypatch.setattr(sinks, "_rewrite", rewrite)
    assert clean().first()[0] == 0
    assert sorted(r.batch_id for r in spark.read.parquet(path).collect()) == sorted(["b3", "b4", "b5"] * 5)  # the cutoff itself stays


def test_stored_model_parts(spark, small):
    parts = jobs.model_tables(spark, small).collect()
    scaler = {r.feature: (r["mean"], r["scale"]) for r in jobs.fit_scaler(spark, small).collect()}
    assert {r.name for r in parts if r.part == "scaler"} == set(scaler)
    codes = {r.compressor_id: r.code for r in jobs.encode_devices(spark, small).collect()}
    thresholds = {r.compressor_id: r.threshold for r in jobs.threshold_per_device(spark, small).collect()}
    devices = {r.name: r for r in parts if r.part == "device"}
    assert {d: r.code for d, r in devices.items()} == codes
    assert all(r.threshold == pytest.approx(thresholds.get(d)) for d, r in devices.items())
