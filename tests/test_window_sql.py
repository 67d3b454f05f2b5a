"""Jobs on prepared readings, windows, rankings and assets against plain SQL, on DuckDB."""

import json
import os

import duckdb
import pytest

from driftwatch import jobs
from driftwatch.plans import asset_sql, window_sql
from driftwatch.plans import reference_sql as rs
from driftwatch.spec import SENSOR_FEATURES
from helpers import assert_frames_match

ROW = ["datetime", "compressor_id", *SENSOR_FEATURES]
CASES = [
    ("scan_table", window_sql.SCAN_TABLE, ["datetime", "compressor_id"]),
    ("scan_readings", rs.SCAN_READINGS, ROW),
    ("keep_known_devices", window_sql.KEEP_KNOWN_DEVICES, ["datetime", "compressor_id"]),
    ("align_features", window_sql.ALIGN_FEATURES, ROW),
    ("impute_mean", window_sql.IMPUTE_MEAN, ROW),
    ("fit_scaler", window_sql.FIT_SCALER, ["position"]),
    ("apply_scaler", window_sql.APPLY_SCALER, ROW),
    ("one_hot_devices", window_sql.ONE_HOT_DEVICES, ["datetime", *SENSOR_FEATURES]),
    ("sliding_windows", window_sql.SLIDING_WINDOWS, ["compressor_id", "window_number"]),
    ("validation_split", window_sql.VALIDATION_SPLIT, ["compressor_id", "window_number"]),
    ("anomalous_windows", window_sql.ANOMALOUS_WINDOWS, ["sequence_index"]),
    ("score_batch_global_baseline", window_sql.GLOBAL_THRESHOLD, ["sequence_index"]),
    ("device_feature_statistics", window_sql.DEVICE_FEATURE_STATISTICS, ["compressor_id", "feature_name"]),
    ("feature_contribution", window_sql.FEATURE_CONTRIBUTION, ["rank"]),
    ("device_feature_contribution", window_sql.DEVICE_FEATURE_CONTRIBUTION, ["compressor_id", "rank"]),
    ("top_features", window_sql.TOP_FEATURES, ["sequence_index"]),
    ("top_anomalies", window_sql.TOP_ANOMALIES, ["rank"]),
    ("top_anomalies_per_device", window_sql.TOP_ANOMALIES_PER_DEVICE, ["rank"]),
    ("event_root_cause", window_sql.EVENT_ROOT_CAUSE, ["compressor_id", "event_number"]),
    ("signal_features", window_sql.SIGNAL_FEATURES, ["compressor_id", "signal"]),
    ("ingest_asset_readings", asset_sql.PARSED_READINGS, ["timestamp", "asset_id", "temperature_c", "vibration_mm_s"]),
    ("query_timeseries", asset_sql.ASSET_TIMESERIES, ["timestamp", "vibration_mm_s"]),
    ("asset_health", asset_sql.ASSET_HEALTH, ["asset_id"]),
    ("remaining_life", asset_sql.REMAINING_LIFE, ["asset_id", "component_id"]),
    ("draft_work_orders", asset_sql.DRAFT_WORK_ORDERS, ["asset_id"]),
    ("alarm_tuning", window_sql.ALARM_TUNING, ["std_multiplier", "min_consecutive"]),
    ("maintenance_dates", asset_sql.MAINTENANCE_DATES, ["asset_id", "component_id"]),
]


@pytest.fixture(scope="module")
def odd(data_root):
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, small, duck, name, sql, keys):
    assert_frames_match(getattr(jobs, name)(spark, small).toPandas(), duck.execute(sql).df(), keys, rtol=1e-6)


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_odd_rows_match_sql(spark, odd, name, sql, keys):
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    con = duckdb.connect()
    for f in os.listdir(odd):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{os.path.join(odd, f)}'")
    assert_frames_match(getattr(jobs, name)(spark, odd).toPandas(), con.execute(sql).df(), keys, rtol=1e-6)


def test_batch_summary_matches_sql(spark, small, duck):
    got = jobs.batch_summary(spark, small).toPandas()
    thresholds = json.loads(got.pop("per_compressor_thresholds")[0])
    assert_frames_match(got, duck.execute(window_sql.BATCH_SUMMARY).df())
    each = duck.execute(rs.over_scored("SELECT compressor_id, any_value(threshold) FROM scored GROUP BY compressor_id")).fetchall()
    assert thresholds == pytest.approx(dict(each))
