"""Jobs against plain SQL statements of the same results, on DuckDB."""

import os

import pytest

from driftwatch import jobs
from driftwatch.plans import reference_sql as rs
from helpers import assert_frames_match

CASES = [
    ("score_batch_baseline", rs.scored_windows_sql(), ["sequence_index"]),
    ("detection_summary", rs.over_scored(rs.DETECTION_SUMMARY), None),
    ("device_report", rs.over_scored(rs.DEVICE_REPORT), ["compressor_id"]),
    ("device_batch_summary", rs.over_scored(rs.DEVICE_BATCH_SUMMARY), ["compressor_id"]),
    ("training_error_profile", rs.over_scored(rs.TRAINING_ERROR_PROFILE), None),
    ("threshold_percentile", rs.over_scored(rs.THRESHOLD_PERCENTILE), ["name"]),
    ("threshold_per_device", rs.over_scored(rs.THRESHOLD_PER_DEVICE), ["compressor_id"]),
    ("attach_thresholds", rs.over_scored(rs.ATTACH_THRESHOLDS), ["sequence_index"]),
    ("trigger_whole_run", rs.over_scored(rs.TRIGGER_WHOLE_RUN), ["sequence_index"]),
    ("anomaly_events", rs.over_scored(rs.ANOMALY_EVENTS), ["compressor_id", "event_number"]),
    ("evaluate_offline", rs.over_scored(rs.EVALUATE_OFFLINE), ["compressor_id", "event_number"]),
    ("highest_scores", rs.over_scored(rs.HIGHEST_SCORES), ["rank"]),
    ("feature_statistics", rs.over_scored(rs.FEATURE_STATISTICS), ["feature_name"]),
    ("device_counts", rs.DEVICE_COUNTS, ["compressor_id"]),
    ("percent_of_total", rs.PERCENT_OF_TOTAL, ["compressor_id"]),
    ("new_data_probe", rs.NEW_DATA_PROBE, None),
    ("encode_devices", rs.ENCODE_DEVICES, ["compressor_id"]),
    ("unknown_devices", rs.UNKNOWN_DEVICES, ["compressor_id"]),
    ("inventory_shortfall", rs.INVENTORY_SHORTFALL, ["task_list_id", "part_no"]),
    ("purchase_requests", rs.PURCHASE_REQUESTS, ["part_no"]),
    ("clean_readings", rs.CLEAN_READINGS, ["compressor_id", "datetime"]),
    ("token_budget", rs.TOKEN_BUDGET, ["reply_id"]),
    ("keyword_filter", rs.KEYWORD_FILTER, ["reply_id"]),
    ("merge_records", rs.MERGE_RECORDS, ["thread_id", "checkpoint_ns", "checkpoint_id"]),
    ("record_history", rs.RECORD_HISTORY, ["thread_id", "checkpoint_ns", "checkpoint_id"]),
    ("session_expiry", rs.SESSION_EXPIRY, ["session_id"]),
    ("resample", rs.RESAMPLE, ["compressor_id", "bucket_start", "signal"]),
]


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, small, duck, name, sql, keys):
    got = getattr(jobs, name)(spark, small).toPandas()
    exp = duck.execute(sql).df()
    assert_frames_match(got, exp, keys)


def test_scoring_on_odd_rows(spark, data_root):
    """Nulls, repeated rows and repeated keys give the same windows as SQL."""
    import duckdb

    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.exists(os.path.join(odd, "sensor_readings.parquet")):
        pytest.skip("no odd tables")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW sensor_readings AS SELECT * FROM '{odd}/sensor_readings.parquet'")
    got = jobs.score_batch_baseline(spark, odd).toPandas()
    exp = con.execute(rs.scored_windows_sql()).df()
    assert_frames_match(got, exp, ["sequence_index"])


ODD_CASES = [
    ("merge_records", rs.MERGE_RECORDS, ["thread_id", "checkpoint_ns", "checkpoint_id"]),
    ("record_history", rs.RECORD_HISTORY, ["thread_id", "checkpoint_ns", "checkpoint_id"]),
    ("session_expiry", rs.SESSION_EXPIRY, ["session_id"]),
    ("inventory_shortfall", rs.INVENTORY_SHORTFALL, ["task_list_id", "part_no"]),
    ("device_counts", rs.DEVICE_COUNTS, ["compressor_id"]),
]


@pytest.mark.parametrize("name,sql,keys", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_odd_rows_match_sql(spark, data_root, name, sql, keys):
    """Repeated keys whose latest write holds nulls keep those nulls."""
    import duckdb

    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    con = duckdb.connect()
    for f in os.listdir(odd):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{os.path.join(odd, f)}'")
    got = getattr(jobs, name)(spark, odd).toPandas()
    assert_frames_match(got, con.execute(sql).df(), keys)
