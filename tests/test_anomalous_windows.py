"""Contents of anomalous windows. All readings are made up for the test."""

from datetime import datetime, timedelta

import numpy as np

from driftwatch import jobs
from driftwatch.spec import SENSOR_FEATURES


def test_contents_are_not_shuffled(spark, tmp_path):
    rng, rows = np.random.default_rng(1), []
    for device in ("a", "b"):
        for i in range(80):
            level = 6.0 if 60 <= i < 70 else 0.0
            values = map(float, level + rng.normal(size=len(SENSOR_FEATURES)))
            rows.append((datetime(2026, 3, 3) + timedelta(hours=i), device, *values))
    schema = "datetime timestamp_ntz, compressor_id string, " + ", ".join(f"{f} double" for f in SENSOR_FEATURES)
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/sensor_readings.parquet")

    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as on tables too large to broadcast
    try:
        found = jobs.anomalous_windows(spark, str(tmp_path))
        plan = found._jdf.queryExecution().executedPlan().toString()
        found = {r.sequence_index: r for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.index("Window ") < plan.index("Exchange "), plan

    flagged = {r.sequence_index for r in jobs.flag_points(spark, str(tmp_path)).collect() if r.is_anomaly_point}
    windows = {(r.compressor_id, r.end_datetime): r["values"] for r in jobs.sliding_windows(spark, str(tmp_path)).collect()}
    assert flagged and found.keys() == flagged
    assert all(np.allclose(r["values"], windows[r.compressor_id, r.end_datetime]) for r in found.values())
