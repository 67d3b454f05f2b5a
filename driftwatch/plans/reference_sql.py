"""Plain SQL statements of what several jobs return, used by the tests as an
independent check (they run on DuckDB over the same Parquet tables, registered
as views under their table names).

Reports over scored windows are written against a ``scored`` relation, which
``over_scored`` binds to the baseline scoring statement in
``scored_windows_baseline.sql``.
"""

from __future__ import annotations

import os

from driftwatch.spec import SENSOR_FEATURES

_HERE = os.path.dirname(os.path.abspath(__file__))


def scored_windows_sql() -> str:
    with open(os.path.join(_HERE, "scored_windows_baseline.sql"), encoding="utf-8") as fh:
        return fh.read()


def over_scored(body: str) -> str:
    """``body`` reads ``scored``; bind it to the baseline scored windows."""
    head = f"WITH scored AS (\n{scored_windows_sql()}\n)"
    rest = body.lstrip()
    if rest[:4].upper() == "WITH":
        return f"{head},\n{rest[4:]}"
    return f"{head}\n{body}"


DETECTION_SUMMARY = """
SELECT count(*) AS windows,
  count(*) FILTER (WHERE is_anomaly_point) AS points,
  100.0 * count(*) FILTER (WHERE is_anomaly_point) / count(*) AS point_pct,
  count(*) FILTER (WHERE triggered_anomaly) AS triggered,
  100.0 * count(*) FILTER (WHERE triggered_anomaly) / count(*) AS triggered_pct,
  avg(reconstruction_error) AS error_mean,
  quantile_cont(reconstruction_error, 0.5) AS error_median,
  stddev_samp(reconstruction_error) AS error_std,
  min(reconstruction_error) AS error_min,
  max(reconstruction_error) AS error_max,
  avg(anomaly_score) AS score_mean,
  quantile_cont(anomaly_score, 0.5) AS score_median,
  max(anomaly_score) AS score_max,
  min(end_datetime) FILTER (WHERE triggered_anomaly) AS first_triggered,
  max(end_datetime) FILTER (WHERE triggered_anomaly) AS last_triggered
FROM scored
"""

DEVICE_REPORT = """
SELECT compressor_id, count(*) AS windows,
  count(*) FILTER (WHERE is_anomaly_point) AS points,
  count(*) FILTER (WHERE triggered_anomaly) AS triggered,
  100.0 * count(*) FILTER (WHERE triggered_anomaly) / count(*) AS triggered_pct,
  100.0 * count(*) FILTER (WHERE is_anomaly_point) / count(*) AS point_pct,
  avg(reconstruction_error) AS error_mean, max(reconstruction_error) AS error_max,
  avg(anomaly_score) AS score_mean, max(anomaly_score) AS score_max
FROM scored WHERE compressor_id IS NOT NULL GROUP BY compressor_id
"""

DEVICE_BATCH_SUMMARY = """
SELECT compressor_id, count(*) AS total_sequences,
  count(*) FILTER (WHERE triggered_anomaly) AS anomalies_detected,
  100.0 * count(*) FILTER (WHERE triggered_anomaly) / count(*) AS anomaly_rate,
  avg(reconstruction_error) AS avg_reconstruction_error,
  max(reconstruction_error) AS max_reconstruction_error,
  arg_min_null(threshold, sequence_index) AS threshold
FROM scored GROUP BY compressor_id
"""

TRAINING_ERROR_PROFILE = """
SELECT count(*) AS windows, avg(reconstruction_error) AS mean, stddev_pop(reconstruction_error) AS std,
  min(reconstruction_error) AS min, max(reconstruction_error) AS max,
  quantile_cont(reconstruction_error, 0.95) AS p95, quantile_cont(reconstruction_error, 0.99) AS p99
FROM scored WHERE end_datetime < TIMESTAMP '2026-03-05 00:00:00'
"""

THRESHOLD_PERCENTILE = """
SELECT 'train_p99' AS name, quantile_cont(reconstruction_error, 0.99) AS threshold
FROM scored WHERE end_datetime < TIMESTAMP '2026-03-05 00:00:00'
UNION ALL
SELECT 'batch_p95' AS name, quantile_cont(reconstruction_error, 0.95) AS threshold FROM scored
"""

THRESHOLD_PER_DEVICE = """
SELECT compressor_id, avg(reconstruction_error) + 2 * stddev_pop(reconstruction_error) AS threshold,
  count(*) AS windows
FROM scored WHERE end_datetime < TIMESTAMP '2026-03-05 00:00:00' GROUP BY compressor_id
"""

ATTACH_THRESHOLDS = """
SELECT sequence_index, compressor_id, threshold,
  compressor_id IN (SELECT compressor_id FROM scored WHERE end_datetime < TIMESTAMP '2026-03-05 00:00:00') AS from_device
FROM scored
"""

FLAG_POINTS = "SELECT sequence_index, reconstruction_error, threshold, is_anomaly_point, anomaly_score FROM scored"
CONSECUTIVE_COUNT = "SELECT sequence_index, compressor_id, is_anomaly_point, consecutive_count FROM scored"
TRIGGER_CAUSAL = "SELECT sequence_index, consecutive_count, triggered_anomaly FROM scored"

TRIGGER_WHOLE_RUN = """
SELECT sequence_index, is_anomaly_point,
  is_anomaly_point AND max(consecutive_count) OVER (
    PARTITION BY compressor_id, CASE WHEN is_anomaly_point THEN sequence_index - consecutive_count END) >= 3
  AS triggered_anomaly
FROM scored
"""

_EVENTS = """
SELECT compressor_id,
  CAST(row_number() OVER (PARTITION BY compressor_id ORDER BY min(sequence_index)) AS INTEGER) AS event_number,
  min(sequence_index) AS first_index, max(sequence_index) AS last_index,
  arg_min_null(start_datetime, sequence_index) AS start_datetime,
  arg_max_null(end_datetime, sequence_index) AS end_datetime,
  count(*) AS window_count,
  CAST(epoch_us(arg_max_null(end_datetime, sequence_index)) - epoch_us(arg_min_null(start_datetime, sequence_index)) AS DOUBLE) / 1e6
    AS duration_seconds,
  max(anomaly_score) AS max_score
FROM {source} WHERE {flag}
GROUP BY compressor_id, sequence_index - consecutive_count
"""

ANOMALY_EVENTS = _EVENTS.format(source="scored", flag="triggered_anomaly")

EVALUATE_OFFLINE = (
    "WITH whole AS (SELECT *, is_anomaly_point AND max(consecutive_count) OVER (PARTITION BY compressor_id, "
    "CASE WHEN is_anomaly_point THEN sequence_index - consecutive_count END) >= 3 AS whole_run FROM scored)\n"
    + _EVENTS.format(source="whole", flag="whole_run")
)

HIGHEST_SCORES = """
SELECT CAST(row_number() OVER (ORDER BY anomaly_score DESC NULLS LAST, sequence_index) AS INTEGER) AS rank,
  sequence_index, compressor_id, end_datetime, anomaly_score, triggered_anomaly
FROM scored WHERE EXISTS (SELECT 1 FROM scored WHERE triggered_anomaly)
ORDER BY anomaly_score DESC NULLS LAST, sequence_index LIMIT 5
"""

_FEATURE_ROWS = "\nUNION ALL\n".join(
    f"SELECT {i} AS position, '{f}' AS feature_name, error_{f} AS error FROM scored" for i, f in enumerate(SENSOR_FEATURES)
)

FEATURE_STATISTICS = f"""
WITH long AS ({_FEATURE_ROWS})
SELECT feature_name, avg(error) AS mean_error, stddev_samp(error) AS std_error, min(error) AS min_error,
  max(error) AS max_error, quantile_cont(error, 0.5) AS median_error, quantile_cont(error, 0.95) AS p95_error,
  count(error) AS sample_count
FROM long WHERE error IS NOT NULL GROUP BY position, feature_name
"""

DEVICE_COUNTS = """
SELECT compressor_id, count(*) AS rows,
  (SELECT count(DISTINCT compressor_id) FROM sensor_readings) AS devices
FROM sensor_readings GROUP BY compressor_id
"""

PERCENT_OF_TOTAL = """
SELECT compressor_id, count(*) AS rows,
  round_even(100.0 * count(*) / (SELECT count(*) FROM sensor_readings), 2) AS pct
FROM sensor_readings GROUP BY compressor_id
"""

NEW_DATA_PROBE = """
SELECT count(*) AS new_rows, min(datetime) AS min_time, max(datetime) AS max_time
FROM sensor_readings
WHERE datetime > TIMESTAMP '2026-03-08 00:00:00' AND datetime <= TIMESTAMP '2026-03-09 00:00:00'
"""

SCAN_READINGS = """
SELECT datetime, compressor_id, filter_dp, seal_gas_flow, seal_gas_diff_pressure, seal_gas_temp, primary_vent_flow,
  primary_vent_pressure, secondary_seal_gas_flow, separation_seal_gas_flow, separation_seal_gas_pressure,
  seal_gas_to_vent_diff_pressure, encoding
FROM sensor_readings
WHERE datetime BETWEEN TIMESTAMP '2026-03-04 00:00:00' AND TIMESTAMP '2026-03-06 00:00:00'
ORDER BY compressor_id NULLS LAST, datetime
"""

ENCODE_DEVICES = """
SELECT compressor_id, CAST(row_number() OVER (ORDER BY compressor_id COLLATE "binary") - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT compressor_id FROM sensor_readings WHERE compressor_id IS NOT NULL)
"""

UNKNOWN_DEVICES = """
SELECT DISTINCT compressor_id FROM sensor_readings
WHERE compressor_id IS NOT NULL AND compressor_id NOT IN (
  SELECT compressor_id FROM sensor_readings
  WHERE datetime < TIMESTAMP '2026-03-05 00:00:00' AND compressor_id IS NOT NULL)
"""

INVENTORY_SHORTFALL = """
WITH need AS (
  SELECT task_list_id, part_no, sum(qty) AS need FROM part_reservations GROUP BY task_list_id, part_no HAVING sum(qty) > 0
), j AS (
  SELECT n.task_list_id, n.part_no, n.need, coalesce(s.on_hand, 0.0) AS on_hand, coalesce(s.min_stock, 0.0) AS min_stock,
    s.lead_time_days, coalesce(s.on_hand, 0.0) - n.need < coalesce(s.min_stock, 0.0) AS short
  FROM need n LEFT JOIN part_stock s USING (part_no)
)
SELECT *, NOT bool_or(short) OVER (PARTITION BY task_list_id) AS ok FROM j
"""

PURCHASE_REQUESTS = """
WITH need AS (
  SELECT task_list_id, part_no, sum(qty) AS need FROM part_reservations GROUP BY task_list_id, part_no HAVING sum(qty) > 0
), total AS (
  SELECT part_no, sum(need) AS total_need, count(*) AS task_lists FROM need GROUP BY part_no
)
SELECT part_no, description, total_need, task_lists, coalesce(on_hand, 0.0) AS on_hand, coalesce(min_stock, 0.0) AS min_stock,
  total_need + coalesce(min_stock, 0.0) - coalesce(on_hand, 0.0) AS order_qty, lead_time_days
FROM total LEFT JOIN part_stock USING (part_no)
WHERE total_need + coalesce(min_stock, 0.0) - coalesce(on_hand, 0.0) > 0
"""

CLEAN_READINGS = f"""
WITH versions AS (
  SELECT DISTINCT trim(compressor_id, ' ') AS compressor_id, datetime,
    {", ".join(f"CASE WHEN isfinite({f}) THEN {f} + 0.0 END AS {f}" for f in SENSOR_FEATURES)}
  FROM sensor_readings WHERE trim(compressor_id, ' ') <> ''
)
SELECT compressor_id, datetime, {", ".join(f"avg({f}) AS {f}" for f in SENSOR_FEATURES)}, count(*) AS versions
FROM versions GROUP BY compressor_id, datetime
"""

TOKEN_BUDGET = """
SELECT reply_id, CAST(length(coalesce(text, '')) AS BIGINT) AS chars,
  CAST(floor(length(coalesce(text, '')) / 3.5) AS BIGINT) AS tokens, false AS exact,
  floor(length(coalesce(text, '')) / 3.5) > 7502 AS over_budget
FROM assistant_replies
"""

KEYWORD_FILTER = "SELECT reply_id FROM assistant_replies WHERE contains(text, 'vent')"

MERGE_RECORDS = """
SELECT thread_id, checkpoint_ns, checkpoint_id,
  arg_max_null(parent_checkpoint_id, put_id) AS parent_checkpoint_id,
  arg_max_null(type, put_id) AS type,
  arg_max_null(checkpoint_data, put_id) AS checkpoint_data,
  arg_max_null(metadata_data, put_id) AS metadata_data,
  arg_min_null(created_at, put_id) AS created_at
FROM agent_checkpoints GROUP BY thread_id, checkpoint_ns, checkpoint_id
"""

# Versions of each (thread, namespace), newest first, over the merged records.
RECORD_HISTORY = (
    "WITH merged AS (" + MERGE_RECORDS + """)
SELECT thread_id, checkpoint_ns, checkpoint_id, created_at,
  CAST(row_number() OVER (PARTITION BY thread_id, checkpoint_ns
    ORDER BY created_at DESC NULLS LAST, checkpoint_id DESC) AS INTEGER) AS version_rank,
  row_number() OVER (PARTITION BY thread_id, checkpoint_ns
    ORDER BY created_at DESC NULLS LAST, checkpoint_id DESC) = 1 AS latest
FROM merged
"""
)

SESSION_EXPIRY = """
WITH seen AS (
  SELECT * FROM session_changes WHERE saved_at IS NULL OR saved_at <= TIMESTAMP '2026-03-05 12:00:00'
), last AS (
  SELECT session_id, arg_max_null(op, change_id) AS op, arg_max_null(context, change_id) AS context,
    arg_max_null(saved_at, change_id) AS saved_at
  FROM seen GROUP BY session_id
)
SELECT session_id,
  saved_at IS NULL OR saved_at <= TIMESTAMP '2026-03-05 11:30:00' AS expired,
  CASE WHEN saved_at IS NULL OR saved_at <= TIMESTAMP '2026-03-05 11:30:00' THEN '{}' ELSE context END AS context_read
FROM last WHERE op <> 'delete'
"""

RESAMPLE = """
WITH long AS (
  SELECT compressor_id, time_bucket(INTERVAL 60 MINUTE, datetime) AS bucket_start, signal, value
  FROM (UNPIVOT (SELECT compressor_id, datetime, filter_dp, seal_gas_flow, seal_gas_diff_pressure, seal_gas_temp,
      primary_vent_flow, primary_vent_pressure, secondary_seal_gas_flow, separation_seal_gas_flow,
      separation_seal_gas_pressure, seal_gas_to_vent_diff_pressure FROM sensor_readings)
    ON COLUMNS(* EXCLUDE (compressor_id, datetime)) INTO NAME signal VALUE value)
  WHERE compressor_id IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
)
SELECT compressor_id, bucket_start, signal, avg(value) AS mean, max(value) AS max, min(value) AS min,
  quantile_cont(value, 0.5) AS median, count(*) AS n
FROM long GROUP BY ALL
"""
