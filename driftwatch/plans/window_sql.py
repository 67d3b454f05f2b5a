"""Plain SQL statements of prepared readings, window contents and rankings.

Like ``reference_sql``, they run on DuckDB over the Parquet tables and give the tests
an independent statement of what a job returns.
"""

from __future__ import annotations

from driftwatch.plans.reference_sql import _EVENTS, over_scored, scored_windows_sql
from driftwatch.spec import SENSOR_FEATURES

_CUTOFF = "TIMESTAMP '2026-03-05 00:00:00'"


def _each(form: str, features: tuple[str, ...] = tuple(SENSOR_FEATURES)) -> str:
    return ", ".join(form.format(f=f) for f in features)


def over_scaled(body: str) -> str:
    """``body`` reads ``numbered``: scaled readings with their place in the device's series."""
    return scored_windows_sql().split(",\nframed AS (")[0] + "\n" + body


SCAN_TABLE = "SELECT datetime, compressor_id FROM sensor_readings"

KEEP_KNOWN_DEVICES = f"""
SELECT datetime, compressor_id FROM sensor_readings
WHERE compressor_id IN (SELECT compressor_id FROM sensor_readings WHERE datetime < {_CUTOFF})
"""

ALIGN_FEATURES = f"SELECT datetime, compressor_id, {_each('{f}')} FROM sensor_readings"

_NUMBERS = f"SELECT datetime, compressor_id, {_each('CASE WHEN NOT isnan({f}) THEN {f} END AS {f}')} FROM sensor_readings"

IMPUTE_MEAN = f"""
WITH numbers AS ({_NUMBERS})
SELECT datetime, compressor_id, {_each("coalesce({f}, avg({f}) OVER ()) AS {f}")} FROM numbers
"""

# Filling nulls with the mean leaves the mean as it is and shrinks the spread.
FIT_SCALER = f"""
WITH numbers AS ({_NUMBERS} WHERE datetime < {_CUTOFF}),
filled AS (SELECT {_each("coalesce({f}, avg({f}) OVER ()) AS {f}")} FROM numbers)
""" + "\nUNION ALL\n".join(
    f"SELECT {i} AS position, '{f}' AS feature, avg({f}) AS mean, coalesce(nullif(stddev_pop({f}), 0), 1) AS scale FROM filled"
    for i, f in enumerate(SENSOR_FEATURES)
)

# Rows without a device are left out, as in scoring.
APPLY_SCALER = f"""
WITH fit AS ({FIT_SCALER}),
kept AS ({_NUMBERS} WHERE compressor_id IS NOT NULL),
imputed AS (SELECT datetime, compressor_id, {_each("coalesce({f}, avg({f}) OVER ()) AS {f}")} FROM kept)
SELECT datetime, compressor_id,
  {_each("coalesce(({f} - (SELECT mean FROM fit WHERE feature = '{f}')) / (SELECT scale FROM fit WHERE feature = '{f}'), 0) AS {f}")}
FROM imputed
"""

ONE_HOT_DEVICES = f"""
WITH known AS (SELECT list(DISTINCT compressor_id ORDER BY compressor_id) AS ids FROM sensor_readings WHERE compressor_id IS NOT NULL)
SELECT datetime, {_each('{f}')},
  list_transform(ids, lambda x: CASE WHEN x = compressor_id THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS compressor_id_indicators
FROM sensor_readings, known
"""

_CONTENTS = f"""
SELECT compressor_id, ord - 9 AS window_number, first_value(datetime) OVER steps AS start_datetime, datetime AS end_datetime,
  flatten(list([{_each('z_{f}')}]) OVER steps) AS values
FROM numbered WINDOW steps AS (PARTITION BY compressor_id ORDER BY ord ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
QUALIFY ord >= 9
"""

SLIDING_WINDOWS = over_scaled(_CONTENTS)

VALIDATION_SPLIT = over_scaled("""
SELECT compressor_id, ord - 9 AS window_number,
  CASE WHEN ord - 9 < floor(0.8 * (count(*) OVER (PARTITION BY compressor_id) - 9)) THEN 'train' ELSE 'validation' END AS split
FROM numbered QUALIFY ord >= 9
""")

ANOMALOUS_WINDOWS = over_scored(f"""
WITH contents AS ({SLIDING_WINDOWS}),
placed AS (SELECT *, row_number() OVER (ORDER BY compressor_id, window_number) - 1 AS sequence_index FROM contents)
SELECT sequence_index, p.compressor_id, p.end_datetime, p.values
FROM placed p JOIN scored USING (sequence_index) WHERE is_anomaly_point
""")

GLOBAL_THRESHOLD = over_scored(f"""
WITH flagged AS (
  SELECT * REPLACE (t AS threshold, reconstruction_error > t AS is_anomaly_point, reconstruction_error / nullif(t, 0) AS anomaly_score)
  FROM scored, (SELECT quantile_cont(reconstruction_error, 0.95) AS t FROM scored)
), runs AS (
  SELECT *, sum(CASE WHEN is_anomaly_point THEN 0 ELSE 1 END) OVER (PARTITION BY compressor_id ORDER BY sequence_index) AS run FROM flagged
), counted AS (
  SELECT *, CASE WHEN is_anomaly_point THEN count(*) FILTER (WHERE is_anomaly_point) OVER (PARTITION BY compressor_id, run ORDER BY sequence_index) ELSE 0 END AS place
  FROM runs
)
SELECT sequence_index, compressor_id, start_datetime, end_datetime, reconstruction_error, {_each('error_{f}')},
  threshold, is_anomaly_point, anomaly_score, place AS consecutive_count, place >= 3 AS triggered_anomaly
FROM counted
""")

_ERRORS = "\nUNION ALL\n".join(
    f"SELECT sequence_index, compressor_id, triggered_anomaly, consecutive_count, {i} AS position, '{f}' AS feature_name, error_{f} AS error FROM scored"
    for i, f in enumerate(SENSOR_FEATURES)
)

DEVICE_FEATURE_STATISTICS = over_scored(f"""
WITH errors AS ({_ERRORS})
SELECT compressor_id, feature_name, avg(error) AS mean_error, stddev_samp(error) AS std_error, max(error) AS max_error,
  quantile_cont(error, 0.95) AS p95_error, count(error) AS sample_count
FROM errors WHERE error IS NOT NULL GROUP BY compressor_id, feature_name
""")

FEATURE_CONTRIBUTION = over_scored(f"""
WITH errors AS ({_ERRORS}),
means AS (
  SELECT feature_name, position, avg(error) FILTER (WHERE triggered_anomaly) AS a, coalesce(avg(error) FILTER (WHERE NOT triggered_anomaly), 0) AS n
  FROM errors GROUP BY feature_name, position HAVING bool_or(triggered_anomaly)
)
SELECT feature_name, a AS triggered_mean, n AS normal_mean, a / (n + 1e-10) AS increase_ratio, 100 * a / sum(a) OVER () AS contribution_pct,
  100 * a / sum(a) OVER () > 100.0 / 11 AS above_average, CAST(row_number() OVER (ORDER BY a DESC, position) AS INTEGER) AS rank
FROM means
""")

DEVICE_FEATURE_CONTRIBUTION = over_scored(f"""
WITH errors AS ({_ERRORS}),
means AS (
  SELECT compressor_id, feature_name, position, avg(error) FILTER (WHERE triggered_anomaly) AS a,
    coalesce(avg(error) FILTER (WHERE NOT triggered_anomaly), 0) AS n
  FROM errors GROUP BY compressor_id, feature_name, position HAVING bool_or(triggered_anomaly)
)
SELECT compressor_id, feature_name, a / (n + 1e-10) AS increase_ratio, 100 * a / sum(a) OVER (PARTITION BY compressor_id) AS contribution_pct,
  CAST(row_number() OVER (PARTITION BY compressor_id ORDER BY a DESC, position) AS INTEGER) AS rank
FROM means QUALIFY rank <= 5
""")

_WORST = f"""
errors AS ({_ERRORS}),
places AS (SELECT *, row_number() OVER (PARTITION BY sequence_index ORDER BY error DESC, position) AS place FROM errors WHERE error IS NOT NULL),
worst AS (
  SELECT sequence_index, {", ".join(
    f"max(feature_name) FILTER (WHERE place = {i}) AS top_feature_{i}, max(error) FILTER (WHERE place = {i}) AS top_feature_{i}_error" for i in (1, 2, 3)
)}
  FROM places GROUP BY sequence_index
)"""
_WORST_COLUMNS = ", ".join(f"top_feature_{i}, top_feature_{i}_error" for i in (1, 2, 3))

TOP_FEATURES = over_scored(f"WITH {_WORST}\nSELECT * FROM worst")

TOP_ANOMALIES = over_scored(f"""
WITH {_WORST}
SELECT CAST(row_number() OVER (ORDER BY anomaly_score DESC, sequence_index) AS INTEGER) AS rank, compressor_id, end_datetime AS timestamp,
  sequence_index, anomaly_score, reconstruction_error, {_WORST_COLUMNS}
FROM scored JOIN worst USING (sequence_index) WHERE triggered_anomaly QUALIFY rank <= 10
""")

TOP_ANOMALIES_PER_DEVICE = over_scored(f"""
WITH {_WORST},
best AS (
  SELECT * FROM scored WHERE triggered_anomaly
  QUALIFY row_number() OVER (PARTITION BY compressor_id ORDER BY anomaly_score DESC, sequence_index) <= 5
)
SELECT CAST(row_number() OVER (ORDER BY anomaly_score DESC, sequence_index) AS INTEGER) AS rank, compressor_id, end_datetime AS timestamp,
  sequence_index, anomaly_score, reconstruction_error, {_WORST_COLUMNS}, threshold AS threshold_used
FROM best JOIN worst USING (sequence_index)
""")

EVENT_ROOT_CAUSE = over_scored(f"""
WITH errors AS ({_ERRORS}),
events AS ({_EVENTS.format(source="scored", flag="triggered_anomaly")}),
means AS (
  SELECT e.compressor_id, event_number, feature_name, position, avg(error) AS m
  FROM events e JOIN errors x ON x.sequence_index BETWEEN first_index AND last_index
  GROUP BY ALL
)
SELECT compressor_id, event_number, arg_max(feature_name, (m, -position)) AS top_feature, max(m) / sum(m) AS top_share
FROM means GROUP BY compressor_id, event_number
""")

BATCH_SUMMARY = over_scored("""
SELECT 'baseline' AS batch_id, count(*) AS total_sequences, count(*) FILTER (WHERE triggered_anomaly) AS anomalies_detected,
  100.0 * count(*) FILTER (WHERE triggered_anomaly) / count(*) AS anomaly_rate, avg(reconstruction_error) AS avg_reconstruction_error,
  max(reconstruction_error) AS max_reconstruction_error, coalesce(avg(anomaly_score) FILTER (WHERE triggered_anomaly), 0) AS avg_anomaly_score,
  min(start_datetime) AS data_start_time, max(end_datetime) AS data_end_time, count(DISTINCT compressor_id) AS unique_compressors,
  10 AS sequence_length, avg(threshold) AS threshold
FROM scored
""")

_SIGNALS = "\nUNION ALL\n".join(
    f"SELECT compressor_id, datetime, '{f}' AS signal, {f} AS x FROM sensor_readings WHERE compressor_id IS NOT NULL AND NOT isnan({f})"
    for f in SENSOR_FEATURES if f != "encoding"
)

SIGNAL_FEATURES = f"""
WITH each AS ({_SIGNALS}),
placed AS (
  SELECT *, x - avg(x) OVER (PARTITION BY compressor_id, signal) AS d, date_diff('microsecond', TIMESTAMP '2026-03-01', datetime) / 864e8 AS day,
    pow(0.7, row_number() OVER (PARTITION BY compressor_id, signal ORDER BY datetime DESC, x DESC) - 1) AS w
  FROM each
)
SELECT compressor_id, signal, sqrt(avg(x * x)) AS rms, var_samp(x) AS var,
  avg(d ** 3) / nullif(var_pop(x), 0) ** 1.5 AS skew, avg(d ** 4) / nullif(var_pop(x), 0) ** 2 - 3 AS kurtosis,
  CASE WHEN var_pop(day) > 0 THEN regr_slope(x, day) END AS slope, sum(w * x) / sum(w) AS ewma
FROM placed GROUP BY compressor_id, signal
"""

ALARM_TUNING = over_scored("""
WITH levels AS (
  SELECT compressor_id, avg(reconstruction_error) AS mean, stddev_pop(reconstruction_error) AS std
  FROM scored WHERE end_datetime < TIMESTAMP '2026-03-05 00:00:00' GROUP BY compressor_id
), judged AS (
  SELECT s.*, m, reconstruction_error > coalesce(mean + m * std, (SELECT quantile_cont(reconstruction_error, 0.95) FROM scored)) AS point
  FROM scored s LEFT JOIN levels USING (compressor_id), (VALUES (1.0), (1.5), (2.0), (2.5), (3.0)) AS ms(m)
), placed AS (
  SELECT *, sequence_index - coalesce(max(CASE WHEN NOT point THEN sequence_index END) OVER (
      PARTITION BY compressor_id, m ORDER BY sequence_index), min(sequence_index) OVER (PARTITION BY compressor_id, m) - 1) AS n
  FROM judged
), events AS (
  SELECT m, k, compressor_id, trim(compressor_id, ' ') AS id, sequence_index - n AS run, count(*) AS windows, min(start_datetime) AS s, max(end_datetime) AS e
  FROM placed, (VALUES (1), (2), (3), (5), (10)) AS ks(k) WHERE point AND n >= k GROUP BY ALL
), faults AS (
  SELECT fault_id, trim(compressor_id, ' ') AS id, started_at AS s, coalesce(ended_at, TIMESTAMP '9999-01-01') AS e FROM fault_log
  WHERE compressor_id IS NOT NULL AND (ended_at IS NULL OR ended_at >= started_at)
), observed AS (
  SELECT * FROM faults f WHERE EXISTS (
    SELECT 1 FROM scored w WHERE trim(w.compressor_id, ' ') = f.id AND w.start_datetime <= f.e AND w.end_datetime >= f.s)
), counted AS (
  SELECT m, k, sum(windows) AS triggered_windows, count(*) AS events,
    count(*) FILTER (WHERE EXISTS (SELECT 1 FROM observed f WHERE f.id = v.id AND f.s <= v.e AND f.e >= v.s)) AS matched_events
  FROM events v GROUP BY m, k
), found AS (
  SELECT m, k, count(DISTINCT fault_id) AS detected_faults FROM events v JOIN observed f ON f.id = v.id AND f.s <= v.e AND f.e >= v.s GROUP BY m, k
)
SELECT m::DOUBLE AS std_multiplier, k AS min_consecutive, coalesce(triggered_windows, 0)::BIGINT AS triggered_windows, coalesce(events, 0) AS events,
  coalesce(matched_events, 0) AS matched_events, (SELECT count(*) FROM observed) AS faults, coalesce(detected_faults, 0) AS detected_faults,
  matched_events / nullif(events, 0) AS precision, coalesce(detected_faults, 0) / nullif((SELECT count(*) FROM observed), 0) AS recall
FROM (VALUES (1.0), (1.5), (2.0), (2.5), (3.0)) AS ms(m) CROSS JOIN (VALUES (1), (2), (3), (5), (10)) AS ks(k)
  LEFT JOIN counted USING (m, k) LEFT JOIN found USING (m, k)
""")
