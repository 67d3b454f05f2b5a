-- Scored windows of a batch under the stand-in reconstructor (predicts 0
-- after scaling), written as plain SQL over the raw readings table.
-- Cutoff 2026-03-05, windows of 10 rows, trigger after 3 points in a run.
WITH kept AS (
  SELECT datetime, compressor_id,
    CASE WHEN isnan(filter_dp) THEN NULL ELSE filter_dp END AS filter_dp,
    CASE WHEN isnan(seal_gas_flow) THEN NULL ELSE seal_gas_flow END AS seal_gas_flow,
    CASE WHEN isnan(seal_gas_diff_pressure) THEN NULL ELSE seal_gas_diff_pressure END AS seal_gas_diff_pressure,
    CASE WHEN isnan(seal_gas_temp) THEN NULL ELSE seal_gas_temp END AS seal_gas_temp,
    CASE WHEN isnan(primary_vent_flow) THEN NULL ELSE primary_vent_flow END AS primary_vent_flow,
    CASE WHEN isnan(primary_vent_pressure) THEN NULL ELSE primary_vent_pressure END AS primary_vent_pressure,
    CASE WHEN isnan(secondary_seal_gas_flow) THEN NULL ELSE secondary_seal_gas_flow END AS secondary_seal_gas_flow,
    CASE WHEN isnan(separation_seal_gas_flow) THEN NULL ELSE separation_seal_gas_flow END AS separation_seal_gas_flow,
    CASE WHEN isnan(separation_seal_gas_pressure) THEN NULL ELSE separation_seal_gas_pressure END AS separation_seal_gas_pressure,
    CASE WHEN isnan(seal_gas_to_vent_diff_pressure) THEN NULL ELSE seal_gas_to_vent_diff_pressure END AS seal_gas_to_vent_diff_pressure,
    CASE WHEN isnan(encoding) THEN NULL ELSE encoding END AS encoding
  FROM sensor_readings
  WHERE compressor_id IS NOT NULL
),
means AS (
  SELECT avg(filter_dp) AS m_filter_dp,
    avg(seal_gas_flow) AS m_seal_gas_flow,
    avg(seal_gas_diff_pressure) AS m_seal_gas_diff_pressure,
    avg(seal_gas_temp) AS m_seal_gas_temp,
    avg(primary_vent_flow) AS m_primary_vent_flow,
    avg(primary_vent_pressure) AS m_primary_vent_pressure,
    avg(secondary_seal_gas_flow) AS m_secondary_seal_gas_flow,
    avg(separation_seal_gas_flow) AS m_separation_seal_gas_flow,
    avg(separation_seal_gas_pressure) AS m_separation_seal_gas_pressure,
    avg(seal_gas_to_vent_diff_pressure) AS m_seal_gas_to_vent_diff_pressure,
    avg(encoding) AS m_encoding
  FROM kept
),
imputed AS (
  SELECT k.datetime, k.compressor_id,
    k.filter_dp AS r_filter_dp,
    k.seal_gas_flow AS r_seal_gas_flow,
    k.seal_gas_diff_pressure AS r_seal_gas_diff_pressure,
    k.seal_gas_temp AS r_seal_gas_temp,
    k.primary_vent_flow AS r_primary_vent_flow,
    k.primary_vent_pressure AS r_primary_vent_pressure,
    k.secondary_seal_gas_flow AS r_secondary_seal_gas_flow,
    k.separation_seal_gas_flow AS r_separation_seal_gas_flow,
    k.separation_seal_gas_pressure AS r_separation_seal_gas_pressure,
    k.seal_gas_to_vent_diff_pressure AS r_seal_gas_to_vent_diff_pressure,
    k.encoding AS r_encoding,
    coalesce(k.filter_dp, m.m_filter_dp) AS filter_dp,
    coalesce(k.seal_gas_flow, m.m_seal_gas_flow) AS seal_gas_flow,
    coalesce(k.seal_gas_diff_pressure, m.m_seal_gas_diff_pressure) AS seal_gas_diff_pressure,
    coalesce(k.seal_gas_temp, m.m_seal_gas_temp) AS seal_gas_temp,
    coalesce(k.primary_vent_flow, m.m_primary_vent_flow) AS primary_vent_flow,
    coalesce(k.primary_vent_pressure, m.m_primary_vent_pressure) AS primary_vent_pressure,
    coalesce(k.secondary_seal_gas_flow, m.m_secondary_seal_gas_flow) AS secondary_seal_gas_flow,
    coalesce(k.separation_seal_gas_flow, m.m_separation_seal_gas_flow) AS separation_seal_gas_flow,
    coalesce(k.separation_seal_gas_pressure, m.m_separation_seal_gas_pressure) AS separation_seal_gas_pressure,
    coalesce(k.seal_gas_to_vent_diff_pressure, m.m_seal_gas_to_vent_diff_pressure) AS seal_gas_to_vent_diff_pressure,
    coalesce(k.encoding, m.m_encoding) AS encoding
  FROM kept k CROSS JOIN means m
),
scaler AS (
  SELECT avg(filter_dp) AS mu_filter_dp, CASE WHEN coalesce(stddev_pop(filter_dp), 0) = 0 THEN 1.0 ELSE stddev_pop(filter_dp) END AS s_filter_dp,
    avg(seal_gas_flow) AS mu_seal_gas_flow, CASE WHEN coalesce(stddev_pop(seal_gas_flow), 0) = 0 THEN 1.0 ELSE stddev_pop(seal_gas_flow) END AS s_seal_gas_flow,
    avg(seal_gas_diff_pressure) AS mu_seal_gas_diff_pressure, CASE WHEN coalesce(stddev_pop(seal_gas_diff_pressure), 0) = 0 THEN 1.0 ELSE stddev_pop(seal_gas_diff_pressure) END AS s_seal_gas_diff_pressure,
    avg(seal_gas_temp) AS mu_seal_gas_temp, CASE WHEN coalesce(stddev_pop(seal_gas_temp), 0) = 0 THEN 1.0 ELSE stddev_pop(seal_gas_temp) END AS s_seal_gas_temp,
    avg(primary_vent_flow) AS mu_primary_vent_flow, CASE WHEN coalesce(stddev_pop(primary_vent_flow), 0) = 0 THEN 1.0 ELSE stddev_pop(primary_vent_flow) END AS s_primary_vent_flow,
    avg(primary_vent_pressure) AS mu_primary_vent_pressure, CASE WHEN coalesce(stddev_pop(primary_vent_pressure), 0) = 0 THEN 1.0 ELSE stddev_pop(primary_vent_pressure) END AS s_primary_vent_pressure,
    avg(secondary_seal_gas_flow) AS mu_secondary_seal_gas_flow, CASE WHEN coalesce(stddev_pop(secondary_seal_gas_flow), 0) = 0 THEN 1.0 ELSE stddev_pop(secondary_seal_gas_flow) END AS s_secondary_seal_gas_flow,
    avg(separation_seal_gas_flow) AS mu_separation_seal_gas_flow, CASE WHEN coalesce(stddev_pop(separation_seal_gas_flow), 0) = 0 THEN 1.0 ELSE stddev_pop(separation_seal_gas_flow) END AS s_separation_seal_gas_flow,
    avg(separation_seal_gas_pressure) AS mu_separation_seal_gas_pressure, CASE WHEN coalesce(stddev_pop(separation_seal_gas_pressure), 0) = 0 THEN 1.0 ELSE stddev_pop(separation_seal_gas_pressure) END AS s_separation_seal_gas_pressure,
    avg(seal_gas_to_vent_diff_pressure) AS mu_seal_gas_to_vent_diff_pressure, CASE WHEN coalesce(stddev_pop(seal_gas_to_vent_diff_pressure), 0) = 0 THEN 1.0 ELSE stddev_pop(seal_gas_to_vent_diff_pressure) END AS s_seal_gas_to_vent_diff_pressure,
    avg(encoding) AS mu_encoding, CASE WHEN coalesce(stddev_pop(encoding), 0) = 0 THEN 1.0 ELSE stddev_pop(encoding) END AS s_encoding
  FROM imputed
  WHERE datetime < TIMESTAMP '2026-03-05 00:00:00'
),
scaled AS (
  SELECT i.datetime, i.compressor_id,
    i.r_filter_dp,
    i.r_seal_gas_flow,
    i.r_seal_gas_diff_pressure,
    i.r_seal_gas_temp,
    i.r_primary_vent_flow,
    i.r_primary_vent_pressure,
    i.r_secondary_seal_gas_flow,
    i.r_separation_seal_gas_flow,
    i.r_separation_seal_gas_pressure,
    i.r_seal_gas_to_vent_diff_pressure,
    i.r_encoding,
    coalesce((i.filter_dp - s.mu_filter_dp) / s.s_filter_dp, 0.0) AS z_filter_dp,
    coalesce((i.seal_gas_flow - s.mu_seal_gas_flow) / s.s_seal_gas_flow, 0.0) AS z_seal_gas_flow,
    coalesce((i.seal_gas_diff_pressure - s.mu_seal_gas_diff_pressure) / s.s_seal_gas_diff_pressure, 0.0) AS z_seal_gas_diff_pressure,
    coalesce((i.seal_gas_temp - s.mu_seal_gas_temp) / s.s_seal_gas_temp, 0.0) AS z_seal_gas_temp,
    coalesce((i.primary_vent_flow - s.mu_primary_vent_flow) / s.s_primary_vent_flow, 0.0) AS z_primary_vent_flow,
    coalesce((i.primary_vent_pressure - s.mu_primary_vent_pressure) / s.s_primary_vent_pressure, 0.0) AS z_primary_vent_pressure,
    coalesce((i.secondary_seal_gas_flow - s.mu_secondary_seal_gas_flow) / s.s_secondary_seal_gas_flow, 0.0) AS z_secondary_seal_gas_flow,
    coalesce((i.separation_seal_gas_flow - s.mu_separation_seal_gas_flow) / s.s_separation_seal_gas_flow, 0.0) AS z_separation_seal_gas_flow,
    coalesce((i.separation_seal_gas_pressure - s.mu_separation_seal_gas_pressure) / s.s_separation_seal_gas_pressure, 0.0) AS z_separation_seal_gas_pressure,
    coalesce((i.seal_gas_to_vent_diff_pressure - s.mu_seal_gas_to_vent_diff_pressure) / s.s_seal_gas_to_vent_diff_pressure, 0.0) AS z_seal_gas_to_vent_diff_pressure,
    coalesce((i.encoding - s.mu_encoding) / s.s_encoding, 0.0) AS z_encoding
  FROM imputed i CROSS JOIN scaler s
),
numbered AS (
  SELECT *,
    row_number() OVER (PARTITION BY compressor_id ORDER BY datetime, r_filter_dp ASC NULLS FIRST, r_seal_gas_flow ASC NULLS FIRST, r_seal_gas_diff_pressure ASC NULLS FIRST, r_seal_gas_temp ASC NULLS FIRST, r_primary_vent_flow ASC NULLS FIRST, r_primary_vent_pressure ASC NULLS FIRST, r_secondary_seal_gas_flow ASC NULLS FIRST, r_separation_seal_gas_flow ASC NULLS FIRST, r_separation_seal_gas_pressure ASC NULLS FIRST, r_seal_gas_to_vent_diff_pressure ASC NULLS FIRST, r_encoding ASC NULLS FIRST) - 1 AS ord
  FROM scaled
),
framed AS (
  SELECT compressor_id, ord,
    ord - 9 AS window_number,
    first_value(datetime) OVER fr AS start_datetime,
    datetime AS end_datetime,
    avg(z_filter_dp * z_filter_dp) OVER fr AS error_filter_dp,
    avg(z_seal_gas_flow * z_seal_gas_flow) OVER fr AS error_seal_gas_flow,
    avg(z_seal_gas_diff_pressure * z_seal_gas_diff_pressure) OVER fr AS error_seal_gas_diff_pressure,
    avg(z_seal_gas_temp * z_seal_gas_temp) OVER fr AS error_seal_gas_temp,
    avg(z_primary_vent_flow * z_primary_vent_flow) OVER fr AS error_primary_vent_flow,
    avg(z_primary_vent_pressure * z_primary_vent_pressure) OVER fr AS error_primary_vent_pressure,
    avg(z_secondary_seal_gas_flow * z_secondary_seal_gas_flow) OVER fr AS error_secondary_seal_gas_flow,
    avg(z_separation_seal_gas_flow * z_separation_seal_gas_flow) OVER fr AS error_separation_seal_gas_flow,
    avg(z_separation_seal_gas_pressure * z_separation_seal_gas_pressure) OVER fr AS error_separation_seal_gas_pressure,
    avg(z_seal_gas_to_vent_diff_pressure * z_seal_gas_to_vent_diff_pressure) OVER fr AS error_seal_gas_to_vent_diff_pressure,
    avg(z_encoding * z_encoding) OVER fr AS error_encoding
  FROM numbered
  WINDOW fr AS (PARTITION BY compressor_id ORDER BY ord ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
),
windows AS (
  SELECT *, (error_filter_dp + error_seal_gas_flow + error_seal_gas_diff_pressure + error_seal_gas_temp + error_primary_vent_flow + error_primary_vent_pressure + error_secondary_seal_gas_flow + error_separation_seal_gas_flow + error_separation_seal_gas_pressure + error_seal_gas_to_vent_diff_pressure + error_encoding) / 11.0 AS reconstruction_error
  FROM framed
  WHERE ord >= 9
),
indexed AS (
  SELECT *, row_number() OVER (ORDER BY compressor_id, window_number) - 1 AS sequence_index
  FROM windows
),
device_threshold AS (
  SELECT compressor_id, avg(reconstruction_error) + 2 * stddev_pop(reconstruction_error) AS threshold
  FROM indexed
  WHERE end_datetime < TIMESTAMP '2026-03-05 00:00:00'
  GROUP BY compressor_id
),
fallback AS (
  SELECT quantile_cont(reconstruction_error, 0.95) AS fallback FROM indexed
),
thresholded AS (
  SELECT x.*, coalesce(d.threshold, f.fallback) AS threshold
  FROM indexed x LEFT JOIN device_threshold d USING (compressor_id) CROSS JOIN fallback f
),
flagged AS (
  SELECT *,
    coalesce(reconstruction_error > threshold, false) AS is_anomaly_point,
    CASE WHEN threshold <> 0 THEN reconstruction_error / threshold END AS anomaly_score
  FROM thresholded
),
counted AS (
  SELECT *,
    window_number - coalesce(max(CASE WHEN NOT is_anomaly_point THEN window_number END) OVER (
      PARTITION BY compressor_id ORDER BY window_number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), -1) AS consecutive_count
  FROM flagged
)
SELECT sequence_index, compressor_id, start_datetime, end_datetime, reconstruction_error,
  error_filter_dp, error_seal_gas_flow, error_seal_gas_diff_pressure, error_seal_gas_temp, error_primary_vent_flow, error_primary_vent_pressure, error_secondary_seal_gas_flow, error_separation_seal_gas_flow, error_separation_seal_gas_pressure, error_seal_gas_to_vent_diff_pressure, error_encoding,
  threshold, is_anomaly_point, anomaly_score, consecutive_count,
  consecutive_count >= 3 AS triggered_anomaly
FROM counted
