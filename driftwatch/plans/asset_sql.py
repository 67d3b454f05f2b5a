"""Plain SQL statements of what the asset jobs return, for the tests (on DuckDB)."""

from __future__ import annotations

PARSED_READINGS = r"""
SELECT try_strptime(timestamp, '%m/%d/%Y %H:%M') AS timestamp, asset_id, temperature_c, vibration_mm_s, anomaly
FROM asset_readings WHERE regexp_full_match(timestamp, '\d+/\d+/\d+ \d+:\d+') AND try_strptime(timestamp, '%m/%d/%Y %H:%M') IS NOT NULL
"""

_TRIMMED = f"parsed AS ({PARSED_READINGS}), readings AS (SELECT * REPLACE (trim(asset_id, ' ') AS asset_id) FROM parsed)"

ASSET_TIMESERIES = f"""
WITH {_TRIMMED}
SELECT timestamp, vibration_mm_s FROM readings
WHERE asset_id = 'AST-HQ-0001' AND timestamp BETWEEN TIMESTAMP '2026-03-03 00:00:00' AND TIMESTAMP '2026-03-03 23:59:00'
"""

ASSET_HEALTH = f"""
WITH {_TRIMMED},
register AS (
  SELECT asset_id, CASE WHEN count(DISTINCT rated_power_kw) = 1 AND count(rated_power_kw) = count(*)
    THEN CASE WHEN min(rated_power_kw) < 300 THEN 4.5 ELSE 7.1 END END AS vib_limit
  FROM (SELECT * REPLACE (trim(asset_id, ' ') AS asset_id) FROM asset_meta) GROUP BY asset_id
), stats AS (
  SELECT asset_id, min(temperature_c) AS t0, max(temperature_c) AS t1, avg(temperature_c) AS tm, stddev_samp(temperature_c) AS ts,
    min(vibration_mm_s) AS v0, max(vibration_mm_s) AS v1, avg(vibration_mm_s) AS vm, stddev_samp(vibration_mm_s) AS vs,
    regr_slope(vibration_mm_s, date_diff('minute', TIMESTAMP '2026-03-01', timestamp) / 1440) AS slope
  FROM readings GROUP BY asset_id
)
SELECT asset_id, round(t0, 2) AS temp_min, round(t1, 2) AS temp_max, round(tm, 2) AS temp_mean, round(ts, 2) AS temp_std,
  round(v0, 2) AS vib_min, round(v1, 2) AS vib_max, round(vm, 2) AS vib_mean, round(vs, 2) AS vib_std,
  vib_limit, v1 > vib_limit AS over_limit, CASE WHEN slope > 0.01 THEN 'up' WHEN slope < -0.01 THEN 'down' ELSE 'flat' END AS trend
FROM stats LEFT JOIN register USING (asset_id)
"""

_LIFE = f"""
{_TRIMMED},
plans AS (SELECT *, row_number() OVER () AS plan FROM service_plans),
fits AS (
  SELECT plan, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS confidence
  FROM (
    SELECT plan, vibration_mm_s AS y, date_diff('minute', last_service::TIMESTAMP, timestamp) / 1440 AS x
    FROM plans p JOIN readings r ON trim(p.asset_id, ' ') = r.asset_id WHERE vibration_mm_s IS NOT NULL AND last_service IS NOT NULL
  ) GROUP BY plan HAVING count(*) >= 2
), life AS (
  SELECT p.*, slope, intercept, confidence,
    CASE WHEN slope > 0 THEN (7.1 - (intercept + slope * date_diff('day', last_service, DATE '2026-03-09'))) / slope END AS rul_days
  FROM plans p LEFT JOIN fits USING (plan)
)"""

REMAINING_LIFE = f"WITH {_LIFE}\nSELECT asset_id, component_id, slope, intercept, rul_days, confidence FROM life"

MAINTENANCE_DATES = f"""
WITH {_LIFE},
dates AS (
  SELECT *, last_service + oem_cycle_days AS cycle_date,
    DATE '2026-03-09' + CAST(floor(rul_days * coalesce([0.6, 0.7, 0.8, 0.85, 0.9][CASE WHEN criticality BETWEEN 1 AND 5 THEN criticality END], 0.8)) AS INTEGER)
      AS condition_date
  FROM life
)
SELECT asset_id, component_id, least(cycle_date, condition_date) AS target_date,
  CASE WHEN cycle_date <= condition_date OR condition_date IS NULL AND cycle_date IS NOT NULL THEN 'oem_cycle'
    WHEN condition_date IS NOT NULL THEN 'condition' END AS reason,
  least(cycle_date, condition_date) <= DATE '2026-03-09' + coalesce(horizon_days, 14) AS due
FROM dates
"""

DRAFT_WORK_ORDERS = f"""
WITH due AS (
  SELECT DISTINCT d.*, CASE WHEN p.criticality BETWEEN 1 AND 5 THEN p.criticality ELSE 3 END AS criticality
  FROM ({MAINTENANCE_DATES}) d JOIN service_plans p USING (asset_id, component_id) WHERE due
), health AS ({ASSET_HEALTH}),
orders AS (
  SELECT asset_id, greatest(min(target_date), DATE '2026-03-09')::DATE AS plan_date, list(component_id ORDER BY target_date, component_id) AS components,
    first(reason ORDER BY target_date, component_id) AS reason, max(criticality)::INTEGER AS criticality
  FROM due GROUP BY asset_id
)
SELECT asset_id, plan_date, components, reason, criticality, over_limit,
  row_number() OVER (ORDER BY coalesce(over_limit, false) DESC, criticality DESC, plan_date, asset_id) AS priority
FROM orders LEFT JOIN health USING (asset_id)
"""
