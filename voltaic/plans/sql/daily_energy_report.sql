-- Energy per vehicle and UTC day: each reading holds until the next one, for a minute at most.
WITH u AS (
  SELECT vin, ts_ms, arg_max({'p': total_voltage * total_current, 's': charge_status}, seq) AS r
  FROM battery_readings
  WHERE vin IS NOT NULL AND ts_ms IS NOT NULL AND charge_status IS NOT NULL
    AND total_voltage IS NOT NULL AND isfinite(total_voltage) AND total_current IS NOT NULL AND isfinite(total_current)
  GROUP BY vin, ts_ms
), d AS (SELECT *, lead(ts_ms) OVER (PARTITION BY vin ORDER BY ts_ms) - ts_ms AS gap FROM u),
h AS (SELECT *, CASE WHEN gap <= 60000 THEN gap ELSE 0 END AS ms FROM d)
SELECT vin, CAST(DATE '1970-01-01' + CAST(floor(ts_ms / 86400000.0) AS INTEGER) AS DATE) AS day,
  CAST(sum(ms) AS BIGINT) AS covered_ms,
  coalesce(sum(r.p * ms / 3.6e9) FILTER (WHERE r.s = 1), 0.0) AS charged_kwh,
  coalesce(sum(r.p * ms / 3.6e9) FILTER (WHERE r.s = 0), 0.0) AS used_kwh
FROM h GROUP BY ALL
