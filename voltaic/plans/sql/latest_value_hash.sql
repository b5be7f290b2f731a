-- The key-value store after writing each vehicle's last-arrival voltage as text.
WITH latest AS (
  SELECT vin, CAST(arg_max(total_voltage, seq) AS VARCHAR) AS v FROM battery_readings
  WHERE vin IS NOT NULL AND total_voltage IS NOT NULL AND isfinite(total_voltage) GROUP BY vin
), upd AS (SELECT 'fleet:voltage:latest' AS hash, vin AS field, v FROM latest)
SELECT coalesce(s.hash, u.hash) AS hash, coalesce(s.field, u.field) AS field,
       coalesce(u.v, s.value) AS value
FROM (SELECT DISTINCT hash, field, value FROM voltage_hash) s
FULL OUTER JOIN upd u ON s.hash = u.hash AND s.field = u.field
