-- Per vehicle: on-time, allowed-late and dropped readings.
WITH u AS (
  SELECT *, ts_ms - (ts_ms % 15000) + 15000 AS e,
    max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm
  FROM battery_readings
  WHERE vin IS NOT NULL AND ts_ms IS NOT NULL AND total_voltage IS NOT NULL AND isfinite(total_voltage)
)
SELECT vin,
  count(*) FILTER (WHERE wm IS NULL OR wm < e - 1) AS on_time,
  count(*) FILTER (WHERE wm >= e - 1 AND wm < e - 1 + 60000) AS allowed,
  count(*) FILTER (WHERE wm >= e - 1 + 60000) AS dropped
FROM u GROUP BY vin
