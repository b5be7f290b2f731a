-- Running voltage and current sums per vehicle.
WITH u AS (
  SELECT * FROM battery_readings
  WHERE vin IS NOT NULL AND total_voltage IS NOT NULL AND isfinite(total_voltage)
    AND total_current IS NOT NULL AND isfinite(total_current)
)
SELECT seq, vin, ts_ms,
  sum(total_voltage) OVER w AS sum_voltage,
  sum(total_current) OVER w AS sum_current,
  CAST(0 AS SMALLINT) AS charge_status
FROM u
WINDOW w AS (PARTITION BY vin ORDER BY seq ROWS UNBOUNDED PRECEDING)
