-- Running max voltage and min current per vehicle; status forced to 1 after the first.
WITH u AS (
  SELECT * FROM battery_readings
  WHERE vin IS NOT NULL AND total_voltage IS NOT NULL AND isfinite(total_voltage)
    AND total_current IS NOT NULL AND isfinite(total_current)
)
SELECT seq, vin, ts_ms,
  max(total_voltage) OVER w AS max_voltage,
  min(total_current) OVER w AS min_current,
  CAST(CASE WHEN row_number() OVER w = 1 THEN charge_status ELSE 1 END AS SMALLINT) AS charge_status
FROM u
WINDOW w AS (PARTITION BY vin ORDER BY seq ROWS UNBOUNDED PRECEDING)
