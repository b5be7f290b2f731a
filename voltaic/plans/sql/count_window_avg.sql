-- On every second reading of a vehicle, the mean of its last ten voltages.
WITH u AS (
  SELECT seq, vin,
    row_number() OVER (PARTITION BY vin ORDER BY seq) AS k,
    avg(total_voltage) OVER (PARTITION BY vin ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS a
  FROM battery_readings
  WHERE vin IS NOT NULL AND total_voltage IS NOT NULL AND isfinite(total_voltage)
)
SELECT seq, vin, CAST(least(k, 10) AS INTEGER) AS window_count, a AS avg_voltage FROM u WHERE k % 2 = 0
