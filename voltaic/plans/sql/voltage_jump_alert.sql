-- Consecutive voltages of a vehicle that differ by at least 10.
WITH u AS (
  SELECT seq, vin, total_voltage,
    lag(total_voltage) OVER (PARTITION BY vin ORDER BY seq) AS previous_voltage
  FROM battery_readings
  WHERE vin IS NOT NULL AND total_voltage IS NOT NULL AND isfinite(total_voltage)
)
SELECT seq, vin, previous_voltage, total_voltage FROM u
WHERE previous_voltage IS NOT NULL AND abs(total_voltage - previous_voltage) >= 10.0
