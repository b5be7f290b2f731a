-- Whole voltage history per vehicle, each voltage followed by fifty times it.
WITH u AS (
  SELECT * FROM battery_readings
  WHERE vin IS NOT NULL AND total_voltage IS NOT NULL AND isfinite(total_voltage)
)
SELECT vin, flatten(list([total_voltage, total_voltage * 50.0] ORDER BY seq)) AS history
FROM u GROUP BY vin
