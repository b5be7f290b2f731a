-- Latest voltage per vehicle merged into the stored table.
WITH latest AS (
  SELECT vin, arg_max(total_voltage, seq) AS v FROM battery_readings
  WHERE vin IS NOT NULL AND total_voltage IS NOT NULL AND isfinite(total_voltage) GROUP BY vin
)
SELECT s.vin, CASE WHEN l.vin IS NOT NULL THEN l.v ELSE s.total_voltage END AS total_voltage
FROM voltage_store s LEFT JOIN latest l ON s.vin = l.vin
UNION ALL
SELECT vin, v FROM latest WHERE vin NOT IN (SELECT vin FROM voltage_store WHERE vin IS NOT NULL)
