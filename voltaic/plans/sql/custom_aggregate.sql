-- Mean of each vehicle's finite voltages.
SELECT vin, avg(total_voltage) AS result FROM battery_readings
WHERE vin IS NOT NULL AND total_voltage IS NOT NULL AND isfinite(total_voltage) GROUP BY vin
