-- Finite voltages routed high (>= 320) or low.
SELECT seq, vin, total_voltage, CASE WHEN total_voltage >= 320.0 THEN 'high' ELSE 'low' END AS route
FROM battery_readings WHERE total_voltage IS NOT NULL AND isfinite(total_voltage)
