-- Per vehicle and UTC day: count, count at or above 320 V, mean, min, max.
SELECT vin, CAST(DATE '1970-01-01' + CAST(floor(ts_ms / 86400000.0) AS INTEGER) AS DATE) AS day, count(*) AS cnt,
  count(*) FILTER (WHERE total_voltage >= 320.0) AS cnt_high, avg(total_voltage) AS avg_voltage,
  min(total_voltage) AS min_voltage, max(total_voltage) AS max_voltage
FROM battery_readings
WHERE vin IS NOT NULL AND ts_ms IS NOT NULL AND total_voltage IS NOT NULL AND isfinite(total_voltage)
GROUP BY ALL
