-- Readings at or above 320 V per vehicle in 15 s windows of arrival time.
SELECT vin, arrival_ms - (arrival_ms % 15000) AS window_start_ms,
  arrival_ms - (arrival_ms % 15000) + 15000 AS window_end_ms,
  count(*) FILTER (WHERE total_voltage IS NOT NULL AND isfinite(total_voltage) AND total_voltage >= 320.0) AS cnt_high
FROM battery_readings WHERE vin IS NOT NULL GROUP BY ALL
