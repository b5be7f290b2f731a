-- Readings per vehicle in 15 s windows of arrival time.
SELECT vin, arrival_ms - (arrival_ms % 15000) AS window_start_ms,
  arrival_ms - (arrival_ms % 15000) + 15000 AS window_end_ms, count(*) AS cnt
FROM battery_readings WHERE vin IS NOT NULL GROUP BY ALL
