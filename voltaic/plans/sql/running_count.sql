-- Position of each reading among its vehicle's readings.
SELECT seq, vin, count(*) OVER (PARTITION BY vin ORDER BY seq ROWS UNBOUNDED PRECEDING) AS running_count
FROM battery_readings WHERE vin IS NOT NULL
