WITH seen AS (
  SELECT vin, arrival_ms,
    max(arrival_ms) OVER (PARTITION BY vin ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_ms
  FROM battery_readings WHERE vin IS NOT NULL
), silent AS (
  SELECT vin, last_ms AS last_arrival_ms FROM seen WHERE arrival_ms > last_ms + 60000
  UNION ALL
  SELECT vin, max(arrival_ms) FROM seen GROUP BY vin
)
SELECT vin, last_arrival_ms, last_arrival_ms + 60000 AS alert_ms FROM silent
