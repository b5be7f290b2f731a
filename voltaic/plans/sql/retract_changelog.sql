-- Retract/add changelog of per-vehicle count and mean voltage.
WITH u AS (
  SELECT seq, vin,
    count(*) OVER w AS k,
    sum(total_voltage) OVER w AS s,
    count(total_voltage) OVER w AS n,
    sum(total_voltage) OVER wp AS ps,
    count(total_voltage) OVER wp AS pn
  FROM battery_readings WHERE vin IS NOT NULL
  WINDOW w AS (PARTITION BY vin ORDER BY seq ROWS UNBOUNDED PRECEDING),
         wp AS (PARTITION BY vin ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT seq, vin, true AS is_add, k AS cnt, CASE WHEN n > 0 THEN s / n END AS avg_voltage FROM u
UNION ALL
SELECT seq, vin, false AS is_add, k - 1 AS cnt, CASE WHEN pn > 0 THEN ps / pn END AS avg_voltage
FROM u WHERE k > 1
