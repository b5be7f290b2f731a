-- Rise alerts where a drop only forgets the pending deadline: deadlines stay pending and
-- each fires once, at the first reading at or after it or after the vehicle's last one.
WITH RECURSIVE u AS (
  SELECT vin, ts_ms AS t, total_voltage AS v,
    row_number() OVER (PARTITION BY vin ORDER BY seq) AS rn,
    count(*) OVER (PARTITION BY vin) AS n
  FROM battery_readings
  WHERE vin IS NOT NULL AND ts_ms IS NOT NULL AND total_voltage IS NOT NULL AND isfinite(total_voltage)
), s(vin, rn, n, last, pending, h, fired) AS (
  SELECT vin, rn, n, v,
    CASE WHEN v > CAST('4.9E-324' AS DOUBLE) THEN [t + 10000] ELSE CAST([] AS BIGINT[]) END,
    CASE WHEN v > CAST('4.9E-324' AS DOUBLE) THEN t + 10000 END,
    CAST([] AS BIGINT[])
  FROM u WHERE rn = 1
  UNION ALL
  SELECT vin, rn, n, v,
    CASE WHEN rises AND h0 IS NULL AND NOT list_contains(kept, t + 10000)
         THEN list_append(kept, t + 10000) ELSE kept END,
    CASE WHEN rises AND h0 IS NULL THEN t + 10000 WHEN rises THEN h0 END,
    due
  FROM (
    SELECT u.vin, u.rn, u.n, u.v, u.t, u.v > s.last AS rises,
      list_filter(s.pending, lambda x: x <= u.t) AS due,
      list_filter(s.pending, lambda x: x > u.t) AS kept,
      CASE WHEN len(list_filter(s.pending, lambda x: x <= u.t)) > 0 THEN NULL ELSE s.h END AS h0
    FROM s JOIN u ON u.vin = s.vin AND u.rn = s.rn + 1
  )
)
SELECT DISTINCT vin, alert_ms FROM (
  SELECT vin, unnest(fired) AS alert_ms FROM s
  UNION ALL
  SELECT vin, unnest(pending) AS alert_ms FROM s WHERE rn = n
)
