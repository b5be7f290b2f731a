-- Ten-second rise alerts, stepping each vehicle's readings in arrival order: a deadline
-- due at or before a reading fires first; a rise with no deadline sets one at t + 10 s;
-- a flat or falling reading cancels it; a deadline left after the last reading fires.
WITH RECURSIVE u AS (
  SELECT vin, ts_ms AS t, total_voltage AS v,
    row_number() OVER (PARTITION BY vin ORDER BY seq) AS rn,
    count(*) OVER (PARTITION BY vin) AS n
  FROM battery_readings
  WHERE vin IS NOT NULL AND ts_ms IS NOT NULL AND total_voltage IS NOT NULL AND isfinite(total_voltage)
), s(vin, rn, n, last, d, fired) AS (
  SELECT vin, rn, n, v,
    CASE WHEN v > CAST('4.9E-324' AS DOUBLE) THEN t + 10000 END, CAST(NULL AS BIGINT)
  FROM u WHERE rn = 1
  UNION ALL
  SELECT u.vin, u.rn, u.n, u.v,
    CASE WHEN u.v > s.last THEN
      CASE WHEN s.d IS NOT NULL AND s.d > u.t THEN s.d ELSE u.t + 10000 END
    END,
    CASE WHEN s.d IS NOT NULL AND s.d <= u.t THEN s.d END
  FROM s JOIN u ON u.vin = s.vin AND u.rn = s.rn + 1
)
SELECT DISTINCT vin, alert_ms FROM (
  SELECT vin, fired AS alert_ms FROM s WHERE fired IS NOT NULL
  UNION ALL
  SELECT vin, d AS alert_ms FROM s WHERE rn = n AND d IS NOT NULL
)
