-- Every firing of the 15 s event-time minimum windows (delay 5 s, lateness 60 s): the
-- on-time firing when the watermark first reaches end - 1 (null trigger if never), and a
-- re-firing for each allowed late reading, each with the lowest kept reading so far.
WITH u AS (
  SELECT seq, vin, ts_ms, total_voltage,
    ts_ms - (((ts_ms % 15000) + 15000) % 15000) + 15000 AS e,
    max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm
  FROM battery_readings
  WHERE vin IS NOT NULL AND ts_ms IS NOT NULL AND total_voltage IS NOT NULL AND isfinite(total_voltage)
), k AS (
  SELECT *, CASE WHEN wm IS NULL OR wm < e - 1 THEN 'on_time'
                 WHEN wm < e - 1 + 60000 THEN 'allowed' ELSE 'dropped' END AS cls
  FROM u
), on_time AS (
  SELECT vin, e, min({'v': total_voltage, 's': seq}) AS m FROM k WHERE cls = 'on_time' GROUP BY vin, e
), ends AS (SELECT DISTINCT e FROM on_time),
trig AS (
  SELECT ends.e, min(u.seq) AS t FROM ends LEFT JOIN u ON u.ts_ms >= ends.e - 1 + 5000 GROUP BY ends.e
), late AS (
  SELECT vin, e, seq, cls,
    min({'v': total_voltage, 's': seq}) OVER (PARTITION BY vin, e ORDER BY seq ROWS UNBOUNDED PRECEDING) AS m
  FROM k WHERE cls <> 'dropped'
)
SELECT o.vin, o.e AS window_end_ms, trig.t AS trigger_seq, o.m.s AS min_seq, o.m.v AS min_voltage
FROM on_time o JOIN trig ON o.e = trig.e
UNION ALL
SELECT vin, e AS window_end_ms, seq AS trigger_seq, m.s AS min_seq, m.v AS min_voltage
FROM late WHERE cls = 'allowed'
