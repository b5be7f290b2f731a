-- Lowest-voltage kept reading per vehicle and 15 s event-time window.
WITH u AS (
  SELECT *, ts_ms - (ts_ms % 15000) AS ws,
    max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm
  FROM battery_readings
  WHERE vin IS NOT NULL AND ts_ms IS NOT NULL AND total_voltage IS NOT NULL AND isfinite(total_voltage)
), k AS (SELECT * FROM u WHERE wm IS NULL OR wm < ws + 15000 - 1 + 60000)
SELECT vin, ws AS window_start_ms, ws + 15000 AS window_end_ms, m.s AS seq, m.t AS ts_ms,
  m.v AS total_voltage, m.c AS total_current, m.st AS charge_status
FROM (
  SELECT vin, ws,
    min({'v': total_voltage, 's': seq, 't': ts_ms, 'c': total_current, 'st': charge_status}) AS m
  FROM k GROUP BY vin, ws
)
