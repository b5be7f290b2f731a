-- Windows whose lowest reading is another one once late readings count as well.
WITH u AS (
  SELECT *, ts_ms - (ts_ms % 15000) AS ws,
    max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm
  FROM battery_readings
  WHERE vin IS NOT NULL AND ts_ms IS NOT NULL AND total_voltage IS NOT NULL AND isfinite(total_voltage)
), g AS (
  SELECT vin, ws, min({'v': total_voltage, 's': seq}) FILTER (WHERE wm IS NULL OR wm < ws + 15000 - 1 + 60000) AS o,
    min({'v': total_voltage, 's': seq}) AS n
  FROM u GROUP BY vin, ws
)
SELECT vin, ws AS window_start_ms, o.s AS old_seq, o.v AS old_voltage, n.s AS new_seq, n.v AS new_voltage
FROM g WHERE o.s IS DISTINCT FROM n.s
