-- Readings whose 15 s window expired (watermark past end - 1 + 60 s).
WITH u AS (
  SELECT *, ts_ms - (ts_ms % 15000) + 15000 AS window_end_ms,
    max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm
  FROM battery_readings
  WHERE vin IS NOT NULL AND ts_ms IS NOT NULL AND total_voltage IS NOT NULL AND isfinite(total_voltage)
)
SELECT seq, vin, ts_ms, total_voltage, window_end_ms, wm AS watermark_ms
FROM u WHERE wm >= window_end_ms - 1 + 60000
