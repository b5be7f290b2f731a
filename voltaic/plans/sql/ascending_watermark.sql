-- Event time and watermark for ordered input (highest earlier time minus 1 ms).
SELECT seq, ts_ms AS event_ms,
  max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS watermark_ms
FROM battery_readings WHERE ts_ms IS NOT NULL
