-- Event time and fleet-wide watermark (highest earlier time minus 5 s).
SELECT seq, ts_ms AS event_ms,
  max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS watermark_ms
FROM battery_readings WHERE ts_ms IS NOT NULL
