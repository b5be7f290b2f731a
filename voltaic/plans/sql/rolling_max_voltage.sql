-- Running highest-voltage reading per vehicle, ties to the earliest.
WITH u AS (
  SELECT * FROM battery_readings
  WHERE vin IS NOT NULL AND total_voltage IS NOT NULL AND isfinite(total_voltage)
), m AS (
  SELECT seq, vin,
    max({'v': total_voltage, 'ns': -seq, 's': seq, 't': ts_ms, 'c': total_current, 'st': charge_status})
      OVER (PARTITION BY vin ORDER BY seq ROWS UNBOUNDED PRECEDING) AS b
  FROM u
)
SELECT seq, vin, b.s AS max_seq, b.t AS max_ts_ms, b.v AS max_voltage, b.c AS max_current,
       b.st AS max_status
FROM m
