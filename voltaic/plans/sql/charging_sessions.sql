-- Runs of charging readings in time order, at most a minute apart.
WITH used AS (
  SELECT *, lag(charge_status) OVER w AS s, lag(ts_ms) OVER w AS t FROM battery_readings
  WHERE vin IS NOT NULL AND ts_ms IS NOT NULL AND charge_status IS NOT NULL
  WINDOW w AS (PARTITION BY vin ORDER BY ts_ms, seq)
), numbered AS (
  SELECT *, sum(CASE WHEN s = 1 AND ts_ms - t <= 60000 THEN 0 ELSE 1 END)
    OVER (PARTITION BY vin ORDER BY ts_ms, seq) AS session
  FROM used WHERE charge_status = 1
), ends AS (
  SELECT *, row_number() OVER (PARTITION BY vin, session ORDER BY ts_ms, seq) AS i,
         count(*) OVER (PARTITION BY vin, session) AS cnt FROM numbered
)
SELECT a.vin, a.seq AS start_seq, a.ts_ms AS start_ms, b.ts_ms AS end_ms, a.cnt,
       a.total_voltage AS start_voltage, b.total_voltage AS end_voltage
FROM ends a JOIN ends b ON a.vin = b.vin AND a.session = b.session AND a.i = 1 AND b.i = b.cnt
