-- Distinct per-vehicle timers five seconds after arrival.
SELECT DISTINCT vin, arrival_ms + 5000 AS fire_ms FROM battery_readings WHERE vin IS NOT NULL
