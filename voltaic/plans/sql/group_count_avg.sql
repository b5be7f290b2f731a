-- Count and mean voltage per non-null vin.
SELECT vin, count(*) AS cnt, avg(total_voltage) AS avg_voltage
FROM battery_readings WHERE vin IS NOT NULL GROUP BY vin
