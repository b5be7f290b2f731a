-- Count of vin and mean voltage grouped by vin, null vin included.
SELECT vin, count(vin) AS cnt, avg(total_voltage) AS avg_voltage FROM battery_readings GROUP BY vin
