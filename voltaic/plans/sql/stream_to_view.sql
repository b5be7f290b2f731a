-- Every reading unchanged.
SELECT * FROM battery_readings
