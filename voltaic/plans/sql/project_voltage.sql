-- Vehicle id and voltage of every reading.
SELECT seq, vin, total_voltage FROM battery_readings
