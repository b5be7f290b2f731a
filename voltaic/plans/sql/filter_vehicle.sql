-- Voltage readings of the bench vehicle, exact id match.
SELECT seq, vin, total_voltage FROM battery_readings WHERE vin = 'QZHB0BENCH0000001'
