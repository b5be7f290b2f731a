-- Readings of two vehicles as a bag.
SELECT * FROM battery_readings WHERE vin = 'QZHB0BENCH0000001'
UNION ALL
SELECT * FROM battery_readings WHERE vin = 'RIG0'
