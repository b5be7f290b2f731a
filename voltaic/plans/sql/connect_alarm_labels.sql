-- Bench vehicle labelled as alarm, RIG0 as normal.
SELECT seq, vin, 'high-voltage alarm' AS label FROM battery_readings WHERE vin = 'QZHB0BENCH0000001'
UNION ALL
SELECT seq, vin, 'normal' AS label FROM battery_readings WHERE vin = 'RIG0'
