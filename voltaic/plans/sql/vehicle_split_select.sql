-- Readings of the selected vehicles, tagged with their vin.
SELECT vin AS tag, seq, vin, ts_ms, total_voltage, total_current, charge_status
FROM battery_readings WHERE vin IN ('QZHB0BENCH0000001', 'RIG7', 'RIG0')
