-- Landed lines beginning with 'vin='.
SELECT seq, value FROM telemetry_lines WHERE starts_with(value, 'vin=')
