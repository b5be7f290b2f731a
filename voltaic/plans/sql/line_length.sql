-- Length of every landed line in UTF-16 code units.
SELECT seq, CAST(length(value) + length(regexp_replace(value, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS INTEGER) AS length
FROM telemetry_lines
