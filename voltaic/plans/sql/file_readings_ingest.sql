-- Typed readings of the accepted landed lines.
WITH s AS (
  SELECT *, CASE WHEN regexp_full_match(value, ',+') THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
  FROM telemetry_lines
), t AS (
  SELECT *, len(f) AS nf,
    regexp_replace(f[2], '^[ \t\r]+|[ \t\r]+$', '', 'g') AS a2,
    regexp_replace(f[3], '^[ \t\r]+|[ \t\r]+$', '', 'g') AS a3,
    regexp_replace(f[4], '^[ \t\r]+|[ \t\r]+$', '', 'g') AS a4,
    regexp_replace(f[5], '^[ \t\r]+|[ \t\r]+$', '', 'g') AS a5
  FROM s
), p AS (
  SELECT *, f[1] AS vin,
    CASE WHEN regexp_full_match(a2, '[+-]?[0-9]+') THEN TRY_CAST(a2 AS BIGINT) END AS ts_ms,
    CASE WHEN regexp_full_match(a3, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(a3 AS DOUBLE)) THEN TRY_CAST(a3 AS DOUBLE) END AS total_voltage,
    CASE WHEN regexp_full_match(a4, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(a4 AS DOUBLE)) THEN TRY_CAST(a4 AS DOUBLE) END AS total_current,
    CASE WHEN regexp_full_match(a5, '[+-]?[0-9]+') AND TRY_CAST(a5 AS BIGINT) BETWEEN -32768 AND 32767
         THEN CAST(TRY_CAST(a5 AS BIGINT) AS SMALLINT) END AS charge_status
  FROM t
), j AS (
  SELECT *, CASE WHEN nf < 5 THEN 'too_few_fields' WHEN ts_ms IS NULL THEN 'bad_timestamp'
                 WHEN total_voltage IS NULL THEN 'bad_voltage' WHEN total_current IS NULL THEN 'bad_current'
                 WHEN charge_status IS NULL THEN 'bad_status' END AS reason
  FROM p
), r AS (
  SELECT seq, vin, ts_ms, total_voltage, total_current, charge_status FROM j WHERE reason IS NULL
)
SELECT * FROM r
