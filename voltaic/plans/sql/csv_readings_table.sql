-- Non-empty landed lines read against the five-column schema.
WITH s AS (
  SELECT *, string_split(value, ',') AS f FROM telemetry_lines WHERE value <> ''
), t AS (
  SELECT seq, f[1] AS vin,
    regexp_replace(f[2], '^[ \t\r]+|[ \t\r]+$', '', 'g') AS a2,
    regexp_replace(f[3], '^[ \t\r]+|[ \t\r]+$', '', 'g') AS a3,
    regexp_replace(f[4], '^[ \t\r]+|[ \t\r]+$', '', 'g') AS a4,
    regexp_replace(f[5], '^[ \t\r]+|[ \t\r]+$', '', 'g') AS a5
  FROM s
), c AS (
  SELECT seq, vin,
    CASE WHEN regexp_full_match(a2, '[+-]?[0-9]+') THEN TRY_CAST(a2 AS BIGINT) END AS ts_ms,
    CASE WHEN regexp_full_match(a3, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(a3 AS DOUBLE)) THEN TRY_CAST(a3 AS DOUBLE) END AS total_voltage,
    CASE WHEN regexp_full_match(a4, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(a4 AS DOUBLE)) THEN TRY_CAST(a4 AS DOUBLE) END AS total_current,
    CASE WHEN regexp_full_match(a5, '[+-]?[0-9]+') AND TRY_CAST(a5 AS BIGINT) BETWEEN -32768 AND 32767
         THEN CAST(TRY_CAST(a5 AS BIGINT) AS SMALLINT) END AS charge_status
  FROM t
)
SELECT * FROM c
