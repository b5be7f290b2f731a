-- One row per comma-separated field, trailing empty fields dropped.
WITH s AS (
  SELECT seq, CASE WHEN regexp_full_match(value, ',+') THEN []::VARCHAR[]
                   ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
  FROM telemetry_lines
)
SELECT seq, CAST(i - 1 AS INTEGER) AS pos, f[i] AS field
FROM s, range(1, len(f) + 1) AS g(i)
