-- Missing, stale and unknown entries of the two latest-voltage stores.
WITH latest AS (
  SELECT vin, arg_max(total_voltage, seq) AS v FROM battery_readings
  WHERE vin IS NOT NULL AND total_voltage IS NOT NULL AND isfinite(total_voltage) GROUP BY vin
), entries AS (
  SELECT 'table' AS store, s.vin, l.v, s.total_voltage IS NOT DISTINCT FROM l.v AS good
  FROM voltage_store s LEFT JOIN latest l ON s.vin = l.vin
  UNION ALL
  SELECT 'hash', h.field, l.v, h.value IS NOT DISTINCT FROM CAST(l.v AS VARCHAR)
  FROM voltage_hash h LEFT JOIN latest l ON h.field = l.vin WHERE h.hash = 'fleet:voltage:latest'
)
SELECT store, vin, CASE WHEN v IS NULL THEN 'unknown' ELSE 'stale' END AS problem, v AS expected_voltage
FROM entries WHERE v IS NULL OR NOT good
UNION ALL
SELECT 'table', vin, 'missing', v FROM latest WHERE vin NOT IN (SELECT vin FROM voltage_store WHERE vin IS NOT NULL)
UNION ALL
SELECT 'hash', vin, 'missing', v FROM latest
WHERE vin NOT IN (SELECT field FROM voltage_hash WHERE hash = 'fleet:voltage:latest')
