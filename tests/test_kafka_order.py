"""Topic jobs order each vehicle's readings by (timestamp, partition, offset).

The decoded readings are written out and the same rules are stated in SQL with that
ordering, so the scans' tie-breaking and chunking are checked against plain windows.
"""

import os
import tempfile

import duckdb
import pytest

from tests.compare import assert_same_rows, spark_rows
from voltaic.plans import messages_jobs

ORDER = "ORDER BY timestamp, partition, \"offset\""

SQL = {
    "kafka_running_count_timers": f"""
        SELECT partition, "offset", vin, count(*) OVER (PARTITION BY vin {ORDER}
               ROWS UNBOUNDED PRECEDING) AS running_count FROM r""",
    "kafka_keyed_state_totals": f"""
        SELECT partition, "offset", vin, ts_ms,
          sum(total_voltage) OVER (PARTITION BY vin {ORDER} ROWS UNBOUNDED PRECEDING) AS sum_voltage,
          sum(total_current) OVER (PARTITION BY vin {ORDER} ROWS UNBOUNDED PRECEDING) AS sum_current,
          CAST(0 AS SMALLINT) AS charge_status FROM r""",
    "kafka_voltage_jump_alert": f"""
        SELECT partition, "offset", vin, p AS previous_voltage, total_voltage FROM (
          SELECT *, lag(total_voltage) OVER (PARTITION BY vin {ORDER}) AS p FROM r)
        WHERE p IS NOT NULL AND abs(total_voltage - p) >= 10.0""",
    "kafka_count_window_avg": f"""
        SELECT partition, "offset", vin, CAST(least(k, 10) AS INTEGER) AS window_count, a AS avg_voltage FROM (
          SELECT *, row_number() OVER (PARTITION BY vin {ORDER}) AS k,
            avg(total_voltage) OVER (PARTITION BY vin {ORDER} ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS a
          FROM r) WHERE k % 2 = 0""",
    "kafka_event_window_min": f"""
        WITH u AS (
          SELECT *, ts_ms - (ts_ms % 15000) AS ws,
            max(ts_ms) OVER ({ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm
          FROM r)
        SELECT vin, ws AS window_start_ms, ws + 15000 AS window_end_ms, m.p AS partition,
          m.o AS "offset", m.t AS ts_ms, m.v AS total_voltage
        FROM (SELECT vin, ws, min({{'v': total_voltage, 'ts': timestamp, 'p': partition,
                'o': "offset", 't': ts_ms}}) AS m
              FROM u WHERE wm IS NULL OR wm < ws + 15000 - 1 + 60000 GROUP BY vin, ws)""",
    "kafka_late_readings": f"""
        WITH u AS (
          SELECT *, ts_ms - (ts_ms % 15000) + 15000 AS window_end_ms,
            max(ts_ms) OVER ({ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm
          FROM r)
        SELECT partition, "offset", vin, ts_ms, total_voltage, window_end_ms, wm AS watermark_ms
        FROM u WHERE wm >= window_end_ms - 1 + 60000""",
}


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_topic_job_matches_window_sql(spark, name, folder_fixture, request):
    folder = request.getfixturevalue(folder_fixture)
    decoded = os.path.join(tempfile.mkdtemp(prefix="voltaic-test-"), "readings")
    messages_jobs.kafka_readings_ingest(spark, folder).write.parquet(decoded)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW r AS SELECT * FROM read_parquet('{decoded}/*.parquet')")
    expected = con.execute(SQL[name]).to_arrow_table()
    actual = spark_rows(getattr(messages_jobs, name)(spark, folder))
    assert_same_rows(actual, expected)


def test_topic_latest_store(spark, sf001):
    decoded = os.path.join(tempfile.mkdtemp(prefix="voltaic-test-"), "readings")
    messages_jobs.kafka_readings_ingest(spark, sf001).write.parquet(decoded)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW r AS SELECT * FROM read_parquet('{decoded}/*.parquet')")
    con.execute(f"CREATE VIEW voltage_store AS SELECT * FROM read_parquet('{sf001}/voltage_store.parquet')")
    expected = con.execute("""
        WITH latest AS (SELECT vin, arg_max(total_voltage, (timestamp, partition, "offset")) AS v
                        FROM r GROUP BY vin)
        SELECT s.vin, CASE WHEN l.vin IS NOT NULL THEN l.v ELSE s.total_voltage END AS total_voltage
        FROM voltage_store s LEFT JOIN latest l ON s.vin = l.vin
        UNION ALL
        SELECT vin, v FROM latest WHERE vin NOT IN (SELECT vin FROM voltage_store WHERE vin IS NOT NULL)
    """).to_arrow_table()
    assert_same_rows(spark_rows(messages_jobs.kafka_to_latest_store(spark, sf001)), expected)


def test_topic_rise_alert_matches_model(spark, sf001):
    from tests.models import rise_alerts

    rows = messages_jobs.kafka_readings_ingest(spark, sf001).orderBy(
        "timestamp", "partition", "offset").collect()
    model = rise_alerts([(i, r.vin, r.ts_ms, r.total_voltage) for i, r in enumerate(rows)])
    got = {(r.vin, r.alert_ms) for r in messages_jobs.kafka_voltage_rise_alert(spark, sf001).collect()}
    assert got == model
