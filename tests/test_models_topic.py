"""Topic and derived jobs against plain-Python versions of the same rules."""

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.models import judge_line, rise_alerts
from voltaic.plans import messages_jobs, readings_jobs

TOPIC = "fleet.telemetry.battery"


def _messages(folder):
    t = pq.read_table(os.path.join(folder, "telemetry_messages.parquet")).to_pylist()
    out = []
    for m in t:
        if m["topic"] != TOPIC:
            continue
        line = None if m["value"] is None else m["value"].decode("utf-8", "replace")
        out.append((m["partition"], m["offset"], m["timestamp"], line))
    return out


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_decode_ingest_and_rejects(spark, folder_fixture, request):
    folder = request.getfixturevalue(folder_fixture)
    msgs = _messages(folder)
    decoded = Counter((p, o, line) for p, o, _, line in msgs)
    got = Counter((r.partition, r.offset, r.line)
                  for r in messages_jobs.kafka_decode_lines(spark, folder).collect())
    assert got == decoded
    accepted, rejected = Counter(), Counter()
    for p, o, _, line in msgs:
        verdict = "null_value" if line is None else judge_line(line)
        if isinstance(verdict, tuple):
            accepted[(p, o) + verdict] += 1
        else:
            rejected[(p, o, line, verdict)] += 1
    got_ok = Counter((r.partition, r.offset, r.vin, r.ts_ms, r.total_voltage, r.total_current,
                      r.charge_status)
                     for r in messages_jobs.kafka_readings_ingest(spark, folder).collect())
    assert got_ok == accepted
    got_bad = Counter((r.partition, r.offset, r.line, r.reason)
                      for r in messages_jobs.message_reject_report(spark, folder).collect())
    assert got_bad == rejected


def test_topic_window_counts(spark, sf001):
    counts = Counter()
    for p, o, ts, line in _messages(sf001):
        verdict = None if line is None else judge_line(line)
        if isinstance(verdict, tuple):
            ms = int(ts.timestamp()) * 1000 + ts.microsecond // 1000
            counts[(verdict[0], ms - ms % 15000 + 15000)] += 1
    got = {(r.vin, r.window_end_ms): r.cnt for r in messages_jobs.kafka_window_counts(spark, sf001).collect()}
    assert got == dict(counts)


def test_alert_digest_counts_both_alerts(spark, sf001):
    readings = pq.read_table(os.path.join(sf001, "battery_readings.parquet")).to_pylist()
    rows = [(r["seq"], r["vin"], r["ts_ms"], r["total_voltage"]) for r in readings]
    rises = Counter(v for v, _ in rise_alerts(rows))
    jumps = Counter(r.vin for r in readings_jobs.voltage_jump_alert(spark, sf001).collect())
    got = {r.vin: (r.jump_alerts, r.rise_alerts)
           for r in readings_jobs.fleet_alert_digest(spark, sf001).collect()}
    vins = set(rises) | set(jumps)
    assert got == {v: (jumps.get(v, 0), rises.get(v, 0)) for v in vins}


def test_history_snapshots_rebuild_the_history(spark, odd):
    pieces = defaultdict(list)
    for r in readings_jobs.voltage_history_snapshots(spark, odd).collect():
        pieces[r.vin].append((r.reading_index, r.history_length, list(r.appended)))
    history = {r.vin: list(r.history) for r in readings_jobs.voltage_history(spark, odd).collect()}
    assert set(pieces) == set(history)
    for vin, parts in pieces.items():
        parts.sort()
        assert [k for k, _, _ in parts] == list(range(1, len(parts) + 1))
        assert all(n == 2 * k for k, n, _ in parts)
        assert [x for _, _, a in parts for x in a] == history[vin]
