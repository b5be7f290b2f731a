"""Small hand-built inputs that pin ties, thresholds, windows, lateness and line rules."""

import pytest
from pyspark.sql import functions as F

from tests.models import lateness_firings, rise_alerts
from voltaic import schema as S
from voltaic.operators import aggregates, eventtime, rolling
from voltaic.sources import lines as L

T0 = 1_700_000_000_000

# Core readings: (seq, vin, offset ms, voltage, current, status).  Made up for the test.
CORE_READINGS = [
    (1, "A", 0, 330.0, 30.0, 0),
    (2, "B", 0, 320.0, 36.5, 1),
    (3, "A", 1000, 340.0, 32.0, 1),
    (4, "B", 0, 320.0, 36.5, 1),
    (5, "A", 2000, 340.0, 28.0, 0),
    (6, "A1", 3000, 319.75, 45.0, 0),
    (7, "A", 1500, 310.5, 31.0, 0),
    (8, "B", 20000, 329.75, 35.0, 0),
]


def readings(spark, rows):
    data = [(s, v, T0 + o if o is not None else None, x, c, st, T0 + o if o is not None else 0)
            for s, v, o, x, c, st in rows]
    return spark.createDataFrame(data, S.READINGS)


@pytest.fixture(scope="module")
def core(spark):
    return readings(spark, CORE_READINGS)


@pytest.mark.parametrize("chunk_rows", [1, 2, 1 << 22])
def test_rolling_max_ties_go_to_earliest(core, chunk_rows):
    got = {r.seq: r.max_seq for r in rolling.rolling_max_voltage(core, chunk_rows=chunk_rows).collect()}
    assert got == {1: 1, 2: 2, 3: 3, 4: 2, 5: 3, 6: 6, 7: 3, 8: 8}


@pytest.mark.parametrize("chunk_rows", [1, 1 << 22])
def test_rolling_reduce_and_totals(core, chunk_rows):
    red = {r.seq: (r.max_voltage, r.min_current, r.charge_status)
           for r in rolling.rolling_reduce(core, chunk_rows=chunk_rows).collect()}
    assert red[1] == (330, 30, 0) and red[2] == (320, 36.5, 1) and red[5] == (340, 28, 1)
    assert red[6] == (319.75, 45, 0) and red[8] == (329.75, 35, 1)
    tot = {r.seq: (r.sum_voltage, r.sum_current)
           for r in rolling.running_totals(core, chunk_rows=chunk_rows).collect()}
    assert tot[7] == pytest.approx((1320.5, 121)) and tot[8] == pytest.approx((969.75, 108))


def test_group_stats_and_changelog_law(core):
    stats = {r.vin: (r.cnt, r.avg_voltage) for r in aggregates.group_count_avg(core).collect()}
    assert stats == {"A": (4, 330.125), "A1": (1, 319.75), "B": (3, 323.25)}
    log = aggregates.retract_changelog(core, chunk_rows=2)
    assert log.count() == 13
    final = (
        log.withColumn("w", F.when(F.col("is_add"), 1).otherwise(-1))
        .groupBy("vin", "cnt", "avg_voltage").agg(F.sum("w").alias("w"))
        .where("w != 0").collect()
    )
    assert {(r.vin, r.cnt, r.avg_voltage) for r in final} == {
        ("A", 4, 330.125), ("A1", 1, 319.75), ("B", 3, 323.25)}


def test_history_snapshot_prefix(core):
    h = {r.vin: r.history for r in rolling.voltage_history(core).collect()}
    assert h["A"][:4] == [330.0, 16500.0, 340.0, 17000.0]


# Late data: window 15 s, delay 5 s, lateness 60 s.  Times are absolute ms.  Made up.
LATE_READINGS = [(1, "A", 1000, 330.0), (2, "A", 14000, 325.0), (3, "A", 20000, 340.0),
       (4, "A", 5000, 320.0), (5, "A", 6000, 335.0), (6, "B", 79998, 300.0),
       (7, "A", 7000, 320.0), (8, "B", 79999, 301.0), (9, "A", 8000, 100.0),
       (10, "A", 16000, 339.0)]


def late(spark):
    return spark.createDataFrame(
        [(s, v, t, x, 1.0, 0, t) for s, v, t, x in LATE_READINGS], S.READINGS)


@pytest.mark.parametrize("chunk_rows", [2, 1 << 22])
def test_lateness_classes(spark, chunk_rows):
    c = eventtime.classify_lateness(late(spark), chunk_rows=chunk_rows)
    got = {r.seq: r.lateness for r in c.collect()}
    assert got == {1: "on_time", 2: "on_time", 3: "on_time", 4: "allowed", 5: "allowed",
                   6: "on_time", 7: "allowed", 8: "on_time", 9: "dropped", 10: "allowed"}
    mins = {(r.vin, r.window_end_ms): r.seq
            for r in eventtime.event_window_min_voltage(late(spark), chunk_rows=chunk_rows).collect()}
    assert mins == {("A", 15000): 4, ("A", 30000): 10, ("B", 90000): 6}


@pytest.mark.parametrize("chunk_rows", [2, 1 << 22])
def test_lateness_firings(spark, chunk_rows):
    got = sorted(
        ((r.vin, r.window_end_ms, r.trigger_seq, r.min_seq)
         for r in eventtime.allowed_lateness_updates(late(spark), chunk_rows=chunk_rows).collect()),
        key=lambda x: (x[0], x[1], x[2] is None, x[2] or 0))
    expected = sorted(((v, e, t, m) for v, e, t, m, _ in lateness_firings(LATE_READINGS)),
                      key=lambda x: (x[0], x[1], x[2] is None, x[2] or 0))
    assert got == expected
    assert ("A", 15000, 3, 2) in got and ("A", 15000, 4, 4) in got and ("A", 30000, 6, 3) in got
    assert ("B", 90000, None, 6) in got


# Rise alert, horizon 10 s: vin -> [(ts, voltage)].  Made up for the test.
RISE_CASES = {
    "R": [(0, 300), (4000, 301), (8000, 302)],
    "D": [(0, 300), (3000, 299), (5000, 301), (12000, 302)],
    "S": [(0, 300)],
    "E": [(0, 300), (2000, 300)],
    "Z": [(0, 0)],
    "T": [(0, 300), (10000, 299)],
}


# Raw lines and their expected outcome.  Made up for the test.
RAW_LINES = [
    ("A,1,2,3,1,x", None),
    ("A,1,2,3", "too_few_fields"),
    ("A,1,,3,1", "bad_voltage"),
    ("A,1.0,2,3,1", "bad_timestamp"),
    ("A,1,2,3,40000", "bad_status"),
    ("A,1,NaN,3,1", "bad_voltage"),
    ("A,1,2,Infinity,1", "bad_current"),
    ("", "too_few_fields"),
    ("A, 1 ,2.5 , -3,\t7\r", None),
    ("A,99999999999999999999,2,3,1", "bad_timestamp"),
    ("A,1,2,3,1,,,", None),
    ("A,1,2,3,,", "too_few_fields"),
    (",1,2,3,1", None),
    ("﻿A,1,1e3,3,1", None),
    ("vin=A;ts=1;v=2;c=3", "too_few_fields"),
]


def test_line_rules(spark):
    df = spark.createDataFrame(
        [(i, "f", i, v) for i, (v, _) in enumerate(RAW_LINES)], S.LINES)
    judged = {r.seq: r.reason for r in L.judge_lines(df).collect()}
    assert judged == {i: reason for i, (_, reason) in enumerate(RAW_LINES)}
    ok = {r.seq: r for r in L.accepted_readings(df).collect()}
    assert set(ok) == {i for i, (_, reason) in enumerate(RAW_LINES) if reason is None}
    assert (ok[8].ts_ms, ok[8].total_voltage, ok[8].total_current, ok[8].charge_status) == (1, 2.5, -3.0, 7)
    assert ok[12].vin == "" and ok[13].vin == "﻿A" and ok[13].total_voltage == 1000.0
    rejected = {r.seq: r.reason for r in L.rejected_lines(df).collect()}
    assert rejected == {i: reason for i, (_, reason) in enumerate(RAW_LINES) if reason is not None}


def test_fields_and_lengths(spark):
    # Made up for the test: trailing empty fields, commas only, an empty line, an emoji.
    df = spark.createDataFrame(
        [(1, "f", 1, "a,,b,,"), (2, "f", 2, ",,"), (3, "f", 3, ""), (4, "f", 4, "a\U0001F600")],
        S.LINES)
    fields = sorted((r.seq, r.pos, r.field) for r in L.exploded_fields(df).collect())
    assert fields == [(1, 0, "a"), (1, 1, ""), (1, 2, "b"), (3, 0, ""), (4, 0, "a\U0001F600")]
    lengths = {r.seq: r.length for r in L.line_lengths(df).collect()}
    assert lengths == {1: 6, 2: 2, 3: 0, 4: 3}
    assert L.prefixed_lines(df, "vin=").count() == 0
    assert L.prefixed_lines(df, "").count() == 4
