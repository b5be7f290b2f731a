"""The ingest's two tables after repeated runs, the report per file, and user aggregates."""

import os
from collections import Counter

import pytest

from tests.compare import assert_same_rows, spark_rows
from voltaic.functions.user import Aggregate, aggregate_by_key
from voltaic.plans import lines_jobs, messages_jobs
from voltaic.sources import lines, messages, tables


def test_second_ingest_changes_nothing(spark, odd):
    stored = lines_jobs.lines_ingest_quarantine(spark, odd)
    source = tables.lines(spark, odd)
    assert stored.count() == source.count() == stored.select("seq").distinct().count()
    readings = stored.where("target = 'readings'").select("seq", "vin", "ts_ms", "total_voltage", "total_current", "charge_status")
    assert_same_rows(spark_rows(readings), spark_rows(lines.accepted_readings(source)))
    rejects = stored.where("target = 'quarantine'").select("seq", "file_name", "line_no", "value", "reason")
    assert_same_rows(spark_rows(rejects), spark_rows(lines.rejected_lines(source)))


def test_file_report_adds_up(spark, odd):
    report = lines_jobs.landed_file_report(spark, odd).selectExpr("sum(lines)", "sum(accepted)", "sum(rejected)").first()
    source = tables.lines(spark, odd)
    assert tuple(report) == (source.count(), lines.accepted_readings(source).count(), lines.rejected_lines(source).count())


def test_aggregate_with_any_accumulator(spark):
    spread = Aggregate(list, lambda acc, v: [*acc, v], lambda a, b: a + b, lambda acc: max(acc) - min(acc))
    rows = spark.createDataFrame([("a", i) for i in range(50)] + [("b", 7), (None, 1)], "vin string, v int").repartition(6)
    assert sorted(aggregate_by_key(rows, spread, ["v"], "int").collect()) == [("a", 49), ("b", 0)]


def test_consolidated_readings_hold_each_once(spark, odd):
    def key(row):  # null and NaN are equal to themselves as text; 0.0 + x turns -0.0 into 0.0
        return tuple(str(0.0 + v) if isinstance(v, float) else str(v) for v in row[:5])

    fields = ["vin", "ts_ms", "total_voltage", "total_current", "charge_status"]
    inputs = [tables.readings(spark, odd), lines.accepted_readings(tables.lines(spark, odd)),
              messages.message_readings(tables.messages(spark, odd), None)]
    counts = [Counter(key(r) for r in rows.select(*fields).collect()) for rows in inputs]
    got = messages_jobs.consolidated_readings(spark, odd).collect()
    assert {key(r): tuple(r[5:]) for r in got} == {k: tuple(c[k] for c in counts) for k in set().union(*counts)}
    assert len(got) == len(set().union(*counts))
