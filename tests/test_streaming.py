"""Streaming forms give the batch results whatever the micro-batch cuts, and resume
from their checkpoint after a stop."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, spark_rows
from voltaic.sources import tables
from voltaic.streaming import carried, event_windows, jobs, topic_jobs


def land_in_slices(src_folder, n, first=None):
    """Copy battery_readings into ``n`` seq-ordered files with increasing times."""
    t = pq.read_table(os.path.join(src_folder, "battery_readings.parquet")).sort_by("seq")
    landing = tempfile.mkdtemp(prefix="voltaic-landing-")
    step = -(-t.num_rows // n)
    paths = []
    for i in range(n):
        path = os.path.join(landing, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        os.utime(path, (1_000_000 + i * 10, 1_000_000 + i * 10))
        paths.append(path)
    return landing, paths


def land_messages(folder, cuts, until=None, landing=None):
    """The topic cut by offset, so that its partitions progress unevenly over the batches."""
    table = pq.read_table(os.path.join(folder, "telemetry_messages.parquet")).sort_by("offset")
    landing = landing or tempfile.mkdtemp(prefix="voltaic-landing-")
    step = -(-table.num_rows // cuts)
    for i in range(until or cuts):
        path = os.path.join(landing, f"part-{i:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(table.slice(i * step, step), path)
            os.utime(path, (1_000_000 + i * 10, 1_000_000 + i * 10))
    return landing


def test_stream_event_windows_equal_batch(spark, odd):
    from voltaic.operators import eventtime

    landing, _ = land_in_slices(odd, 3)
    work = tempfile.mkdtemp(prefix="voltaic-stream-")
    job = event_windows.run_event_windows(
        spark, jobs.readings_stream(spark, landing, max_files=1), f"{work}/state", f"{work}/ckpt"
    )
    readings = tables.readings(spark, odd)
    expected = eventtime.event_window_min_voltage(readings)
    assert_same_rows(spark_rows(job.minima().select(*expected.columns)), spark_rows(expected))
    late = eventtime.late_readings(eventtime.classify_lateness(readings))
    assert_same_rows(spark_rows(job.late().select(*late.columns)), spark_rows(late))


@pytest.mark.parametrize("name", ["kafka_voltage_jump_alert", "kafka_to_latest_store",
                                  "kafka_threshold_split", "kafka_line_relay",
                                  "kafka_running_count_timers", "kafka_keyed_state_totals",
                                  "kafka_count_window_avg", "kafka_voltage_rise_alert",
                                  "kafka_window_counts"])
def test_topic_streams_equal_batch(spark, sf001, name):
    from voltaic.plans import messages_jobs

    got = getattr(carried if hasattr(carried, name) else topic_jobs, name)(spark, sf001)
    expected = getattr(messages_jobs, name)(spark, sf001)
    assert_same_rows(spark_rows(got.select(*expected.columns)), spark_rows(expected))


def test_checkpoint_resume_delivers_once(spark, sf001):
    from voltaic.plans import messages_jobs

    got = carried.checkpoint_resume(spark, sf001, runs=2)
    expected = messages_jobs.kafka_voltage_jump_alert(spark, sf001)
    assert_same_rows(spark_rows(got), spark_rows(expected))


def test_topic_event_windows_equal_batch(spark, sf001):
    from voltaic.plans import messages_jobs

    got = event_windows.kafka_event_window_min(spark, sf001)
    expected = messages_jobs.kafka_event_window_min(spark, sf001)
    assert_same_rows(spark_rows(got.select(*expected.columns)), spark_rows(expected))


def test_latest_upsert_stream_equals_batch(spark, odd):
    from voltaic.plans import readings_jobs

    got = jobs.stream_latest_voltage_upsert(spark, odd)
    expected = readings_jobs.jdbc_latest_voltage_upsert(spark, odd)
    assert_same_rows(spark_rows(got), spark_rows(expected))


def test_group_stats_stream_across_cuts(spark, odd):
    from voltaic.operators import aggregates as A

    landing, _ = land_in_slices(odd, 3)
    work = tempfile.mkdtemp(prefix="voltaic-stream-")
    got = jobs.keep_group_stats(spark, jobs.readings_stream(spark, landing, max_files=1), work)
    expected = A.group_count_avg(tables.readings(spark, odd))
    assert_same_rows(spark_rows(got), spark_rows(expected))


def test_latest_store_stream_across_cuts_and_restart(spark, odd):
    from voltaic.plans import readings_jobs

    landing, paths = land_in_slices(odd, 4)
    held = tempfile.mkdtemp(prefix="voltaic-held-")
    for p in paths[2:]:
        os.rename(p, os.path.join(held, os.path.basename(p)))
    work = tempfile.mkdtemp(prefix="voltaic-stream-")
    initial = tables.load(spark, odd, "voltage_store")
    jobs.keep_latest_store(spark, jobs.readings_stream(spark, landing, max_files=1), initial, work)
    for name in sorted(os.listdir(held)):
        os.rename(os.path.join(held, name), os.path.join(landing, name))
    got = jobs.keep_latest_store(spark, jobs.readings_stream(spark, landing, max_files=1), initial, work)
    expected = readings_jobs.jdbc_latest_voltage_upsert(spark, odd)
    assert_same_rows(spark_rows(got), spark_rows(expected))


def test_topic_late_output_equals_batch(spark, sf001):
    from voltaic.plans import messages_jobs

    got = event_windows.kafka_late_readings(spark, sf001)
    expected = messages_jobs.kafka_late_readings(spark, sf001)
    assert_same_rows(spark_rows(got.select(*expected.columns)), spark_rows(expected))
