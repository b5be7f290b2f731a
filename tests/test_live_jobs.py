"""Jobs that keep running: timers, several outputs with one commit, stops and restarts."""

import os
import tempfile
import threading
import time

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import StatefulProcessor
from tests.test_streaming import land_messages
from voltaic import session
from voltaic.plans import messages_jobs
from voltaic.sources import tables
from voltaic.streaming import jobs, stateful


def land_arrivals(landing, number, rows):
    """Readings (seq, vin, arrival_ms), made up for the test, as one landed file."""
    table = pa.table({
        "seq": pa.array([r[0] for r in rows], pa.int64()), "vin": pa.array([r[1] for r in rows], pa.string()),
        "arrival_ms": pa.array([r[2] for r in rows], pa.int64()),
    })
    path = os.path.join(landing, f"part-{number}.parquet")
    pq.write_table(table, path)
    os.utime(path, (1_000_000 + number * 10,) * 2)


def test_silence_is_reported_while_it_lasts(spark):
    landing, work = (tempfile.mkdtemp(prefix="voltaic-live-") for _ in range(2))

    def run():
        changes = stateful.silence_changes(jobs.readings_stream(spark, landing, max_files=1))
        jobs.run_to_sink(changes, f"{work}/out", f"{work}/checkpoint")
        return spark.read.parquet(f"{work}/out")

    land_arrivals(landing, 0, [(2, "A", 1_000), (1, "A", 500), (3, "B", 2_000), (4, "C", 2_000), (5, None, 3_000)])
    land_arrivals(landing, 1, [(6, "B", 62_001), (7, "C", 62_000)])
    # A has sent nothing since, and nothing of it is in the second file.
    assert {(r.vin, r.last_arrival_ms) for r in run().where("change = 1").collect()} == {("A", 1_000), ("B", 2_000)}
    # A reading of A was still on its way: there was no silence after the first.
    land_arrivals(landing, 2, [(8, "A", 60_500), (9, "B", 62_000)])
    found = stateful.silence_alerts(run())
    assert {tuple(r) for r in found.collect()} == {
        ("A", 60_500, 120_500), ("B", 2_000, 62_000), ("B", 62_001, 122_001), ("C", 62_000, 122_000)}


class Visits(StatefulProcessor):
    """A user's own logic with all kinds of state: what a key sent until it fell silent for a while."""

    def init(self, handle):
        self.handle = handle
        self.rows = handle.getValueState("rows", "n int, due long")
        self.times = handle.getListState("times", "t long")
        self.parities = handle.getMapState("parities", "odd boolean", "n int")

    def handleInputRows(self, key, rows, timerValues):
        times = sorted(pd.concat(list(rows))["arrival_ms"].tolist())
        n, due = self.rows.get() if self.rows.exists() else (0, None)
        if due is not None:
            self.handle.deleteTimer(due)
        for t in times:
            self.times.appendValue((t,))
            odd = (bool(t % 2),)
            self.parities.updateValue(odd, ((self.parities.getValue(odd)[0] if self.parities.containsKey(odd) else 0) + 1,))
        due = times[-1] + 1_000
        self.rows.update((n + len(times), due))
        self.handle.registerTimer(due)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        odd = self.parities.getValue((True,))[0] if self.parities.containsKey((True,)) else 0
        times = ",".join(str(t[0]) for t in self.times.get())
        yield pd.DataFrame({"vin": [key[0]], "n": [self.rows.get()[0]], "times": [times], "odd": [odd]})
        for state in (self.rows, self.times, self.parities):
            state.clear()

    def close(self):
        pass


def test_a_users_state_outlives_a_stop_and_is_cleared(spark):
    landing, work = (tempfile.mkdtemp(prefix="voltaic-live-") for _ in range(2))

    def run():
        stream = jobs.readings_stream(spark, landing, max_files=1)
        out = stateful.keyed_process(stream, Visits(), "vin string, n long, times string, odd long", "arrival_ms", columns=["vin", "arrival_ms"])
        jobs.run_to_sink(out, f"{work}/out", f"{work}/checkpoint")
        return {tuple(r) for r in spark.read.parquet(f"{work}/out").collect()}

    land_arrivals(landing, 0, [(1, "A", 10), (2, "A", 11)])
    assert run() == set()
    land_arrivals(landing, 1, [(3, "A", 500), (4, "B", 600)])
    assert run() == set()
    land_arrivals(landing, 2, [(5, "B", 5_001)])
    assert run() == {("A", 3, "10,11,500", 1)}
    land_arrivals(landing, 3, [(6, "A", 9_000)])
    land_arrivals(landing, 4, [(7, "C", 20_000)])
    assert run() == {("A", 3, "10,11,500", 1), ("B", 2, "600,5001", 1), ("A", 1, "9000", 0)}


def test_every_row_of_a_stream_is_printed(spark, capfd):
    landing = tempfile.mkdtemp(prefix="voltaic-live-")
    land_arrivals(landing, 0, [(i, "A", i) for i in range(30)])
    query = jobs.print_stream(jobs.readings_stream(spark, landing).select("vin", "seq"), "main")
    query.processAllAvailable()
    query.stop()
    lines = [line for line in capfd.readouterr().out.splitlines() if line.startswith("main>")]
    assert sorted(lines) == sorted(f"main> A {i}" for i in range(30))


def status_of(spark, folder):
    """Each vehicle's status from the batch jobs."""
    readings = messages_jobs.kafka_readings_ingest(spark, folder)
    counts = {}
    for r in readings.orderBy("timestamp", "partition", "offset").collect():
        n = counts.get(r.vin, (0,))[0]
        counts[r.vin] = (n + 1, r.ts_ms, r.total_voltage, r.charge_status)
    for job in (messages_jobs.kafka_voltage_jump_alert, messages_jobs.kafka_voltage_rise_alert):
        found = dict(job(spark, folder).groupBy("vin").count().collect())
        counts = {vin: (*row, found.get(vin, 0)) for vin, row in counts.items()}
    return counts


def test_a_job_runs_until_stopped_and_resumes(spark, sf0001):
    """With an interval and a folder for streams, files that land later are taken up as well."""
    folder, streams = (tempfile.mkdtemp(prefix="voltaic-live-") for _ in range(2))
    topic = os.path.join(folder, "telemetry_messages.parquet")
    os.mkdir(topic)
    spark.conf.set(session.STREAM_FOLDER, streams)
    try:
        spark.conf.set(session.STREAM_EVERY, "1 second")
        land_messages(sf0001, 3, 1, topic)
        results = []
        thread = threading.Thread(target=lambda: results.append(jobs.kafka_readings_ingest(spark, folder).count()))
        thread.start()
        counts = []
        for until in (1, 2):
            land_messages(sf0001, 3, until, topic)
            deadline = time.time() + 90
            while time.time() < deadline:
                path = f"{streams}/kafka_readings_ingest/readings/batch={until - 1}/_SUCCESS"
                if os.path.exists(path):
                    break
                time.sleep(0.5)
            counts.append(os.path.exists(path))
        assert counts == [True, True] and thread.is_alive()
        for query in spark.streams.active:
            query.stop()
        thread.join(60)
        spark.conf.unset(session.STREAM_EVERY)
        land_messages(sf0001, 3, 3, topic)
        expected = messages_jobs.kafka_readings_ingest(spark, sf0001).count()
        assert results[0] < jobs.kafka_readings_ingest(spark, folder).count() == expected
    finally:
        spark.conf.unset(session.STREAM_EVERY)
        spark.conf.unset(session.STREAM_FOLDER)
