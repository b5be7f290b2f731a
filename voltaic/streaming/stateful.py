"""Logic per vehicle with state and timers, for rules that no table operator states.

``keyed_process`` runs a ``StatefulProcessor`` over a stream grouped by vehicle.  Spark keeps
its value, list and map states in the state store and restores them when a query restarts.
Timers fire as the stream's clock advances, also for a vehicle that sends nothing more.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from voltaic import schema as S
from voltaic import session
from voltaic.streaming.jobs import READINGS_FILE, readings_stream, run_to_sink

SILENCE_MS = 60_000


def keyed_process(stream: DataFrame, processor: StatefulProcessor, output: str, clock_ms: str, key: str = S.VIN,
                  columns: list[str] | None = None) -> DataFrame:
    """Run ``processor`` on each key's rows; its timers are set in the time of ``clock_ms``.

    The clock is the highest ``clock_ms`` of all keys in the batches before.  Unlike Spark's own
    event time, rows behind it are not dropped: the processor gets every row.
    """
    columns = [c for c in columns or stream.columns if c != "_clock"]
    watermarked = stream.withColumn("_clock", F.timestamp_millis(clock_ms)).withWatermark("_clock", "0 seconds")
    # Without the clock column, no filter for late rows is planned; the clock itself goes on.
    return watermarked.select(*columns).groupBy(key).transformWithStateInPandas(
        processor, outputStructType=output, outputMode="append", timeMode="EventTime")


SILENCE = f"{S.VIN} string, last_arrival_ms long, change int"


class SilenceAlert(StatefulProcessor):
    """Alerts when a key has sent nothing for a while, without waiting for its next row.

    Rows are taken in order of ``order``, and time is the highest ``clock`` so far.  Returned are
    changes: 1 for an alert; -1 if a row that was still on its way shows that there was no
    silence; 0 for the latest time of a key, which makes an alert if nothing ever follows.
    """

    def __init__(self, silence_ms: int, order: str, clock: str) -> None:
        self.silence, self.order, self.clock = silence_ms, order, clock

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("last", "last long, alerted boolean")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        times = pd.concat(list(rows)).sort_values(self.order, kind="stable")[self.clock]
        before = self.state.get() if self.state.exists() else None
        last, alerted = before or (None, False)
        changes = []
        for time in times.tolist():
            if last is None:
                last = time
            elif time > last + self.silence:
                changes += [] if alerted else [(last, 1)]
                last, alerted = time, False
            else:
                changes += [(last, -1)] if alerted else []
                last, alerted = max(last, time), False
        if before and not before[1]:
            self.handle.deleteTimer(self.due(before[0]))
        self.handle.registerTimer(self.due(last))
        self.state.update((last, alerted))
        yield self.changes(key, [*changes, (last, 0)])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        last, alerted = self.state.get()
        if alerted or self.due(last) != expiredTimerInfo.getExpiryTimeInMs():
            return
        self.state.update((last, True))
        yield self.changes(key, [(last, 1)])

    def due(self, last: int) -> int:
        """A row at exactly the end of the silence still prevents the alert."""
        return last + self.silence + 1

    def changes(self, key: tuple, found: list[tuple[int, int]]) -> pd.DataFrame:
        return pd.DataFrame({S.VIN: key[0], "last_arrival_ms": [f[0] for f in found], "change": [f[1] for f in found]})

    def close(self) -> None:
        pass


def silence_changes(readings: DataFrame, silence_ms: int = SILENCE_MS) -> DataFrame:
    """The changes of ``SilenceAlert`` for a stream of readings, by arrival time."""
    used = readings.where(F.col(S.VIN).isNotNull())
    return keyed_process(used, SilenceAlert(silence_ms, S.SEQ, S.ARRIVAL), SILENCE, S.ARRIVAL, columns=[S.VIN, S.SEQ, S.ARRIVAL])


def silence_alerts(changes: DataFrame, silence_ms: int = SILENCE_MS) -> DataFrame:
    """Alerts that stand when nothing follows: those not taken back, and one for each latest time."""
    at = F.col("last_arrival_ms")
    stand = changes.groupBy(S.VIN, at).agg(F.sum("change").alias("n")).where("n > 0").select(S.VIN, at)
    latest = changes.groupBy(S.VIN).agg(F.max(at).alias("last_arrival_ms"))
    return stand.union(latest).distinct().withColumn("alert_ms", at + F.lit(silence_ms))


def vehicle_silence_alert(spark: SparkSession, folder: str, silence_ms: int = SILENCE_MS) -> DataFrame:
    """An alert for every time that a vehicle sent nothing for a minute."""
    session.configure(spark)
    work = session.stream_dir(spark, "vehicle_silence_alert")
    run_to_sink(silence_changes(readings_stream(spark, folder, READINGS_FILE), silence_ms), f"{work}/out", f"{work}/checkpoint")
    return silence_alerts(spark.read.parquet(f"{work}/out"), silence_ms)
