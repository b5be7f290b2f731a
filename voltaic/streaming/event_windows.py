"""Event-time minimum windows on a stream, with a per-row watermark and a late output.

Spark's own watermark advances once per micro-batch and silently drops late rows.  Here
the watermark a row meets is the highest event time of every earlier row, including
rows earlier in its own batch, so the result does not depend on how the stream is cut.
Each micro-batch:

1. reads the state left by the previous batch: the highest event time seen and the
   windows still open (their lowest kept reading so far);
2. stamps its rows with the watermark (a chunked running maximum over the batch,
   combined with the carried maximum) and classifies them;
3. writes its dropped rows to the late output;
4. merges its kept rows into the open windows, moves windows that can no longer change
   (``end - 1 + lateness <= watermark``) to the closed output, and stores the new state.

Everything a batch writes is keyed by its batch id, so a retried batch rewrites the
same files and a restarted query continues from the last committed state.  At the end
of the input, the windows still open are flushed: the final result is the closed
windows plus the last open ones.  Messages of a topic are put in order first (see
``arrivals``); those still held at the end count in the result and stay held.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic import schema as S
from voltaic import session
from voltaic.functions.time import window_start
from voltaic.operators.eventtime import DELAY_MS, LATENESS_MS, SIZE_MS
from voltaic.operators.rolling import used_voltage_rows
from voltaic.operators.scan import DEFAULT_CHUNK_ROWS, Chunking, global_running_max
from voltaic.sources import tables
from voltaic.stored import VersionedTable
from voltaic.streaming.arrivals import CLOCK, IDLE_S, SORT, follow_topic, topic_partitions
from voltaic.streaming.jobs import (
    MESSAGES_FILE,
    READINGS_FILE,
    messages_stream,
    readings_stream,
    run_batches,
)

PAYLOAD = [S.SEQ, S.TS, S.VOLTAGE, S.CURRENT, S.STATUS]
WINDOW_DDL = (
    "vin string, window_start_ms bigint, window_end_ms bigint, seq bigint, ts_ms bigint, "
    "total_voltage double, total_current double, charge_status smallint"
)
LATE_DDL = (
    "seq bigint, vin string, ts_ms bigint, total_voltage double, window_end_ms bigint, "
    "watermark_ms bigint"
)


def _lowest(df: DataFrame, payload: list[str], ties: list[str]) -> DataFrame:
    """Per window, the payload of the lowest voltage (ties to the earliest arrival)."""
    best = F.min_by(F.struct(*[F.col(c) for c in payload]),
                    F.struct(F.col(S.VOLTAGE), *[F.col(c) for c in ties]))
    return df.groupBy("vin", "window_start_ms", "window_end_ms").agg(best.alias("_m")).select(
        "vin", "window_start_ms", "window_end_ms", *[F.col(f"_m.{c}").alias(c) for c in payload]
    )


class EventWindowJob:
    """State and outputs of one event-time window stream, under ``root``."""

    def __init__(self, spark: SparkSession, root: str, size_ms: int = SIZE_MS,
                 delay_ms: int = DELAY_MS, lateness_ms: int = LATENESS_MS,
                 chunk_rows: int = DEFAULT_CHUNK_ROWS, order: str = S.SEQ,
                 sort: tuple[str, ...] = (), payload: list[str] | None = None,
                 window_ddl: str = WINDOW_DDL, late_columns: list[str] | None = None,
                 late_ddl: str = LATE_DDL):
        self.spark = spark
        self.root = root.rstrip("/")
        self.order, self.sort = order, tuple(sort)
        self.payload = list(payload or PAYLOAD)
        self.window_ddl, self.late_ddl = window_ddl, late_ddl
        self.late_columns = list(late_columns or [
            "seq", "vin", "ts_ms", "total_voltage", "window_end_ms", "watermark_ms"])
        self.size, self.delay, self.lateness = size_ms, delay_ms, lateness_ms
        self.chunk_rows = chunk_rows
        self.open = VersionedTable(spark, f"{self.root}/open")
        self.seen = VersionedTable(spark, f"{self.root}/seen")

    def _marked(self, batch: DataFrame, seen: int | None) -> DataFrame:
        """Used rows with their window, the watermark they met and whether they are dropped."""
        cols = list(dict.fromkeys([self.order, *self.sort, S.VIN, S.TS, S.VOLTAGE, *self.payload]))
        used = used_voltage_rows(batch).where(F.col(S.TS).isNotNull()).select(*cols)
        # The running maximum plans its own ranges over this batch.
        ch = Chunking(self.order, 0, 0, self.sort, self.chunk_rows)
        marked = global_running_max(used, S.TS, ch, "_in_batch")
        wm = F.greatest(F.col("_in_batch"), F.lit(seen).cast("bigint")) - F.lit(self.delay)
        start = window_start(F.col(S.TS), self.size)
        end = start + F.lit(self.size)
        return marked.select(
            *cols, start.alias("window_start_ms"), end.alias("window_end_ms"), wm.alias("watermark_ms"),
            (wm.isNotNull() & (wm >= end - 1 + F.lit(self.lateness))).alias("_dropped"),
        )

    def _merged(self, rows: DataFrame, before: DataFrame | None) -> DataFrame:
        """The lowest kept reading of every window that was open or has new rows."""
        ties = [self.order, *self.sort]
        keep = list(dict.fromkeys([*self.payload, *ties]))
        kept = _lowest(rows.where(~F.col("_dropped")), keep, ties)
        return kept if before is None else _lowest(before.unionByName(kept), keep, ties)

    def _seen(self, batch_id: int | None) -> int | None:
        table = self.seen.newest() if batch_id is None else self.seen.before(batch_id)
        row = None if table is None else table.first()
        return None if row is None else row["seen"]

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        carried = self._seen(batch_id)
        rows = self._marked(batch, carried).persist()
        try:
            rows.where("_dropped").select(*self.late_columns).write.mode("overwrite").parquet(
                f"{self.root}/late/batch={batch_id}")
            top = rows.agg(F.max(S.TS)).first()[0]
            now = max((x for x in (carried, top) if x is not None), default=None)
            merged = self._merged(rows, self.open.before(batch_id)).persist()
            expired = F.lit(False) if now is None else (
                F.col("window_end_ms") - 1 + F.lit(self.lateness) <= F.lit(now - self.delay))
            merged.where(expired).write.mode("overwrite").parquet(f"{self.root}/closed/batch={batch_id}")
            self.open.write(merged.where(~expired), batch_id)
            merged.unpersist()
            self.seen.write(self.spark.createDataFrame([(now,)], "seen bigint"), batch_id)
        finally:
            rows.unpersist()

    def minima(self, rest: DataFrame | None = None) -> DataFrame:
        """Final window minima after the end of input: closed plus still-open windows."""
        closed = _read(self.spark, f"{self.root}/closed", self.window_ddl)
        still_open = self.open.latest(self.window_ddl)
        if rest is not None:
            still_open = self._merged(self._marked(rest, self._seen(None)), still_open)
        cols = ["vin", "window_start_ms", "window_end_ms", *self.payload]
        return closed.select(*cols).unionByName(still_open.select(*cols))

    def late(self, rest: DataFrame | None = None) -> DataFrame:
        """The dropped readings."""
        found = _read(self.spark, f"{self.root}/late", self.late_ddl)
        if rest is None:
            return found
        return found.unionByName(self._marked(rest, self._seen(None)).where("_dropped").select(*self.late_columns))


def _read(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return spark.createDataFrame([], ddl)
    return spark.read.schema(ddl + ", batch bigint").parquet(path).drop("batch")


def run_event_windows(spark: SparkSession, stream: DataFrame, root: str,
                      checkpoint: str, **params) -> EventWindowJob:
    job = EventWindowJob(spark, root, **params)
    run_batches(stream, job.handle, checkpoint)
    return job


def _job(spark: SparkSession, folder: str, name: str) -> EventWindowJob:
    session.configure(spark)
    work = session.stream_dir(spark, name)
    stream = readings_stream(spark, folder, READINGS_FILE)
    return run_event_windows(spark, stream, f"{work}/state", f"{work}/checkpoint")


def stream_event_window_min_voltage(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle and event-time window, its lowest-voltage reading; windows close as time passes."""
    return _job(spark, folder, "stream_event_window_min_voltage").minima()


def stream_late_readings_side_output(spark: SparkSession, folder: str) -> DataFrame:
    """The readings that came after their window had expired."""
    return _job(spark, folder, "stream_late_readings_side_output").late()


# Topic readings: arrival order is (message time, partition, offset).
TOPIC_PAYLOAD = ["partition", "offset", S.TS, S.VOLTAGE]
TOPIC_WINDOW_DDL = (
    "vin string, window_start_ms bigint, window_end_ms bigint, partition int, offset bigint, "
    "ts_ms bigint, total_voltage double, _t_us bigint"
)
TOPIC_LATE = ["partition", "offset", "vin", "ts_ms", "total_voltage", "window_end_ms",
              "watermark_ms"]
TOPIC_LATE_DDL = (
    "partition int, offset bigint, vin string, ts_ms bigint, total_voltage double, "
    "window_end_ms bigint, watermark_ms bigint"
)


def run_topic_windows(spark: SparkSession, messages: DataFrame, work: str, partitions: list[int],
                      idle_s: float = IDLE_S) -> tuple[DataFrame, DataFrame]:
    """Window minima and late readings of a topic, whatever the batch cuts."""
    job = EventWindowJob(spark, f"{work}/state", order=CLOCK, sort=SORT,
                         payload=TOPIC_PAYLOAD, window_ddl=TOPIC_WINDOW_DDL,
                         late_columns=TOPIC_LATE, late_ddl=TOPIC_LATE_DDL)
    rest = follow_topic(messages, work, partitions, job.handle, idle_s=idle_s).rest()
    return job.minima(rest), job.late(rest)


def _topic_job(spark: SparkSession, folder: str, name: str) -> tuple[DataFrame, DataFrame]:
    session.configure(spark)
    return run_topic_windows(spark, messages_stream(spark, folder, MESSAGES_FILE), session.stream_dir(spark, name),
                             topic_partitions(tables.messages(spark, folder)))


def kafka_event_window_min(spark: SparkSession, folder: str) -> DataFrame:
    """The topic's event-time window minima, streamed; dropped readings go to ``late``."""
    return _topic_job(spark, folder, "kafka_event_window_min")[0]


def kafka_late_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The late output of the topic's streamed event-time windows."""
    return _topic_job(spark, folder, "kafka_late_readings")[1]
