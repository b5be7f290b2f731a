"""Streaming jobs: read a landing folder (or a topic) as a stream, keep state in the
checkpoint, and write to exactly-once sinks.

Every job takes the folder of stored tables and returns its final output as a table.  Two
settings of the session turn it into a service: with ``voltaic.streams.every`` (such as
``1 second``) it takes up new input at that interval until it is stopped, and with
``voltaic.streams.folder`` it resumes from its own folder there.  Without them it stops at
the end of the available input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic import schema as S
from voltaic import session
from voltaic.functions.time import window_start
from voltaic.operators import routing, sinks
from voltaic.sources import messages as M
from voltaic.sources.lines import keep_where
from voltaic.sources import tables
from voltaic.stored import CommittedTables, VersionedTable


def file_stream(spark: SparkSession, schema, folder: str, pattern: str,
                max_files: int | None = None) -> DataFrame:
    """Parquet files as a stream: those in ``folder`` that match a pattern with ``*``, or
    one table of that name, whether it is stored as a file or as a folder of files."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if "*" in pattern:
        return reader.option("pathGlobFilter", pattern).parquet(folder)
    # A plain path to one file is refused, so the name is written as a glob of itself.
    return reader.parquet(f"{folder.rstrip('/')}/[{pattern[0]}]{pattern[1:]}")


def readings_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                    max_files: int | None = None) -> DataFrame:
    """Readings files landing in ``folder`` (matching ``pattern``) as a stream; every
    new file joins a later micro-batch."""
    return file_stream(spark, S.READINGS, folder, pattern, max_files)


def messages_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                    max_files: int | None = None) -> DataFrame:
    """Stored broker records as a stream, with the schema a Kafka source produces."""
    return file_stream(spark, S.MESSAGES, folder, pattern, max_files)


def trigger(spark: SparkSession) -> dict:
    """When a stream takes up input: at the session's interval, or all that is there and no more."""
    every = spark.conf.get(session.STREAM_EVERY, None)
    return {"processingTime": every} if every else {"availableNow": True}


def run_to_sink(df: DataFrame, sink: str, checkpoint: str, mode: str = "append", by: tuple[str, ...] = ()) -> None:
    """Write a stream to a Parquet sink (exactly once) until it ends or is stopped.

    With columns in ``by``, each of their values has a folder of its own.
    """
    q = (
        df.writeStream.format("parquet").outputMode(mode).partitionBy(*by)
        .option("path", sink).option("checkpointLocation", checkpoint)
        .trigger(**trigger(df.sparkSession)).start()
    )
    q.awaitTermination()  # raises what ended the stream early


def run_batches(df: DataFrame, handler, checkpoint: str, mode: str = "append") -> None:
    """Hand every micro-batch to ``handler(batch_df, batch_id)`` until the stream ends or is stopped."""
    q = (
        df.writeStream.foreachBatch(handler).outputMode(mode)
        .option("checkpointLocation", checkpoint).trigger(**trigger(df.sparkSession)).start()
    )
    q.awaitTermination()  # raises what ended the stream early


def print_stream(df: DataFrame, label: str | None = None):
    """Print every row of every micro-batch, prefixed by ``label``; returns the running query."""
    def show(batch: DataFrame, _batch_id: int) -> None:
        for row in batch.toLocalIterator():
            print(*([] if label is None else [f"{label}>"]), *row)

    return df.writeStream.foreachBatch(show).start()


READINGS_FILE = "battery_readings.parquet"
MESSAGES_FILE = "telemetry_messages.parquet"


def append_stream(spark: SparkSession, folder: str, vin: str = routing.BENCH_VIN) -> DataFrame:
    """One vehicle's voltages emitted in append mode from the readings stream."""
    session.configure(spark)
    work = session.stream_dir(spark, "append_stream")
    stream = readings_stream(spark, folder, READINGS_FILE)
    stream.createOrReplaceTempView("readings_stream")
    filtered = spark.sql(
        "SELECT seq, vin, total_voltage FROM readings_stream WHERE vin = :vin", args={"vin": vin}
    )
    run_to_sink(filtered, f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def stream_group_count_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Per-vehicle count and mean kept current from the readings stream."""
    session.configure(spark)
    work = session.stream_dir(spark, "stream_group_count_avg")
    return keep_group_stats(spark, readings_stream(spark, folder, READINGS_FILE), work)


def keep_group_stats(spark: SparkSession, readings: DataFrame, work: str) -> DataFrame:
    """Run the count/mean stream under ``work``: the state store keeps each vehicle's
    aggregate, every batch's updated rows replace the vehicle's row in a versioned
    result table, and the latest version is returned."""
    stream = readings.where(F.col(S.VIN).isNotNull())
    agg = stream.groupBy(S.VIN).agg(
        F.count(F.lit(1)).alias("cnt"), F.avg(S.VOLTAGE).alias("avg_voltage")
    )
    store = VersionedTable(spark, f"{work}/table")

    def merge(batch: DataFrame, batch_id: int) -> None:
        prev = store.before(batch_id)
        updated = batch.select("vin", "cnt", "avg_voltage")
        if prev is not None:
            updated = prev.join(updated.select("vin"), on="vin", how="left_anti").unionByName(updated)
        store.write(updated, batch_id)

    run_batches(agg, merge, f"{work}/checkpoint", mode="update")
    return store.latest(S.VIN + " string, cnt bigint, avg_voltage double")


def stream_threshold_split(spark: SparkSession, folder: str, threshold: float = 320.0) -> DataFrame:
    """Route the stream into one folder for each route; a replayed batch writes nothing twice."""
    session.configure(spark)
    work = session.stream_dir(spark, "stream_threshold_split")
    routed = routing.threshold_split(readings_stream(spark, folder, READINGS_FILE), threshold)
    run_to_sink(routed, f"{work}/routes", f"{work}/checkpoint", by=("route",))
    return spark.read.schema(routed.schema).parquet(f"{work}/routes").select(*routed.columns)


def stream_tumbling_window_report(spark: SparkSession, folder: str, size_ms: int = 15_000) -> DataFrame:
    """Per vehicle and arrival window, the count, emitted once when the window closes.

    The arrival clock only moves forward, so once a reading has arrived at ``t`` every
    window ending at or before ``t`` is complete: such windows go to the closed output
    in the batch that completes them, and the rest stay open in a versioned state table.
    The end of the input closes the windows still open.
    """
    session.configure(spark)
    work = session.stream_dir(spark, "stream_tumbling_window_report")
    return close_arrival_windows(spark, readings_stream(spark, folder, READINGS_FILE), work, size_ms)


class WindowCounts:
    """Rows per vehicle and window of a clock that moves forward; closed windows leave the state.

    A row that comes after its window was closed gives that window another row of counts, which
    the result adds up.
    """

    def __init__(self, spark: SparkSession, work: str, clock: Column, size_ms: int):
        self.clock, self.size = clock, size_ms
        self.open, self.seen = VersionedTable(spark, f"{work}/open"), VersionedTable(spark, f"{work}/seen")
        self.tables = CommittedTables(spark, work, self.open)
        self.none = spark.createDataFrame([], "vin string, window_end_ms bigint, cnt bigint")

    def _counted(self, rows: DataFrame, before: DataFrame | None) -> DataFrame:
        end = window_start(self.clock, self.size) + F.lit(self.size)
        counts = rows.groupBy(F.col(S.VIN).alias("vin"), end.alias("window_end_ms")).agg(F.count(F.lit(1)).alias("cnt"))
        return _added(counts if before is None else before.unionByName(counts))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Count a batch, and close the windows that end at or before its latest time."""
        before = self.seen.before(batch_id)
        times = [None if before is None else before.first()["seen"], batch.agg(F.max(self.clock)).first()[0]]
        now = max((t for t in times if t is not None), default=None)
        counts = self._counted(batch, self.open.before(batch_id)).persist()
        done = F.lit(False) if now is None else F.col("window_end_ms") <= F.lit(now)
        self.tables.write("closed", counts.where(done), batch_id)
        self.seen.write(batch.sparkSession.createDataFrame([(now,)], "seen bigint"), batch_id)
        self.open.write(counts.where(~done), batch_id)
        counts.unpersist()

    def result(self, rest: DataFrame | None = None) -> DataFrame:
        """Closed windows and, as nothing follows, those still open; ``rest`` counts as well."""
        left, closed = self.open.newest(), self.tables.read("closed")
        left = self.none if left is None else left
        return _added((self.none if closed is None else closed).unionByName(left if rest is None else self._counted(rest, left)))


def _added(counts: DataFrame) -> DataFrame:
    return counts.groupBy("vin", "window_end_ms").agg(F.sum("cnt").alias("cnt"))


def close_arrival_windows(spark: SparkSession, readings: DataFrame, work: str,
                          size_ms: int = 15_000) -> DataFrame:
    """Run the arrival-window count stream under ``work``; return the closed and
    flushed windows."""
    job = WindowCounts(spark, work, F.col(S.ARRIVAL), size_ms)
    run_batches(readings.where(F.col(S.VIN).isNotNull() & F.col(S.ARRIVAL).isNotNull()), job.handle, f"{work}/checkpoint")
    return job.result()


def stream_latest_voltage_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each batch's latest voltage per vehicle into the stored table, batch by batch."""
    session.configure(spark)
    work = session.stream_dir(spark, "stream_latest_voltage_upsert")
    return keep_latest_store(spark, readings_stream(spark, folder, READINGS_FILE),
                             tables.load(spark, folder, "voltage_store"), work)


def keep_latest_store(spark: SparkSession, readings: DataFrame, initial: DataFrame,
                      work: str) -> DataFrame:
    """Run the upsert stream under ``work``, starting from ``initial``.

    The stored value of a vehicle carries the ``seq`` it came from and is replaced only
    by a later one, so replayed or reordered batches leave the same table; a restarted
    query continues from the version its checkpoint committed.
    """
    store = VersionedTable(spark, f"{work}/table")

    def merge(batch: DataFrame, batch_id: int) -> None:
        prev = store.before(batch_id)
        base = prev if prev is not None else initial
        latest = sinks.latest_voltage_with_arrival(batch, [S.SEQ])
        store.write(sinks.merge_into_table_by_arrival(base, latest), batch_id)

    run_batches(readings, merge, f"{work}/checkpoint")
    if not store.has_versions():
        return initial
    return store.latest("vin string, total_voltage double").select(S.VIN, S.VOLTAGE)


READING_COLUMNS = ["partition", "offset", "timestamp", S.VIN, S.TS, S.VOLTAGE, S.CURRENT, S.STATUS]


def kafka_readings_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the topic as a stream into a readings table and a quarantine table."""
    session.configure(spark)
    work = session.stream_dir(spark, "kafka_readings_ingest")
    stream = messages_stream(spark, folder, MESSAGES_FILE)

    def land(batch: DataFrame, batch_id: int) -> None:
        judged = M.judged_messages(batch).persist()
        try:
            keep_where(judged, True, READING_COLUMNS).write.mode("overwrite").parquet(
                f"{work}/readings/batch={batch_id}")
            keep_where(judged, False, ["partition", "offset", "line", "reason"]).write.mode(
                "overwrite").parquet(f"{work}/rejects/batch={batch_id}")
        finally:
            judged.unpersist()

    run_batches(stream, land, f"{work}/checkpoint")
    return _read_or_empty(
        spark, f"{work}/readings",
        "partition int, offset bigint, timestamp timestamp, vin string, ts_ms bigint, "
        "total_voltage double, total_current double, charge_status smallint",
    ).drop("batch")


def _read_or_empty(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    if not session.path_exists(spark, path):
        return spark.createDataFrame([], ddl)
    return spark.read.parquet(path).drop("batch")
