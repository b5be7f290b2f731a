"""Per-vehicle folds on a stream, run with the operators of ordinary tables.

Each batch is placed behind a few rows per vehicle that stand for everything before it: the
last reading for a comparison with the previous one, a row of sums for running sums.  The
operator then continues where the last batch stopped, and a hot vehicle stays split over
tasks.  Only those few rows are kept between batches.

Messages of a topic are first put in order over all batches (see ``arrivals``).  What is still
held when the input ends is folded for the result but stays held, for a later run.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaic import schema as S
from voltaic import session
from voltaic.operators import aggregates, alerts, rolling, windows
from voltaic.operators.rolling import used_voltage_rows
from voltaic.operators.scan import DEFAULT_CHUNK_ROWS, Chunking, Running, keyed_scan
from voltaic.operators.windows import NUMBER, RESULT
from voltaic.sources import messages as M
from voltaic.sources import tables
from voltaic.stored import VersionedTable
from voltaic.streaming.arrivals import CLOCK, IDLE_S, READING, SORT, follow_topic, topic_partitions
from voltaic.streaming.jobs import (
    MESSAGES_FILE,
    READINGS_FILE,
    messages_stream,
    readings_stream,
    run_batches,
)

# How many places before the end of a vehicle's rows a carried row stands.
BACK = "_back"
TOP = "_top"


class Fold(NamedTuple):
    """An operator (rows, order, sort), the rows it uses, and what it carries on.

    ``carry`` gets the rows and their arrival order or, with ``from_output``, what the operator
    returned for them; then also the end of the input changes the result.  With ``marked``, the
    operator returns the rows to carry on as well, and marks which ones are results.
    """

    operator: Callable[..., DataFrame]
    used: Callable[[DataFrame], DataFrame]
    carry: Callable[[DataFrame, list[Column]], DataFrame]
    from_output: bool = False
    marked: bool = False


def top_row(rows: DataFrame, order: list[Column], summed: tuple[str, ...] = ()) -> DataFrame:
    """Each vehicle's row that is last in ``order``, with the sums of some columns in their place.

    All aggregates are of single numbers, which Spark keeps in a table of vehicles.  For whole rows
    or an order of several columns at once, each task would sort everything it reads.
    """
    first, *others = order
    sums = [F.sum(c).cast(rows.schema[c].dataType).alias(c) for c in summed]
    if not others:
        own = [F.max_by(c, first).alias(c) for c in rows.columns if c not in (S.VIN, *summed)]
        return rows.groupBy(S.VIN).agg(*own, *sums).select(*rows.columns)
    tops = rows.groupBy(S.VIN).agg(F.max(first).alias(TOP), *sums)
    tied = rows.drop(*summed).withColumn(TOP, first).join(tops.hint("shuffle_hash"), [S.VIN, TOP]).drop(TOP)
    return top_row(tied, others).select(*rows.columns)


def last_row(rows: DataFrame, arrival: list[Column]) -> DataFrame:
    return top_row(rows, arrival)


def highest_row(rows: DataFrame, arrival: list[Column]) -> DataFrame:
    """The earliest row with the highest voltage."""
    return top_row(rows, [F.col(S.VOLTAGE), -F.col(S.SEQ)])


def summed_row(*columns: str) -> Callable[[DataFrame, list[Column]], DataFrame]:
    """The last row, with the sums of some columns in their place."""
    return partial(top_row, summed=columns)


def window_rows(rows: DataFrame, arrival: list[Column], size: int = 10, slide: int = 2) -> DataFrame:
    """The last ``size - 1`` rows or a few more, so that their number keeps its place in the slide."""
    latest = rows.where(F.col(NUMBER).isNotNull()).withColumn("_k", F.max(NUMBER).over(Window.partitionBy(S.VIN)))
    passed = F.floor((F.col("_k") - (size - 1)) / slide) * slide
    return latest.where(F.col(NUMBER) > passed).select(S.VIN, *arrival, S.VOLTAGE)


def _numbered(rows: DataFrame, order: str, sort: tuple[str, ...]) -> DataFrame:
    """Running count, in which a carried row counts for all that it stands for."""
    slim = rows.select(S.VIN, order, *sort, "_n")
    scanned = keyed_scan(
        slim, [S.VIN], Chunking(order, 0, 0, sort, DEFAULT_CHUNK_ROWS), running=[Running("_total", "sum", F.col("_n"))]
    )
    return scanned.select(
        F.col(order).alias("seq"), F.col(S.VIN).alias("vin"), F.col("_total").cast("bigint").alias("running_count"), *sort
    )


def rise_state(changes: DataFrame, arrival: list[Column], horizon_ms: int = 10_000) -> DataFrame:
    """Two rows per vehicle that leave the alert as it stood: its last voltage and its deadline.

    The first is the lowest or the highest voltage there is, so that the second sets the
    deadline again or sets none.
    """
    extreme = F.when(F.col("alert_ms").isNull(), F.lit(sys.float_info.max)).otherwise(F.lit(-sys.float_info.max))
    order = next(c for c in changes.columns if c not in ("vin", "alert_ms", "pending", S.TS, S.VOLTAGE))
    steps = F.array(*[
        F.struct((F.col(order) - back).alias("o"), v.alias("v")) for back, v in ((1, extreme), (0, F.col(S.VOLTAGE)))
    ])
    at = F.coalesce(F.col("alert_ms") - F.lit(horizon_ms), F.col(S.TS))
    return changes.where("pending").select("vin", at.alias(S.TS), F.explode(steps).alias("_s")).select(
        "vin", S.TS, F.col("_s.o").alias(order), F.col("_s.v").alias(S.VOLTAGE))


JUMP_ALERT = Fold(alerts.voltage_jump_alert, used_voltage_rows, last_row)
ROLLING_MAX = Fold(rolling.rolling_max_voltage, used_voltage_rows, highest_row)
TOTALS = Fold(rolling.running_totals, partial(used_voltage_rows, current=True), summed_row(S.VOLTAGE, S.CURRENT))
COUNT_WINDOW = Fold(partial(windows.count_window_avg, latest=True), used_voltage_rows, window_rows, marked=True)
RUNNING_COUNT = Fold(
    _numbered, lambda rows: rows.where(F.col(S.VIN).isNotNull()).withColumn("_n", F.lit(1).cast("bigint")), summed_row("_n")
)
CHANGELOG = Fold(aggregates.changelog_of_counted, aggregates.counted_readings, summed_row("_n", "_vn", S.VOLTAGE))
RISE_ALERT = Fold(alerts.rise_alert_changes, used_voltage_rows, rise_state, from_output=True)


class FoldStream:
    """A fold that goes on from batch to batch; output and carried rows lie under ``root``.

    Every batch must follow the earlier ones in the order of ``order`` and ``sort``.  A row that
    comes too late for that is folded as if it had arrived with its batch.
    """

    def __init__(self, spark: SparkSession, fold: Fold, root: str, order: str = S.SEQ, sort: tuple[str, ...] = ()):
        self.spark, self.fold, self.root, self.order, self.sort = spark, fold, root, order, sort
        self.arrival = [F.col(c) for c in (order, *sort)]
        self.carried = VersionedTable(spark, f"{root}/carried")

    def _continued(self, rows: DataFrame, before: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        """The rows behind what was carried, and the operator's output for them alone."""
        if before is None:
            return rows, self.fold.operator(rows, order=self.order, sort=self.sort)
        first = rows.agg(F.min(self.order)).first()[0]
        if first is not None:
            latest = [F.desc(c) for c in (self.order, *self.sort) if c in before.columns]
            back = F.row_number().over(Window.partitionBy(S.VIN).orderBy(*latest))
            before = before.withColumn(BACK, back).withColumn(
                self.order, F.least(F.col(self.order), F.lit(first) - F.col(BACK))).drop(BACK)
        both = rows.unionByName(before, allowMissingColumns=True)
        output = self.fold.operator(both, order=self.order, sort=self.sort)
        new = F.lit(False) if first is None else F.col("seq") >= first
        if self.fold.marked:
            output = output.withColumn(RESULT, F.col(RESULT) & new).where(F.col(RESULT) | F.col(NUMBER).isNotNull())
        elif not self.fold.from_output:
            output = output.where(new)
        return both, output

    def handle(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Fold one batch, write and return its output; a repeated batch writes the same again."""
        rows = self.fold.used(batch).persist()
        try:
            both, output = self._continued(rows, self.carried.before(batch_id))
            path = f"{self.root}/out/batch={batch_id}"
            output.write.mode("overwrite").parquet(path)
            written = self.spark.read.parquet(path)
            if self.fold.marked:
                both = written.withColumnRenamed("seq", self.order)
            self.carried.write(self.fold.carry(written if self.fold.from_output else both, self.arrival), batch_id)
            return self._results(written)
        finally:
            rows.unpersist()

    def result(self, rest: DataFrame | None, schema: DataFrame) -> DataFrame:
        """All output so far, and that of ``rest``, which isn't carried on.

        ``schema`` is any frame with the columns of the input, for a stream without a batch.
        """
        before = self.carried.newest()
        if rest is None and before is not None and not self.fold.from_output:
            return self._written()
        rest = self.fold.used(schema.limit(0) if rest is None else rest)
        _, output = self._continued(rest, before)
        if before is None:
            return self._results(output)
        written = self._written()
        if self.fold.from_output:
            written = written.where("not pending")
        return written.unionByName(self._results(output))

    def _written(self) -> DataFrame:
        # Batches that were written before rows were marked hold results only.
        return self._results(self.spark.read.parquet(f"{self.root}/out", mergeSchema=self.fold.marked).drop("batch"))

    def _results(self, output: DataFrame) -> DataFrame:
        if RESULT not in output.columns:
            return output
        return output.where(F.coalesce(RESULT, F.lit(True))).drop(RESULT, NUMBER, S.VOLTAGE)


def run_fold(spark: SparkSession, stream: DataFrame, fold: Fold, work: str) -> DataFrame:
    """Fold a stream of readings, whose batches follow each other by ``seq``; return all output so far.

    Output, carried rows and stream checkpoint lie under ``work``, from where another run resumes.
    """
    job = FoldStream(spark, fold, work)
    run_batches(stream, job.handle, f"{work}/checkpoint")
    return job.result(None, spark.createDataFrame([], stream.schema))


def _over_readings(spark: SparkSession, folder: str, fold: Fold, job: str) -> DataFrame:
    session.configure(spark)
    return run_fold(spark, readings_stream(spark, folder, READINGS_FILE), fold, session.stream_dir(spark, job))


def stream_rolling_max_voltage(spark: SparkSession, folder: str) -> DataFrame:
    """For every reading that arrives, the vehicle's reading with the highest voltage so far."""
    return _over_readings(spark, folder, ROLLING_MAX, "stream_rolling_max_voltage")


def stream_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """For every reading that arrives, the vehicle's sums of voltage and current."""
    return _over_readings(spark, folder, TOTALS, "stream_running_totals")


def stream_voltage_jump_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose voltage differs by 10 V or more from the vehicle's previous one."""
    return _over_readings(spark, folder, JUMP_ALERT, "stream_voltage_jump_alert")


def stream_count_window_avg(spark: SparkSession, folder: str) -> DataFrame:
    """On every second reading of a vehicle, the mean of its last ten voltages."""
    return _over_readings(spark, folder, COUNT_WINDOW, "stream_count_window_avg")


def stream_retract_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Retractions and additions of each vehicle's count and mean voltage as readings arrive."""
    return _over_readings(spark, folder, CHANGELOG, "stream_retract_changelog")


def stream_voltage_rise_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Deadlines of voltage that rose for ten seconds; what waits at the end is emitted too."""
    return alerts.emitted_rise_alerts(_over_readings(spark, folder, RISE_ALERT, "stream_voltage_rise_alert"))


def fold_topic(spark: SparkSession, messages: DataFrame, fold: Fold, work: str, partitions: list[int],
               topic: str = M.DEFAULT_TOPIC, idle_s: float = IDLE_S) -> DataFrame:
    """Fold a stream of broker records by message time, then partition, then offset."""
    job = FoldStream(spark, fold, work, CLOCK, SORT)
    arrivals = follow_topic(messages, work, partitions, job.handle, topic, idle_s=idle_s)
    return job.result(arrivals.rest(), no_readings(spark))


def no_readings(spark: SparkSession) -> DataFrame:
    """An empty table of topic readings."""
    types = {"partition": "int", "timestamp": "timestamp", S.VIN: "string", S.VOLTAGE: "double", S.CURRENT: "double", S.STATUS: "smallint"}
    return spark.createDataFrame([], ", ".join(f"{c} {types.get(c, 'bigint')}" for c in READING))


def _over_topic(spark: SparkSession, folder: str, fold: Fold, job: str, runs: int = 1) -> DataFrame:
    session.configure(spark)
    work = session.stream_dir(spark, job)
    partitions = topic_partitions(tables.messages(spark, folder))
    for _ in range(runs):
        result = fold_topic(spark, messages_stream(spark, folder, MESSAGES_FILE), fold, work, partitions)
    return result


def kafka_voltage_jump_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Topic readings whose voltage differs by 10 V or more from the vehicle's previous one."""
    return _over_topic(spark, folder, JUMP_ALERT, "kafka_voltage_jump_alert").select(
        *SORT, "vin", "previous_voltage", "total_voltage")


def checkpoint_resume(spark: SparkSession, folder: str, runs: int = 2) -> DataFrame:
    """The topic jump alert, stopped and resumed from its checkpoint; the output is that of one run."""
    return _over_topic(spark, folder, JUMP_ALERT, "checkpoint_resume", runs).select(
        *SORT, "vin", "previous_voltage", "total_voltage")


def kafka_keyed_state_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each topic reading with its vehicle's sums of voltage and current so far."""
    return _over_topic(spark, folder, TOTALS, "kafka_keyed_state_totals").select(
        *SORT, "vin", "ts_ms", "sum_voltage", "sum_current", "charge_status")


def stream_kafka_keyed_state_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The same sums; what the stream keeps is one row per vehicle."""
    return kafka_keyed_state_totals(spark, folder)


def kafka_count_window_avg(spark: SparkSession, folder: str) -> DataFrame:
    """On every second topic reading of a vehicle, the mean of its last ten voltages."""
    return _over_topic(spark, folder, COUNT_WINDOW, "kafka_count_window_avg").select(
        *SORT, "vin", "window_count", "avg_voltage")


def alert_messages(found: DataFrame, horizon_ms: int = 10_000) -> DataFrame:
    """Alerts as text messages naming the vehicle, ready for a topic or a log."""
    text = F.format_string(
        "vehicle %s: voltage rose continuously for %d s (alert at %d)",
        F.col("vin"), F.lit(horizon_ms // 1000), F.col("alert_ms"),
    )
    return found.select(F.col("vin").alias("key"), text.alias("value"))


def kafka_voltage_rise_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-second rise alerts per vehicle in message order, also written as text messages."""
    session.configure(spark)
    work = session.stream_dir(spark, "kafka_voltage_rise_alert")
    partitions = topic_partitions(tables.messages(spark, folder))
    changes = fold_topic(spark, messages_stream(spark, folder, MESSAGES_FILE), RISE_ALERT, work, partitions)
    found = alerts.emitted_rise_alerts(changes)
    alert_messages(found).write.mode("overwrite").parquet(f"{work}/messages")
    return found


def running_count_and_timers(spark: SparkSession, messages: DataFrame, work: str, partitions: list[int],
                             delay_ms: int = 5_000) -> tuple[DataFrame, DataFrame]:
    """Each topic reading's number among its vehicle's, and the timers set ``delay_ms`` after each.

    Equal timers fire once: readings of one millisecond are always released together.
    """
    job = FoldStream(spark, RUNNING_COUNT, work, CLOCK, SORT)

    def timers(rows: DataFrame) -> DataFrame:
        return rows.select(F.col(S.VIN).alias("vin"), (F.unix_millis("timestamp") + F.lit(delay_ms)).alias("fire_ms")).distinct()

    def handle(rows: DataFrame, batch_id: int) -> None:
        timers(rows).write.mode("overwrite").parquet(f"{work}/timers/batch={batch_id}")
        job.handle(rows, batch_id)

    rest = follow_topic(messages, work, partitions, handle).rest()
    fired = timers(no_readings(spark) if rest is None else rest)
    if session.path_exists(spark, f"{work}/timers"):
        fired = spark.read.parquet(f"{work}/timers").drop("batch").unionByName(fired)
    return job.result(rest, no_readings(spark)), fired


def kafka_running_count_timers(spark: SparkSession, folder: str) -> DataFrame:
    """Each topic reading's number among its vehicle's readings; timers go to their own output."""
    session.configure(spark)
    counts, _ = running_count_and_timers(
        spark, messages_stream(spark, folder, MESSAGES_FILE), session.stream_dir(spark, "kafka_running_count_timers"),
        topic_partitions(tables.messages(spark, folder)))
    return counts.select(*SORT, "vin", "running_count")
