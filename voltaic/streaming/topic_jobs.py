"""Streaming jobs that consume the telemetry topic.

The stream has the record schema of Spark's Kafka source (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``); here it is read from stored records so the
jobs can be replayed, and ``readStream.format("kafka")`` feeds the same code live.
Per-vehicle state follows arrival order: message time, then partition, then offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic import schema as S
from voltaic import session
from voltaic.operators import sinks
from voltaic.sources import messages as M
from voltaic.sources import tables
from voltaic.stored import VersionedTable
from voltaic.streaming.arrivals import follow_topic, topic_partitions
from voltaic.streaming.jobs import (
    MESSAGES_FILE,
    WindowCounts,
    messages_stream,
    run_batches,
    run_to_sink,
)

ARRIVAL = ["timestamp", "partition", "offset"]


def topic_readings_stream(spark: SparkSession, folder: str, topic: str = M.DEFAULT_TOPIC) -> DataFrame:
    return M.message_readings(messages_stream(spark, folder, MESSAGES_FILE), topic)


def kafka_line_relay(spark: SparkSession, folder: str,
                     in_topic: str = M.DEFAULT_TOPIC,
                     out_topic: str = M.DEFAULT_TOPIC + ".out") -> DataFrame:
    """Relay every line of ``in_topic`` to ``out_topic`` records (topic, value).

    The records are written with the exactly-once file sink; a Kafka sink takes the same
    two columns.
    """
    session.configure(spark)
    work = session.stream_dir(spark, "kafka_line_relay")
    relayed = M.relay_lines(messages_stream(spark, folder, MESSAGES_FILE), in_topic, out_topic)
    run_to_sink(relayed, f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def kafka_to_latest_store(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the latest-voltage table current from the topic, one merge per batch.

    Each stored vehicle remembers the arrival key (message time, partition, offset) of
    the value it holds, so a batch carrying older messages never overwrites a newer one.
    """
    session.configure(spark)
    work = session.stream_dir(spark, "kafka_to_latest_store")
    store = VersionedTable(spark, f"{work}/table")
    initial = tables.load(spark, folder, "voltage_store")

    def merge(batch: DataFrame, batch_id: int) -> None:
        prev = store.before(batch_id)
        latest = sinks.latest_voltage_with_arrival(batch, ARRIVAL)
        merged = sinks.merge_into_table_by_arrival(prev if prev is not None else initial, latest)
        store.write(merged, batch_id)

    run_batches(topic_readings_stream(spark, folder), merge, f"{work}/checkpoint")
    if not store.has_versions():
        return initial
    return store.latest("vin string, total_voltage double").select(S.VIN, S.VOLTAGE)


def kafka_threshold_split(spark: SparkSession, folder: str, threshold: float = 320.0) -> DataFrame:
    """Route topic readings to a high main output and a low side output (own folders)."""
    session.configure(spark)
    work = session.stream_dir(spark, "kafka_threshold_split")
    v = F.col(S.VOLTAGE)
    routed = topic_readings_stream(spark, folder).select(
        "partition", "offset", S.VIN, S.VOLTAGE,
        F.when(v >= F.lit(threshold), F.lit("high")).otherwise(F.lit("low")).alias("route"),
    )

    run_to_sink(routed, f"{work}/routes", f"{work}/checkpoint", by=("route",))
    return spark.read.schema(routed.schema).parquet(f"{work}/routes").select(*routed.columns)


def kafka_window_counts(spark: SparkSession, folder: str, size_ms: int = 15_000) -> DataFrame:
    """Readings per vehicle and 15-second window of message time; closed windows leave the state."""
    session.configure(spark)
    return count_topic_windows(
        spark, messages_stream(spark, folder, MESSAGES_FILE), session.stream_dir(spark, "kafka_window_counts"),
        topic_partitions(tables.messages(spark, folder)), size_ms)


def count_topic_windows(spark: SparkSession, messages: DataFrame, work: str, partitions: list[int], size_ms: int = 15_000) -> DataFrame:
    """The counts of a topic's windows, whatever the batch cuts."""
    job = WindowCounts(spark, work, F.unix_millis("timestamp"), size_ms)
    return job.result(follow_topic(messages, work, partitions, job.handle).rest())
