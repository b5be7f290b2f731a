"""Broker records (key, value, topic, partition, offset, timestamp) -> readings.

The same reader serves a live ``readStream.format("kafka")`` source and a stored
copy of a topic: both have the broker's record schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic import schema as S
from voltaic.functions.text import decode_utf8
from voltaic.sources.lines import keep_where, parse_line_column

DEFAULT_TOPIC = "fleet.telemetry.battery"
MESSAGE_ORDER = ["timestamp", "partition", "offset"]


def decoded_lines(messages: DataFrame, topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """One row per message of ``topic``, or of all topics: partition, offset, timestamp, line."""
    return (messages if topic is None else messages.where(F.col("topic") == topic)).select(
        "partition", "offset", "timestamp", decode_utf8(F.col("value")).alias("line")
    )


def judged_messages(messages: DataFrame, topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    d = decoded_lines(messages, topic)
    judged = parse_line_column(d, "line")
    reason = F.when(F.col("line").isNull(), F.lit("null_value")).otherwise(F.col("reason"))
    return judged.withColumn("reason", reason)


def message_readings(messages: DataFrame, topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """Accepted messages as readings, keeping partition, offset and timestamp."""
    cols = ["partition", "offset", "timestamp", S.VIN, S.TS, S.VOLTAGE, S.CURRENT, S.STATUS]
    return keep_where(judged_messages(messages, topic), True, cols)


def rejected_messages(messages: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Messages of ``topic`` that are not readings, with the first reason."""
    return keep_where(
        judged_messages(messages, topic), False, ["partition", "offset", "line", "reason"]
    )


def relay_lines(messages: DataFrame, in_topic: str = DEFAULT_TOPIC,
                out_topic: str = DEFAULT_TOPIC + ".out") -> DataFrame:
    """Records for the output topic: every non-null value of ``in_topic``, as text."""
    return messages.where(
        (F.col("topic") == in_topic) & F.col("value").isNotNull()
    ).select(F.lit(out_topic).alias("topic"), decode_utf8(F.col("value")).alias("value"))


def read_topic(spark, bootstrap_servers: str, topic: str = DEFAULT_TOPIC,
               starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None,
               min_partitions: int | None = None) -> DataFrame:
    """The live topic as a stream of broker records (needs Spark's Kafka connector).

    ``starting_offsets='latest'`` matches a consumer group with no committed offsets;
    ``max_offsets_per_trigger`` bounds a micro-batch and ``min_partitions`` splits hot
    topic partitions over several tasks.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load()


def write_topic(records: DataFrame, bootstrap_servers: str, checkpoint: str):
    """Start writing (topic, value[, key]) records to Kafka (needs the Kafka connector)."""
    return (
        records.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("checkpointLocation", checkpoint)
        .start()
    )
