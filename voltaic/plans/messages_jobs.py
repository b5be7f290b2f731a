"""Jobs over the telemetry topic's records (``telemetry_messages``).

Readings from the topic are ordered by arrival: message timestamp, then partition, then
offset.  The per-vehicle operators take that order directly: the timestamp (in
microseconds) is the long column their scans cut into ranges, and partition and offset
break its ties, so no global sort of the topic is needed.  The broker's
(partition, offset) travel along as each row's identity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic import schema as S
from voltaic import session
from voltaic.operators import aggregates, alerts, eventtime, rolling, sinks, windows
from voltaic.operators.scan import Chunking, plan_chunks
from voltaic.sources import lines as L
from voltaic.sources import messages as M
from voltaic.sources import tables

ID = ["partition", "offset"]
CLOCK = "_t_us"
SORT = ("partition", "offset")


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    session.configure(spark)
    return tables.messages(spark, folder)


def topic_readings(spark: SparkSession, folder: str,
                   topic: str = M.DEFAULT_TOPIC) -> tuple[DataFrame, Chunking]:
    """Accepted readings of ``topic`` with their arrival clock, and its chunking."""
    msgs = _messages(spark, folder)
    clock = msgs.where(F.col("topic") == topic).select(F.unix_micros("timestamp").alias(CLOCK))
    chunking = plan_chunks(clock, CLOCK, sort=SORT)
    r = M.message_readings(msgs, topic).withColumn(CLOCK, F.unix_micros("timestamp"))
    return session.materialize(r), chunking


def kafka_decode_lines(spark: SparkSession, folder: str) -> DataFrame:
    return M.decoded_lines(_messages(spark, folder))


def kafka_readings_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return M.message_readings(_messages(spark, folder))


def message_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    return M.rejected_messages(_messages(spark, folder))


def kafka_line_relay(spark: SparkSession, folder: str) -> DataFrame:
    return M.relay_lines(_messages(spark, folder))


def kafka_running_count_timers(spark: SparkSession, folder: str) -> DataFrame:
    r, ch = topic_readings(spark, folder)
    return rolling.running_count(r, order=CLOCK, sort=SORT, chunking=ch).select(
        *ID, "vin", "running_count"
    )


def kafka_message_timers(spark: SparkSession, folder: str, delay_ms: int = 5_000) -> DataFrame:
    """Per vehicle, one timer at each distinct message time plus ``delay_ms``."""
    r, _ = topic_readings(spark, folder)
    return r.select(
        F.col(S.VIN).alias("vin"), (F.unix_millis("timestamp") + F.lit(delay_ms)).alias("fire_ms")
    ).distinct()


def kafka_voltage_rise_alert(spark: SparkSession, folder: str) -> DataFrame:
    r, _ = topic_readings(spark, folder)
    return alerts.voltage_rise_alert(r, order=CLOCK, sort=SORT)


def kafka_threshold_split(spark: SparkSession, folder: str, threshold: float = 320.0) -> DataFrame:
    r = M.message_readings(_messages(spark, folder))
    v = F.col(S.VOLTAGE)
    return r.select(
        *ID, S.VIN, S.VOLTAGE,
        F.when(v >= F.lit(threshold), F.lit("high")).otherwise(F.lit("low")).alias("route"),
    )


def kafka_keyed_state_totals(spark: SparkSession, folder: str) -> DataFrame:
    r, ch = topic_readings(spark, folder)
    return rolling.running_totals(r, order=CLOCK, sort=SORT, chunking=ch).select(
        *ID, "vin", "ts_ms", "sum_voltage", "sum_current", "charge_status"
    )


def kafka_voltage_jump_alert(spark: SparkSession, folder: str) -> DataFrame:
    r, ch = topic_readings(spark, folder)
    return alerts.voltage_jump_alert(r, order=CLOCK, sort=SORT, chunking=ch, keep=ID).select(
        *ID, "vin", "previous_voltage", "total_voltage"
    )


def kafka_window_counts(spark: SparkSession, folder: str, size_ms: int = 15_000) -> DataFrame:
    r = M.message_readings(_messages(spark, folder)).withColumn(
        "_clock", F.unix_millis("timestamp")
    )
    return windows.tumbling_count(r, size_ms, clock="_clock").select("vin", "window_end_ms", "cnt")


def kafka_count_window_avg(spark: SparkSession, folder: str) -> DataFrame:
    r, ch = topic_readings(spark, folder)
    return windows.count_window_avg(r, order=CLOCK, sort=SORT, chunking=ch).select(
        *ID, "vin", "window_count", "avg_voltage"
    )


def kafka_event_window_min(spark: SparkSession, folder: str) -> DataFrame:
    r, ch = topic_readings(spark, folder)
    return eventtime.event_window_min_voltage(
        r, order=CLOCK, sort=SORT, chunking=ch, payload=[*ID, S.TS, S.VOLTAGE]
    ).select("vin", "window_start_ms", "window_end_ms", *ID, "ts_ms", "total_voltage")


def kafka_late_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The late output of the topic's event-time windows."""
    r, ch = topic_readings(spark, folder)
    c = eventtime.classify_lateness(r, order=CLOCK, sort=SORT, chunking=ch)
    return c.where(F.col("lateness") == "dropped").select(
        *ID, "vin", "ts_ms", "total_voltage", "window_end_ms", "watermark_ms"
    )


def kafka_to_latest_store(spark: SparkSession, folder: str) -> DataFrame:
    r, _ = topic_readings(spark, folder)
    latest = sinks.latest_voltage(r, order=CLOCK, sort=SORT)
    return sinks.merge_into_table(tables.load(spark, folder, "voltage_store"), latest)


def consolidated_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One history of the typed readings, the landed files and all topics, each reading once."""
    return aggregates.consolidated_readings({
        "in_table": tables.readings(spark, folder),
        "in_files": L.accepted_readings(tables.lines(spark, folder)),
        "in_topics": M.message_readings(_messages(spark, folder), topic=None),
    })


def vehicle_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Every vehicle that readings, files, topics or stores name, with where it occurs."""
    return aggregates.vehicle_registry({
        "readings": tables.readings(spark, folder),
        "lines": L.accepted_readings(tables.lines(spark, folder)),
        "messages": M.message_readings(_messages(spark, folder), topic=None),
        "store_rows": tables.load(spark, folder, "voltage_store"),
        "hash_fields": tables.load(spark, folder, "voltage_hash").withColumnRenamed("field", S.VIN),
    })
