"""Load the telemetry tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltaic import schema as S

TABLE_SCHEMAS = {
    "battery_readings": S.READINGS,
    "telemetry_lines": S.LINES,
    "telemetry_messages": S.MESSAGES,
    "voltage_store": S.VOLTAGE_STORE,
    "voltage_hash": S.VOLTAGE_HASH,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference)."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "battery_readings")


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "telemetry_lines")


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "telemetry_messages")


def readings_from_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A readings table from in-memory rows (seq, vin, ts_ms, voltage, current, status,
    arrival_ms), for small fixed inputs such as examples and tests."""
    return spark.createDataFrame(rows, S.READINGS)
