"""Jobs over landed CSV line files (``telemetry_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic import schema as S
from voltaic import session
from voltaic.functions.user import TaskIndexTagger
from voltaic.operators import aggregates, rolling, routing, sinks
from voltaic.operators.scan import plan_chunks
from voltaic.sources import lines as L
from voltaic.sources import tables
from voltaic.stored import merge_into_stored


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    session.configure(spark)
    return tables.lines(spark, folder)


def file_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings of every accepted landed line, ``seq`` from the line."""
    return L.accepted_readings(_lines(spark, folder))


def file_readings_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the landed lines into a readings table and a quarantine table (both under
    a fresh work folder) and return the readings table."""
    work = session.work_dir(spark, "lines-ingest")
    ingest_lines(_lines(spark, folder), f"{work}/readings", f"{work}/quarantine")
    return spark.read.parquet(f"{work}/readings")


def ingest_lines(lines: DataFrame, readings_path: str, rejects_path: str) -> None:
    """Add accepted readings and rejected lines to their tables, each line once.

    Lines that a table already holds, by ``seq``, are left out.  So running again over the
    same files, or after a failure between the two writes, leaves every line in one place.
    """
    spark = lines.sparkSession
    judged = L.judge_lines(lines).persist()
    try:
        for path, accepted, columns in (
            (readings_path, True, S.READING_FIELDS),
            (rejects_path, False, [S.SEQ, "file_name", "line_no", "value", "reason"]),
        ):
            new = L.keep_where(judged, accepted, columns)
            if session.path_exists(spark, path):
                new = new.join(spark.read.parquet(path).select(S.SEQ), S.SEQ, "left_anti")
            new.write.mode("append").parquet(path)
    finally:
        judged.unpersist()


def lines_ingest_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Both tables of the ingest, after it ran twice over the same lines."""
    work = session.work_dir(spark, "lines-ingest")
    for _ in range(2):
        ingest_lines(_lines(spark, folder), f"{work}/readings", f"{work}/quarantine")
    readings, rejects = spark.read.parquet(f"{work}/readings"), spark.read.parquet(f"{work}/quarantine")
    both = readings.select(F.lit("readings").alias("target"), "*").unionByName(
        rejects.select(F.lit("quarantine").alias("target"), "*"), allowMissingColumns=True)
    return both.select("target", *S.READING_FIELDS, "file_name", "line_no", "value", "reason")


def landed_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file, its lines, how many became readings, and the time they span."""
    return L.file_report(_lines(spark, folder))


def line_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    return L.rejected_lines(_lines(spark, folder))


def csv_readings_table(spark: SparkSession, folder: str, name: str = "csv_readings") -> DataFrame:
    L.csv_table(_lines(spark, folder)).createOrReplaceTempView(name)
    return spark.table(name)


def line_length(spark: SparkSession, folder: str) -> DataFrame:
    return L.line_lengths(_lines(spark, folder))


def explode_fields(spark: SparkSession, folder: str) -> DataFrame:
    return L.exploded_fields(_lines(spark, folder))


def prefix_filter(spark: SparkSession, folder: str, prefix: str = "vin=") -> DataFrame:
    return L.prefixed_lines(_lines(spark, folder), prefix)


def _line_chunking(spark: SparkSession, folder: str):
    """Chunk widths planned from the stored lines' ``seq`` column alone."""
    return plan_chunks(_lines(spark, folder).select(S.SEQ))


def file_rolling_max_voltage(spark: SparkSession, folder: str) -> DataFrame:
    readings = session.materialize(file_readings(spark, folder))
    return rolling.rolling_max_voltage(readings, chunking=_line_chunking(spark, folder))


def file_rolling_reduce(spark: SparkSession, folder: str) -> DataFrame:
    readings = session.materialize(file_readings(spark, folder))
    return rolling.rolling_reduce(readings, chunking=_line_chunking(spark, folder))


def file_split_connect_alarms(spark: SparkSession, folder: str) -> DataFrame:
    return routing.connect_alarm_labels(file_readings(spark, folder))


def file_latest_voltage_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Write each vehicle's latest landed voltage to the stored hashes; return all of them."""
    updates = sinks.hash_updates(sinks.latest_voltage(file_readings(spark, folder)))
    return merge_into_stored(spark, "file_latest_voltage_hash", tables.load(spark, folder, "voltage_hash"), updates,
                             sinks.changed_fields, sinks.merge_into_hash)


def file_table_api_filter(spark: SparkSession, folder: str, vin: str = routing.BENCH_VIN,
                          table: str = "file_readings_stream") -> DataFrame:
    """One vehicle's voltages, selected by table expressions and by SQL text.

    The landed lines are read as a stream, parsed and registered as a named table; the
    two selections run as two append-mode streaming queries into their own sinks.
    """
    from voltaic.streaming.jobs import file_stream, run_to_sink

    schema = tables.TABLE_SCHEMAS["telemetry_lines"]
    stream = file_stream(spark, schema, folder, "telemetry_lines.parquet")
    L.accepted_readings(stream).createOrReplaceTempView(table)
    work = session.work_dir(spark, "table-api")
    by_expr = routing.filter_vehicle(spark.table(table), vin)
    by_sql = spark.sql(
        f"SELECT seq, vin, total_voltage FROM {table} WHERE vin = :vin", args={"vin": vin}
    )
    for form, df in (("expression", by_expr), ("sql", by_sql)):
        run_to_sink(df.select(F.lit(form).alias("form"), "*"), f"{work}/{form}",
                    f"{work}/{form}-checkpoint")
    return spark.read.parquet(f"{work}/expression").unionByName(spark.read.parquet(f"{work}/sql"))


def csv_table_vehicle_stats(spark: SparkSession, folder: str, name: str = "csv_readings",
                            vin: str = routing.BENCH_VIN) -> DataFrame:
    """Changelog of per-vehicle count and mean voltage over the registered CSV table.

    One vehicle's voltages from the same table are appended to a second output under a
    fresh work folder.
    """
    table = session.materialize(csv_readings_table(spark, folder, name))
    work = session.work_dir(spark, "csv-table")
    routing.filter_vehicle(spark.table(name), vin).write.mode("append").parquet(
        f"{work}/vehicle_voltages")
    return aggregates.retract_changelog(table, chunking=_line_chunking(spark, folder))


def file_partition_tagging(spark: SparkSession, folder: str) -> DataFrame:
    """Tag each accepted reading with the index of the task that mapped it.

    Each task runs the mapper's setup before its first row and its teardown after
    its last.
    """
    readings = file_readings(spark, folder).select(S.SEQ, S.VIN)
    return TaskIndexTagger().apply(readings, "seq bigint, task_index string, vin string")
