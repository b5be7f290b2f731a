"""Jobs over the typed readings table.  Each takes ``(spark, folder)`` and returns a
DataFrame; ``folder`` holds the telemetry tables as Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltaic import schema as S
from voltaic import session
from voltaic.functions.user import AVERAGE, Aggregate, aggregate_by_key
from voltaic.operators import aggregates, alerts, eventtime, export, rolling, routing, sinks, windows
from voltaic.operators.rolling import used_voltage_rows
from voltaic.sources import tables
from voltaic.stored import merge_into_stored


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    session.configure(spark)
    return tables.readings(spark, folder)


def rolling_max_voltage(spark: SparkSession, folder: str) -> DataFrame:
    return rolling.rolling_max_voltage(_readings(spark, folder))


def rolling_reduce(spark: SparkSession, folder: str) -> DataFrame:
    return rolling.rolling_reduce(_readings(spark, folder))


def running_totals(spark: SparkSession, folder: str) -> DataFrame:
    return rolling.running_totals(_readings(spark, folder))


def running_count(spark: SparkSession, folder: str) -> DataFrame:
    return rolling.running_count(_readings(spark, folder))


def voltage_history(spark: SparkSession, folder: str) -> DataFrame:
    return rolling.voltage_history(_readings(spark, folder))


def voltage_history_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return rolling.voltage_history_snapshots(_readings(spark, folder))


def group_count_avg(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.group_count_avg(_readings(spark, folder))


def sql_group_count_avg(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.sql_group_count_avg(spark, _readings(spark, folder))


def retract_changelog(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.retract_changelog(_readings(spark, folder))


def voltage_jump_alert(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.voltage_jump_alert(_readings(spark, folder))


def voltage_rise_alert(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.voltage_rise_alert(_readings(spark, folder))


def voltage_rise_alert_as_written(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.voltage_rise_alert(_readings(spark, folder), cancel_on_drop=False)


def fleet_alert_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle: how many jump alerts and ten-second rise alerts it raised."""
    from pyspark.sql import functions as F

    r = _readings(spark, folder)
    jumps = alerts.voltage_jump_alert(r).groupBy("vin").agg(F.count(F.lit(1)).alias("jump_alerts"))
    rises = alerts.voltage_rise_alert(r).groupBy("vin").agg(F.count(F.lit(1)).alias("rise_alerts"))
    return jumps.join(rises, on="vin", how="full_outer").select(
        "vin",
        F.coalesce("jump_alerts", F.lit(0)).cast("bigint").alias("jump_alerts"),
        F.coalesce("rise_alerts", F.lit(0)).cast("bigint").alias("rise_alerts"),
    )


def project_voltage(spark: SparkSession, folder: str) -> DataFrame:
    return routing.project_voltage(_readings(spark, folder))


def filter_vehicle(spark: SparkSession, folder: str) -> DataFrame:
    return routing.filter_vehicle(_readings(spark, folder))


def vehicle_split_select(spark: SparkSession, folder: str) -> DataFrame:
    return routing.split_select(_readings(spark, folder), [routing.BENCH_VIN, "RIG7", "RIG0"])


def threshold_split(spark: SparkSession, folder: str) -> DataFrame:
    """Route readings; the high main output and low side output are written to their own
    folders under a fresh work folder, and the routed rows are returned."""
    routed = routing.threshold_split(_readings(spark, folder))
    routing.write_routes(routed, f"{session.work_dir(spark, 'routes')}/routes")
    return routed


def connect_alarm_labels(spark: SparkSession, folder: str) -> DataFrame:
    return routing.connect_alarm_labels(_readings(spark, folder))


def union_readings(spark: SparkSession, folder: str) -> DataFrame:
    return routing.union_readings(_readings(spark, folder), routing.BENCH_VIN, "RIG0")


def key_partition(spark: SparkSession, folder: str) -> DataFrame:
    return routing.key_partition(_readings(spark, folder))


def random_shuffle(spark: SparkSession, folder: str) -> DataFrame:
    return routing.random_shuffle(_readings(spark, folder))


def stream_to_view(spark: SparkSession, folder: str, name: str = "readings") -> DataFrame:
    """Register the readings under ``name``, print the schema, look the name up."""
    _readings(spark, folder).createOrReplaceTempView(name)
    view = spark.table(name)
    view.printSchema()
    return view


# One vehicle's voltages, with the vehicle id bound as a named parameter.
VEHICLE_VOLTAGE_SQL = "SELECT seq, vin, total_voltage FROM {table} WHERE vin = :vin"


def sql_vehicle_voltage(spark: SparkSession, folder: str, vin: str = routing.BENCH_VIN,
                        table: str = "readings") -> DataFrame:
    _readings(spark, folder).createOrReplaceTempView(table)
    return spark.sql(VEHICLE_VOLTAGE_SQL.format(table=table), args={"vin": vin})


def tumbling_count(spark: SparkSession, folder: str) -> DataFrame:
    return windows.tumbling_count(_readings(spark, folder))


def tumbling_count_high(spark: SparkSession, folder: str) -> DataFrame:
    return windows.tumbling_count_high(_readings(spark, folder))


def tumbling_window_report(spark: SparkSession, folder: str) -> DataFrame:
    return windows.tumbling_window_report(_readings(spark, folder))


def reading_timers(spark: SparkSession, folder: str) -> DataFrame:
    return windows.reading_timers(_readings(spark, folder))


def daily_vehicle_voltage_summary(spark: SparkSession, folder: str) -> DataFrame:
    return windows.daily_voltage_summary(_readings(spark, folder))


def count_window_avg(spark: SparkSession, folder: str) -> DataFrame:
    return windows.count_window_avg(_readings(spark, folder))


def charging_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Every vehicle's charging sessions, with their length and voltages."""
    return windows.charging_sessions(_readings(spark, folder))


def custom_aggregate(spark: SparkSession, folder: str, aggregate: Aggregate = AVERAGE,
                     return_type: str = "double") -> DataFrame:
    """A user's mergeable aggregate of each vehicle's finite voltages; by default their mean."""
    return aggregate_by_key(used_voltage_rows(_readings(spark, folder)), aggregate, [S.VOLTAGE], return_type)


def latest_store_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Where the two latest-voltage stores differ from the readings."""
    return sinks.audit_stores(sinks.latest_voltage(_readings(spark, folder)), tables.load(spark, folder, "voltage_store"),
                              tables.load(spark, folder, "voltage_hash"))


def bounded_watermark(spark: SparkSession, folder: str) -> DataFrame:
    return eventtime.bounded_watermark(_readings(spark, folder))


def ascending_watermark(spark: SparkSession, folder: str) -> DataFrame:
    return eventtime.ascending_watermark(_readings(spark, folder))


def event_window_min_voltage(spark: SparkSession, folder: str) -> DataFrame:
    return eventtime.event_window_min_voltage(_readings(spark, folder))


def allowed_lateness_updates(spark: SparkSession, folder: str) -> DataFrame:
    return eventtime.allowed_lateness_updates(_readings(spark, folder))


def late_readings_side_output(spark: SparkSession, folder: str) -> DataFrame:
    return eventtime.late_readings(eventtime.classify_lateness(_readings(spark, folder)))


def late_data_audit(spark: SparkSession, folder: str) -> DataFrame:
    return eventtime.late_data_audit(eventtime.classify_lateness(_readings(spark, folder)))


def late_window_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Windows whose lowest reading came too late; the stored window results are corrected."""
    classified = session.materialize(eventtime.classify_lateness(_readings(spark, folder)))
    corrections = session.materialize(eventtime.window_corrections(classified))
    results = eventtime.lowest_kept(classified).select("vin", "window_start_ms", S.SEQ, S.VOLTAGE)
    merge_into_stored(spark, "late_window_corrections", results, corrections, eventtime.uncorrected, eventtime.correct_windows)
    return corrections


def daily_energy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Energy that each vehicle took in and used, by UTC day."""
    return windows.daily_energy(_readings(spark, folder))


def readings_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the readings as line files by UTC day, and list those that can't be written."""
    readings = _readings(spark, folder)
    work = session.stream_dir(spark, "readings_export")
    lines = export.reading_lines(readings)
    export.export_lines(lines, f"{work}/files")
    readings.where(~export.exportable()).write.mode("overwrite").parquet(f"{work}/left_out")
    return lines


def latest_value_hash(spark: SparkSession, folder: str,
                      hash_name: str = sinks.LATEST_HASH) -> DataFrame:
    """Write each vehicle's latest voltage to the stored hashes; return all of them."""
    updates = sinks.hash_updates(sinks.latest_voltage(_readings(spark, folder)), hash_name)
    return merge_into_stored(spark, "latest_value_hash", tables.load(spark, folder, "voltage_hash"), updates,
                             sinks.changed_fields, sinks.merge_into_hash)


def jdbc_latest_voltage_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each vehicle's latest voltage into the stored table; return the table."""
    latest = sinks.latest_voltage(_readings(spark, folder))
    return merge_into_stored(spark, "jdbc_latest_voltage_upsert", tables.load(spark, folder, "voltage_store"), latest,
                             sinks.changed_voltages, sinks.merge_into_table)
