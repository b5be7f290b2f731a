"""Streaming forms of the jobs: state per vehicle, checkpoints, exactly-once sinks.

``SAME_RESULT_AS`` names, for each streaming job whose final output equals a batch
job's, that batch job: the stream gives the same rows whatever the micro-batch cuts.
"""

SAME_RESULT_AS = {
    "append_stream": "sql_vehicle_voltage",
    "stream_rolling_max_voltage": "rolling_max_voltage",
    "stream_running_totals": "running_totals",
    "stream_voltage_jump_alert": "voltage_jump_alert",
    "stream_voltage_rise_alert": "voltage_rise_alert",
    "stream_count_window_avg": "count_window_avg",
    "stream_group_count_avg": "group_count_avg",
    "stream_retract_changelog": "retract_changelog",
    "stream_threshold_split": "threshold_split",
    "stream_tumbling_window_report": "tumbling_window_report",
    "stream_latest_voltage_upsert": "jdbc_latest_voltage_upsert",
    "stream_event_window_min_voltage": "event_window_min_voltage",
    "stream_late_readings_side_output": "late_readings_side_output",
}
