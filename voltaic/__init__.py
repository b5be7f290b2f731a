"""voltaic: keyed battery-telemetry analytics on Apache Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, windows, aggregations and joins, so Catalyst plans it and the same code
runs on a laptop or a large cluster.  Order-dependent per-vehicle operators carry
arrival order as a column (``seq``) and split each vehicle's history into bounded
``seq`` ranges, so one very busy vehicle never has to fit in a single task.
"""

__all__ = ["schema", "session"]
