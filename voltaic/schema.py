"""Column names and schemas of the telemetry tables."""

from pyspark.sql import types as T

SEQ = "seq"
VIN = "vin"
TS = "ts_ms"
VOLTAGE = "total_voltage"
CURRENT = "total_current"
STATUS = "charge_status"
ARRIVAL = "arrival_ms"

READING_FIELDS = [SEQ, VIN, TS, VOLTAGE, CURRENT, STATUS]

READINGS = T.StructType(
    [
        T.StructField(SEQ, T.LongType()),
        T.StructField(VIN, T.StringType()),
        T.StructField(TS, T.LongType()),
        T.StructField(VOLTAGE, T.DoubleType()),
        T.StructField(CURRENT, T.DoubleType()),
        T.StructField(STATUS, T.ShortType()),
        T.StructField(ARRIVAL, T.LongType()),
    ]
)

LINES = T.StructType(
    [
        T.StructField(SEQ, T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)

MESSAGES = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

VOLTAGE_STORE = T.StructType(
    [T.StructField(VIN, T.StringType()), T.StructField(VOLTAGE, T.DoubleType())]
)

VOLTAGE_HASH = T.StructType(
    [
        T.StructField("hash", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)
