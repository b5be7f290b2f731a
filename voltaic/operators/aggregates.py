"""Per-vehicle counts and averages, as final tables and as changelogs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic import schema as S
from voltaic.operators.scan import (
    DEFAULT_CHUNK_ROWS,
    Chunking,
    Running,
    keyed_scan,
    resolve_chunking,
)

# Count and mean voltage per vehicle over a registered readings table.
GROUP_COUNT_AVG_SQL = (
    "SELECT vin, count(vin) AS cnt, avg(total_voltage) AS avg_voltage "
    "FROM {table} GROUP BY vin"
)


def group_count_avg(readings: DataFrame, key: str = S.VIN) -> DataFrame:
    """Count and IEEE mean voltage per non-null vin (NaN and infinities propagate)."""
    return (
        readings.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("cnt"), F.avg(S.VOLTAGE).alias("avg_voltage"))
        .select(F.col(key).alias("vin"), "cnt", "avg_voltage")
    )


def sql_group_count_avg(spark: SparkSession, readings: DataFrame,
                        table: str = "readings") -> DataFrame:
    """The same statistics answered by SQL text over a registered table.

    ``count(vin)`` skips nulls, so a null-vin group appears with count 0.
    """
    readings.createOrReplaceTempView(table)
    return spark.sql(GROUP_COUNT_AVG_SQL.format(table=table))


def _safe_mean(total: F.Column, n: F.Column) -> F.Column:
    return F.when(n > 0, total / n.cast("double"))


def counted_readings(readings: DataFrame, key: str = S.VIN) -> DataFrame:
    """Readings with a vin, each counting as one reading and, if it has one, one voltage."""
    one = F.lit(1).cast("bigint")
    return readings.where(F.col(key).isNotNull()).withColumns(
        {"_n": one, "_vn": F.when(F.col(S.VOLTAGE).isNotNull(), one).otherwise(F.lit(0))})


def retract_changelog(readings: DataFrame, key: str = S.VIN, order: str = S.SEQ,
                      chunk_rows: int = DEFAULT_CHUNK_ROWS, sort: tuple[str, ...] = (),
                      chunking: Chunking | None = None) -> DataFrame:
    """Changelog of per-vehicle (count, mean voltage) as readings arrive.

    A vehicle's first reading adds its first result; every later reading retracts the
    previous result and adds the new one, both stamped with that reading's ``seq``.
    Adding the additions and removing the retractions leaves ``group_count_avg``.
    """
    return changelog_of_counted(counted_readings(readings, key), key, order, chunk_rows, sort, chunking)


def changelog_of_counted(counted: DataFrame, key: str = S.VIN, order: str = S.SEQ,
                         chunk_rows: int = DEFAULT_CHUNK_ROWS, sort: tuple[str, ...] = (),
                         chunking: Chunking | None = None) -> DataFrame:
    """The changelog of rows that may each stand for several readings (see ``counted_readings``)."""
    rows = counted.select(key, order, *sort, S.VOLTAGE, "_n", "_vn")
    ch = resolve_chunking(rows, order, chunk_rows, chunking, sort)
    v, n, vn = F.col(S.VOLTAGE), F.col("_n"), F.col("_vn")
    out = keyed_scan(
        rows, [key], ch,
        running=[
            Running("_cnt", "sum", n),
            Running("_tvn", "sum", vn),
            Running("_tvs", "sum", v),
            Running("_pvn", "sum", vn, inclusive=False),
            Running("_pvs", "sum", v, inclusive=False),
        ],
    )
    count = F.col("_cnt").cast("bigint")
    add = F.struct(
        F.lit(True).alias("is_add"), count.alias("cnt"), _safe_mean(F.col("_tvs"), F.col("_tvn")).alias("avg_voltage"),
    )
    retract = F.struct(
        F.lit(False).alias("is_add"), (count - 1).alias("cnt"),
        _safe_mean(F.col("_pvs"), F.col("_pvn")).alias("avg_voltage"),
    )
    msgs = F.when(count == 1, F.array(add)).otherwise(F.array(retract, add))
    return out.select(
        F.col(order).alias("seq"), F.col(key).alias("vin"), F.explode(msgs).alias("_m")
    ).select("seq", "vin", "_m.is_add", "_m.cnt", "_m.avg_voltage")


def consolidated_readings(inputs: dict[str, DataFrame]) -> DataFrame:
    """Every distinct reading of several inputs once, with how often each input holds it.

    Readings are the same if vehicle, time, voltage, current and status are equal, nulls and
    NaN included.  The counts are columns named by the keys of ``inputs``.
    """
    fields = [S.VIN, S.TS, S.VOLTAGE, S.CURRENT, S.STATUS]
    tagged = [rows.select(*fields, F.lit(name).alias("_input")) for name, rows in inputs.items()]
    return reduce(DataFrame.unionByName, tagged).groupBy(*fields).agg(
        *[F.count_if(F.col("_input") == name).alias(name) for name in inputs]
    )


SPACES = " \t\r\n\ufeff"
LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def vehicle_registry(sources: dict[str, DataFrame]) -> DataFrame:
    """Every vehicle that any source names, under one id for all its spellings.

    Each source has a ``vin`` and may have ``ts_ms``; its rows are counted in a column of its name.
    The id is the vin without blanks and byte-order marks at its ends, with a to z in upper case.
    """
    tagged = [
        rows.select(S.VIN, *[F.col(S.TS) if S.TS in rows.columns else F.lit(None).cast("bigint").alias(S.TS)], F.lit(name).alias("_source"))
        for name, rows in sources.items()
    ]
    spelled = reduce(DataFrame.unionByName, tagged).where(F.col(S.VIN).isNotNull()).groupBy(S.VIN).agg(
        *[F.count_if(F.col("_source") == name).alias(name) for name in sources], F.max(S.TS).alias("last_ts_ms"))
    vehicle = F.translate(F.trim(S.VIN, F.lit(SPACES)), LOWER, UPPER)
    return spelled.groupBy(vehicle.alias("vehicle_id")).agg(
        F.count("*").alias("spellings"), *[F.sum(name).alias(name) for name in sources], F.max("last_ts_ms").alias("last_ts_ms"))
