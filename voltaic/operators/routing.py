"""Projection, selection, routing, merging and partitioning of reading streams."""

from __future__ import annotations

from collections.abc import Iterable
from heapq import heappop, heappush

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic import schema as S
from voltaic.functions.numbers import is_finite
from voltaic.session import materialize

BENCH_VIN = "QZHB0BENCH0000001"
# Labels of the merged alarm stream, for the first and the second vehicle.
ALARM_LABEL = "high-voltage alarm"
NORMAL_LABEL = "normal"


def project_voltage(readings: DataFrame) -> DataFrame:
    return readings.select(S.SEQ, S.VIN, S.VOLTAGE)


def filter_vehicle(readings: DataFrame, vin: str = BENCH_VIN) -> DataFrame:
    """Readings of exactly one vehicle (case and spaces matter; no prefix match)."""
    return readings.where(F.col(S.VIN) == F.lit(vin)).select(S.SEQ, S.VIN, S.VOLTAGE)


def split_select(readings: DataFrame, selected: Iterable[str]) -> DataFrame:
    """Tag readings with their vin and keep those whose tag was selected."""
    wanted = sorted(set(selected))
    return readings.where(F.col(S.VIN).isin(wanted)).select(
        F.col(S.VIN).alias("tag"), *S.READING_FIELDS
    )


def threshold_split(readings: DataFrame, threshold: float = 320.0) -> DataFrame:
    """Route every finite voltage to 'high' (at or above threshold) or 'low'."""
    v = F.col(S.VOLTAGE)
    return readings.where(v.isNotNull() & is_finite(v)).select(
        S.SEQ, S.VIN, S.VOLTAGE,
        F.when(v >= F.lit(threshold), F.lit("high")).otherwise(F.lit("low")).alias("route"),
    )


def write_routes(routed: DataFrame, path: str) -> None:
    """Deliver each route to its own folder (``route=high`` main, ``route=low`` side)
    under a new ``path``; an existing path is never overwritten."""
    routed.write.mode("errorifexists").partitionBy("route").parquet(path)


def connect_labels(first: DataFrame, second: DataFrame, first_label: str = ALARM_LABEL,
                   second_label: str = NORMAL_LABEL) -> DataFrame:
    """Merge two streams into one (seq, vin, label) stream; no keys are matched."""
    return first.select(S.SEQ, S.VIN, F.lit(first_label).alias("label")).unionByName(
        second.select(S.SEQ, S.VIN, F.lit(second_label).alias("label"))
    )


def connect_alarm_labels(readings: DataFrame, first_vin: str = BENCH_VIN,
                         second_vin: str = "RIG0") -> DataFrame:
    return connect_labels(
        readings.where(F.col(S.VIN) == F.lit(first_vin)),
        readings.where(F.col(S.VIN) == F.lit(second_vin)),
    )


def union_readings(readings: DataFrame, first_vin: str, second_vin: str) -> DataFrame:
    """All readings of the first vehicle followed by all of the second, as a bag."""
    return readings.where(F.col(S.VIN) == F.lit(first_vin)).unionAll(
        readings.where(F.col(S.VIN) == F.lit(second_vin))
    )


# Pieces per partition into which vehicles are dealt before packing: more pack more evenly.
PIECES = 20


def key_partition(readings: DataFrame, n: int = 200, key: str = S.VIN) -> DataFrame:
    """Put each vehicle's readings into one of ``n`` partitions, so that these are of like size.

    Hashing alone can put several large vehicles together.  So each large vehicle is a piece of
    its own, all others are dealt into pieces by a hash, and the pieces are packed largest first
    into the emptiest partition.  The driver sees one row per piece, ``2 * PIECES * n`` at most.
    """
    piece = F.pmod(F.xxhash64(key), F.lit(PIECES * n)).cast("int")
    sizes = materialize(readings.groupBy(F.col(key).alias("_large"), piece.alias("_piece")).agg(F.count("*").alias("_n")))
    total = sizes.agg(F.sum("_n")).first()[0] or 0
    is_large = F.col("_n") * PIECES * n > total
    large = [(r["_n"], r["_large"], r["_piece"], True) for r in sizes.where(is_large).collect()]
    small = sizes.where(~is_large).groupBy("_piece").agg(F.sum("_n").alias("_n")).collect()
    filled, places = [(0, i) for i in range(n)], []
    for size, vehicle, number, alone in sorted([*large, *((r["_n"], None, r["_piece"], False) for r in small)], key=lambda x: -x[0]):
        load, partition = heappop(filled)
        heappush(filled, (load + size, partition))
        places.append((vehicle, number, alone, partition))
    spark, kind = readings.sparkSession, readings.schema[key].dataType.simpleString()
    placed = spark.createDataFrame(places, f"_large {kind}, _piece int, _alone boolean, partition_id int")
    alone = F.broadcast(placed.where("_alone").select("_large", F.col("partition_id").alias("_own")))
    shared = F.broadcast(placed.where("not _alone").select("_piece", F.col("partition_id").alias("_shared")))
    return (
        readings.withColumn("_piece", piece).join(alone, F.col(key).eqNullSafe(F.col("_large")), "left").join(shared, "_piece", "left")
        .select(*readings.columns, F.coalesce("_own", "_shared").alias("partition_id")).repartitionById(n, F.col("partition_id"))
    )


def random_shuffle(readings: DataFrame, n: int = 200, seed: int = 42,
                   order: str = S.SEQ) -> DataFrame:
    """Spread readings over ``n`` partitions by a seeded hash of ``seq``.

    The hash is a function of the row, so a retried task or a rerun with the same
    seed puts every row in the same partition.
    """
    return readings.repartition(n, F.xxhash64(F.col(order), F.lit(seed))).withColumn(
        "partition_id", F.spark_partition_id()
    )
