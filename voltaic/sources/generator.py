"""Seeded synthetic battery readings, generated in parallel.

Readings cycle over a fleet of vehicles with normally distributed voltage (mean 321.23,
sigma 10) and current (mean 50, sigma 10) and a 0/1 charging flag.  Every value is a
function of ``(seed, id)`` only (hashes fed through a Box-Muller transform), so the
table is the same however Spark partitions the range or retries a task.  A share of
the readings can be given to one vehicle to reproduce a hot key.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic import schema as S

VOLTAGE_MEAN, VOLTAGE_SIGMA = 321.23, 10.0
CURRENT_MEAN, CURRENT_SIGMA = 50.0, 10.0
_BITS = 52


def _uniform(seed: int, salt: int) -> Column:
    """A uniform number in (0, 1] from a hash of the row id."""
    h = F.xxhash64(F.col("id"), F.lit(seed), F.lit(salt))
    return (F.pmod(h, F.lit(1 << _BITS)) + 1) / F.lit(float(1 << _BITS))


def _gaussian(seed: int, salt: int) -> Column:
    u1, u2 = _uniform(seed, salt), _uniform(seed, salt + 1)
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def synthetic_readings(spark: SparkSession, rows: int, vehicles: int = 10, seed: int = 0,
                       start_ms: int = 1_777_852_800_000, step_ms: int = 1_000,
                       hot_share: float = 0.0, partitions: int | None = None) -> DataFrame:
    """``rows`` readings over ``vehicles`` vehicles, one reading per ``step_ms`` each."""
    ids = spark.range(0, rows, 1, partitions)
    hot = _uniform(seed, 7) <= F.lit(hot_share)
    cold_vehicle = F.pmod(F.col("id"), F.lit(max(vehicles - 1, 1))) + (1 if hot_share > 0 else 0)
    vehicle = F.when(hot, F.lit(0)).otherwise(cold_vehicle) if hot_share > 0 else F.pmod(
        F.col("id"), F.lit(vehicles))
    ts = F.lit(start_ms) + (F.col("id") / F.lit(vehicles)).cast("bigint") * F.lit(step_ms)
    return ids.select(
        F.col("id").alias(S.SEQ),
        F.concat(F.lit("SIM"), F.lpad(vehicle.cast("string"), 6, "0")).alias(S.VIN),
        ts.alias(S.TS),
        F.round(F.lit(VOLTAGE_MEAN) + F.lit(VOLTAGE_SIGMA) * _gaussian(seed, 1), 2).alias(S.VOLTAGE),
        F.round(F.lit(CURRENT_MEAN) + F.lit(CURRENT_SIGMA) * _gaussian(seed, 3), 2).alias(S.CURRENT),
        F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(5)), F.lit(2)).cast("smallint").alias(S.STATUS),
        (ts + F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(6)), F.lit(500))).alias(S.ARRIVAL),
    )
