"""Rolling per-vehicle operators: one output row per input reading.

Each is the batch form of a keyed streaming fold: for every reading, the fold's value
over that vehicle's readings so far in arrival order (``seq``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic import schema as S
from voltaic.functions.numbers import is_finite
from voltaic.operators.scan import (
    DEFAULT_CHUNK_ROWS,
    Chunking,
    Running,
    keyed_scan,
    resolve_chunking,
    with_key_chunks,
)


def used_voltage_rows(df: DataFrame, current: bool = False) -> DataFrame:
    """Readings with a vin and a finite voltage (and current, when asked)."""
    cond = F.col(S.VIN).isNotNull() & F.col(S.VOLTAGE).isNotNull() & is_finite(F.col(S.VOLTAGE))
    if current:
        cond = cond & F.col(S.CURRENT).isNotNull() & is_finite(F.col(S.CURRENT))
    return df.where(cond)


def rolling_max_voltage(readings: DataFrame, key: str = S.VIN, order: str = S.SEQ,
                        chunk_rows: int = DEFAULT_CHUNK_ROWS, sort: tuple[str, ...] = (),
                        chunking: Chunking | None = None) -> DataFrame:
    """For every reading, the vehicle's reading with the highest voltage so far.

    Ties go to the earliest reading: the running maximum is taken over
    ``struct(voltage, -seq, ...)``, whose ordering is (voltage, then earliest).
    """
    used = used_voltage_rows(readings).select(key, order, S.TS, S.VOLTAGE, S.CURRENT, S.STATUS)
    best = F.struct(
        F.col(S.VOLTAGE).alias("v"), (-F.col(order)).alias("neg_seq"),
        F.col(order).alias("seq"), F.col(S.TS).alias("ts"), F.col(S.CURRENT).alias("c"),
        F.col(S.STATUS).alias("st"),
    )
    ch = resolve_chunking(used, order, chunk_rows, chunking, sort)
    out = keyed_scan(used, [key], ch, running=[Running("_best", "max", best)])
    return out.select(
        F.col(order).alias("seq"), F.col(key).alias("vin"),
        F.col("_best.seq").alias("max_seq"), F.col("_best.ts").alias("max_ts_ms"),
        F.col("_best.v").alias("max_voltage"), F.col("_best.c").alias("max_current"),
        F.col("_best.st").alias("max_status"),
    )


def rolling_reduce(readings: DataFrame, key: str = S.VIN, order: str = S.SEQ,
                   chunk_rows: int = DEFAULT_CHUNK_ROWS, sort: tuple[str, ...] = (),
                   chunking: Chunking | None = None) -> DataFrame:
    """Running maximum voltage and minimum current; status is forced to 1.

    The fold is not applied to a vehicle's first reading, which keeps its own status.
    """
    used = used_voltage_rows(readings, current=True).select(
        key, order, S.TS, S.VOLTAGE, S.CURRENT, S.STATUS
    )
    ch = resolve_chunking(used, order, chunk_rows, chunking, sort)
    out = keyed_scan(
        used, [key], ch,
        running=[
            Running("max_voltage", "max", F.col(S.VOLTAGE)),
            Running("min_current", "min", F.col(S.CURRENT)),
            Running("_n", "count", F.lit(1)),
        ],
    )
    status = F.when(F.col("_n") == 1, F.col(S.STATUS)).otherwise(F.lit(1)).cast("smallint")
    return out.select(
        F.col(order).alias("seq"), F.col(key).alias("vin"), F.col(S.TS).alias("ts_ms"),
        "max_voltage", "min_current", status.alias("charge_status"),
    )


def running_totals(readings: DataFrame, key: str = S.VIN, order: str = S.SEQ,
                   chunk_rows: int = DEFAULT_CHUNK_ROWS, sort: tuple[str, ...] = (),
                   chunking: Chunking | None = None) -> DataFrame:
    """Running sums of voltage and current; the status field stays 0."""
    used = used_voltage_rows(readings, current=True).select(
        key, order, *sort, S.TS, S.VOLTAGE, S.CURRENT
    )
    ch = resolve_chunking(used, order, chunk_rows, chunking, sort)
    out = keyed_scan(
        used, [key], ch,
        running=[
            Running("sum_voltage", "sum", F.col(S.VOLTAGE)),
            Running("sum_current", "sum", F.col(S.CURRENT)),
        ],
    )
    return out.select(
        F.col(order).alias("seq"), F.col(key).alias("vin"), F.col(S.TS).alias("ts_ms"),
        "sum_voltage", "sum_current", F.lit(0).cast("smallint").alias("charge_status"), *sort,
    )


def running_count(readings: DataFrame, key: str = S.VIN, order: str = S.SEQ,
                  chunk_rows: int = DEFAULT_CHUNK_ROWS, sort: tuple[str, ...] = (),
                  chunking: Chunking | None = None) -> DataFrame:
    """Number each vehicle's readings 1, 2, 3 in arrival order."""
    used = readings.where(F.col(key).isNotNull()).select(key, order, *sort)
    ch = resolve_chunking(used, order, chunk_rows, chunking, sort)
    out = keyed_scan(used, [key], ch, running=[Running("running_count", "count", F.lit(1))])
    return out.select(
        F.col(order).alias("seq"), F.col(key).alias("vin"),
        F.col("running_count").cast("bigint").alias("running_count"), *sort,
    )


def voltage_history(readings: DataFrame, key: str = S.VIN, order: str = S.SEQ,
                    chunk_rows: int = DEFAULT_CHUNK_ROWS, sort: tuple[str, ...] = (),
                    chunking: Chunking | None = None) -> DataFrame:
    """Each vehicle's full history: every voltage followed by fifty times it.

    Lists are first built per chunk (bounded), then the chunk lists are concatenated
    in order.  The final row holds the vehicle's whole history by definition.
    """
    used = used_voltage_rows(readings).select(key, order, S.VOLTAGE)
    ch = resolve_chunking(used, order, chunk_rows, chunking, sort)
    pieces = (
        with_key_chunks(used, [key], ch)
        .groupBy(key, "_chunk")
        .agg(F.sort_array(F.collect_list(F.struct(F.col(order), F.col(S.VOLTAGE)))).alias("_rows"))
        .select(
            key, "_chunk",
            F.flatten(
                F.transform("_rows", lambda r: F.array(r[S.VOLTAGE], r[S.VOLTAGE] * F.lit(50.0)))
            ).alias("_part"),
        )
    )
    return pieces.groupBy(key).agg(
        F.flatten(
            F.transform(
                F.sort_array(F.collect_list(F.struct("_chunk", "_part"))), lambda p: p["_part"]
            )
        ).alias("history")
    ).select(F.col(key).alias("vin"), "history")


def voltage_history_snapshots(readings: DataFrame, key: str = S.VIN, order: str = S.SEQ,
                              chunk_rows: int = DEFAULT_CHUNK_ROWS, sort: tuple[str, ...] = (),
                              chunking: Chunking | None = None) -> DataFrame:
    """The history list after every reading, as a changelog of appended entries.

    The snapshot after a vehicle's k-th reading is its history's first ``2k`` entries;
    re-emitting whole prefixes would make output quadratic in a vehicle's readings, so
    each row carries what the reading appended and the snapshot's length.
    """
    used = used_voltage_rows(readings).select(key, order, S.VOLTAGE)
    ch = resolve_chunking(used, order, chunk_rows, chunking, sort)
    out = keyed_scan(used, [key], ch, running=[Running("_k", "count", F.lit(1))])
    return out.select(
        F.col(order).alias("seq"), F.col(key).alias("vin"),
        F.col("_k").cast("bigint").alias("reading_index"),
        (F.col("_k") * 2).cast("bigint").alias("history_length"),
        F.array(F.col(S.VOLTAGE), F.col(S.VOLTAGE) * F.lit(50.0)).alias("appended"),
    )
