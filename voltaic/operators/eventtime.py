"""Event time: fleet-wide watermarks, late-data classes and event-time window minima.

The watermark a reading meets is the highest event time of the readings that arrived
before it (over all vehicles) minus the allowed disorder.  It is a running maximum in
``seq`` order over the whole table, computed chunk by chunk (see ``scan``) so that no
task has to see every row.

Lateness classes, with ``wm`` the watermark before the row and ``end`` its window's
exclusive end:

* ``dropped`` when ``wm >= end - 1 + lateness``: only the late output sees it;
* ``allowed`` when ``wm >= end - 1``: it joins a window that already fired, which fires
  again at once;
* ``on_time`` otherwise, also when there is no watermark yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic import schema as S
from voltaic.functions.time import window_start
from voltaic.session import materialize
from voltaic.operators.rolling import used_voltage_rows
from voltaic.operators.scan import (
    DEFAULT_CHUNK_ROWS,
    Chunking,
    Running,
    global_running_max,
    keyed_scan,
    resolve_chunking,
)

SIZE_MS = 15_000
DELAY_MS = 5_000
LATENESS_MS = 60_000


def event_ms(ts: F.Column, unit: str = "ms") -> F.Column:
    """Event time in milliseconds; ``unit='s'`` reads ``ts_ms`` as seconds."""
    if unit in ("ms", "milliseconds"):
        return ts
    if unit in ("s", "seconds"):
        return ts * F.lit(1000)
    raise ValueError(f"unknown time unit {unit!r}")


def bounded_watermark(readings: DataFrame, delay_ms: int = DELAY_MS, unit: str = "ms",
                      order: str = S.SEQ, chunk_rows: int = DEFAULT_CHUNK_ROWS, sort: tuple[str, ...] = (),
                      chunking: Chunking | None = None) -> DataFrame:
    """Each reading's event time and the watermark that held when it arrived."""
    used = readings.where(F.col(S.TS).isNotNull()).select(
        order, event_ms(F.col(S.TS), unit).alias("event_ms")
    )
    ch = resolve_chunking(used, order, chunk_rows, chunking, sort)
    out = global_running_max(used, "event_ms", ch, "_seen")
    return out.select(
        F.col(order).alias("seq"), "event_ms",
        (F.col("_seen") - F.lit(delay_ms)).alias("watermark_ms"),
    )


def ascending_watermark(readings: DataFrame, unit: str = "ms", order: str = S.SEQ,
                        chunk_rows: int = DEFAULT_CHUNK_ROWS, sort: tuple[str, ...] = (),
                        chunking: Chunking | None = None) -> DataFrame:
    """Watermark for input assumed ordered: highest earlier time minus one millisecond."""
    return bounded_watermark(readings, 1, unit, order, chunk_rows)


def classify_lateness(readings: DataFrame, size_ms: int = SIZE_MS, delay_ms: int = DELAY_MS,
                      lateness_ms: int = LATENESS_MS, order: str = S.SEQ,
                      chunk_rows: int = DEFAULT_CHUNK_ROWS, sort: tuple[str, ...] = (),
                      chunking: Chunking | None = None,
                      keep: list[str] | None = None) -> DataFrame:
    """Used rows with their window, the watermark they met and their lateness class."""
    keep = [c for c in (keep or []) if c not in (order, *sort, S.VIN, S.TS, S.VOLTAGE)]
    used = used_voltage_rows(readings).where(F.col(S.TS).isNotNull()).select(
        order, *sort, S.VIN, S.TS, S.VOLTAGE, *keep
    )
    ch = resolve_chunking(used, order, chunk_rows, chunking, sort)
    marked = global_running_max(used, S.TS, ch, "_seen")
    wm = F.col("_seen") - F.lit(delay_ms)
    start = window_start(F.col(S.TS), size_ms)
    end = start + F.lit(size_ms)
    cls = (
        F.when(wm.isNull(), F.lit("on_time"))
        .when(wm >= end - 1 + F.lit(lateness_ms), F.lit("dropped"))
        .when(wm >= end - 1, F.lit("allowed"))
        .otherwise(F.lit("on_time"))
    )
    return marked.select(
        *[F.col(c) for c in used.columns],
        start.alias("window_start_ms"), end.alias("window_end_ms"),
        wm.alias("watermark_ms"), cls.alias("lateness"),
    )


def late_readings(classified: DataFrame, order: str = S.SEQ) -> DataFrame:
    """The late side output: rows whose window had expired when they arrived."""
    return classified.where(F.col("lateness") == "dropped").select(
        F.col(order).alias("seq"), "vin", "ts_ms", "total_voltage", "window_end_ms",
        "watermark_ms",
    )


def late_data_audit(classified: DataFrame) -> DataFrame:
    """Per vehicle: how many readings were on time, late but allowed, or dropped."""
    cls = F.col("lateness")
    return classified.groupBy("vin").agg(
        F.count_if(cls == "on_time").alias("on_time"),
        F.count_if(cls == "allowed").alias("allowed"),
        F.count_if(cls == "dropped").alias("dropped"),
    )


def event_window_min_voltage(readings: DataFrame, size_ms: int = SIZE_MS,
                             delay_ms: int = DELAY_MS, lateness_ms: int = LATENESS_MS,
                             order: str = S.SEQ, chunk_rows: int = DEFAULT_CHUNK_ROWS, sort: tuple[str, ...] = (),
                             chunking: Chunking | None = None,
                             payload: list[str] | None = None) -> DataFrame:
    """Per vehicle and event-time window, its kept reading with the lowest voltage.

    Ties go to the earliest arrival.  ``min_by`` over ``struct(voltage, seq)`` is a
    mergeable aggregate, so windows are reduced map-side before the shuffle.
    """
    payload = list(payload or [order, S.TS, S.VOLTAGE, S.CURRENT, S.STATUS])
    classified = classify_lateness(readings, size_ms, delay_ms, lateness_ms, order, chunk_rows,
                                   sort, chunking, keep=payload)
    return lowest_kept(classified, payload, order, sort)


def lowest_kept(classified: DataFrame, payload: list[str] | None = None, order: str = S.SEQ,
                sort: tuple[str, ...] = ()) -> DataFrame:
    """Per vehicle and window of ``classify_lateness``, the kept reading with the lowest voltage."""
    payload = payload or [order, S.TS, S.VOLTAGE]
    kept = classified.where(F.col("lateness") != "dropped")
    best = F.min_by(F.struct(*[F.col(c) for c in payload]),
                    F.struct(F.col(S.VOLTAGE), F.col(order), *[F.col(c) for c in sort]))
    return (
        kept.groupBy("vin", "window_start_ms", "window_end_ms")
        .agg(best.alias("_m"))
        .select("vin", "window_start_ms", "window_end_ms", *[F.col(f"_m.{c}").alias(c) for c in payload])
    )


def window_corrections(classified: DataFrame) -> DataFrame:
    """Windows whose lowest reading is another one once the dropped readings count as well.

    (vin, window_start_ms, old_seq, old_voltage, new_seq, new_voltage); the old ones are null if all
    readings of the window had been dropped.
    """
    reading = F.struct(F.col(S.VOLTAGE).alias("v"), F.col(S.SEQ).alias("s"))
    kept = F.when(F.col("lateness") != "dropped", reading)
    both = classified.groupBy("vin", "window_start_ms").agg(F.min(kept).alias("old"), F.min(reading).alias("new"))
    return both.where(~F.col("old.s").eqNullSafe(F.col("new.s"))).select(
        "vin", "window_start_ms", F.col("old.s").alias("old_seq"), F.col("old.v").alias("old_voltage"),
        F.col("new.s").alias("new_seq"), F.col("new.v").alias("new_voltage"))


def uncorrected(results: DataFrame, corrections: DataFrame) -> DataFrame:
    """The corrections that stored window results don't hold yet."""
    held = results.select("vin", "window_start_ms", F.col(S.SEQ).alias("new_seq"))
    return corrections.join(held, held.columns, "left_anti")


def correct_windows(results: DataFrame, corrections: DataFrame) -> DataFrame:
    """Stored results (vin, window_start_ms, seq, total_voltage) with the corrected ones in place."""
    new = corrections.select("vin", "window_start_ms", F.col("new_seq").alias(S.SEQ), F.col("new_voltage").alias(S.VOLTAGE))
    return results.join(new, ["vin", "window_start_ms"], "left_anti").unionByName(new)


def allowed_lateness_updates(readings: DataFrame, size_ms: int = SIZE_MS,
                             delay_ms: int = DELAY_MS, lateness_ms: int = LATENESS_MS,
                             order: str = S.SEQ,
                             chunk_rows: int = DEFAULT_CHUNK_ROWS, sort: tuple[str, ...] = (),
                             chunking: Chunking | None = None) -> DataFrame:
    """Every firing of the event-time minimum windows.

    A window with on-time rows fires once when the watermark first reaches its
    ``end - 1``: after the first row (in arrival order) whose event time reaches
    ``end - 1 + delay``, or at end of input if none does.  Every allowed late row fires
    its window again at once.  A firing reports the lowest kept row so far.

    The on-time trigger of window end ``e`` is the smallest ``seq`` among rows whose
    time reaches ``e - 1 + delay``.  Rows are grouped by the last window end their
    time reaches; a running minimum over those groups from the latest end downwards
    answers every window at once.
    """
    # Classified rows feed four branches below; compute them once.
    classified = materialize(classify_lateness(readings, size_ms, delay_ms, lateness_ms, order,
                                               chunk_rows, chunking=chunking))
    kept = classified.where(F.col("lateness") != "dropped")

    # Last window end index each row's time reaches: e*size - 1 + delay <= ts.
    reach_ms = F.col(S.TS) + F.lit(1 - delay_ms)
    reach = ((reach_ms - F.pmod(reach_ms, F.lit(size_ms))) / F.lit(size_ms)).cast("bigint")
    reached = classified.groupBy(reach.alias("_e")).agg(F.min(order).alias("_first"))
    probes = kept.where(F.col("lateness") == "on_time").select(
        (F.col("window_end_ms") / F.lit(size_ms)).cast("bigint").alias("_e")
    ).distinct().withColumn("_first", F.lit(None).cast("bigint"))
    # Descending end index; at equal index the data row comes before the probe.
    both = reached.withColumn("_probe", F.lit(0)).unionByName(probes.withColumn("_probe", F.lit(1)))
    both = both.withColumn("_ord", -(F.col("_e") * 2) + F.col("_probe"))
    ch = resolve_chunking(both, "_ord", chunk_rows, None)
    both = both.withColumn("_k", F.lit(0))
    scanned = keyed_scan(both, ["_k"], ch, running=[Running("_trigger", "min", F.col("_first"))])
    triggers = scanned.where(F.col("_probe") == 1).select(
        (F.col("_e") * F.lit(size_ms)).alias("window_end_ms"), "_trigger"
    )

    # On-time firing: minimum over the window's on-time rows.
    on_time = kept.where(F.col("lateness") == "on_time")
    first_fire = (
        on_time.groupBy("vin", "window_end_ms")
        .agg(F.min_by(F.struct(F.col(S.VOLTAGE).alias("v"), F.col(order).alias("s")),
                      F.struct(F.col(S.VOLTAGE), F.col(order))).alias("_m"))
        .join(triggers, on="window_end_ms", how="left")
        .select("vin", "window_end_ms", F.col("_trigger").alias("trigger_seq"),
                F.col("_m.s").alias("min_seq"), F.col("_m.v").alias("min_voltage"))
    )

    # Late firings: running minimum over the window's kept rows, at each allowed row.
    lowest = F.struct(F.col(S.VOLTAGE).alias("v"), F.col(order).alias("s"))
    w_rows = kept.select("vin", "window_end_ms", order, S.VOLTAGE, "lateness")
    ch2 = resolve_chunking(w_rows, order, chunk_rows, chunking, sort)
    late_scan = keyed_scan(
        w_rows, ["vin", "window_end_ms"], ch2, running=[Running("_low", "min", lowest)]
    )
    late_fire = late_scan.where(F.col("lateness") == "allowed").select(
        "vin", "window_end_ms", F.col(order).alias("trigger_seq"),
        F.col("_low.s").alias("min_seq"), F.col("_low.v").alias("min_voltage"),
    )
    return first_fire.unionByName(late_fire)
