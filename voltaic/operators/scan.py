"""Ordered scans that stay parallel when one key holds a large share of the rows.

A per-vehicle running aggregate written as ``agg.over(partitionBy(vin).orderBy(seq))``
puts every reading of a vehicle into one task.  With a fleet whose busiest vehicle
holds a third of all rows, that task would hold a third of the data.

Keyed scans therefore first look for *hot* keys: keys with more than ``rows`` rows (128K
by default).  At most ``total_rows / rows`` keys can qualify, so that table is small by
construction and is broadcast.  A hot key's history is cut into *chunks*, ranges of the
order column sized to hold about ``rows`` rows each (never more than their width, since
the order column is unique).  Then, like a parallel prefix sum:

1. per ``(key, chunk)`` totals come from an ordinary (map-side combined) aggregation;
2. a running aggregate over those totals, one small row per chunk, gives each chunk the
   value of everything before it;
3. that offset is joined back on ``(key, chunk)`` (a shuffle-merge join whose
   partitioning the final window reuses) and combined with a window inside the chunk.

Neighbour values (previous voltage, next time) come from the chunk table the same way,
and bounded look-backs (last ten voltages) are repaired from a small table of chunk
heads and tails.  All other keys need none of this: they get a single window per key.

The number of tasks follows the number of rows, so that what a task sorts stays the same
however large the table grows.

Whole-table scans (the fleet-wide watermark) cut the order column into ranges of at
most 64K rows, scan each range in its own task and combine them with the running
maximum over the (broadcast, bounded) table of per-range maxima.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic import schema as S

# Rows per chunk the width is sized for.  The chunk table holds about
# rows / DEFAULT_CHUNK_ROWS entries: 80,000 for ten billion rows.
DEFAULT_CHUNK_ROWS = 1 << 17
# Rows that a task gets on average.  Sorted in memory, a reading takes 100 to 200 bytes.
TASK_ROWS = 1 << 20
# The same for chunks, of which chance may bring several into one task.
CHUNKED_TASK_ROWS = 1 << 18
# Largest chunk table that is broadcast instead of shuffled.
BROADCAST_CHUNKS = 1 << 21
# Whole-table scans (no key) use small ranges so that even a modest table spreads over
# many tasks; the number of ranges is capped so their table stays broadcastable.
GLOBAL_CHUNK_ROWS = 1 << 16
MAX_GLOBAL_CHUNKS = 1 << 20

CHUNK = "_chunk"


@dataclass(frozen=True)
class Chunking:
    """How rows are ordered and cut into ranges: ``chunk = order div width``.

    ``order`` is a long column; ``sort`` lists further columns that break its ties
    (for example partition and offset after a message time).
    """

    order: str
    width: int
    chunks: int
    sort: tuple[str, ...] = ()
    rows: int = DEFAULT_CHUNK_ROWS

    def column(self) -> Column:
        return F.expr(f"`{self.order}` div {self.width}")

    @property
    def order_cols(self) -> list[str]:
        return [self.order, *self.sort]

    def key(self) -> Column:
        """One orderable value that follows the full row order."""
        if not self.sort:
            return F.col(self.order)
        return F.struct(*[F.col(c) for c in self.order_cols])

    def with_order(self, order: str, sort: tuple[str, ...] = ()) -> "Chunking":
        return Chunking(order, self.width, self.chunks, tuple(sort), self.rows)


def plan_chunks(df: DataFrame, order: str = S.SEQ,
                chunk_rows: int = DEFAULT_CHUNK_ROWS, sort: tuple[str, ...] = ()) -> Chunking:
    """Pick a chunk width from the range and count of the order column.

    One small aggregation (min, max, count of a single column) is run eagerly; run it
    on the stored table rather than a derived frame so it reads one column only.  When
    the order column is unique, rows per chunk never exceed ``width``; otherwise the
    bound is ``width`` times the most rows sharing one order value.
    """
    r = df.agg(
        F.min(order).alias("lo"), F.max(order).alias("hi"), F.count(F.lit(1)).alias("n")
    ).first()
    if r is None or r["n"] == 0 or r["lo"] is None:
        return Chunking(order, 1, 1, tuple(sort), chunk_rows)
    span = int(r["hi"]) - int(r["lo"]) + 1
    wanted = min(max(1, -(-int(r["n"]) // chunk_rows)), MAX_GLOBAL_CHUNKS)
    width = max(1, -(-span // wanted))
    chunks = -(-span // width) + 1
    return Chunking(order, width, chunks, tuple(sort), chunk_rows)


def resolve_chunking(df: DataFrame, order: str, chunk_rows: int,
                     chunking: Chunking | None, sort: tuple[str, ...] = ()) -> Chunking:
    """Row order and chunk size for a keyed scan.

    Keyed scans size their chunks per key at run time, so nothing is computed here.
    """
    if chunking is not None:
        return chunking.with_order(order, tuple(sort))
    return Chunking(order, 0, 0, tuple(sort), chunk_rows)


def hot_key_chunks(df: DataFrame, keys: list[str], chunking: Chunking) -> DataFrame:
    """Chunk widths for the keys holding more than ``chunking.rows`` rows.

    A key with ``n`` rows spread over an order range ``span`` is cut into ranges of width
    ``ceil(span / ceil(n / rows))``.  At most ``total_rows / rows`` keys can qualify, so
    the table is small by construction and safe to broadcast.
    """
    return _hot_only(_key_stats(df, keys, chunking), keys, chunking)


def _key_stats(df: DataFrame, keys: list[str], chunking: Chunking) -> DataFrame:
    order = chunking.order
    return df.groupBy(*keys).agg(
        F.min(order).alias("_lo"), F.max(order).alias("_hi"), F.count(F.lit(1)).alias("_n")
    )


def _is_hot(chunking: Chunking) -> Column:
    return F.col("_n") > F.lit(chunking.rows)


def _width(chunking: Chunking) -> Column:
    pieces = F.ceil(F.col("_n") / F.lit(chunking.rows))
    return F.greatest(F.lit(1), F.ceil((F.col("_hi") - F.col("_lo") + 1) / pieces)).cast("bigint")


def _hot_only(stats: DataFrame, keys: list[str], chunking: Chunking) -> DataFrame:
    return stats.where(_is_hot(chunking)).select(*keys, "_lo", _width(chunking).alias("_w"))


class KeySizes(NamedTuple):
    """The hot keys with their chunk widths (``None`` when no key is hot), and how many rows
    these and all other keys have."""

    hot: DataFrame | None
    hot_rows: int
    other_rows: int


def find_hot_keys(df: DataFrame, keys: list[str], chunking: Chunking) -> KeySizes:
    """Look for hot keys and count the rows, in one pass.

    At most ``rows / chunking.rows`` keys can be hot, so their table is collected to the
    driver and sent back as a broadcast of known, small size.
    """
    stats = _key_stats(df, keys, chunking)
    table = _hot_only(stats, keys, chunking)
    row = F.struct(*[F.col(c) for c in (*keys, "_lo", "_n")], _width(chunking).alias("_w"))
    found = stats.agg(
        F.sum("_n").alias("n"), F.collect_list(F.when(_is_hot(chunking), row)).alias("hot")
    ).first()
    total, rows = found["n"] or 0, found["hot"]
    if not rows:
        return KeySizes(None, 0, total)
    hot = df.sparkSession.createDataFrame([tuple(r[c] for c in table.columns) for r in rows], table.schema)
    hot_rows = sum(r["_n"] for r in rows)
    return KeySizes(F.broadcast(hot), hot_rows, total - hot_rows)


def task_count(df: DataFrame, rows: int, chunked: bool = False) -> list[int]:
    """The number of tasks for so many rows, as first argument of ``repartition``.

    Empty if the session's own number of partitions is enough.
    """
    spark = df.sparkSession
    usual = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    tasks = -(-rows // (CHUNKED_TASK_ROWS if chunked else TASK_ROWS))
    return [tasks] if tasks > usual else []


def _spread(df: DataFrame, rows: int, part: list[str], chunked: bool = False) -> DataFrame:
    """Deal large tables out by ``part`` to as many tasks as they need; windows over it reuse that."""
    tasks = task_count(df, rows, chunked)
    return df.repartition(*tasks, *part) if tasks else df


def with_key_chunks(df: DataFrame, keys: list[str], chunking: Chunking,
                    hot: DataFrame | None = None) -> DataFrame:
    """Add ``_chunk``: 0 for ordinary keys, an order range index for hot keys.

    With ``hot``, only the rows of these keys are returned.
    """
    how = "left" if hot is None else "inner"
    if hot is None:
        hot = F.broadcast(hot_key_chunks(df, keys, chunking))
    joined = df.join(hot, on=keys, how=how)
    chunk = F.when(
        F.col("_w").isNull(), F.lit(0).cast("bigint")
    ).otherwise(F.expr(f"(`{chunking.order}` - _lo) div _w"))
    return joined.withColumn(CHUNK, chunk).drop("_lo", "_w")


_LOCAL = {
    "sum": F.sum,
    "count": F.count,
    "max": F.max,
    "min": F.min,
}
# How per-chunk totals are accumulated over earlier chunks.
_ACROSS = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


def _combine(kind: str, local: Column, before: Column) -> Column:
    if kind == "count":
        return F.coalesce(local, F.lit(0)) + F.coalesce(before, F.lit(0))
    if kind == "sum":
        return F.when(local.isNull() & before.isNull(), F.lit(None)).otherwise(
            F.coalesce(local, F.lit(0.0)) + F.coalesce(before, F.lit(0.0))
        )
    if kind == "max":
        return F.greatest(local, before)
    return F.least(local, before)


@dataclass(frozen=True)
class Running:
    """A running aggregate: ``kind`` of ``value`` over the key's rows so far."""

    name: str
    kind: str
    value: Column
    inclusive: bool = True


@dataclass(frozen=True)
class Edge:
    """Value of a neighbouring row in key order: previous (lag) or next (lead)."""

    name: str
    value: Column
    direction: str = "previous"


def keyed_scan(df: DataFrame, keys: list[str], chunking: Chunking,
               running: list[Running] = (), edges: list[Edge] = (),
               extra_local: dict[str, Column] | None = None) -> DataFrame:
    """Add running aggregates and neighbour values per key, in order of ``chunking.order``.

    Keys with more than ``chunking.rows`` rows are cut into order ranges (see
    ``hot_key_chunks``); all other keys form a single chunk.  Rows with a null key are
    not expected; callers filter them.  Returns the input
    columns plus one column per requested aggregate or edge, plus ``_local_rn``
    (position inside the chunk) and ``_chunk_rows``, which is null for a single chunk.
    """
    sizes = find_hot_keys(df, keys, chunking)
    if sizes.hot is None:
        return _single_chunk_scan(df, sizes.other_rows, keys, chunking, running, edges, extra_local)
    others = df.join(sizes.hot.select(*keys), on=keys, how="left_anti")
    whole = _single_chunk_scan(others, sizes.other_rows, keys, chunking, running, edges, extra_local)
    return whole.unionByName(_chunked_scan(df, sizes, keys, chunking, running, edges, extra_local))


def _chunked_scan(df: DataFrame, sizes: KeySizes, keys: list[str], chunking: Chunking,
                  running: list[Running], edges: list[Edge],
                  extra_local: dict[str, Column] | None) -> DataFrame:
    """``keyed_scan`` of the hot keys."""
    base = with_key_chunks(df, keys, chunking, sizes.hot)
    part = [*keys, CHUNK]

    totals = []
    for r in running:
        totals.append(_LOCAL[r.kind](r.value).alias(f"_t_{r.name}"))
    for e in edges:
        pick = F.max_by if e.direction == "previous" else F.min_by
        totals.append(pick(e.value, chunking.key()).alias(f"_e_{e.name}"))
    totals.append(F.count(F.lit(1)).alias("_chunk_rows"))
    per_chunk = base.groupBy(*part).agg(*totals)

    across = Window.partitionBy(*keys).orderBy(CHUNK)
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    offsets = [F.col(c) for c in part] + [F.col("_chunk_rows")]
    for r in running:
        offsets.append(_ACROSS[r.kind](f"_t_{r.name}").over(before).alias(f"_b_{r.name}"))
    for e in edges:
        if e.direction == "previous":
            offsets.append(F.lag(f"_e_{e.name}").over(across).alias(f"_n_{e.name}"))
        else:
            offsets.append(F.lead(f"_e_{e.name}").over(across).alias(f"_n_{e.name}"))
    offsets_df = per_chunk.select(*offsets)

    # Shuffle both sides on (key, chunk): the window below reuses that distribution, and
    # the large side is never broadcast.
    dealt = _spread(base, sizes.hot_rows, part, chunked=True)
    joined = dealt.join(offsets_df.hint("shuffle_merge"), on=part, how="inner")

    inside = Window.partitionBy(*part).orderBy(*chunking.order_cols)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prior = inside.rowsBetween(Window.unboundedPreceding, -1)
    local_rn = F.row_number().over(inside)
    out = [F.col(c) for c in df.columns] + [F.col(CHUNK), local_rn.alias("_local_rn"),
                                           F.col("_chunk_rows")]
    for r in running:
        local = _LOCAL[r.kind](r.value).over(upto if r.inclusive else prior)
        out.append(_combine(r.kind, local, F.col(f"_b_{r.name}")).alias(r.name))
    for e in edges:
        if e.direction == "previous":
            near = F.lag(e.value).over(inside)
            out.append(F.when(local_rn == 1, F.col(f"_n_{e.name}")).otherwise(near).alias(e.name))
        else:
            near = F.lead(e.value).over(inside)
            last = local_rn == F.col("_chunk_rows")
            out.append(F.when(last, F.col(f"_n_{e.name}")).otherwise(near).alias(e.name))
    for name, col in (extra_local or {}).items():
        out.append(col.alias(name))
    return joined.select(*out)


def _single_chunk_scan(df: DataFrame, rows: int, keys: list[str], chunking: Chunking,
                       running: list[Running], edges: list[Edge],
                       extra_local: dict[str, Column] | None) -> DataFrame:
    """``keyed_scan`` of keys that aren't hot: one window per key, one shuffle."""
    part = [*keys, CHUNK]
    base = _spread(df, rows, keys).withColumn(CHUNK, F.lit(0).cast("bigint"))
    inside = Window.partitionBy(*part).orderBy(*chunking.order_cols)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prior = inside.rowsBetween(Window.unboundedPreceding, -1)
    out = [F.col(c) for c in df.columns] + [
        F.col(CHUNK), F.row_number().over(inside).alias("_local_rn"),
        F.lit(None).cast("bigint").alias("_chunk_rows"),
    ]
    for r in running:
        local = _LOCAL[r.kind](r.value).over(upto if r.inclusive else prior)
        if r.kind == "count":
            local = F.coalesce(local, F.lit(0))
        out.append(local.alias(r.name))
    for e in edges:
        near = F.lag(e.value) if e.direction == "previous" else F.lead(e.value)
        out.append(near.over(inside).alias(e.name))
    for name, col in (extra_local or {}).items():
        out.append(col.alias(name))
    return base.select(*out)


def global_running_max(df: DataFrame, value: str, chunking: Chunking, name: str,
                       inclusive: bool = False) -> DataFrame:
    """Running maximum of ``value`` over all rows in order, without a single-task window.

    Each chunk is scanned in its own task; the per-chunk maxima (one row per chunk,
    a table whose size is known from the chunking) are scanned in order and broadcast
    back when small enough.
    """
    rows = min(chunking.rows, GLOBAL_CHUNK_ROWS)
    chunking = plan_chunks(df, chunking.order, rows, chunking.sort)
    base = df.withColumn(CHUNK, chunking.column())
    per_chunk = base.groupBy(CHUNK).agg(F.max(value).alias("_cmax"))
    across = Window.orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select(CHUNK, F.max("_cmax").over(across).alias("_before"))
    if chunking.chunks <= BROADCAST_CHUNKS:
        offsets = F.broadcast(offsets)
    inside = Window.partitionBy(CHUNK).orderBy(*chunking.order_cols).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    return base.join(offsets, on=CHUNK, how="inner").select(
        *[F.col(c) for c in df.columns],
        F.greatest(F.max(value).over(inside), F.col("_before")).alias(name),
    )
