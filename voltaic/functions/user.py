"""Hooks for logic a user supplies, run as Arrow-batched pandas functions.

* ``map_column`` / ``filter_rows``: an element-wise function or predicate, vectorised
  with ``pandas_udf`` (one Arrow batch per call, never one row).
* ``flat_map``: a function from one input row to any number of output rows, over
  Arrow batches with ``mapInPandas``.
* ``PartitionMapper``: per-task ``open`` before the first row, ``map`` per batch and
  ``close`` after the last (for connections, models or counters).
* ``apply_per_window``: a function over one vehicle's rows of one time window, with the
  key and window bounds, via ``applyInPandas`` grouped by (vehicle, window); groups are
  bounded by the window length.

* ``aggregate_by_key``: a mergeable aggregate.  Tasks add up their own rows, and only
  accumulators are shuffled and merged.

A fold over a vehicle's rows in order is ``voltaic.operators.ordered.fold_in_order``; logic with
state and timers on a stream is ``voltaic.streaming.stateful.keyed_process``.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from voltaic import schema as S
from voltaic.functions.time import window_start


def map_column(df: DataFrame, column: str, fn: Callable[[pd.Series], pd.Series],
               return_type: str, output: str) -> DataFrame:
    """Add ``output`` = ``fn`` applied to ``column`` batch by batch."""
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(output, udf(F.col(column)))


def filter_rows(df: DataFrame, column: str, predicate: Callable[[pd.Series], pd.Series]) -> DataFrame:
    """Keep rows whose ``column`` passes ``predicate`` (a vectorised boolean function)."""
    udf = F.pandas_udf(predicate, "boolean")
    return df.where(udf(F.col(column)))


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Each batch of rows becomes ``fn(batch)``: any number of rows per input row."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema)


class PartitionMapper:
    """A map with per-task setup and teardown.

    Subclass and override ``open`` (called once per task with its partition index),
    ``map`` (called per Arrow batch) and ``close`` (called after the last batch, also
    when the task fails).
    """

    def open(self, partition_index: int) -> None:
        self.partition_index = partition_index

    def map(self, pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf

    def close(self) -> None:
        pass

    def apply(self, df: DataFrame, schema: str) -> DataFrame:
        mapper = self

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            ctx = TaskContext.get()
            mapper.open(ctx.partitionId() if ctx is not None else 0)
            try:
                for pdf in batches:
                    yield mapper.map(pdf)
            finally:
                mapper.close()

        return df.mapInPandas(run, schema)


class TaskIndexTagger(PartitionMapper):
    """Tags each reading with the decimal index of the task that mapped it."""

    def map(self, pdf: pd.DataFrame) -> pd.DataFrame:
        out = pdf[[S.SEQ, S.VIN]].copy()
        out.insert(1, "task_index", str(self.partition_index))
        return out


def apply_per_window(df: DataFrame, fn: Callable[[tuple, pd.DataFrame], pd.DataFrame],
                     schema: str, size_ms: int = 15_000, clock: str = S.ARRIVAL,
                     key: str = S.VIN) -> DataFrame:
    """``fn((vin, window_start_ms, window_end_ms), rows)`` for every non-empty window."""
    start = window_start(F.col(clock), size_ms)
    keyed = df.where(F.col(key).isNotNull() & F.col(clock).isNotNull()).withColumns(
        {"window_start_ms": start, "window_end_ms": start + F.lit(size_ms)}
    )
    return keyed.groupBy(key, "window_start_ms", "window_end_ms").applyInPandas(fn, schema)


class Aggregate(NamedTuple):
    """An aggregate whose accumulators can be merged; they may be anything that pickles."""

    empty: Callable[[], Any]
    add: Callable[..., Any]  # (accumulator, value of each column) -> accumulator
    merge: Callable[[Any, Any], Any]
    result: Callable[[Any], Any]


AVERAGE = Aggregate(
    empty=lambda: (0.0, 0),
    add=lambda acc, value: (acc[0] + value, acc[1] + 1),
    merge=lambda a, b: (a[0] + b[0], a[1] + b[1]),
    result=lambda acc: acc[0] / acc[1],
)

# Keys whose accumulators a task holds at once; with more, it sends them on and starts anew.
MOST_KEYS = 100_000


def aggregate_by_key(df: DataFrame, aggregate: Aggregate, columns: list[str], return_type: str,
                     key: str = S.VIN) -> DataFrame:
    """``aggregate`` over the values of ``columns`` for every non-null ``key``: (key, result).

    The accumulators of one key are merged one after the other from sorted rows, so a hot
    key needs no more memory than others.
    """
    rows = df.where(F.col(key).isNotNull()).select(key, *columns)
    partial = T.StructType([rows.schema[key], T.StructField("accumulator", T.BinaryType())])
    final = T.StructType([rows.schema[key], *T.StructType.fromDDL(f"result {return_type}").fields])

    def batch(pairs: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([p[i] for p in pairs], schema.field(i).type) for i in range(2)], schema=schema)

    partial_schema, final_schema = to_arrow_schema(partial), to_arrow_schema(final)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict = {}

        def packed() -> pa.RecordBatch:
            return batch([(k, pickle.dumps(acc)) for k, acc in found.items()], partial_schema)

        for part in batches:
            for k, *values in zip(*(c.to_pylist() for c in part.columns)):
                found[k] = aggregate.add(found[k] if k in found else aggregate.empty(), *values)
            if len(found) >= MOST_KEYS:
                yield packed()
                found.clear()
        yield packed()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total = None, None
        for part in batches:
            done = []
            for k, data in zip(*(c.to_pylist() for c in part.columns)):
                acc = pickle.loads(data)
                if k == current:
                    total = aggregate.merge(total, acc)
                    continue
                if current is not None:
                    done.append((current, aggregate.result(total)))
                current, total = k, acc
            yield batch(done, final_schema)
        if current is not None:
            yield batch([(current, aggregate.result(total))], final_schema)

    return rows.mapInArrow(add_up, partial).repartition(key).sortWithinPartitions(key).mapInArrow(merge, final)
