"""Run a plain function over every text of a table, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from voltaic.session import ship_package

# Texts turned into Python strings at once, and rows gathered before they are sent on.
SLICE = 256
MOST_ROWS = 20_000
# Texts sent to a Python worker at once; each batch lies in memory on both sides.
BATCH_BYTES = "8m"


def map_texts(
    docs: DataFrame,
    keys: list[str],
    text: str,
    schema: str,
    make: Callable[[], Callable[[str], tuple]],
) -> DataFrame:
    """The columns ``keys`` of every row and what a function returns for its text.

    ``make`` is called once per task and returns the function, which gets a string (null
    texts as an empty one) and returns a tuple of the columns named in ``schema``.
    Other columns of ``docs`` are left out, whatever their names.
    """
    return _mapped(docs, keys, text, schema, make, many=False)


def flat_map_texts(
    docs: DataFrame,
    keys: list[str],
    text: str,
    schema: str,
    make: Callable[[], Callable[[str], list[tuple]]],
) -> DataFrame:
    """As ``map_texts`` for a function that returns a list of rows for each text."""
    return _mapped(docs, keys, text, schema, make, many=True)


def _mapped(docs: DataFrame, keys: list[str], text: str, schema: str, make: Callable, many: bool) -> DataFrame:
    ship_package(docs.sparkSession)
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    slim = docs.select(*keys, *[] if text in keys else [text])
    added = T.StructType.fromDDL(schema)
    out = T.StructType([slim.schema[k] for k in keys] + added.fields)
    arrow = to_arrow_schema(out)
    n_keys, place = len(keys), slim.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        handle = make()
        for whole in batches:
            for at in range(0, whole.num_rows, SLICE):
                batch = whole.slice(at, SLICE)
                rows, source = [], []
                for i, value in enumerate(batch.column(place).to_pylist()):
                    found = handle(value or "") if many else (handle(value or ""),)
                    rows += found
                    source += [i] * len(found)
                    if len(rows) >= MOST_ROWS:
                        yield built(batch, rows, source)
                        rows, source = [], []
                if rows:
                    yield built(batch, rows, source)
        pa.default_memory_pool().release_unused()  # the process stays for later tasks

    def built(batch: pa.RecordBatch, rows: list[tuple], source: list[int]) -> pa.RecordBatch:
        kept = batch.take(pa.array(source, pa.int64())) if many else batch
        columns = [kept.column(i).cast(arrow.field(i).type) for i in range(n_keys)]
        columns += [pa.array(values, arrow.field(n_keys + i).type) for i, values in enumerate(zip(*rows, strict=True))]
        return pa.RecordBatch.from_arrays(columns, schema=arrow)

    return slim.mapInArrow(run, out)
