"""Whitening of embeddings: project them on their main directions with variance one.

No covariance is ever formed, since that would square the rounding errors.  Blocks of
centred rows are reduced to small triangular factors, which Spark merges in a tree.  The
last factor R, as wide as a vector, goes to the driver: Householder reflections make it
bidiagonal, dqds finds its singular values, and twisted factorisations their directions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.session import materialize, ship_package

# Entries are held in fixed point, so many steps to one and raised above zero: their sums are
# exact in any order of the rows.
STEPS, RAISED = 1024, 100_000
# Rows reduced at once, and bytes of factors that one task merges.
BLOCK = 4096
MERGED_BYTES = 64 << 20
# Entries beyond this size are taken as it, so that sums fit a long.
LARGEST = 2.0**30
EPS = np.finfo(float).eps
FACTOR = "part long, n long, sums array<long>, factor array<double>"
WHITENED = "component int, n long, deviation long, whitened double, explained double, identity_error double"

Factor = tuple[int, np.ndarray, np.ndarray]


def whiten(vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row for every vector and main direction, numbered from 1 by falling variance.

    ``whitened`` is the vector's place along the direction, in standard deviations;
    ``explained`` the direction's share of all variance; ``n`` the number of vectors;
    ``deviation`` the sum of (n * entry - sum of entries)^2 in whole steps (null beyond a
    long).  ``identity_error`` says how far the covariance of all whitened rows is from the
    identity, measured on them.

    Null vectors, those with null or non-finite entries and those of another length than most
    take no part.  Repeated rows count as often as they stand.  Directions without variance
    are left out, so equal vectors, or no vectors, give an empty result.  Where directions
    tie in variance, any of them may come first.
    """
    ship_package(vectors.sparkSession)
    v = F.col(vector_col)
    usable = F.coalesce(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    rows = vectors.where(usable).select(F.col(id_col), v.cast("array<double>").alias("_v"))
    width = rows.groupBy(F.size("_v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    out = f"{id_col} {rows.schema[id_col].dataType.simpleString()}, {WHITENED}"
    if width is None or not width["n"]:
        return vectors.sparkSession.createDataFrame([], out)
    rows = rows.where(F.size("_v") == width["n"])
    n, sums, factor = _merged(rows.select("_v").mapInArrow(_factors, FACTOR), width["n"])
    variance, directions = main_directions(factor, n, components)
    if not len(variance):
        return vectors.sparkSession.createDataFrame([], out)
    scaled = directions / np.sqrt(variance)
    explained = variance / (np.sum(factor**2) / n)
    partly = rows.select("_v").mapInArrow(partial(_factors, n=n, sums=sums, scaled=scaled), FACTOR)
    *_, again = _merged(partly, len(variance))
    error = float(np.abs(again.T @ again / n - np.eye(len(variance))).max())
    return rows.mapInArrow(partial(_projected, n=n, sums=sums, scaled=scaled, explained=explained, error=error), out)


def _fixed(batch: pa.RecordBatch) -> np.ndarray:
    flat = batch.column("_v").flatten().to_numpy(zero_copy_only=False)
    entries = np.floor(np.clip(flat, -LARGEST, LARGEST) * STEPS).astype(np.int64) + RAISED
    return entries.reshape(batch.num_rows, -1)


def _projection(x: np.ndarray, n: int, sums: np.ndarray, scaled: np.ndarray) -> np.ndarray:
    whole, rest = np.divmod(sums, n)  # the mean without rounding its large part
    return ((x - whole) - rest / n) @ scaled


def _factors(batches: Iterator[pa.RecordBatch], n: int = 0, sums: np.ndarray | None = None,
             scaled: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """The factor of all rows of a task; with a model, that of their whitened rows."""
    from pyspark import TaskContext

    found: list[Factor] = []
    for whole in batches:
        for at in range(0, whole.num_rows, BLOCK):
            x = _fixed(whole.slice(at, BLOCK))
            if scaled is None:
                total = x.sum(0)
                centred = (len(x) * x - total) / len(x)
            else:
                centred = _projection(x, n, sums, scaled)
                total = np.zeros(centred.shape[1], np.int64)
            found.append((len(x), total, np.linalg.qr(centred, mode="r")))
        found = [merge(found)] if len(found) > 16 else found
    if found:
        yield from _table([(TaskContext.get().partitionId(), *merge(found))]).to_batches()


def merge(factors: list[Factor]) -> Factor:
    """The factor of all rows behind several ones: their means differ, which adds a row each."""
    n = sum(f[0] for f in factors)
    sums = sum(f[1].astype(object) for f in factors)
    shifts = [np.array((f[1].astype(object) * n - sums * f[0]) / (n * f[0]), float) * np.sqrt(f[0]) for f in factors]
    return n, sums.astype(np.int64), np.linalg.qr(np.vstack([*[f[2] for f in factors], *shifts]), mode="r")


def _table(rows: list[tuple]) -> pa.Table:
    part, n, sums, factor = zip(*rows, strict=True)
    return pa.table({
        "part": pa.array(part, pa.int64()), "n": pa.array(n, pa.int64()), "sums": pa.array(sums, pa.list_(pa.int64())),
        "factor": pa.array([f.ravel() for f in factor], pa.list_(pa.float64())),
    })


def _read(table: pa.Table) -> list[Factor]:
    rows = zip(*(table.column(c).to_pylist() for c in ("part", "n", "sums", "factor")), strict=True)
    return [(n, np.array(sums, np.int64), np.array(f).reshape(-1, len(sums))) for _, n, sums, f in sorted(rows)]


def _merged(factors: DataFrame, width: int) -> Factor:
    """Merge the factors of all tasks, so many at once as fit in one, until one is left."""
    most = max(2, MERGED_BYTES // (8 * width * width))

    def together(table: pa.Table) -> pa.Table:
        return _table([(table.column("part")[0].as_py() // most, *merge(_read(table)))])

    factors = materialize(factors)
    while factors.count() > 1:
        factors = materialize(factors.groupBy(F.floor(F.col("part") / most)).applyInArrow(together, FACTOR))
    return _read(factors.toArrow())[0]


def _projected(batches: Iterator[pa.RecordBatch], n: int, sums: np.ndarray, scaled: np.ndarray, explained: np.ndarray,
               error: float) -> Iterator[pa.RecordBatch]:
    k = scaled.shape[1]
    for whole in batches:
        for at in range(0, whole.num_rows, BLOCK):
            batch = whole.slice(at, BLOCK)
            x = _fixed(batch)
            rows = np.repeat(np.arange(len(x)), k)
            deviation = pa.array(_deviations(x, n, sums), pa.int64())
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(rows), n)), deviation.take(pa.array(rows)), pa.array(_projection(x, n, sums, scaled).ravel()),
                pa.array(np.tile(explained, len(x))), pa.array(np.full(len(rows), error)),
            ], names=[batch.schema.names[0], "component", "n", "deviation", "whitened", "explained", "identity_error"])


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    reach = n * float(np.abs(x - sums // n).max() + 1)
    if reach * reach * x.shape[1] < 2.0**62:
        return ((n * x - sums) ** 2).sum(1).tolist()
    exact = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(1)
    return [int(d) if d < 2**63 else None for d in exact]


def main_directions(factor: np.ndarray, n: int, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Falling variances and unit directions (as columns) of rows with this factor."""
    width = factor.shape[1]
    square = np.zeros((width, width))
    square[: len(factor)] = factor
    diagonal, above, right = bidiagonal(square)
    size = max(np.abs(diagonal).max(), np.abs(above).max(initial=0))
    diagonal = np.where(np.abs(diagonal) <= EPS * size, EPS * size, diagonal)
    cuts = np.flatnonzero(np.abs(above) <= EPS * size) + 1
    found = []
    # Without a link above the diagonal the parts are independent; each has distinct values.
    for part in np.split(np.arange(width), cuts):
        inner = above[part[:-1]]
        found += [(value, part) for value in squared_singular_values(diagonal[part], inner)]
    found.sort(key=lambda x: -x[0])
    found = [x for x in found[:components] if x[0] > (width * EPS * size) ** 2]
    directions = np.zeros((width, len(found)))
    for k, (value, part) in enumerate(found):
        near = [j for j in range(k) if found[j][1] is part and found[j][0] - value <= 1e-3 * value]
        directions[part, k] = direction(diagonal[part], above[part[:-1]], value, directions[part][:, near])
    directions = right @ directions
    directions *= np.sign(directions[np.abs(directions).argmax(0), np.arange(len(found))]) if found else 1
    return np.array([x[0] for x in found]) / n, directions


def _mirror(x: np.ndarray) -> np.ndarray:
    """The unit vector whose reflection turns ``x`` into a multiple of the first axis."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    return v / max(np.linalg.norm(v), np.finfo(float).tiny)


def bidiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Householder reflections from both sides: diagonal, the line above it, and those from the right."""
    a, right = a.copy(), np.eye(a.shape[1])
    for k in range(len(a)):
        v = _mirror(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k + 2 < len(a):
            v = _mirror(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> list[float]:
    """By dqds: sweeps with shifts below the smallest value, which then splits off at the end."""
    q, e = (diagonal**2).tolist(), (above**2).tolist()
    found, shifted = [], 0.0
    while len(q) > 1:
        if e[-1] <= EPS**2 * (q[-1] + shifted) or e[-1] <= np.finfo(float).tiny:
            found.append(q.pop() + shifted)
            e.pop()
            continue
        low = q[-1] - (e[-1] * q[-1]) ** 0.5
        for shift in (low, low / 4, 0.0):
            if shift >= 0 and (swept := _sweep(q, e, shift)):
                q, e = swept
                shifted += shift
                break
    return [*found, q[0] + shifted]


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One step of the quotient-difference algorithm; None if the shift was too large."""
    new_q, new_e, d = [], [], q[0] - shift
    for following, link in zip(q[1:], e, strict=True):
        if d < 0:
            return None
        new_q.append(d + link)
        ratio = following / new_q[-1]
        new_e.append(link * ratio)
        d = d * ratio - shift
    return None if d < 0 else ([*new_q, d], new_e)


def direction(diagonal: np.ndarray, above: np.ndarray, value: float, others: np.ndarray) -> np.ndarray:
    """The right singular vector to a squared singular value, by a twisted factorisation.

    It is factored from both ends towards the row where they fit best; the vector follows
    from there.  It is kept at right angles to ``others``, whose values are close.
    """
    n, tiny = len(diagonal), EPS * EPS * value
    product = diagonal[:-1] * above
    down, up = np.empty(n), np.empty(n)
    lower, upper = np.empty(n - 1), np.empty(n - 1)
    s, p = np.empty(n), np.empty(n)
    s[0], p[-1] = -value, diagonal[-1] ** 2 - value
    for i in range(n - 1):
        down[i] = s[i] + diagonal[i] ** 2 or tiny
        lower[i] = product[i] / down[i]
        s[i + 1] = lower[i] * (above[i] / diagonal[i]) * s[i] - value
    for i in range(n - 2, -1, -1):
        up[i + 1] = above[i] ** 2 + p[i + 1] or tiny
        upper[i] = product[i] / up[i + 1]
        p[i] = p[i + 1] * diagonal[i] ** 2 / up[i + 1] - value
    for twist in np.argsort(np.abs(s + p + value)):
        z = np.zeros(n)
        z[twist] = 1
        for i in range(twist - 1, -1, -1):
            z[i] = -lower[i] * z[i + 1]
        for i in range(twist, n - 1):
            z[i + 1] = -upper[i] * z[i]
        z /= np.linalg.norm(z)
        for _ in range(2):
            z -= others @ (others.T @ z)
        if np.linalg.norm(z) > 0.1:
            break
    return z / np.linalg.norm(z)
