"""Nearest neighbours by inner product with randomly rotated one-bit codes.

Every vector is turned by one random rotation and kept as the signs of its coordinates,
packed into bits, with two correction scalars: its length and how well its signs point
along it.  From these an inner product is estimated without bias and with a known error
bound.  A vector is compared exactly only if the bound lets it reach the nearest ones found
for one of the queries that are searched together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.session import materialize, ship_package

# Vectors that one task holds of the searched table and of the queries.
BLOCK = 8192
QUERY_BLOCK = 2048
# Standard deviations that the error bound spans: about one near vector in 700 falls outside.
SPREAD = 3.0


def rotation(dimensions: int) -> np.ndarray:
    """One random orthogonal matrix, the same in every run."""
    q, r = np.linalg.qr(np.random.default_rng(11).standard_normal((dimensions, dimensions)))
    return (q * np.sign(np.diag(r))).astype(np.float32)


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, lengths, and the cosine of each turned vector with its signs."""
    turned = vectors.astype(np.float32) @ turn
    length = np.linalg.norm(turned, axis=1)
    aligned = np.abs(turned).sum(1) / np.maximum(length, 1e-30) / np.sqrt(turned.shape[1])
    return np.packbits(turned > 0, axis=1), length, aligned


def bounds(codes: np.ndarray, length: np.ndarray, aligned: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of turned queries with coded vectors, and their error bounds."""
    dimensions = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=dimensions).astype(np.float32) * 2 - 1
    scale = length / np.maximum(aligned, 1e-6)
    estimate = queries @ signs.T * (scale / np.sqrt(dimensions))
    off = np.sqrt(np.maximum(1 - aligned**2, 0)) * scale / np.sqrt(max(dimensions - 1, 1))
    return estimate, SPREAD * np.linalg.norm(queries, axis=1)[:, None] * off


def nearest(
    vectors: DataFrame, is_query: F.Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` other vectors with the largest inner product for each query vector.

    Returns (query_id, rank from 1, vec_id, score); ties go to the smaller id, and score is
    the inner product of the original vectors in double precision.  Rows with a null id, and
    null, empty or zero vectors or ones with null or non-finite components, take no part;
    neither do vectors of another length than most.  Rows that repeat an id are one vector.

    The table is dealt into blocks and so are the queries.  Each pair of blocks is searched
    in a task of its own and gives at most ``k`` rows a query, so the work is the stated
    queries times all vectors, and no task holds more than two blocks.
    """
    ship_package(vectors.sparkSession)
    v = F.col(vector_col)
    usable = F.coalesce(
        F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0), F.lit(False)
    )
    # Single precision takes half the room, and is widened without loss where vectors are compared.
    kept = v if vectors.select(v).dtypes[0][1] == "array<float>" else v.cast("array<double>")
    clean = vectors.where(F.col(id_col).isNotNull() & usable).select(
        F.col(id_col).cast("long").alias("id"), kept.alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    common = clean.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    clean = materialize(clean.where(F.size("v") == common["n"]).dropDuplicates(["id"]))
    total, asking = clean.agg(F.count("*"), F.count_if("asks")).first()
    n_blocks, n_query_blocks = -(-total // BLOCK), max(1, -(-asking // QUERY_BLOCK))
    dealt = clean.select(F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(n_query_blocks - 1))).alias("part"), F.lit(False).alias("asks"), "id", "v")
    asked = clean.where("asks").select(F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(n_query_blocks)).cast("int").alias("part"), F.lit(True).alias("asks"), "id", "v")

    def search(table: pa.Table) -> pa.Table:
        found = list(_search(table, k))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    near = dealt.union(asked).groupBy("block", "part").applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(table: pa.Table, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    ids = table.column("id").to_numpy()
    flat = table.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    vectors = flat.reshape(len(ids), -1)
    asks = table.column("asks").to_numpy().astype(bool)
    queries, query_ids, vectors, ids = vectors[asks], ids[asks], vectors[~asks], ids[~asks]
    if not len(queries) or not len(ids):
        return
    order = np.argsort(ids)
    vectors, ids = vectors[order].astype(float, copy=False), ids[order]
    queries = queries.astype(float, copy=False)
    turn = rotation(vectors.shape[1])
    codes = encode(vectors, turn)
    # Far more than two ways of adding up one inner product can differ, relative to the query's length.
    rounding = 4 * vectors.shape[1] * np.finfo(float).eps * np.linalg.norm(vectors, axis=1).max()
    for at in range(0, len(queries), 256):
        some = queries[at : at + 256]
        near = _reachable(vectors, codes, some, some.astype(np.float32) @ turn, ids == query_ids[at : at + 256, None], k)
        # One matrix product compares all vectors that any of these queries reaches.
        met = np.flatnonzero(near.any(axis=0))
        products = some @ vectors[met].T
        for i, query in enumerate(some):
            close, product = np.flatnonzero(near[i]), products[i, near[i, met]]
            if len(close) > k:
                close = close[~(product < np.partition(product, -k)[-k] - rounding * np.linalg.norm(query))]
            # Added up alike for each vector, so that equal vectors have equal scores.
            score = (vectors[close] * query).sum(axis=1)
            best = np.lexsort((ids[close], -score))[:k]
            yield np.full(len(best), query_ids[at + i]), ids[close[best]], score[best]


def _reachable(
    vectors: np.ndarray, codes: tuple[np.ndarray, np.ndarray, np.ndarray], queries: np.ndarray, turned: np.ndarray, own: np.ndarray, k: int
) -> np.ndarray:
    """For each query, which vectors may be among its ``k`` nearest by their codes; ``own`` never are."""
    estimate, error = bounds(*codes, turned)
    estimate[own] = -np.inf
    most = min(2 * k + 1, len(vectors))
    first = np.argpartition(estimate, -most, axis=1)[:, -most:]
    reach = np.empty(own.shape, bool)
    for i, query in enumerate(queries):
        # So many vectors reach this product that one which can't is not among the nearest.
        near = first[i][~own[i][first[i]]]
        exact = np.sort(vectors[near] @ query)
        floor = exact[-k] if len(exact) >= k else -np.inf
        reach[i] = (estimate[i] + error[i] >= floor) & ~own[i]
        reach[i, near] = True
    return reach
