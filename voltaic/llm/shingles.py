"""Word shingles as 64-bit hashes, and exact comparison of shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.session import ship_package

# Shingles that one task compares at once (8 bytes each).
BLOCK_SHINGLES = 400_000
_ODD = np.random.default_rng(20).integers(1 << 62, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def words_of(text: str) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().split()


def shingle_set(words: list[bytes], size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words.

    Fewer words make one shingle together, and no words make none.
    """
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), len(words))], np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - size + 1
    mixed = np.zeros(n, np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashed[i : i + n]) * _ODD[i]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def linked(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between sets of one group that are alike, enough to connect them all.

    ``sets`` holds (grp, node, shingles array<bigint>), each node once in its group.  Two
    sets are linked if 100 * intersection >= percent * union.  Of the links, those are left
    out whose ends are connected by others of the same comparison, so that a group of n sets
    gives fewer than n of them, not n * n.

    A group of more than ``BLOCK_SHINGLES`` shingles is dealt into blocks and every pair of
    blocks is compared in a task of its own, so no task ever holds a whole large group.
    """
    ship_package(sets.sparkSession)
    blocks = sets.groupBy("grp").agg(
        F.ceil(F.sum(F.size("shingles")) / BLOCK_SHINGLES).cast("int").alias("n_blocks"), F.count("*").alias("n_sets")
    ).where("n_sets > 1")
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    dealt = (
        sets.join(blocks, "grp")
        .withColumn("block", F.pmod(F.xxhash64("node"), "n_blocks").cast("int"))
        .select("grp", "node", "shingles", "block", other.alias("other"))
        .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
        .select("grp", "i", "j", "node", "block", "shingles")
    )

    def compare(table: pa.Table) -> pa.Table:
        found = list(_links(table, percent))
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})

    return dealt.groupBy("grp", "i", "j").applyInArrow(compare, "a bigint, b bigint")


def _links(table: pa.Table, percent: int) -> Iterator[tuple[int, int]]:
    nodes = table.column("node").to_pylist()
    column = table.column("shingles").combine_chunks()
    offsets, flat = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
    size = np.diff(offsets)
    if len(nodes) == 2:
        common = len(np.intersect1d(flat[offsets[0] : offsets[1]], flat[offsets[1] : offsets[2]], assume_unique=True))
        if 100 * common >= percent * (int(size.sum()) - common):
            yield nodes[0], nodes[1]
        return
    # Inverted index over the shingles that several sets share.
    owner = np.repeat(np.arange(len(nodes)), size)
    _, code, count = np.unique(flat[offsets[0] : offsets[-1]], return_inverse=True, return_counts=True)
    order = np.argsort(code, kind="stable")
    owners, start = owner[order], np.concatenate([[0], np.cumsum(count)])
    root = np.arange(len(nodes))
    at = 0
    for x in range(len(nodes)):
        own = code[at : at + size[x]]
        at += size[x]
        own = own[count[own] > 1]
        if not len(own):
            continue
        common = np.bincount(np.concatenate([owners[start[c] : start[c + 1]] for c in own]), minlength=len(nodes))[:x]
        near = np.flatnonzero(100 * common >= percent * (size[:x] + size[x] - common))
        for r in np.unique(root[near]):
            if r != root[x]:
                y = near[root[near] == r][0]
                yield nodes[y], nodes[x]
                root[root == r] = root[x]
