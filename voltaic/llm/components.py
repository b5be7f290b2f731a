"""Connected components of a graph given by its links, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.session import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row (node, component) per node of ``links``; component is its smallest node.

    Alternates two steps until nothing changes: every node hands its smallest neighbour to
    its larger neighbours, then to its smaller ones.  The number of rounds grows with the
    logarithm of the longest path, and a node with very many links is never gathered: its
    smallest neighbour is a partial aggregate and the join back can be split.  Links with a
    null end and links of a node with itself say nothing and are left out.
    """
    pairs = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    )
    pairs = materialize(pairs)
    state = _state(pairs)
    while True:
        pairs = materialize(_small_star(_large_star(pairs)))
        before, state = state, _state(pairs)
        if state == before:
            break
    nodes = pairs.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = pairs.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return nodes.union(roots)


def _state(pairs: DataFrame) -> tuple:
    """Row count and a sum of row hashes: equal only for equal sets of links."""
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.select(F.col("high").alias("u"), F.col("low").alias("v")).union(pairs.select("low", "high"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (
        both.where("v > u").join(least, "u").where("v > m")
        .select(F.col("v").alias("high"), F.col("m").alias("low")).distinct()
    )


def _small_star(pairs: DataFrame) -> DataFrame:
    least = pairs.groupBy("high").agg(F.min("low").alias("m"))
    moved = pairs.join(least, "high").where("low > m").select(F.col("low").alias("high"), F.col("m").alias("low"))
    return moved.union(least).distinct()
