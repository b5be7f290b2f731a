"""Near-duplicate documents: tensored MinHash banding, then exact comparison.

A table key of the banding needs 2r equal minhashes.  Instead of computing them anew for
every table, two small collections of c keys of r minhashes each are computed, and each of
the c * c pairs makes one table: 2rc minhashes serve c * c tables.  Documents that meet in
a table are candidates; groups of candidates are compared on their whole shingle sets.
"""

from __future__ import annotations

import math

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.llm.components import connected_components
from voltaic.llm.shingles import linked, shingle_set, words_of
from voltaic.llm.texts import map_texts
from voltaic.session import materialize

HALF_ROWS = 3
# Highest chance that two documents just alike enough never meet in a table.
MISS = 2e-5
# Up to so many candidate ids (8 bytes each) are broadcast; more are joined by a shuffle.
BROADCAST_IDS = 500_000


def halves_needed(similarity: float, rows: int = HALF_ROWS, miss: float = MISS) -> int:
    """Keys in each collection so that a pair at ``similarity`` is missed with chance ``miss`` at most."""
    if similarity >= 1:
        return 1
    return max(1, math.ceil(math.log(miss / 2) / math.log(1 - similarity**rows)))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Every document with its group of near copies: (id, n_shingles, component_id, kept).

    Documents are linked if 100 * intersection >= percent * union of their sets of
    ``words``-word shingles; component_id is the smallest id that links reach, and the
    document with that id is the one kept.  A document of fewer words has one shingle, the
    whole sequence.  Null or blank texts have none and stand alone.  Rows that share an id
    count as one document with several texts.  A row without an id can be linked with
    others, but is never kept for them: alone, its component_id is null and kept is true.
    Other columns are ignored; an empty table gives an empty result.
    """
    halves = halves_needed(percent / 100)
    sketches = materialize(_sketches(docs, id_col, text_col, words, halves))
    sets = sketches.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min("id").alias("node"), F.first("left").alias("left"), F.first("right").alias("right")
    ).where("node is not null")
    sets = materialize(sets)
    same_id = sketches.where("n_shingles > 0").join(sets.select("set_a", "set_b", "node"), ["set_a", "set_b"])
    copies = same_id.where("id != node").groupBy("id").agg(F.min("node").alias("node"))
    tied = copies.join(sets.select(F.col("node").alias("id")).distinct(), "id", "left_semi").select(
        F.col("id").alias("a"), F.col("node").alias("b")
    )

    groups = materialize(connected_components(_meetings(sets)).select(F.col("component").alias("grp"), "node"))
    texts = _only(docs.select(F.col(id_col).alias("node"), F.col(text_col).alias("text")), groups)
    whole = map_texts(
        texts, ["node"], "text", "shingles array<bigint>",
        lambda: lambda text: (shingle_set(words_of(text), words).view(np.int64),),
    )
    whole = whole.where(F.size("shingles") > 0).join(groups, "node").select("grp", "node", "shingles")
    classes = connected_components(linked(whole, percent).union(tied))

    class_of = F.coalesce("component", "node", "id")
    return (
        sketches.select("id", "n_shingles", "set_a", "set_b")
        .join(sets.select("set_a", "set_b", "node"), ["set_a", "set_b"], "left")
        .join(classes, "node", "left")
        .select(F.col("id").alias(id_col), "n_shingles", class_of.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.col("component_id").isNull()))
    )


def _sketches(docs: DataFrame, id_col: str, text_col: str, words: int, halves: int) -> DataFrame:
    """Per row: set size, two hashes that name the set, and both collections of keys."""

    def make():
        random = np.random.default_rng(7)
        n = 2 * halves * HALF_ROWS
        factor = random.integers(1 << 62, size=(n, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        shift = random.integers(1 << 63, size=(n, 1), dtype=np.uint64)

        def sketch(text: str) -> tuple:
            whole = shingle_set(words_of(text), words)
            if not len(whole):
                return 0, None, None, None, None
            name = np.frombuffer(xxhash.xxh3_128_digest(whole.tobytes()), np.int64)
            least = np.full(n, np.iinfo(np.uint64).max)
            for i in range(0, len(whole), 1024):
                np.minimum(least, (whole[i : i + 1024] * factor + shift).min(axis=1), out=least)
            key = np.zeros(2 * halves, np.uint64)
            for row in least.reshape(2 * halves, HALF_ROWS).T:
                key = (key ^ row) * factor[0, 0]
                key ^= key >> np.uint64(31)
            key = key.view(np.int64)
            return len(whole), int(name[0]), int(name[1]), key[:halves], key[halves:]

        return sketch

    return map_texts(
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), ["id"], "text",
        "n_shingles bigint, set_a bigint, set_b bigint, left array<bigint>, right array<bigint>", make,
    )


def _meetings(sets: DataFrame) -> DataFrame:
    """Links (a, b) from each set to the first one in every table where it meets others."""
    keyed = sets.select("node", F.posexplode("left").alias("i", "half"))
    shared = keyed.groupBy("i", "half").agg(F.count("*").alias("n")).where("n > 1")
    # A set that shares no key of the first collection shares no pair either.
    hopeful = keyed.join(shared, ["i", "half"], "left_semi").select("node").distinct()
    tables = (
        sets.join(hopeful, "node", "left_semi")
        .select("node", "right", F.posexplode("left").alias("i", "a"))
        .select("node", "i", "a", F.posexplode("right").alias("j", "b"))
        .select("node", F.xxhash64("i", "a", "j", "b").alias("key"))
    )
    first = tables.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    return tables.join(first.select("key", "first"), "key").where("node != first").select(
        F.col("node").alias("a"), F.col("first").alias("b")
    ).distinct()


def _only(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The documents whose ids are in ``groups``; their ids are broadcast only if they are few."""
    wanted = groups.select("node").distinct()
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    return docs.join(wanted, "node", "left_semi")
