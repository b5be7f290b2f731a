"""Passages that repeat across documents, found by MinHash banding of paragraph-sized blocks.

A repeated passage often begins and ends inside a paragraph, so paragraphs as written would
hide it.  Blocks of 24 words take their place, and content decides where they begin: at the
least-hashed five-word shingle of each stretch of 26.  Any passage of 50 words therefore has
a block that begins at the same word wherever it stands.  Blocks that agree on a band of two
minhashes, or are linked by others that do, are compared on their whole shingle sets, and
alike ones form clusters.
"""

from __future__ import annotations

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.llm.components import connected_components
from voltaic.llm.shingles import linked, words_of
from voltaic.llm.texts import map_texts
from voltaic.session import materialize

SHINGLE = 5
BLOCK = 24
STRETCH = 26
BANDS = 2


def _hashes(words: list[bytes]) -> np.ndarray:
    """Hashes of all five-word shingles, in the order of the text."""
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - SHINGLE + 1
    mixed = np.zeros(n, np.uint64)
    for i in range(SHINGLE):
        mixed = (mixed ^ hashed[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _blocks(text: str) -> tuple:
    """Where the blocks of a text begin, their keys in each band, and a hash of each one's content."""
    words = words_of(text)
    size = BLOCK - SHINGLE + 1
    if len(words) < BLOCK:
        return [], [], []
    base = _hashes(words)
    starts, keys = [], []
    for band in range(BANDS):
        order = (base ^ np.uint64(band * 0x5851F42D4C957F2D)) * np.uint64(0xD1342543DE82EF95)
        views = sliding_window_view(order, min(STRETCH, len(order)))
        at = np.unique(views.argmin(axis=1) + np.arange(len(views)))
        at = at[at + size <= len(base)]
        second = (base ^ np.uint64(0xA0761D6478BD642F + band)) * np.uint64(0xE7037ED1A0B428DB)
        least = sliding_window_view(second, size)[at].min(axis=1)
        starts.append(at)
        keys.append((order[at] ^ least) * np.uint64(0x9E3779B97F4A7C15) ^ least ^ np.uint64(band))
    at = np.concatenate(starts)
    factor = np.arange(1, 2 * size, 2, dtype=np.uint64) * np.uint64(0x8EBC6AF09C88C6E3) | np.uint64(1)
    content = (sliding_window_view(base, size)[at] * factor).sum(axis=1, dtype=np.uint64)
    return at.astype(np.int32), np.concatenate(keys).view(np.int64), content.view(np.int64)


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80
) -> DataFrame:
    """Passages that stand in several documents: (id, first_word, last_word, first_id, removed).

    Words are counted from 0 and both ends belong to the passage.  ``first_id`` is the
    smallest id of a document with the passage; there it is kept, elsewhere ``removed`` is
    true.  Blocks are alike if 100 * intersection >= percent * union of their shingle sets,
    and blocks of a document that touch form one passage as long as their ``first_id`` is the
    same.  So each part of a longer quote is kept in the first document that holds that part.

    What repeats within one document only is not reported.  Texts of fewer than 24 words,
    null and empty ones have no blocks.  Rows that share an id count as one document, rows
    with a null id take no part, and other columns are ignored.
    """
    named = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = map_texts(named, ["id"], "text", "at array<int>, key array<bigint>, content array<bigint>", lambda: _blocks)
    met = Window.partitionBy("key")
    # Only blocks that meet those of other documents go on: most don't.
    blocks = materialize(
        found.select("id", F.inline(F.arrays_zip("at", "key", "content")))
        .select("id", "at", "content", F.min("content").over(met).alias("hub"), F.min("id").over(met).alias("first"), F.max("id").over(met).alias("last"))
        .where("first < last").select("id", "at", "content", "hub")
    )

    # Different contents that meet make a group, in which all are compared with each other.
    meetings = blocks.where("content != hub").select("content", "hub").distinct()
    groups = materialize(connected_components(meetings, "content", "hub").select(F.col("component").alias("grp"), "node"))
    sets = _sets(named, blocks, groups.select(F.col("node").alias("content")))
    alike = linked(groups.join(sets, "node").select("grp", "node", "shingles"), percent)
    cluster_of = connected_components(alike).withColumnRenamed("node", "content")
    placed = blocks.select("id", "at", "content").distinct()
    clustered = placed.join(cluster_of, "content", "left").select("id", "at", F.coalesce("component", "content").alias("cluster"))
    clustered = materialize(clustered)
    shared = clustered.groupBy("cluster").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id")
    hits = clustered.join(shared.select("cluster", "first_id"), "cluster")

    # A word's holder is the first document of any block over it.  Blocks have one length, so
    # it only changes where one begins or ends.
    edges = hits.select("id", F.col("at").alias("word"), "first_id").union(
        hits.select("id", F.col("at") + BLOCK, F.lit(None).cast("long"))
    ).groupBy("id", "word").agg(F.min("first_id").alias("first_id"))
    in_order = Window.partitionBy("id").orderBy("word")
    holders = edges.withColumn("first_id", F.min("first_id").over(in_order.rangeBetween(1 - BLOCK, 0)))
    turns = holders.withColumn("before", F.lag("first_id").over(in_order)).where("not first_id <=> before")
    return (
        turns.withColumn("last_word", F.lead("word").over(in_order) - 1).where("first_id is not null")
        .select(F.col("id").alias(id_col), F.col("word").alias("first_word"), "last_word", "first_id", (F.col("first_id") < F.col("id")).alias("removed"))
    )


def _sets(docs: DataFrame, blocks: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingle set of each wanted content as (node, shingles), read from one place where it stands."""
    places = blocks.join(wanted, "content", "left_semi").groupBy("content").agg(F.min(F.struct("id", "at")).alias("p"))
    per_doc = places.groupBy(F.col("p.id").alias("id")).agg(F.collect_set("p.at").alias("at"))
    texts = docs.join(per_doc, "id").select("id", F.concat(F.array_join("at", " "), F.lit("\n"), F.coalesce("text", F.lit(""))).alias("text"))

    def sets(text: str) -> tuple:
        at, _, body = text.partition("\n")
        words = words_of(body)
        if len(words) < BLOCK:
            return [], []
        base, size = _hashes(words), BLOCK - SHINGLE + 1
        starts = [int(a) for a in at.split() if int(a) + size <= len(base)]
        return starts, [np.unique(base[a : a + size]).view(np.int64) for a in starts]

    whole = map_texts(texts, ["id"], "text", "at array<int>, shingles array<array<bigint>>", lambda: sets)
    whole = whole.select("id", F.inline(F.arrays_zip("at", "shingles")))
    return places.join(whole, (F.col("p.id") == F.col("id")) & (F.col("p.at") == F.col("at"))).select(F.col("content").alias("node"), "shingles")
