"""Document quality by a vote of the most similar labelled documents.

Documents become latent-semantic vectors: counts of hashed words and marks, weighted by
rarity over the whole corpus, projected on the leading singular vectors of the labelled
ones.  The labelled vectors are broadcast, and every document is compared with all of them
in blocks; its nearest neighbours vote with their cosine as weight.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.llm.learning import is_held_out, labelled_sample
from voltaic.llm.texts import map_texts
from voltaic.session import ship_package

BUCKETS = 2048
# Words, and runs of marks such as "!!" or "|" as terms of their own.
TERM = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+")


def term_counter() -> Callable[[str], np.ndarray]:
    """A function from a text to its term counts by hash bucket.

    Tokens between white space are hashed once and remembered.  A token also counts for its
    shape (upper case, capitalised, with a digit), and a text for its words that directly
    follow themselves and its repeated lines if they are more than a fifth.
    """
    known: dict[str, tuple[int, ...]] = {}

    def buckets(token: str) -> tuple[int, ...]:
        if len(known) > 300_000:
            known.clear()
        shape = "A" if token.isupper() else "a" if token.islower() else "9" if any(c.isdigit() for c in token) else "Aa"
        terms = [f"shape {shape}", *TERM.findall(token.lower())]
        value = known[token] = tuple(xxhash.xxh32_intdigest(t) % (BUCKETS - 2) for t in terms)
        return value

    def count(text: str) -> np.ndarray:
        tokens = text.split()
        found = [b for t in tokens for b in (known.get(t) or buckets(t))]
        counts = np.bincount(found, minlength=BUCKETS) if found else np.zeros(BUCKETS, np.int64)
        lines = text.split("\n")
        for bucket, all_of, repeats in (
            (BUCKETS - 2, tokens, sum(map(eq, tokens, islice(tokens, 1, None)))),
            (BUCKETS - 1, lines, len(lines) - len(set(lines))),
        ):
            counts[bucket] = repeats if repeats > 0.2 * len(all_of) else 0
        return counts

    return count


def bucket_rarity(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Inverse document frequency of every bucket over all documents.

    Each task sums up its own documents; one row per task and bucket is shuffled.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        count, seen, n = term_counter(), np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                for text in batch.slice(at, 256).column(0).to_pylist():
                    seen += count(text or "") > 0
                    n += 1
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(range(-1, BUCKETS), pa.int32()), "n": pa.array([n, *seen], pa.int64())})

    sums = docs.select(text_col).mapInArrow(run, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = {r["bucket"]: r["n"] for r in sums.collect()}  # at most BUCKETS + 1 rows
    return np.log((1 + found.get(-1, 0)) / (1 + np.array([found.get(b, 0) for b in range(BUCKETS)]))).astype(np.float32) + 0.01


class Voters:
    """Labelled latent-semantic vectors and the projection that makes them."""

    def __init__(self, weight: np.ndarray, projection: np.ndarray, vectors: np.ndarray, labels: np.ndarray):
        self.weight, self.projection, self.vectors, self.labels = weight, projection, vectors, labels

    def project(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_unit(np.log1p(counts).astype(np.float32) * self.weight) @ self.projection)

    def vote(self, counts: np.ndarray, neighbours: int) -> np.ndarray:
        """The share of label 1 among the nearest labelled vectors, weighted by cosine.

        Vectors as near as the last of them vote too.
        """
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        cosine = self.project(counts) @ self.vectors.T
        k = min(neighbours, len(self.labels))
        farthest = np.partition(cosine, -k, axis=1)[:, -k, None]
        weight = np.where(cosine >= farthest, np.maximum(cosine, 1e-6), 0).astype(float)
        return np.clip(weight @ self.labels / weight.sum(1), 0, 1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit(
    docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = 4_000, dimensions: int = 48,
    id_col: str = "doc_id", text_col: str = "text",
) -> Voters:
    """Voters from about ``most`` labelled documents; rarity comes from all documents."""
    weight = bucket_rarity(docs, text_col)

    def make():
        count = term_counter()
        return lambda text: (count(text).astype(np.int32).tobytes(),)

    sample = labelled_sample(docs, labels, label, most, id_col, text_col)
    table = map_texts(sample, ["label"], "text", "counts binary", make).toArrow()  # 4 bytes for each bucket and voter
    counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.int32).reshape(-1, BUCKETS)
    known = table.column("label").to_numpy()
    weighted = _unit(np.log1p(counts).astype(np.float32) * weight)
    # The right singular vectors are the eigenvectors of the small Gram matrix.
    _, vectors = np.linalg.eigh(weighted.T @ weighted)
    projection = np.ascontiguousarray(vectors[:, -dimensions:])
    return Voters(weight, projection, _unit(weighted @ projection), known)


def quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", neighbours: int = 15, threshold: float = 0.3,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Every document with its quality: id, held_out, score (0 to 1), predicted (score >= threshold).

    Null and empty texts have the zero vector, equally far from all voters, so all of them
    vote.  Without any
    usable label every score is 0.5.  Repeated rows give repeated rows; other columns are
    ignored; an empty table gives an empty result.
    """
    voters = docs.sparkSession.sparkContext.broadcast(fit(docs, labels, label, id_col=id_col, text_col=text_col))
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches):
        count = term_counter()
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                block = np.stack([count(text or "") for text in batch.column(1).to_pylist()])
                score = voters.value.vote(block, neighbours)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], names=[id_col, "score"])

    scored = docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, score double")
    return scored.select(
        id_col, is_held_out(id_col).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
