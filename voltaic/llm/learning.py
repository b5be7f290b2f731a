"""Pick labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One document in FOLDS is held out, by a checksum of its id, and never learned from.
FOLDS = 5


def is_held_out(id_col: str) -> F.Column:
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, most: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, text, label) of about ``most`` labelled documents outside the held-out fold.

    Documents are picked by a hash of their id, so every run picks the same ones.  Labels
    other than 0 and 1 and null ids are left out; of several labels of an id the largest counts.
    """
    known = (
        labels.where(F.col(label).isin(0, 1) & F.col(id_col).isNotNull() & ~is_held_out(id_col))
        .groupBy(F.col(id_col).alias("id")).agg(F.max(label).cast("int").alias("label"))
    )
    share = min(1.0, most / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < round(share * 1_000_000))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(picked), "id")  # bounded by ``most``
