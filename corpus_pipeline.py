"""Clean a corpus for training: drop toxic, copied and leaked documents, hide secrets, encode.

Every stage takes (spark, docs, sf_dir), where sf_dir is the folder of the tables, and works
on all documents that the stage before it kept.  All but the last return the columns they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm import toxicity
from voltaic.llm.decontaminate import contaminated
from voltaic.llm.near_dedup import near_duplicates
from voltaic.llm.piece_transducer import encode_pieces
from voltaic.llm.secret_scan import redact_secrets
from voltaic.session import materialize, work_dir
from voltaic.sources.tables import load

# Ids of documents to drop (8 bytes each) up to which they are broadcast; more are shuffled.
BROADCAST_IDS = 1_000_000


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model learned from the labels finds toxic.

    The model learns from the labelled documents among ``docs``; without text a document stays.
    """
    weights = toxicity.train(docs, load(spark, sf_dir, "labels"))
    # Numbered names, so that no column of the documents can clash with the score.
    names = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    plain = docs.toDF(*names.values())
    scored = toxicity.score(plain, weights, names["doc_id"], names["text"], tuple(n for c, n in names.items() if c != "doc_id"))
    return scored.where("score < 0.5").select(*names.values()).toDF(*names)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies.

    Different texts under one id are one document and stay or go together.  Of rows with the same
    text and the same id, or both without one, a single row stays.
    """
    repeated = materialize(docs.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("again")))
    if not repeated.isEmpty():
        same = F.col("doc_id").eqNullSafe(F.col("again"))
        once = docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
        docs = materialize(docs.join(repeated, same, "left_anti").unionByName(once))
    return _without(docs, near_duplicates(docs).where("not kept"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return _without(docs, contaminated(docs, load(spark, sf_dir, "benchmark")))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts and bring their lengths up to date; every document stays."""
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every document."""
    return encode_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_leaks),
    ("secrets", hide_secrets),
    ("pieces", encode),
]


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    ids = materialize(dropped.select("doc_id").distinct())
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_anti").select(*docs.columns)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents; each result is written and read again."""
    docs, folder = load(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
