"""The operators applied to whole tables of a folder, as functions of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.decontaminate import contaminated
from voltaic.llm.license_scan import scan_licenses
from voltaic.llm.near_dedup import near_duplicates
from voltaic.llm.onebit_search import nearest
from voltaic.llm.passage_dedup import repeated_passages
from voltaic.llm.piece_transducer import encode_pieces
from voltaic.llm.quality_vote import quality
from voltaic.llm.secret_scan import find_secrets
from voltaic.llm.toxicity import toxicity
from voltaic.llm.url_filter import judge_urls
from voltaic.llm.whitening import whiten
from voltaic.sources.tables import load

# Sites known beforehand; the words of a URL decide on all others.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names."""
    return scan_licenses(load(spark, folder, "documents"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that repeat across documents, and which copies to remove."""
    return repeated_passages(load(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and other secrets in each document."""
    return find_secrets(load(spark, folder, "documents"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_duplicates(load(spark, folder, "documents"), words=3, percent=85)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold items of the benchmark."""
    return contaminated(load(spark, folder, "documents"), load(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, and its offending sentences."""
    return toxicity(load(spark, folder, "documents"), load(spark, folder, "labels"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest(load(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is, by the vote of similar labelled ones."""
    return quality(load(spark, folder, "documents"), load(spark, folder, "labels"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of each document, and whether they decode to its very text."""
    return encode_pieces(load(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and why."""
    return judge_urls(load(spark, folder, "pages"), SITE_RULES)


def embedding_directions(spark: SparkSession, folder: str) -> DataFrame:
    """The whitened place of each vector along the eight main directions of all."""
    return whiten(load(spark, folder, "embeddings"))
