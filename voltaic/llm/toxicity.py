"""Toxic documents and their offending sentences, learned from document labels alone.

Multiple-instance learning: a document is toxic if any of its sentences is.  A sentence's
probability is logistic in its words and word beginnings, and a document's is that of its
most toxic sentence, so length alone makes no text toxic.  While fitting, the noisy-or of
the sentences, 1 - prod(1 - p), stands for it: it is smooth, and only document labels are
needed.  A sentence without any weighted word is no evidence and adds nothing to either, and
sentences with the same weighted words count once.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.llm.learning import is_held_out, labelled_sample
from voltaic.llm.texts import map_texts

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
# Lengths of the word beginnings used as features.
STEMS = (4, 6)
# What any document has besides its sentences while fitting: some insults use no kept word.
LEAK = 0.01
# Highest bias (log-odds), so that one word of little weight never makes a sentence toxic.
BIAS = -5.0


@lru_cache(30_000)
def features_of(word: str) -> tuple[str, ...]:
    """A word and its beginnings, which stand for the word's family."""
    return word, *(f"{word[:n]}*" for n in STEMS if len(word) > n)


def _features(text: str) -> F.Column:
    """The distinct features of a text column, as ``features_of`` gives them for each word."""
    words = F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+"))
    stems = [
        F.transform(F.filter(words, lambda w, n=n: F.length(w) > n), lambda w, n=n: F.concat(F.left(w, F.lit(n)), F.lit("*")))
        for n in STEMS
    ]
    return F.array_distinct(F.concat(words, *stems))


def train(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = 16_000, n_features: int = 4_000,
    id_col: str = "doc_id", text_col: str = "text",
) -> dict[str, float]:
    """Weights of features (the bias under ""), from at most about ``most`` labelled documents.

    Spark counts in how many documents of each label a feature occurs; the ``n_features``
    that mark toxic documents best are kept.  What reaches the driver is where those few
    occur in the sample.  With labels of one kind only, or none, nothing sets toxic
    documents apart: the model is a bias, which finds no document toxic.
    """
    sample = labelled_sample(docs, labels, label, most, id_col, text_col)
    counts = sample.select("label", F.explode(_features("text")).alias("feature")).where("feature != ''").groupBy(
        "feature"
    ).agg(F.count("*").alias("n"), F.sum("label").alias("n_true"))
    total, positive = (float(x or 0) for x in sample.agg(F.count("*"), F.sum("label")).first())
    base = (positive + 0.5) / (total + 1)
    if positive in (0, total):
        return {"": float(np.log(base / (1 - base)))}
    signal = (F.col("n_true") - F.col("n") * base) / F.sqrt(F.col("n") * base * (1 - base))
    best = counts.where("n >= 4").orderBy(signal.desc(), "feature").limit(n_features).collect()
    column = {r["feature"]: i for i, r in enumerate(best)}

    def make():
        def bags(text: str) -> tuple:
            sentences = {
                frozenset(column[b] for w in set(WORD.findall(sentence)) for b in features_of(w) if b in column)
                for sentence in SENTENCE.findall(text.lower())
            }
            return (sorted(sorted(own) for own in sentences if own),)

        return bags

    bags = map_texts(sample, ["label"], "text", "sentences array<array<int>>", make).toArrow()
    weights, bias = _fit(bags, len(column))
    return {b: float(weights[i]) for b, i in column.items() if weights[i] > 0.1} | {"": bias}


def _fit(bags: pa.Table, n_features: int, steps: int = 250, decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """Gradient descent (Adam) on the noisy-or likelihood of whole documents.

    ``decay`` pulls every weight towards 0 alike, so that only words with clear evidence keep one.
    """
    y = bags.column("label").to_numpy().astype(float)
    rows = bags.column("sentences").combine_chunks()
    per_doc = np.diff(rows.offsets.to_numpy())
    inner = rows.values
    per_sentence = np.diff(inner.offsets.to_numpy())
    feature = inner.values.to_numpy(zero_copy_only=False)
    doc = np.repeat(np.arange(len(y)), per_doc)
    sentence = np.repeat(np.arange(len(per_sentence)), per_sentence)
    importance = np.where(y == 1, (len(y) - y.sum()) / max(1.0, y.sum()), 1.0)
    theta = np.full(n_features + 1, 0.1)
    theta[-1] = BIAS
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        weight = np.bincount(sentence, theta[feature], len(per_sentence))
        z = np.where(weight > 0, weight + theta[-1], -np.inf)  # no weighted word: no evidence
        total = np.bincount(doc, np.logaddexp(0, z), len(y)) + LEAK
        slope = importance * ((1 - y) - y / np.expm1(np.minimum(total, 50)))
        p = 1 / (1 + np.exp(-z))
        from_sentence = slope[doc] * p
        gradient = np.append(
            np.bincount(feature, from_sentence[sentence], n_features) / len(y) + decay, from_sentence.sum() / len(y)
        )
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
        theta -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        theta[:-1] = np.maximum(theta[:-1], 0)  # no word makes up for an insult beside it
        theta[-1] = min(theta[-1], BIAS)
    return theta[:-1], float(theta[-1])


def score(docs: DataFrame, weights: dict[str, float], id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Every document with its toxicity: id, columns of ``keep``, score (0 to 1), offending.

    ``offending`` holds (start, end, score) of each sentence whose own probability is 0.5 or
    more, in characters, end exclusive.  Null and empty texts have no sentence: score 0.
    Repeated rows give repeated rows; an empty table gives an empty result.
    """

    def make():
        bias = weights[""]
        heads = {feature[: STEMS[0]] for feature in weights if feature}

        def evidence(words: str) -> frozenset[str]:
            some = {w for w in WORD.findall(words.lower()) if w[: STEMS[0]] in heads}
            return frozenset(f for w in some for f in features_of(w) if f in weights)

        def weighs(token: str) -> bool:
            word = token.rstrip(".,;:!?")
            return (word[: STEMS[0]].lower() in heads or not word.isalpha()) and bool(evidence(token))

        def judge(text: str) -> tuple:
            if not any(map(weighs, set(text.split()))):
                return 0.0, []
            highest, offending = 0.0, []
            for match in SENTENCE.finditer(text):
                found = evidence(match[0])
                if not found:
                    continue
                p = float(1 / (1 + np.exp(-bias - math.fsum(weights[f] for f in found))))
                highest = max(highest, p)
                if p >= 0.5:
                    offending.append((*match.span(), p))
            return highest, offending

        return judge

    return map_texts(
        docs, [id_col, *keep], text_col, "score double, offending array<struct<start: int, end: int, score: double>>", make
    )


def toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from ``labels`` and score all documents: id, held_out, score, predicted, offending."""
    scored = score(docs, train(docs, labels, label, id_col=id_col, text_col=text_col), id_col, text_col)
    return scored.select(
        id_col, is_held_out(id_col).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending"
    )
