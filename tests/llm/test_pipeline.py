"""Every stage of the corpus pipeline on small tables with odd rows.

All texts, keys and insults here are made up for the tests.
"""

import os
import random
import tempfile

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score int, _clean string"
ITEM = "Yesterday in the town Anna bought 12 apples and gave 5 to her brother before Anna walked 3 km back home with the rest of them"


def prose(rng, n):
    return " ".join(rng.choice(["ba", "do", "ki", "lu", "me"]) + rng.choice(["ran", "sol", "tip", "vum"]) + str(rng.randrange(99)) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="voltaic-corpus-")
    labels = [(i, int(i % 4 == 0)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def documents(spark, texts, ids=None):
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), 7, "c") for i, t in zip(ids or range(len(texts)), texts, strict=True)], SCHEMA)


@pytest.mark.parametrize("number", range(4))
def test_stages_keep_columns_and_take_empty_tables(spark, folder, number):
    docs = documents(spark, [None, "", "a word", "x" * 100_000, "long text " * 20_000])
    stage = pipeline.STAGES[number][1]
    assert stage(spark, docs, folder).schema.names == docs.schema.names
    assert {r.doc_id for r in stage(spark, docs, folder).collect()} == set(range(5))
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_toxic_documents_go(spark, folder):
    rng = random.Random(1)
    texts = [prose(rng, 30) + (". you grobnik fool." if i % 4 == 0 else ".") for i in range(400)]
    kept = {r.doc_id for r in pipeline.drop_toxic(spark, documents(spark, texts), folder).collect()}
    assert kept == {i for i in range(400) if i % 4}


def test_one_of_each_group_of_copies_stays(spark, folder):
    rng = random.Random(2)
    a, b, c, d = (prose(rng, 120) for _ in range(4))
    docs = documents(spark, [a, a, a + " more", b, b, c, c, d], [1, 2, 3, 5, 5, None, None, 6])
    kept = sorted((r.doc_id or 0, r.text) for r in pipeline.drop_copies(spark, docs, folder).collect())
    assert kept == sorted([(1, a), (5, b), (0, c), (6, d)])


def test_leaks_go_and_secrets_are_hidden(spark, folder):
    docs = documents(spark, ["before it " + ITEM, "clean", "password: abcdefghijkl1"])
    assert {r.doc_id for r in pipeline.drop_leaks(spark, docs, folder).collect()} == {1, 2}
    hidden = {r.doc_id: (r.text, r.n_chars) for r in pipeline.hide_secrets(spark, docs, folder).collect()}
    assert hidden[2] == ("[secret]", 8) and hidden[1] == ("clean", 5)


def test_last_stage_encodes_every_document(spark, folder):
    docs = documents(spark, [None, "", "hello world"])
    assert os.environ["TOKENIZER_DIR"] and pipeline.encode(spark, docs, folder).count() == 3
