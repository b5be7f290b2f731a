"""Empty tables, ties, repeated names and clashing columns in the corpus operators.

All texts, headers and insults here are made up for the tests.
"""

from pyspark.sql import functions as F

from voltaic.llm import toxicity
from voltaic.llm.license_scan import NOTICES, scan_licenses
from voltaic.llm.near_dedup import near_duplicates
from voltaic.llm.onebit_search import nearest
from voltaic.llm.passage_dedup import repeated_passages
from voltaic.llm.quality_vote import quality
from voltaic.llm.secret_scan import redact_secrets
from voltaic.llm.warc_revisits import resolve_revisits

RECORDS = "record_id long, url string, fetched timestamp, kind string, status int, headers map<string, string>"


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    results = [
        repeated_passages(docs), toxicity.toxicity(docs, labels), quality(docs, labels), near_duplicates(docs),
        nearest(vectors, F.lit(True)), resolve_revisits(spark.createDataFrame([], RECORDS)),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_header_names_may_repeat_in_another_case(spark):
    rows = [
        (1, "site.org/a", 1, "response", 200, {"Set-Cookie": "a", "set-cookie": "b", "ETag": "1", "X-None": None}),
        (2, "site.org/a", 2, "revisit", 304, {"ETAG": '"1"', "Date": "2"}),
    ]
    records = spark.createDataFrame(rows, RECORDS.replace("timestamp", "long")).withColumn("fetched", F.timestamp_seconds("fetched"))
    found = resolve_revisits(records).first()
    assert found.verdict == "resolved" and found.headers["date"] == "2"
    assert sorted(found.headers["set-cookie"].split(", ")) == ["a", "b"] and found.headers["x-none"] is None


def test_a_text_without_words_gets_the_vote_of_all(spark):
    docs = spark.createDataFrame([(i, "good words stand here" if i % 4 else "bad", 1) for i in range(200)] + [(900, "", 1), (901, None, 1)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality(docs, labels).where("doc_id >= 900").collect()}
    assert scores[900] == scores[901] and 0.65 < scores[900] < 0.85


def test_columns_of_any_name_stay(spark):
    docs = spark.createDataFrame([("x", 1, "password: abcdefghijkl1", True), ("y", 2, None, False)], "_clean string, c1 int, text string, had_text boolean")
    clean = redact_secrets(docs)
    assert clean.schema == docs.schema
    assert [tuple(r) for r in clean.orderBy("c1").collect()] == [("x", 1, "[secret]", True), ("y", 2, None, False)]


def test_notices_are_found_with_words_put_in_or_left_out(spark):
    changed = {
        "Permission is hereby granted, free of charge, to any person obtaining a full copy of this software and all associated documentation files": "mit",
        "Redistribution and use in source and binary code forms, with or without modification, are permitted provided that the following conditions are met": "bsd",
        "Released under the GNU GPL version 2.": "gpl-2.0", "// SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.": "zlib",
        "Redistribution of the news and its use in the source of other papers": "", "The license of this shop was granted by the public office": "",
    }
    exact = {"Before it. " + t.text + " And after it.": t.label for t in NOTICES}
    texts = changed | exact
    docs = spark.createDataFrame(list(enumerate([*texts, *["some other words of no licence stand here and there"] * 200])), "doc_id int, text string")
    found = {r.doc_id: r for r in scan_licenses(docs).collect()}
    for i, (text, label) in enumerate(texts.items()):
        assert (label in found[i].labels.split(",")) if label else not found[i].labels, text
    place = found[0].notices[0]
    assert (place.label, place.word) == ("mit", 0) and 0.8 <= place.score <= 1
    assert all(not found[i].labels for i in range(len(texts), len(texts) + 200))
