"""Conversation repair, URL filter and whitening against plain versions and odd rows.

All conversations, hosts and vectors here are made up for the tests.
"""

import hashlib
import heapq
import math
import random
import re

import numpy as np
import pytest

from voltaic.llm.conversation_repair import repair_edits, repair_report
from voltaic.llm.url_filter import judge_urls, parts, splitter
from voltaic.llm.whitening import main_directions, whiten

FOLLOWS = {0: "user", 1: "user", 2: "assistant", 3: "user"}


def cheapest(rows):
    """(faults, cost, edits, digest) of the cheapest repair, by trying all edits in order of cost."""
    seen, faults = set(), []
    for role, text in rows:
        body = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    heap, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, edits, i, state, out = heapq.heappop(heap)
        if i == len(rows) and state in (0, 3):
            counts = tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
            return *counts, cost, edits, hashlib.sha256("\n".join(out).encode()).hexdigest()
        if (i, state) in done:
            continue
        done.add((i, state))
        role = FOLLOWS[state]
        after = 2 if role == "user" else 3
        heapq.heappush(heap, (cost + 5, edits + "I", i, after, (*out, role + ":")))
        if i < len(rows):
            heapq.heappush(heap, (cost + 2, edits + "D", i + 1, state, out))
            own, text = rows[i]
            if faults[i] in (None, "truncated"):
                extra = 5 * (faults[i] == "truncated")
                heapq.heappush(heap, (cost + 1 + extra, edits + "R", i + 1, after, (*out, f"{role}:{text}")))
                if own == role or (own == "system" and state == 0):
                    heapq.heappush(heap, (cost + extra, edits + "K", i + 1, after if own == role else 1, (*out, f"{own}:{text}")))


TURNS = "conv_id long, turn long, role string, text string, part string, id int"


@pytest.mark.parametrize("partitions", [3, 40])
def test_repairs_are_the_cheapest(spark, partitions):
    """With many partitions most conversations reach over several tasks, the longest over most."""
    rng, talks = random.Random(partitions), {}
    for i in range(60):
        roles = ["system", "user", "assistant", "user", "assistant", "tool"]
        texts = ["Yes.", "No!", "well", " ", "Sure? ", f"Number {i}."]
        talks[i] = [(rng.choice(roles), rng.choice([*texts, f"Word {rng.randrange(99)}."])) for _ in range(300 if i == 7 else rng.randrange(1, 12))]
    rows = [(i, t, *row, "x", 1) for i, talk in talks.items() for t, row in enumerate(talk)]
    rng.shuffle(rows)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        found = repair_report(spark.createDataFrame(rows, TURNS)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    got = {r.conv_id: (r.blank, r.duplicate, r.truncated, r.cost, r.audit, r.repaired_sha256) for r in found}
    assert got == {i: cheapest(talk) for i, talk in talks.items()}


def test_odd_turns(spark):
    rows = [
        (1, None, None, None, "x", 1), (1, None, None, None, "x", 1), (1, 5, "user", "Hi.", "x", 1), (1, 9, "assistant", "Yes.", "x", 1),
        (None, 1, "user", "Hi.", "x", 1), (2, -(2**63), "user", "a" * 300_000 + ".", "x", 1), (2, 2**63 - 1, "user", "", "x", 1),
    ]
    turns = spark.createDataFrame(rows, TURNS)
    found = {r.conv_id: (r.gaps, r.blank, r.illegal, r.cost, r.audit) for r in repair_report(turns).collect()}
    assert found == {1: (3, 2, 2, 4, "DDKK"), None: (0, 0, 0, 2, "D"), 2: (2**63 - 1, 1, 1, 4, "DD")}
    assert repair_report(turns.limit(0)).count() == repair_edits(turns.limit(0)).count() == 0


RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block"}
PAGES = "page_id long, url string, host string, word string"


def test_rules_and_words_judge_urls(spark):
    rng = random.Random(1)
    names = ["garden", "river", "music", "stone", "paper", "north", "bread", "light"]
    urls = [f"https://{rng.choice(['www.', ''])}{rng.choice(names)}{rng.choice(['-', '.'])}{rng.choice(names)}.org/{rng.choice(names)}/{i}" for i in range(800)]
    urls += [f"http://{rng.choice(['casino', 'poker', 'bingo'])}-{rng.choice(['bonus', 'spins'])}.org/win/{i}" for i in range(60)]
    fixed = {
        "http://A.Example.NET/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"), "http://b.net?x=/": ("b.net", "", None, "allow"),
        "http://b.net/?x": ("b.net", "/", "net/", "block"), "https://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://myexample.com/de/": ("myexample.com", "/de/", None, "allow"), "no scheme/net/": ("", "", None, "allow"),
        "http://bonusspins.org/": ("bonusspins.org", "/", None, "block"), "https://riverbread.org/music": ("riverbread.org", "/music", None, "allow"),
        "http://" + "a" * 50_000 + ".net/": ("a" * 50_000 + ".net", "/", "net/", "block"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate([*fixed, *urls, urls[0]])], PAGES)
    rows = {r.page_id: r for r in judge_urls(pages, RULES).collect()}
    assert len(rows) == len(fixed) + len(urls) + 1
    for i, (url, expected) in enumerate(fixed.items()):
        assert (rows[i].host, rows[i].path, rows[i].rule, rows[i].verdict) == expected, url
    verdicts = [rows[len(fixed) + i].verdict for i in range(len(urls))]
    assert verdicts == ["allow"] * 800 + ["block"] * 60
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_names_split_where_words_are_likeliest():
    counts = {"cheap": 40, "pills": 30, "pill": 35, "heap": 9, "online": 80, "on": 60, "line": 50}
    total = sum(counts.values()) + 1

    def cost(word):
        return math.log(total / counts[word]) if word in counts else math.log(total / 10) + len(word) * math.log(10)

    def ways(rest):
        return [[]] if not rest else [[rest[:k], *w] for k in range(1, len(rest) + 1) for w in ways(rest[k:])]

    for name in ("cheappills", "onlinepill", "zonline", "heaponx"):
        assert math.isclose(sum(map(cost, splitter(counts)(name))), min(sum(map(cost, w)) for w in ways(name)))
    assert splitter(counts)("cheappillsonline") == ["cheap", "pills", "online"]
    assert parts("x://Ä.B/c?d") == ("Ä.b", "/c")


def test_whitening_matches_the_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((500, 12)) * np.linspace(0.2, 2, 12)) @ np.linalg.qr(rng.standard_normal((12, 12)))[0]
    rows = [(i, v.tolist(), 1, 2.0) for i, v in enumerate(vectors)]
    odd = [(900, None, 1, 2.0), (901, [float("nan")] * 12, 1, 2.0), (902, [None] * 12, 1, 2.0), (903, [], 1, 2.0), (904, [1.0], 1, 2.0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n int, whitened double").repartition(7)
    found = whiten(table).toPandas()
    x = np.floor(vectors * 1024).astype(int) + 100_000
    n, sums = len(x), x.sum(0)
    values, directions = np.linalg.eigh(np.cov((x - sums / n).T, bias=True))
    expected = (x - sums / n) @ directions[:, :-9:-1] / np.sqrt(values[:-9:-1])
    got = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert got.shape == (500, 8) and np.allclose(np.abs(got), np.abs(expected), atol=1e-9)
    assert np.allclose(got.T @ got / n, np.eye(8), atol=1e-9) and found.identity_error.max() < 1e-9
    assert found[found.component == 1].sort_values("vec_id").deviation.tolist() == ((n * x - sums) ** 2).sum(1).tolist()
    assert np.allclose(found.groupby("component").explained.first(), values[:-9:-1] / values.sum())


def test_directions_without_or_with_equal_variance(spark):
    schema = "vec_id long, embedding array<double>"
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(9)], schema)
    assert whiten(same).count() == whiten(same.limit(0)).count() == 0
    flat = spark.createDataFrame([(i, [float(i), 2.0]) for i in range(9)], schema)
    assert whiten(flat).count() == 9
    turned = np.vstack([np.eye(6), -np.eye(6)]) @ np.linalg.qr(np.random.default_rng(3).standard_normal((6, 6)))[0]
    values, directions = main_directions(np.linalg.qr(turned, mode="r"), 12, 8)
    assert np.allclose(values, 1 / 6) and np.allclose(directions.T @ directions, np.eye(6))
