"""Allow or block URLs by rules and, where none fits, by the words in them.

Names of hosts are often several words in one.  A unigram model, counted over all URLs,
splits them at the likeliest places (Viterbi), and multinomial naive Bayes judges the words
of host and path.  Its examples are URLs whose hosts hold a word that names unwanted sites;
from these it learns what other words keep them company.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.llm.texts import flat_map_texts, map_texts

# Words that name gambling, adult, drug, spam and advertising sites.
UNWANTED = (
    "ads", "adult", "bet", "bets", "betting", "bingo", "casino", "escort", "gambling", "jackpot", "lottery",
    "pharmacy", "pills", "poker", "porn", "sex", "slots", "spam", "torrent", "tracker", "viagra", "warez", "xxx",
)
# Letters of any script; the host's other signs part its words already.
LETTERS = r"[^\W\d_]+"
URL = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
WORD = re.compile(LETTERS)
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
LONGEST_WORD = 24


def parts(url: str) -> tuple[str, str]:
    """Host, in lower case, and path; both empty if there is no ``://``."""
    found = URL.search(url)
    return (found[1].translate(LOWER), found[2]) if found else ("", "")


def word_counts(pages: DataFrame, url_col: str = "url", most: int = 50_000, least: int = 3) -> dict[str, int]:
    """In how many hosts each word stands by itself, for the ``most`` frequent ones from ``least`` on.

    Hosts are counted and not URLs, so that the name of one busy site does not pass for a word.
    """
    host = F.lower(F.regexp_extract(url_col, r"://([^/?#]*)", 1))
    path = F.lower(F.regexp_extract(url_col, r"://[^/?#]*([^?#]*)", 1))
    words = F.array_distinct(F.split(F.concat_ws("/", host, path), r"[^\p{L}]+"))
    counts = (
        pages.where(F.col(url_col).isNotNull()).select(host.alias("host"), F.explode(words).alias("word")).distinct()
        .where(F.length("word").between(2, LONGEST_WORD)).groupBy("word").agg(F.count("*").alias("n"))
        .where(F.col("n") >= least)
    )
    return {r["word"]: r["n"] for r in counts.orderBy(F.desc("n"), "word").limit(most).collect()}


def splitter(counts: dict[str, int]) -> Callable[[str], list[str]]:
    """A function that splits a run of letters into its likeliest words.

    An unknown word is the less likely the longer it is, ten times for each letter.
    """
    total = sum(counts.values()) + 1
    cost = {word: math.log(total / n) for word, n in counts.items()}

    @lru_cache(20_000)
    def split(run: str) -> list[str]:
        best, start = [0.0], [0]
        for end in range(1, len(run) + 1):
            ways = (
                (best[at] + cost.get(run[at:end], math.log(total / 10) + (end - at) * math.log(10)), at)
                for at in range(max(0, end - LONGEST_WORD), end)
            )
            value, at = min(ways)
            best.append(value)
            start.append(at)
        words, end = [], len(run)
        while end:
            words.append(run[start[end] : end])
            end = start[end]
        return words[::-1]

    return split


def words_of(url: str, split: Callable[[str], list[str]]) -> tuple[list[str], list[str]]:
    """The words of the host, split further, and those of the path."""
    host, path = parts(url)
    return [w for run in WORD.findall(host) for w in split(run)], WORD.findall(path.lower())


def train(
    pages: DataFrame, counts: dict[str, int], unwanted: tuple[str, ...] = UNWANTED, url_col: str = "url",
    most: int = 200_000, prior: float = 5.0,
) -> dict[str, float]:
    """The weight of each word towards blocking (log-odds), and under "" that of any URL.

    Learned from about ``most`` URLs, picked by a hash.  Each of ``unwanted`` counts as one more
    example.  Rates are drawn towards the word's rate in all examples, with the weight of
    ``prior`` words, so that a rare word says little.
    """
    share = min(1.0, most / max(1, pages.count()))
    sample = pages.where(F.pmod(F.xxhash64(url_col), F.lit(1_000_000)) < round(share * 1_000_000))
    seeds = set(unwanted)

    def make():
        split = splitter(counts)

        def examples(url: str) -> list[tuple]:
            host, path = words_of(url, split)
            bad = not seeds.isdisjoint(host)
            return [("", bad), *((w, bad) for w in dict.fromkeys(host + path))]

        return examples

    found = flat_map_texts(sample, [], url_col, "word string, bad boolean", make).groupBy("word").agg(
        F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")
    )
    seen = {r["word"]: (r["bad"], r["good"]) for r in found.collect()}  # bounded by the sample
    bad_urls, good_urls = seen.pop("", (0, 0))
    seen |= {w: (seen.get(w, (0, 0))[0] + 1, seen.get(w, (0, 0))[1]) for w in seeds}
    bad, good = (sum(x[k] for x in seen.values()) for k in (0, 1))

    def weight(n_bad: int, n_good: int) -> float:
        rate = prior * (n_bad + n_good) / (bad + good)
        return math.log((n_bad + rate) / (bad + prior)) - math.log((n_good + rate) / (good + prior))

    return {w: weight(*n) for w, n in seen.items()} | {"": math.log((bad_urls + 1) / (good_urls + 1))}


def judge_urls(
    pages: DataFrame, rules: dict[str, str], unwanted: tuple[str, ...] = UNWANTED, id_col: str = "page_id", url_col: str = "url",
) -> DataFrame:
    """id, host, path, rule, verdict (allow or block), score and host_words of every row.

    ``rules`` maps a host and the start of a path, as in ``example.net/en/``, to a verdict for
    it and all its subdomains; the longest rule that fits wins.  ``score`` is the probability
    that the words belong to an unwanted site, and decides from 0.5 where no rule fits.

    Null URLs and those without ``://`` have an empty host and path and are allowed, unless
    most URLs are unwanted.  Repeated rows are judged alike; an empty table gives none.
    """
    counts = word_counts(pages, url_col)
    counts |= {w: counts.get(w, 1) for w in unwanted}
    weights = train(pages, counts, unwanted, url_col)
    by_host: dict[str, list[tuple[str, str, str]]] = {}
    for rule, verdict in rules.items():
        host, _, path = rule.partition("/")
        by_host.setdefault(host, []).append(("/" + path, rule, verdict))

    longest = max(map(len, by_host), default=0)

    def make():
        split = splitter(counts)

        def fitting(host: str, path: str) -> tuple[str | None, str | None]:
            cuts = [0, *(m.end() for m in re.finditer(r"\.", host))]
            names = (host[at:] for at in cuts if len(host) - at <= longest)
            fits = [(rule, verdict) for name in names for start, rule, verdict in by_host.get(name, ()) if path.startswith(start)]
            return max(fits, key=lambda f: len(f[0]), default=(None, None))

        def judge(url: str) -> tuple:
            host, path = parts(url)
            own, behind = words_of(url, split)
            odds = weights[""] + math.fsum(weights.get(w, 0.0) for w in dict.fromkeys(own + behind))
            score = 1 / (1 + math.exp(-max(-700.0, min(700.0, odds))))
            rule, verdict = fitting(host, path)
            return host, path, rule, verdict or ("block" if score >= 0.5 else "allow"), score, own

        return judge

    return map_texts(
        pages, [id_col], url_col, "host string, path string, rule string, verdict string, score double, host_words array<string>", make
    )
