"""Licence notices in texts, found through a positional index of rare words.

Templates are passages of licences.  An index lists where each of their words stands.  Of the
licence words that a text holds, the rarest of each template (highest inverse document frequency
over the whole corpus) are looked up in it, and say where in the text it would begin.  Where
several of them agree, up to a few words that were put in or left out, the passage is aligned
with the text and checked for the template's key phrases.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from difflib import SequenceMatcher
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.llm.texts import flat_map_texts, map_texts

# ASCII letters and digits and everything beyond ASCII, after lower-casing A-Z.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


class Template(NamedTuple):
    """A notice: its label, its text, and phrases that must stand in it word for word."""

    label: str
    text: str
    keys: tuple[str, ...] = ()


# Phrases that name a licence by themselves.
PHRASES = (
    Template("mit", "mit license"),
    Template("apache", "apache license"),
    Template("gpl", "general public license"),
)

# Passages of common licences, and the phrases that tell them apart.
NOTICES = (
    Template("agpl", "gnu affero general public license", ("affero general public license",)),
    Template("apache-2.0", "licensed under the apache license version 2 0", ("apache license version 2 0",)),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", ("redistribution and use",)),
    Template("bsd-3-clause", "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software", ("endorse or promote products",)),
    Template("cc-by", "licensed under cc by 4 0", ("cc by 4 0",)),
    Template("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    Template("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
    Template("cc0-1.0", "creative commons cc0 1 0 universal public domain dedication", ("cc0 1 0",)),
    Template("creative-commons", "licensed under a creative commons attribution", ("creative commons",)),
    Template("epl-2.0", "made available under the terms of the eclipse public license 2 0", ("eclipse public license",)),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", ("gnu general public license",)),
    Template("gpl-2.0", "gnu general public license version 2", ("general public license version 2",)),
    Template("gpl-2.0", "gnu gpl version 2", ("gpl version 2",)),
    Template("gpl-3.0", "gnu general public license version 3", ("general public license version 3",)),
    Template("gpl-3.0", "gnu gpl version 3", ("gpl version 3",)),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", ("with or without fee",)),
    Template("lgpl", "gnu lesser general public license", ("lesser general public license",)),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", ("free of charge", "associated documentation files")),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
    Template("unlicense", "this is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
    Template("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software", ("authors be held liable", "arising from the use of this software")),
    Template("zlib", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software", ("plainly marked as such",)),
)

# Licences that one line names by their short identifiers.
IDENTIFIERS = (
    "AGPL-3.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC0-1.0", "EPL-2.0", "GPL-2.0", "GPL-3.0", "ISC",
    "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0", "Unlicense", "Zlib",
)
NAMED = tuple(
    Template(i.lower(), f"spdx license identifier {i.lower()}", (f"license identifier {i.lower()}",)) for i in IDENTIFIERS
)


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: tuple[Template, ...] = PHRASES,
    notices: tuple[Template, ...] = NOTICES + NAMED,
    anchors: int = 3,
    similarity: float = 0.8,
) -> DataFrame:
    """Every document with the licences its whole text names.

    Columns: the id, n_words, n_base (places where a phrase of ``phrases`` stands word for
    word), first_word and last_word (first and last such place, counted in words from 0, or
    null), base_labels, labels (with those of notices too; both sorted and comma-joined),
    score (0 without any licence, 1 for an exact one, between them the share of a notice's
    words, weighted by rarity), and notices: (label, word, score) of each place where at
    least ``similarity`` of a notice stands in order, with all its key phrases.

    Null and empty texts have no words and no licence.  Repeated rows give repeated rows;
    other columns are ignored; an empty table gives an empty result.
    """
    templates = [(t, WORD.findall(t.text.encode())) for t in (*phrases, *notices)]
    rarity = word_rarity(docs, text_col, {w for _, words in templates for w in words})
    n_phrases = len(phrases)

    def make():
        index: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for k, (_, words) in enumerate(templates):
            for i, word in enumerate(words):
                index[word].append((k, i))
        weight = [sum(rarity[w] for w in words) for _, words in templates]
        distinct = [sorted(set(words), key=lambda w: (-rarity[w], w)) for _, words in templates]
        keys = [[b" %s " % b" ".join(WORD.findall(p.encode())) for p in t.keys] for t, _ in templates]
        slack = [0 if k < n_phrases else max(2, len(words) // 5) for k, (_, words) in enumerate(templates)]
        # A text without the rarest words of every template can't hold enough of one.
        rare = frozenset(w for words in distinct for w in words[:anchors])

        def aligned(k: int, words: list[bytes], at: int) -> tuple[int, float] | None:
            """Where a notice stands near a place, and how much of it."""
            wanted, first = templates[k][1], max(0, at - slack[k])
            here = words[first : at + len(wanted) + slack[k]]
            blocks = [b for b in SequenceMatcher(None, wanted, here, autojunk=False).get_matching_blocks() if b.size]
            share = sum(rarity[w] for b in blocks for w in wanted[b.a : b.a + b.size]) / weight[k]
            if share < similarity or not all(key in b" %s " % b" ".join(here) for key in keys[k]):
                return None
            return first + blocks[0].b, min(share, 1.0)

        def scan(text: str) -> tuple:
            words = WORD.findall(text.encode("utf-8", "surrogatepass").lower())
            held = set(words)
            if rare.isdisjoint(held):
                return len(words), 0, None, None, "", "", 0.0, []
            anchor_of: dict[bytes, set[int]] = defaultdict(set)
            for k, own in enumerate(distinct):
                there = [w for w in own if w in held]
                if len(there) == len(own) or k >= n_phrases and sum(map(rarity.get, there)) >= similarity * sum(map(rarity.get, own)):
                    for word in there[: 1 if k < n_phrases else anchors]:
                        anchor_of[word].add(k)
            starts = defaultdict(list)
            for at, word in enumerate(words) if anchor_of else ():
                if word in anchor_of:
                    for k, i in index[word]:
                        if k in anchor_of[word]:
                            starts[k].append((at - i, word))
            base, found = [], []
            for k, places in starts.items():
                template, wanted = templates[k]
                if k < n_phrases:
                    base += [(at, template.label) for at, _ in places if at >= 0 and words[at : at + len(wanted)] == wanted]
                    continue
                needed, end = min(anchors, len(distinct[k])) - 1, -1
                places.sort()
                for n, (at, _) in enumerate(places):
                    near = {w for start, w in places[n : n + 4 * anchors] if start <= at + slack[k]}
                    if at + slack[k] > end and len(near) >= needed and (match := aligned(k, words, at)):
                        found.append((template.label, *match))
                        end = match[0] + len(wanted)
            places = [at for at, _ in base]
            named = {label for _, label in base}
            return (
                len(words), len(base), min(places, default=None), max(places, default=None),
                ",".join(sorted(named)), ",".join(sorted(named | {x[0] for x in found})),
                1.0 if base else max((x[2] for x in found), default=0.0), sorted(found, key=lambda x: (x[1], x[0])),
            )

        return scan

    return map_texts(
        docs, [id_col], text_col,
        "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, "
        "score double, notices array<struct<label: string, word: bigint, score: double>>",
        make,
    )


def word_rarity(docs: DataFrame, text_col: str, vocabulary: set[bytes]) -> dict[bytes, float]:
    """Inverse document frequency over all documents of each word of a small vocabulary."""

    def make():
        return lambda text: [
            (w.decode(),) for w in vocabulary.intersection(WORD.findall(text.encode("utf-8", "surrogatepass").lower()))
        ]

    # A marker row per document would cost as much as the words, so documents are counted apart.
    counts = flat_map_texts(docs, [], text_col, "word string", make).groupBy("word").count()
    seen = {r["word"].encode(): r["count"] for r in counts.collect()}  # one row per template word
    total = docs.count()
    return {w: math.log((1 + total) / (1 + seen.get(w, 0))) + 1e-9 for w in vocabulary}
