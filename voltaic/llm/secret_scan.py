"""Secrets in texts: known forms, and strings that a tokenizer finds hard to compress.

Words, names and paths cost a byte-pair vocabulary one token per three or more characters;
random strings cost one per two or fewer.  So a long run of letters and digits with few
characters per token is taken for a key, unless it is a digest or an identifier.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable

import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.llm.texts import map_texts

KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# Greedy runs of 16 or more are the runs of any length that have 16 or more.
HEX = re.compile(r"[0-9a-f]{16,}")
RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

UUID = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.IGNORECASE)
DIGEST_NAME = re.compile(r"(md5|sha-?\d+|digest|checksum|commit|etag|integrity|revision)\W{0,4}$", re.IGNORECASE)
DIGEST = re.compile(r"([0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})", re.IGNORECASE)
# Words and numbers joined by _, -, / or a change of case.
IDENTIFIER = re.compile(r"[_/=+-]*((?:[A-Z]?[a-z]{2,}|[A-Z]{2,}|\d{1,8})(?:[_/=+-]+|(?=[A-Z])|$))+")

PART = re.compile(r"[A-Za-z0-9+]+")

# How the byte-pair vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """A file of the tokenizer folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    ranks_path: str | None = None,
    chars_per_token: float = 2.2,
) -> DataFrame:
    """Every document with the secrets of its whole text.

    Columns: the id, n_assign, n_access, n_hex, base_sha256 (of the spans of these three
    kinds), spans (``kind:start:end`` of all kinds by start, comma-joined) and found, the
    same spans as an array of (kind, start, end).  Positions count characters; end is
    exclusive.  Spans of kind ``random`` are runs of 20 or more characters with at most
    ``chars_per_token`` characters per token that overlap no other span, or such parts of a
    run between the words of a path or name.

    Null and empty texts have no secrets.  Repeated rows give repeated rows; other columns
    are ignored; an empty table gives an empty result.
    """
    scanner = _scanner(docs, ranks_path, chars_per_token)

    def make():
        spans_of = scanner()

        def scan(text: str) -> tuple:
            base, spans = spans_of(text)
            count = [sum(kind == k for k, _, _ in base) for kind in KINDS[:3]]
            return *count, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans), spans

        return scan

    return map_texts(
        docs, [id_col], text_col,
        "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string, "
        "found array<struct<kind: string, start: int, end: int>>",
        make,
    )


def redact_secrets(
    docs: DataFrame, text_col: str = "text", ranks_path: str | None = None, chars_per_token: float = 2.2
) -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``[secret]``, in one pass without a shuffle.

    All rows and columns stay; null texts stay null.
    """
    scanner = _scanner(docs, ranks_path, chars_per_token)

    def make():
        spans_of = scanner()

        def redact(text: str) -> tuple:
            parts, at = [], 0
            for _, start, end in spans_of(text)[1]:
                if start >= at:
                    parts += [text[at:start], "[secret]"]
                at = max(at, end)
            return ("".join(parts) + text[at:],)

        return redact

    # Numbered names, so that no column of the table can clash with those added here.
    names = [f"c{i}" for i in range(len(docs.columns))]
    text = names[docs.columns.index(text_col)]
    plain = docs.toDF(*names).withColumn("had_text", F.col(text).isNotNull())
    clean = map_texts(plain, [*(n for n in names if n != text), "had_text"], text, "clean string", make)
    return clean.withColumn(text, F.expr("if(had_text, clean, null)")).select(*names).toDF(*docs.columns)


def _scanner(docs: DataFrame, ranks_path: str | None, chars_per_token: float) -> Callable:
    """What each task calls for its function from a text to (spans of the known kinds, all spans)."""
    with open(ranks_path or vocabulary_file(), "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary: under 1 MB

    def start():
        encoder = tiktoken.Encoding(
            "ranks", pat_str=SPLIT, special_tokens={},
            mergeable_ranks={base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.value.splitlines())},
        )

        def is_random(text: str, start: int, run: str) -> bool:
            if not re.search(r"\d", run) or not re.search(r"[A-Za-z]", run) or IDENTIFIER.fullmatch(run):
                return False
            if UUID.fullmatch(run) or DIGEST.fullmatch(run) and DIGEST_NAME.search(text[max(0, start - 16) : start]):
                return False
            return len(run) <= chars_per_token * len(encoder.encode_ordinary(run))

        def spans_of(text: str) -> tuple[list, list]:
            base = [("hex", *m.span()) for m in HEX.finditer(text)]
            if ":" in text or "=" in text:
                base += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
            if "AKIA" in text:
                base += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
            more = []
            for m in RUN.finditer(text):
                for spans in ([m.span()], parts_of(m[0], m.start())):
                    found = [
                        ("random", a, b) for a, b in spans
                        if not any(s < b and a < e for _, s, e in base) and is_random(text, a, text[a:b])
                    ]
                    more += found
                    if found:
                        break
            return sorted(base, key=_by_start), sorted(base + more, key=_by_start)

        return spans_of

    return start


def parts_of(run: str, at: int = 0) -> list[tuple[int, int]]:
    """Where a run that begins at ``at`` has 20 or more characters without a word, number or UUID.

    A key may hold separators itself, so neighbouring parts that are no words stay together.
    """
    found, start, end = [], None, 0
    for part in PART.finditer(UUID.sub(lambda m: "-" * len(m[0]), run)):
        if IDENTIFIER.fullmatch(part[0]) or start is not None and part.start() > end + 2:
            found.append((start, end))
            start = None
        if not IDENTIFIER.fullmatch(part[0]):
            start, end = part.start() if start is None else start, part.end()
    return [(at + a, at + b) for a, b in [*found, (start, end)] if a is not None and b - a >= 20]


def _by_start(span: tuple[str, int, int]) -> tuple[int, int]:
    return span[1], KINDS.index(span[0])


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
