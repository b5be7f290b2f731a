"""SentencePiece encoding and decoding by shortest paths through a transducer.

The model is compiled into three parts: the normaliser (a space becomes U+2581, one more
stands first), the pieces, and for characters without a piece their UTF-8 bytes.  Composed
with an input they give a lattice whose arcs are the pieces that stand at each place; the
encoding is its shortest path in the tropical semiring (weights add up, the least wins).

In a unigram model an arc weighs minus its score.  A byte-pair model has no such weights: its
result follows from the order of merges.  There an arc weighs nothing if merging the piece
before it and its own gives just these two pieces back, and infinitely much if not, which
leaves exactly one path, the merged one.
"""

from __future__ import annotations

import os
import re
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.llm.texts import map_texts

SPACE = "▁"
# Weight of a character without a piece in a unigram model.
NO_PIECE = 100.0
# Remembered words and pairs of pieces per task, about 100 bytes each.
REMEMBERED = 500_000


class PieceModel(NamedTuple):
    """What a model file says: normal pieces with id and score, byte ids, and its kind."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: tuple[int, ...]
    merges: bool
    prefix: bool
    unknown: int = 0


def read_model(path: str | None = None) -> PieceModel:
    """Read a SentencePiece file; by default the one in the folder that TOKENIZER_DIR names.

    Models that rewrite characters or drop white space are refused, since their
    normalisation is not compiled here.
    """
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        proto.ParseFromString(f.read())
    rules = proto.normalizer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces:
        raise ValueError("only models that keep characters and white space as they are can be compiled")
    kinds = type(proto.pieces[0])
    pieces = {p.piece: (i, p.score) for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
    byte_ids = tuple(i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE)
    unknown = next(i for i, p in enumerate(proto.pieces) if p.type == kinds.UNKNOWN)
    return PieceModel(pieces, byte_ids, proto.trainer_spec.model_type == 2, rules.add_dummy_prefix, unknown)


class Transducer:
    """A compiled model; remembers the words it has met."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.endings = {p[i:] for p in model.pieces for i in range(len(p))}
        self.bonds = {p[i : i + 2] for p in model.pieces for i in range(len(p) - 1)}
        self.joined: dict[tuple[str, str], bool] = {}
        # No piece goes on after one of these places, so what they part is encoded apart.
        inner = any(SPACE in p.lstrip(SPACE) for p in model.pieces)
        broken = any("\n" in p for p in model.pieces)
        self.parts = None if inner or broken else re.compile(f"{SPACE}+[^{SPACE}\n]*|\n|[^{SPACE}\n]+")
        self.spaced, self.bare = _Memo(self, SPACE), _Memo(self, "")
        self.text_of = {i: p.replace(SPACE, " ").encode() for p, (i, _) in model.pieces.items()}
        self.text_of |= {i: bytes([b]) for b, i in enumerate(model.byte_ids)} | {model.unknown: " ⁇ ".encode()}

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a text; an empty one has none."""
        if not text:
            return np.empty(0, np.int32)
        if self.parts and self.model.prefix and "  " not in text and SPACE not in text and text[0] != " ":
            lines = text.split("\n")
            found = [b"".join(map(self.spaced.__getitem__, lines[0].split(" ")))] if lines[0] else [self.bare[SPACE]]
            for line in lines[1:]:
                first, *rest = line.split(" ")
                found += [self.bare["\n"], self.bare[first], *map(self.spaced.__getitem__, rest)]
            return np.frombuffer(b"".join(found), np.int32)
        normal = (SPACE if self.model.prefix else "") + text.replace(" ", SPACE)
        return np.frombuffer(b"".join(map(self.bare.__getitem__, self.parts.findall(normal) if self.parts else [normal])), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids; bytes that are not UTF-8 become U+FFFD."""
        text = b"".join(map(self.text_of.get, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.model.prefix and text[:1] == " " else text

    def shortest_path(self, word: str) -> bytes:
        """Ids, as packed int32, of the lightest way from the start of ``word`` to its end."""
        pieces, n = self.model.pieces, len(word)
        arc = self._merged_arcs(word) if self.model.merges else self._lightest_arcs(word)
        ids, end = [], n
        while end:
            piece = arc[end]
            known = pieces.get(piece)
            if known:
                ids.append(known[0])
            elif self.model.byte_ids:
                ids += [self.model.byte_ids[b] for b in reversed(piece.encode("utf-8", "replace"))]
            else:
                ids.append(self.model.unknown)
            end -= len(piece)
        return np.array(ids[::-1], np.int32).tobytes()

    def _lightest_arcs(self, word: str) -> list[str]:
        """The last piece of the lightest path to each place of ``word``."""
        pieces, n = self.model.pieces, len(word)
        weight, arc = [0.0] + [np.inf] * n, [""] * (n + 1)
        for end in range(1, n + 1):
            for start in range(end - 1, -1, -1):
                piece = word[start:end]
                known = pieces.get(piece)
                if known is None and start < end - 1:
                    if piece not in self.endings:
                        break
                    continue
                total = weight[start] + (NO_PIECE if known is None else -known[1])
                if total < weight[end]:
                    weight[end], arc[end] = total, piece
        return arc

    def _merged_arcs(self, word: str) -> list[str]:
        """The same where all paths to a place but one weigh infinitely much."""
        pieces, joined, arc = self.model.pieces, self.joined, [""]
        for end in range(1, len(word) + 1):
            start = end - 1
            while True:
                piece = word[start:end]
                if piece in pieces or start == end - 1:
                    pair = arc[start], piece
                    if joined[pair] if pair in joined else self.stay_apart(*pair):
                        break
                start -= 1
            arc.append(piece)
        return arc

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging all characters of both pieces ends with these two pieces."""
        key = (left, right)
        known = self.joined.get(key)
        if known is None:
            if len(self.joined) >= REMEMBERED:
                self.joined.clear()
            known = self.joined[key] = self.merge(left + right) == [p for p in key if p]
        return known

    def merge(self, word: str) -> list[str]:
        """Join the neighbours that make the best-scored piece, the first such ones, until none do."""
        parts, pieces = list(word), self.model.pieces
        while True:
            best, at = -np.inf, -1
            for i in range(len(parts) - 1):
                known = pieces.get(parts[i] + parts[i + 1])
                if known and known[1] > best:
                    best, at = known[1], i
            if at < 0:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]


class _Memo(dict):
    """Encoded words by their text, without the mark that stands before them."""

    def __init__(self, transducer: Transducer, mark: str):
        super().__init__()
        self.transducer, self.mark = transducer, mark

    def __missing__(self, word: str) -> bytes:
        if 1 < len(word) <= 40 and word[-2:] not in self.transducer.bonds:  # such as a comma behind a word
            return self[word[:-1]] + self.transducer.bare[word[-1]]
        if len(self) >= REMEMBERED:
            self.clear()
        found = self.transducer.shortest_path(self.mark + word)
        if len(word) <= 40:
            self[word] = found
        return found


def encode_pieces(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model: PieceModel | None = None
) -> DataFrame:
    """Every document with its piece ids: id, n_pieces, pieces, restored.

    ``restored`` tells whether decoding gives the very same text; U+2581 itself comes back as
    a space.  Null and empty texts have no pieces.  Repeated rows give repeated rows; other
    columns are ignored; an empty table gives an empty result.
    """
    compiled = docs.sparkSession.sparkContext.broadcast(model or read_model())  # a vocabulary: a few MB

    def make():
        transducer = _compiled(compiled)

        def encode(text: str) -> tuple:
            ids = transducer.encode(text)
            return len(ids), ids, transducer.decode(ids) == text

        return encode

    return map_texts(docs, [id_col], text_col, "n_pieces int, pieces array<int>, restored boolean", make)


_READY: dict[int, Transducer] = {}


def _compiled(model: Broadcast) -> Transducer:
    """The worker's transducer; a later task in the same process finds its words remembered."""
    key = hash(frozenset(model.value.pieces.items()))
    if key not in _READY:
        _READY.clear()
        _READY[key] = Transducer(model.value)
    return _READY[key]


def decode_pieces(encoded: DataFrame, id_col: str = "doc_id", pieces_col: str = "pieces", model: PieceModel | None = None) -> DataFrame:
    """(id, text) of every row of piece ids; null ids and unknown ones are left out, so null gives an empty text."""
    vocabulary = Transducer(model or read_model()).text_of
    table = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    prefix = (model or read_model()).prefix

    def make():
        def decode(packed: str) -> tuple:
            text = b"".join(table.value.get(int(i), b"") for i in packed.split()).decode("utf-8", "replace")
            return (text[1:] if prefix and text[:1] == " " else text,)

        return decode

    packed = F.array_join(F.col(pieces_col), " ").alias("_pieces")
    return map_texts(encoded.select(id_col, packed), [id_col], "_pieces", "text string", make)
