"""Byte-level byte-pair encoding of texts into packed token ids, and back.

Merging pairs step by step costs quadratic time on long pieces.  Here a
trie over the vocabulary (bytes mapped to Latin-1 characters, as the
Aho-Corasick library takes them) finds the longest token at a byte, and the encoder
walks the piece from the left: it takes the longest token that may follow the
one before, tries shorter tokens otherwise, and steps back when none fits.
Two tokens may stand side by side if merging their joined bytes gives exactly
these two; each pair is worked out once and remembered.  A sequence in which
every neighbouring pair may stand is the one that merging produces, and each
position is given up at most once, so the walk is linear.
"""

from __future__ import annotations

import base64
import os
import re
import sys
from array import array
from collections.abc import Callable

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.spans import Record

# Contractions, then runs of letters, digits or other signs with one leading space, then white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED_WORDS = 600_000  # encoded words that a worker keeps, at about 200 bytes each; others are encoded anew
REMEMBERED_PAIRS = 1_000_000

_ROUND_TRIP = Record(tokens=T.BinaryType(), decoded=T.BinaryType())


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a Base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


def compile_pattern(pattern: str) -> re.Pattern:
    r"""The split pattern for Python's faster engine: ``\p{..}``, ``\s`` and ``\S`` become character ranges."""
    import regex

    everything = "".join(map(chr, (*range(0xD800), *range(0xE000, sys.maxunicode + 1))))
    ranges: dict[str, str] = {}

    def expand(match: re.Match) -> str:
        sign = match[0]
        if sign in "[]":
            expand.inside = sign == "["
            return sign
        name = r"\s" if sign == r"\S" else sign
        if name not in ranges:
            runs = [x.span() for x in regex.finditer(rf"{name}+", everything)]
            ranges[name] = "".join(f"{re.escape(everything[a])}-{re.escape(everything[b - 1])}" for a, b in runs)
        if expand.inside:
            return ranges[name]
        return f"[^{ranges[name]}]" if sign == r"\S" else f"[{ranges[name]}]"

    expand.inside = False
    return re.compile(re.sub(r"\\p\{\w+\}|\\[sS]|(?<!\\)[\[\]]", expand, pattern))


def token_table(ranks: dict[bytes, int]) -> list[bytes]:
    """Token bytes by id; unused ids have none."""
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def decoded(packed: bytes, tokens: list[bytes]) -> bytes:
    """The text's bytes from packed ids."""
    return b"".join(map(tokens.__getitem__, memoryview(packed).cast("I").tolist()))


class Inseparable(Exception):
    """A text whose white space forms pieces across single spaces."""


class Remembered(dict):
    """Packed ids by string; a missing string is encoded and kept while there is room."""

    def __init__(self, encode: Callable[[str], bytes], room: int):
        super().__init__()
        self.encode, self.room = encode, room

    def __missing__(self, piece: str) -> bytes:
        packed = self.encode(piece)
        if len(piece) <= 64 and piece[-1:] not in (".", ","):  # those are quickly joined from their parts
            if len(self) >= self.room:
                self.clear()
            self[piece] = packed
        return packed


class Encoder:
    """Encodes texts by the ranks of a vocabulary, each match of the split pattern separately."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, remembered: int = REMEMBERED_WORDS):
        self.ranks = ranks
        self.split = compile_pattern(pattern).findall
        self.tokens = token_table(ranks)
        self.sizes = [len(x) for x in self.tokens]
        self.shorter = [next((ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in ranks), None)
                        for token in self.tokens]
        self.fits: dict[int, int] = {}
        self.trie = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.trie.add_word(token.decode("latin-1"), rank)
        self.by_text = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.longest = max(self.sizes)
        self.words = Remembered(self.spaced, remembered)
        self.starts, self.known = Remembered(self.pieces, 1000), Remembered(self.piece, remembered // 4)
        self.by_space = pattern == SPLIT_PATTERN

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids.

        A piece of the usual pattern holds a single space only at its start,
        so such a text is encoded word by word and repeated words are looked up.
        """
        if self.by_space:
            first, *rest = text.split(" ")
            try:
                return self.starts[first] + b"".join(map(self.words.__getitem__, rest))
            except Inseparable:
                pass
        return self.pieces(text)

    def spaced(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise Inseparable
        if word.isalpha():  # one piece
            return self.piece(" " + word)
        if word[-1] in ".," and word[:-1].isalpha():
            return self.words[word[:-1]] + self.known[word[-1]]
        return self.pieces(" " + word)

    def pieces(self, text: str) -> bytes:
        return b"".join(map(self.known.__getitem__, self.split(text)))

    def piece(self, piece: str) -> bytes:
        data = piece.encode()
        rank = self.ranks.get(data)
        return array("I", self.walk(data) if rank is None else (rank,)).tobytes()

    def merged(self, data: bytes) -> list[int]:
        """Ids by merging the pair of lowest rank, leftmost first, until none is left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        rank = self.ranks.get
        while len(parts) > 1:
            pairs = [rank(a + b, 1 << 62) for a, b in zip(parts, parts[1:], strict=False)]
            lowest = min(pairs)
            if lowest == 1 << 62:
                break
            at = pairs.index(lowest)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[x] for x in parts]

    def next_fit(self, left: int, token: int) -> int:
        """The token, or else its longest start, that may follow ``left``; -1 if none may.

        Two tokens may stand side by side when merging their joined bytes gives the two again.
        """
        if len(self.fits) >= REMEMBERED_PAIRS:
            self.fits.clear()
        fit: int | None = token
        while fit is not None and self.merged(self.tokens[left] + self.tokens[fit]) != [left, fit]:
            fit = self.shorter[fit]
        self.fits[left << 32 | token] = found = -1 if fit is None else fit
        return found

    def match(self, text: str, at: int) -> int | None:
        """The longest token at a position: the deepest path in the trie, cut back to a token."""
        ranks = self.by_text
        text = text[at:at + self.longest]
        text = text[:self.trie.longest_prefix(text)]
        while text and text not in ranks:
            text = text[:-1]
        return ranks.get(text)

    def walk(self, data: bytes) -> list[int]:
        """Ids of one piece by longest matches with steps back."""
        size, sizes, fits = len(data), self.sizes, self.fits
        text = data.decode("latin-1")
        hopeful = [True] * (size + 1)
        ids: list[int] = []
        at, token, left = 0, self.match(text, 0), -1
        while at < size:
            while token is not None:
                if left >= 0:
                    fit = fits.get(left << 32 | token)
                    token = self.next_fit(left, token) if fit is None else fit
                    if token < 0:
                        token = None
                        break
                if hopeful[at + sizes[token]]:
                    break
                token = self.shorter[token]
            if token is not None:
                ids.append(token)
                at += sizes[token]
                left, token = token, self.match(text, at) if at < size else None
            elif ids:
                hopeful[at] = False
                token = ids.pop()
                at -= sizes[token]
                left = ids[-1] if ids else -1
            else:
                raise ValueError("the vocabulary lacks some single bytes")
        return ids


_encoders: dict[tuple[bytes, str, int], Encoder] = {}


def _encoder(ranks: bytes, pattern: str, remembered: int) -> Encoder:
    """The encoder of a rank file's contents, made once in each Python worker."""
    key = ranks, pattern, remembered
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(parse_ranks(ranks), pattern, remembered)
    return _encoders[key]


_tokens: dict[bytes, list[bytes]] = {}


def _token_table(ranks: bytes) -> list[bytes]:
    """Token bytes by id, made once in each Python worker."""
    if ranks not in _tokens:
        _tokens.clear()
        _tokens[ranks] = token_table(parse_ranks(ranks))
    return _tokens[ranks]


def _shared_ranks(spark: SparkSession, ranks_path: str) -> Broadcast:
    """The rank file, read on the driver; its size is the vocabulary's, under 10 MB."""
    if os.path.getsize(ranks_path) > 10_000_000:
        raise ValueError(f"{ranks_path} is too large for a rank file")
    with open(ranks_path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def codec(spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN) -> tuple[Callable, Callable]:
    """Column functions (encode, decode) for a vocabulary's rank file.

    ``encode`` turns a text into binary token ids, little-endian unsigned
    32-bit integers; ``decode`` turns those into the bytes of the text.  Null
    counts as an empty text.  Special tokens are ordinary text.  Where both are
    needed for the same text, :func:`round_trip` encodes it only once.
    """
    shared = _shared_ranks(spark, ranks_path)

    @F.arrow_udf(T.BinaryType())
    def encode(texts: pa.Array) -> pa.Array:
        encoder = _encoder(shared.value, pattern, REMEMBERED_WORDS)
        return pa.array([encoder.encode(x.as_py() or "") for x in texts], pa.binary())

    @F.arrow_udf(T.BinaryType())
    def decode(packed: pa.Array) -> pa.Array:
        tokens = _token_table(shared.value)
        return pa.array([decoded(x.as_py() or b"", tokens) for x in packed], pa.binary())

    return encode, decode


def round_trip(spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN,
               remembered: int = REMEMBERED_WORDS) -> Callable:
    """A column function from a text to a struct of its ``tokens`` and the bytes ``decoded`` from them.

    Tokens are as those of :func:`codec`.  Each Python worker remembers up to
    ``remembered`` encoded words; fewer take less memory and more time.
    """
    shared = _shared_ranks(spark, ranks_path)

    @F.arrow_udf(_ROUND_TRIP.type)
    def run(texts: pa.Array) -> pa.Array:
        encoder = _encoder(shared.value, pattern, remembered)
        packed = [encoder.encode(x.as_py() or "") for x in texts]
        return _ROUND_TRIP.array([(x, decoded(x, encoder.tokens)) for x in packed])

    return run


def tokenize(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, text_column: str = "text") -> DataFrame:
    """Adds ``tokens`` (binary ids of the text) and ``n_tokens`` to every row."""
    encode, _ = codec(docs.sparkSession, ranks_path, pattern)
    return docs.withColumn("tokens", encode(text_column)).withColumn("n_tokens", F.expr("length(tokens) div 4"))
