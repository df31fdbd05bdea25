"""Quality rules: plain text counts, and how a public vocabulary takes the text.

Ordinary prose of a language gives a vocabulary's tokens a steady length and
variety.  Three measures show where a text departs from it: characters per token
(fertility), the share of tokens that stand for single bytes because the vocabulary
has no piece for them, and the entropy of the tokens.  Texts of one language and
one size class are held against each other: the band of each measure reaches from
the quartiles outwards, and a text outside any band is rejected.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.spans import Record, quoted, stored

SYMBOLS = b"#*$%&|<>"
WHITE = b" \t\n\x0b\x0c\r"
REMEMBERED_WORDS = 200_000
BROADCAST_BANDS = 100_000
MEASURES = {"chars_per_token": 0.1, "byte_share": 0.02, "token_entropy": 0.1}  # and the least width of a band beside the quartiles

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens")
_MEASURED = Record(**{x: T.LongType() for x in _COUNTS}, **{x: T.DoubleType() for x in MEASURES})


class _Pieces(dict):
    """Token ids of words, each encoded by itself."""

    def __init__(self, model: bytes):
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.single_byte = np.array([self.model.is_byte(i) for i in range(self.model.get_piece_size())])

    def learn(self, texts: list[list[bytes]]) -> None:
        """Encodes the words of these texts that are not remembered; forgets all others when there are too many."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        new = list(set(chain.from_iterable(texts)) - self.keys())
        self.update(zip(new, map(tuple, self.model.encode([x.decode() for x in new], num_threads=1)), strict=True))


@lru_cache(1)
def _pieces(model: bytes) -> _Pieces:
    return _Pieces(model)


def repeated_words(words: list[bytes]) -> int:
    """Number of words in windows of 8 words that occur twice or more."""
    if len(words) < 8:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(len(words) - 7, np.uint64)
    for at in range(8):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + codes[at:at + len(windows)]
    windows.sort()
    if not (windows[1:] == windows[:-1]).any():  # most texts repeat none; equal hashes are looked at word by word
        return 0
    seen: dict[bytes, int] = {}
    ranks = np.array([seen.setdefault(x, len(seen)) for x in words])
    for step in (1, 2, 4):  # ranks of windows of 2, 4 and 8 words
        _, ranks, counts = np.unique(ranks[:-step] * (int(ranks.max()) + 1) + ranks[step:], return_inverse=True, return_counts=True)
        if len(counts) == len(ranks):
            return 0
    edges = np.zeros(len(words) + 1, np.int64)
    again = np.flatnonzero(counts[ranks] > 1)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + 8, -1)
    return int((np.cumsum(edges) > 0).sum())


def measure_text(text: str, data: bytes, words: list[bytes], pieces: _Pieces) -> tuple:
    lines = [x for x in data.split(b"\n") if x.strip()]
    counts = (len(words), len(text) - len(data) + len(data.translate(None, WHITE)), len(data) - len(data.translate(None, SYMBOLS)),
              len(lines) - len(set(lines)), repeated_words(words))
    tokens = Counter(chain.from_iterable(map(pieces.__getitem__, words)))
    total = sum(tokens.values())
    if not total:
        return (*counts, 0, 0.0, 0.0, 0.0)
    ids, often = (np.fromiter(x, np.int64, len(tokens)) for x in (tokens.keys(), tokens.values()))
    entropy = math.log2(total) - float((often * np.log2(often)).sum()) / total
    return (*counts, total, counts[1] / total, float(often[pieces.single_byte[ids]].sum()) / total, entropy)


def measure_texts(texts: list[str], pieces: _Pieces) -> list[tuple]:
    coded = [x.encode() for x in texts]
    words = [x.split() for x in coded]
    pieces.learn(words)
    return [measure_text(*x, pieces) for x in zip(texts, coded, words, strict=True)]


def measure(spark: SparkSession, model_path: str):
    """A column function from a text to its counts and measures; null counts as a text without words."""
    with open(model_path, "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf(_MEASURED.type)
    def run(texts: pa.Array) -> pa.Array:
        return _MEASURED.array(measure_texts([x.as_py() or "" for x in texts], _pieces(shared.value)))

    return run


def bands(measured: DataFrame, reach: float = 3.0, least_texts: int = 100) -> DataFrame:
    """(lang, size_class, low_.., high_..): the band of each measure, for classes of ``least_texts`` different texts.

    ``measured`` has lang, size_class and the measures.  Texts with equal measures
    count once, so copies do not narrow a band.  A band reaches ``reach`` times the
    distance of the quartiles beyond them, and no less than ``MEASURES`` says (a
    share of the median; for the byte share, of all tokens).
    """
    columns = []
    for name, least in MEASURES.items():
        quartile = F.percentile_approx(name, [0.25, 0.5, 0.75], 10_000)
        slack = F.greatest(F.lit(reach) * (quartile[2] - quartile[0]), least * (F.lit(1.0) if name == "byte_share" else quartile[1]))
        columns += [(quartile[0] - slack).alias(f"low_{name}"), (quartile[2] + slack).alias(f"high_{name}")]
    different = measured.select("lang", "size_class", *MEASURES).distinct()
    return different.groupBy("lang", "size_class").agg(F.count("*").alias("texts"), *columns).filter(
        F.col("texts") >= least_texts).drop("texts")


def judge_quality(docs: DataFrame, model_path: str, text_column: str = "text", lang_column: str = "lang", least_words: int = 20,
                  repeated_percent: int = 30, reach: float = 3.0, least_texts: int = 100) -> DataFrame:
    """Every row of ``docs`` with struct ``quality`` in place of its text and of any column of that name.

    Words stand between ASCII white space.  ``base_failed`` marks texts with fewer
    than ``least_words`` words, or with more than ``repeated_percent`` percent of
    their words in 8-word windows that the text repeats.  ``kept`` is false for
    these and for texts outside a band (see :func:`bands`) of their language and of
    texts with about as many tokens.  A null language is one of its own.  Null and
    empty texts fail; classes with few texts reject none.
    """
    others = [x for x in docs.columns if x not in (text_column, "quality")]
    measured = stored(docs.select(
        F.struct(*map(quoted, others)).alias("row"), F.coalesce(quoted(lang_column), F.lit("und")).alias("lang"),
        measure(docs.sparkSession, model_path)(quoted(text_column)).alias("found")).withColumn(
        "size_class", F.floor(F.log2(F.col("found.n_tokens") + 1)).cast("int")), "text-measures")
    failed = (F.col("found.n_words") < least_words) | (F.col("found.n_repeat_words") * 100 > F.col("found.n_words") * repeated_percent)
    limits = stored(bands(measured.filter(~failed).select("lang", "size_class", "found.*"), reach, least_texts), "quality-bands")
    if limits.count() <= BROADCAST_BANDS:
        limits = F.broadcast(limits)
    inside = F.lit(True)
    for name in MEASURES:
        inside &= F.coalesce(F.col(f"found.{name}").between(F.col(f"low_{name}"), F.col(f"high_{name}")), F.lit(True))
    return measured.join(limits, ["lang", "size_class"], "left").select(
        "row.*", F.struct("found.*", failed.alias("base_failed"), (~failed & inside).alias("kept")).alias("quality"))
