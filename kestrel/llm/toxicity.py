"""Toxicity scores from gradient-boosted trees over dense text features.

Everything is learned from labelled rows: a lexicon of word stems that toxic
texts use and others don't, trees over a few dense features, and an isotonic
curve that turns tree scores into calibrated probabilities.  Training reads a
bounded sample; scoring reads every row.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.spans import Record, named_back, quoted, renamed, stored

# Pronouns that address the reader, in English, German, French and Spanish.
SECOND_PERSON = ("you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "tu", "toi",
                 "ton", "ta", "tes", "vous", "votre", "vos", "tú", "ti", "usted", "ustedes", "vosotros", "vuestro")
# Characters that stand in for letters in disguised words, and the letters they stand for.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
STEM_LETTERS = (4, 5, 6)

FEATURES = ("lexicon_words", "lexicon_share", "strongest_word", "near_second_person", "second_person_share",
            "capital_share", "punctuation_share", "exclamation_share", "disguised_share", "log_words")

_WORD = re.compile(r"[^\W_]+(?:[@$!*][^\W_]+)*")
_PLAIN = str.maketrans(DISGUISES)
_DENSE = Record(**{name: T.DoubleType() for name in FEATURES})


def plain_word(word: str) -> tuple[str, bool]:
    """A word in lower case with disguises undone, and whether it had any."""
    lower = word.lower()
    if lower.isalpha() or lower.isdecimal():
        return lower, False
    return lower.translate(_PLAIN).replace("*", ""), True


def stems_of(word: str) -> list[str]:
    """A word's lexicon entries: its first letters, marked ``~``, and the whole word."""
    return [word, *(word[:n] + "~" for n in STEM_LETTERS if len(word) > n)]


@F.arrow_udf(T.ArrayType(T.StringType()))
def _entries(texts: pa.Array) -> pa.Array:
    """All different lexicon entries of each text."""
    out = []
    for text in texts.to_pylist():
        words = {plain_word(x)[0] for x in _WORD.findall(text or "")}
        out.append(list({stem for word in words for stem in stems_of(word)}))
    return pa.array(out, pa.list_(pa.string()))


def learn_lexicon(sample: DataFrame, min_texts: int = 3, min_odds: float = 20.0, max_entries: int = 20_000) -> dict[str, float]:
    """Weights (log odds) of entries that mark toxic texts, from columns ``text`` and ``label``.

    An entry counts once for each text.  It is kept when at least ``min_texts``
    toxic texts hold it and its odds in toxic texts are ``min_odds`` times those in others.
    """
    totals = sample.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).first()
    toxic, clean = totals["toxic"] or 0, totals["clean"] or 0
    if not toxic or not clean:
        return {}
    counts = (sample.select("label", F.explode(_entries("text")).alias("entry")).groupBy("entry")
              .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")))
    odds = (F.col("toxic") / toxic) / ((F.col("clean") + 0.5) / clean)
    kept = (counts.filter((F.col("toxic") >= min_texts) & (odds >= min_odds))
            .select("entry", F.log(odds).alias("weight")).orderBy(F.desc("toxic"), "entry").limit(max_entries))
    return {row["entry"]: row["weight"] for row in kept.collect()}


def measure(text: str, lexicon: dict[str, float], addressed: frozenset[str], known: dict[str, tuple[float, bool, bool]],
            reach: int = 5) -> tuple[float, ...]:
    """The dense features of one text; all are zero for an empty one.  ``known`` remembers words between texts."""
    words = _WORD.findall(text)
    if not words:
        return (0.0,) * len(FEATURES)
    hits, you, disguised, strongest = [], [], 0, 0.0
    for at, word in enumerate(words):
        if word not in known:
            plain, masked = plain_word(word)
            known[word] = max(lexicon.get(x, 0.0) for x in stems_of(plain)), masked, plain in addressed
        weight, masked, second = known[word]
        disguised += masked
        if weight:
            hits.append(at)
            strongest = max(strongest, weight)
        if second:
            you.append(at)
    near, i = 0, 0
    for at in hits:
        while i < len(you) and you[i] < at - reach:
            i += 1
        near += i < len(you) and you[i] <= at + reach
    size, count = len(text), len(words)
    letters = sum(map(len, words))
    return (float(len(hits)), len(hits) / count, strongest, float(near), len(you) / count,
            sum(map(str.isupper, words)) / count, (size - letters - text.count(" ")) / size, text.count("!") / size,
            disguised / count, float(count.bit_length()))


def dense_features(text: Column, lexicon: dict[str, float], second_person: tuple[str, ...] = SECOND_PERSON) -> Column:
    """Struct of :data:`FEATURES` for each text; null counts as empty."""
    addressed = frozenset(second_person)

    @F.arrow_udf(_DENSE.type)
    def run(texts: pa.Array) -> pa.Array:
        rows, known = [], {}
        for text in texts:
            rows.append(measure(text.as_py() or "", lexicon, addressed, known))
            if len(known) > 100_000:
                known.clear()
        return _DENSE.array(rows)

    return run(text)


class ToxicityModel:
    """A fitted lexicon, trees and calibration curve."""

    def __init__(self, lexicon: dict[str, float], trees, curve):
        self.lexicon, self.trees, self.curve = lexicon, trees, curve

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Adds ``score``, from 0 to 1, to every row; null counts as an empty text, which is scored too."""
        table, text = renamed(docs, text_column)
        scored = self.curve.transform(_raw_scores(self.trees, table.withColumn("_dense", dense_features(F.col(text), self.lexicon))))
        return named_back(scored.withColumnRenamed("_score", "score"), docs, "score")


class ConstantModel:
    """Scores every text alike, where the labels hold one class only."""

    def __init__(self, rate: float):
        self.rate = rate

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        return docs.withColumn("score", F.lit(self.rate))


def _vectors(rows: DataFrame) -> DataFrame:
    """Features as the vector column that trees read."""
    return rows.withColumn("_features", array_to_vector(F.array(*(F.col(f"_dense.{name}") for name in FEATURES))))


def _raw_scores(trees, rows: DataFrame) -> DataFrame:
    return trees.transform(_vectors(rows)).withColumn("_raw", vector_to_array("_probability")[1])


def training_rows(labelled: DataFrame, label_column: str, text_column: str, id_column: str, max_rows: int) -> DataFrame:
    """(text, label, teaches) of about ``max_rows`` rows at most, chosen by their id and text.

    A text's copies are chosen one by one, but all of them teach or none does.
    """
    rows = labelled.select(quoted(id_column).alias("id"), quoted(text_column).alias("text"),
                           quoted(label_column).cast("int").alias("label")).filter(F.col("label").isin(0, 1))
    wanted = max_rows / max(1, rows.count())
    return (rows.filter(F.pmod(F.xxhash64("id", "text"), F.lit(1 << 20)) < wanted * (1 << 20))
            .select("text", "label", (F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(3)) > 0).alias("teaches")))


def fit(labelled: DataFrame, label_column: str = "toxic", text_column: str = "text", max_rows: int = 20_000,
        trees: int = 10, depth: int = 3, id_column: str = "doc_id") -> ToxicityModel | ConstantModel:
    """Fits a model on about ``max_rows`` labelled rows at most, chosen by their id and text.

    The texts of two thirds of them teach the lexicon and the trees, the rest the
    calibration curve.  Rows whose label is neither 0 nor 1 are left out.
    Without both classes in each part, every score is the share of toxic rows.
    """
    sample = stored(training_rows(labelled, label_column, text_column, id_column, max_rows), "toxicity-sample")
    rates = {x["teaches"]: x["rate"] for x in sample.groupBy("teaches").agg(F.avg("label").alias("rate")).collect()}
    if set(rates) != {True, False} or {0.0, 1.0} & set(rates.values()):
        return ConstantModel(sample.agg(F.avg("label")).first()[0] or 0.0)
    lexicon = learn_lexicon(sample.filter("teaches"))
    measured = stored(sample.select("teaches", F.col("label").cast("double").alias("label"),
                                    dense_features(F.col("text"), lexicon).alias("_dense")), "toxicity-features").coalesce(4)
    booster = GBTClassifier(featuresCol="_features", labelCol="label", predictionCol="_predicted",
                            maxIter=trees, maxDepth=depth, seed=7)
    fitted = booster.setRawPredictionCol("_margin").setProbabilityCol("_probability").fit(_vectors(measured.filter("teaches")))
    curve = IsotonicRegression(featuresCol="_raw", labelCol="label", predictionCol="_score")
    return ToxicityModel(lexicon, fitted, curve.fit(_raw_scores(fitted, measured.filter("not teaches"))))


def drop_toxic(docs: DataFrame, model: ToxicityModel | ConstantModel, threshold: float = 0.7, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``."""
    table, text = renamed(docs, text_column)
    return named_back(model.score(table, text).filter(F.col("score") < threshold), docs)
