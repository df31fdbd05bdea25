"""Cleans a corpus for language-model training, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame.  Its result is
written and read back before the next stage begins, so a stage works on all that
the one before it kept and a lost executor never costs finished stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import byte_bpe, decontaminate, exact_dedup, simhash, toxicity
from kestrel.llm.queries import ranks_path, toxicity_model
from kestrel.llm.spans import short_batches, stored
from kestrel.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the toxicity model rejects."""
    short_batches(spark)
    return toxicity.drop_toxic(docs, toxicity_model(spark, sf_dir), threshold=0.7)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    short_batches(spark)
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    short_batches(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more repeats benchmark passages."""
    short_batches(spark)
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document left, checked by decoding them."""
    short_batches(spark)
    # Fewer remembered words than usual: workers may still hold memory of the stages before.
    coded = docs.withColumn("_coded", byte_bpe.round_trip(spark, ranks_path(), remembered=50_000)("text"))
    return coded.select("doc_id", "lang", "source", F.expr("length(_coded.tokens) div 4").alias("n_tokens"), "_coded.tokens",
                        (F.col("_coded.decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_copies),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
