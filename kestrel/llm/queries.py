"""The operators applied to stored tables; each job takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import (byte_bpe, collocations, decontaminate, exact_dedup, fertility, main_text, repeats, secret_scan, sharding,
                         simhash, toxicity)
from kestrel.llm.spans import short_batches
from kestrel.sources.tables import read_table

RANKS = "byte_bpe_50k.tiktoken"
PIECES = "piece_bpe_32k.model"


def ranks_path() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def _texts(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    short_batches(spark)
    return read_table(spark, root, name, columns)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and which items they come from."""
    docs = _texts(spark, root, "documents", ["doc_id", "text"])
    marked = decontaminate.mark_contamination(docs, _texts(spark, root, "benchmark"))
    return marked.select("doc_id", "benchmark.n_words", "benchmark.n_hit",
                         F.size("benchmark.items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("benchmark.items", ","), 256).alias("items_sha256"), "benchmark.contaminated")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = main_text.extract_main_text(_texts(spark, root, "pages", ["page_id", "url", "html"]))
    return pages.select("page_id", "url", F.col("main_text").alias("text"),
                        F.length("main_text").cast("long").alias("n_chars"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of near equal size."""
    docs = _texts(spark, root, "documents", ["doc_id", "text"])
    return sharding.assign_shards(docs, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = _texts(spark, root, "documents", ["doc_id", "text"])
    coded = docs.select("doc_id", byte_bpe.round_trip(spark, ranks_path())("text").alias("coded"))
    return coded.select("doc_id", F.expr("length(coded.tokens) div 4").alias("n_tokens"),
                        F.sha2("coded.tokens", 256).alias("ids_sha256"), F.sha2("coded.decoded", 256).alias("decoded_sha256"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document, and whether only one source holds each."""
    docs = _texts(spark, root, "documents", ["doc_id", "text", "source"])
    found = secret_scan.find_secrets(docs)
    base = F.filter("secrets", lambda x: x["kind"].isin([x[0] for x in secret_scan.BASE_KINDS]))
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(secret_scan.listed(base), 256).alias("base_sha256"),
                        secret_scan.listed(F.col("secrets")).alias("spans"),
                        F.size(F.filter("secrets", lambda x: x["live"])).cast("long").alias("n_live"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents stay when texts that differ in white space only are kept once."""
    marked = exact_dedup.mark_duplicates(_texts(spark, root, "documents", ["doc_id", "text"]))
    return marked.select("doc_id", "copies.keep_id", "copies.group_size", "copies.kept",
                         F.lower(F.hex("copies.text_digest")).alias("text_sha256"))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that the corpus repeats."""
    kept = repeats.remove_repeats(_texts(spark, root, "documents", ["doc_id", "text"]), length=400)
    # A cut may begin or end inside a character; what is left of it shows as a replacement sign.
    return kept.select("doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans",
                       F.sha2("repeats.kept", 256).alias("kept_sha256"),
                       F.make_valid_utf8(F.col("repeats.kept").cast("string")).alias("text"))


def held_out() -> Column:
    """Documents whose labels no model may learn from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1


def toxicity_model(spark: SparkSession, root: str) -> toxicity.ToxicityModel | toxicity.ConstantModel:
    """A model fitted on labelled documents that are not held out."""
    labels = _texts(spark, root, "labels", ["doc_id", "toxic"]).filter(~held_out())
    return toxicity.fit(_texts(spark, root, "documents", ["doc_id", "text"]).join(labels, "doc_id"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document."""
    scored = toxicity_model(spark, root).score(_texts(spark, root, "documents", ["doc_id", "text"]))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and the group of near-duplicates that each belongs to."""
    found = simhash.near_duplicates(_texts(spark, root, "documents", ["doc_id", "text"]), shingle_words=3, max_bits=2)
    return found.select(F.col("id").alias("doc_id"), "fingerprint", "component_id")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations.collocations(_texts(spark, root, "documents", ["text", "lang"]), longest=5, least=100, first=2000)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text counts of every document, and whether it reads like others of its language."""
    judged = fertility.judge_quality(_texts(spark, root, "documents", ["doc_id", "text", "lang"]),
                                     os.path.join(os.environ["TOKENIZER_DIR"], PIECES))
    return judged.select("doc_id", *[f"quality.{x}" for x in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "chars_per_token",
        "byte_share", "token_entropy")])
