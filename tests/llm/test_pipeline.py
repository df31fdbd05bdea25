"""Each stage of the corpus pipeline on its own: what it drops, what it keeps, and odd rows."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from oracle import data_dir

STAGES = dict(corpus_pipeline.STAGES)
COLUMNS = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"


@pytest.fixture(scope="module")
def docs(spark):
    random.seed(4)
    prose = lambda n: " ".join(random.choice("one two three four five six seven eight nine ten".split()) for _ in range(n))
    item = spark.read.parquet(f"{data_dir('sf0.001')}/benchmark.parquet").filter("length(text) > 80").orderBy("item_id").first().text
    first = prose(300)
    texts = [first, first.replace(" ", "\n"), prose(200), f"{prose(20)} {item} {prose(20)}", None, "", "short"]
    rows = [(i, x, None, "s", None) for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def kept(spark, stage, docs):
    left = STAGES[stage](spark, docs, data_dir("sf0.001"))
    assert left.columns == docs.columns
    return {x.doc_id for x in left.collect()}


def test_one_document_of_each_text_stays(spark, docs):
    assert kept(spark, "exact dedup", docs) == {0, 2, 3, 4, 6}


def test_one_document_of_each_group_stays(spark, docs):
    left = kept(spark, "near dedup", docs)
    assert len(left & {0, 1}) == 1 and len(left & {4, 5}) == 1 and {2, 3, 6} <= left


def test_benchmark_passages_go(spark, docs):
    assert kept(spark, "decontamination", docs) == {0, 1, 2, 4, 5, 6}


def test_every_text_is_encoded(spark, docs):
    coded = {x.doc_id: x for x in STAGES["tokens"](spark, docs, data_dir("sf0.001")).collect()}
    assert all(x.round_trip for x in coded.values()) and len(coded) == 7
    assert coded[4].n_tokens == coded[5].n_tokens == 0 < coded[6].n_tokens


def test_toxic_documents_go_and_others_stay(spark):
    root = data_dir("sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    left = STAGES["toxicity"](spark, docs, root).select("doc_id", F.lit(1).alias("left"))
    labels = spark.read.parquet(f"{root}/labels.parquet").filter("toxic IS NOT NULL")
    share = {x.toxic: x.share for x in labels.join(left, "doc_id", "left").groupBy("toxic").agg(
        F.avg(F.coalesce("left", F.lit(0))).alias("share")).collect()}
    assert share[0] > 0.98 and share[1] < 0.5


@pytest.mark.parametrize("stage", [x for x in STAGES if x != "toxicity"])
def test_an_empty_table_gives_no_rows(spark, docs, stage):
    assert STAGES[stage](spark, docs.limit(0), data_dir("sf0.001")).count() == 0
