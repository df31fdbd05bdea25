"""Tables with further columns, some named like those that the operators add or use inside, and empty tables."""

import os
from functools import cache

import pytest
from pyspark.sql import functions as F

from kestrel.llm import (byte_bpe, chat, collocations, decontaminate, exact_dedup, fertility, main_text, repeats, secret_scan, sharding,
                         simhash, toxicity)

NAMES = """row id key host page blocks marked starts main_text item items benchmark found size bin digest part shard slot print component
    fingerprint kept copies repeats spans secrets owner live turns formatted loss tokens n_tokens score features label quality lang_class
    size_class n total parts run n_words _row _key _found _page _digest _owner _spans _dense _features _raw _score""".split()
TEXTS = ["one two three four five six seven", "ONE two three four five six seven", "one two  three four five six seven", "", None,
         "password = abcdefghijklm", "x " * 300, "x " * 300]  # the password is made up for the test


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, x, "en", f"s{i}") for i, x in enumerate(TEXTS)],
                                 "doc_id LONG, text STRING, lang STRING, source STRING").coalesce(1)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_of(docs):
    return docs.sparkSession.createDataFrame([(1, "three four five")], "item_id INT, text STRING")


@cache
def model(spark):
    rows = [(i, f"{'bad' if i % 2 else 'good'} w{i} x{i % 7}", i % 2) for i in range(200)]
    fitted = toxicity.fit(spark.createDataFrame(rows, "doc_id INT, text STRING, toxic INT"), trees=1)
    assert isinstance(fitted, toxicity.ToxicityModel)
    return fitted


def pages(docs):
    return docs.withColumn("url", F.lit("https://h.example/")).withColumnRenamed("text", "html")


def chats(docs):
    return docs.withColumn("record", F.to_json(F.struct(F.col("text").alias("prompt"), F.lit("b").alias("response"))))


ADDING = {
    "contamination": (lambda x: decontaminate.mark_contamination(x, benchmark_of(x)), "benchmark"),
    "contamination in blocks": (lambda x: decontaminate.mark_contamination(x, benchmark_of(x), block_bytes=16), "benchmark"),
    "pages": (lambda x: main_text.extract_main_text(pages(x)), "main_text"),
    "tokens": (lambda x: byte_bpe.tokenize(x, tokenizer("byte_bpe_50k.tiktoken")), "tokens"),
    "chats": (lambda x: chat.format_chats(chat.canonical_turns(chats(x))), "formatted"),
    "copies": (exact_dedup.mark_duplicates, "copies"),
    "repeats": (repeats.remove_repeats, "repeats"),
    "toxicity": (lambda x: model(x.sparkSession).score(x), "score"),
    "quality": (lambda x: fertility.judge_quality(x, tokenizer("piece_bpe_32k.model")), "quality"),
}
REPORTING = {
    "shards": sharding.assign_shards,
    "secrets": secret_scan.find_secrets,
    "groups": lambda x: simhash.near_duplicates(x).drop("row"),
    "phrases": lambda x: collocations.collocations(x, least=2),
}
DROPPING = {
    "contaminated": lambda x: decontaminate.drop_contaminated(x, benchmark_of(x)),
    "passages": lambda x: decontaminate.cut_passages(x, benchmark_of(x)),
    "toxic": lambda x: toxicity.drop_toxic(x, model(x.sparkSession)),
    "copies": exact_dedup.drop_duplicates,
    "near copies": simhash.drop_near_duplicates,
}


def wide(docs):
    return docs.select("*", *[F.lit(f"own {x}").alias(x) for x in NAMES])


def rows_of(df) -> list[str]:
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("name", ADDING)
def test_added_columns_replace_those_of_their_name(docs, name):
    add, column = ADDING[name]
    plain, found = add(docs), add(wide(docs))
    assert len(set(found.columns)) == len(found.columns)
    others = [x for x in NAMES if x not in plain.columns]
    rows = found.select("doc_id", column, *others).collect()
    assert sorted(str(x[:2]) for x in rows) == sorted(str(tuple(x)) for x in plain.select("doc_id", column).collect())
    assert all(x[2:] == tuple(f"own {name}" for name in others) for x in rows)
    assert add(wide(docs).limit(0)).count() == 0


@pytest.mark.parametrize("name", REPORTING)
def test_reports_ignore_further_columns(docs, name):
    report = REPORTING[name]
    assert rows_of(report(wide(docs))) == rows_of(report(docs))
    assert report(wide(docs).limit(0)).count() == 0


@pytest.mark.parametrize("name", DROPPING)
def test_rows_that_stay_keep_all_their_columns(docs, name):
    drop = DROPPING[name]
    found = drop(wide(docs))
    assert found.columns == wide(docs).columns
    assert rows_of(found) == rows_of(wide(drop(docs)))
