"""Caller-function extension points against built-in equivalents."""

import pandas as pd
from pyspark.sql import functions as F

from kestrel.operators import custom, words
from kestrel.plans.extensions import map_with_setup
from kestrel.sources.tables import read_table
from oracle import data_dir


def test_flat_map_matches_builtin_tokenizer(spark):
    lines = read_table(spark, data_dir("odd"), "word_lines", ["line_id", "line"])

    def split_line(rec):
        # The same rule as the built-in tokenizer, written row by row.
        line = rec["line"]
        if line and not line.strip(" "):
            return
        pieces = line.rstrip(" ").split(" ") if line else [""]
        for pos, piece in enumerate(pieces, start=1):
            yield {"line_id": rec["line_id"], "pos": pos, "token": piece}

    got = custom.flat_map(lines, split_line, "line_id BIGINT, pos INT, token STRING")
    want = words.tokenize(lines, "line", ["line_id"])
    assert sorted(got.collect()) == sorted(want.collect())


def test_map_column_with_a_pandas_function(spark):
    df = spark.createDataFrame([(1, 20.0), (2, None), (3, -999.0)], "seq BIGINT, temperature DOUBLE")

    def to_fahrenheit(s: pd.Series) -> pd.Series:
        return s * 9.0 / 5.0 + 32.0

    out = custom.map_column(df, "temperature", to_fahrenheit, "double", name="fahrenheit")
    got = {r.seq: r.fahrenheit for r in out.collect()}
    assert got[1] == 68.0 and got[2] is None and abs(got[3] - (-1766.2)) < 1e-9


def test_map_with_setup_sees_task_index_and_renders_every_row(spark):
    out = map_with_setup(spark, data_dir("sf0.001"))
    valid = read_table(spark, data_dir("sf0.001"), "readings", ["temperature"]) \
        .where("temperature IS NOT NULL AND NOT isnan(temperature)").count()
    assert out.count() == valid
    assert out.where(~F.col("text").startswith("SensorReading(")).count() == 0
    assert out.select("task_index").distinct().count() >= 1


def test_fold_gives_one_answer_for_any_reducer(spark):
    rows = [(key, seq, float(seq * 7 % 11)) for key in ("a", "b") for seq in range(50)]
    df = spark.createDataFrame(rows, "id STRING, seq BIGINT, value DOUBLE").repartition(5)

    def smooth(acc: dict, row: dict) -> dict:  # not associative
        return {"value": 0.5 * acc["value"] + 0.5 * row["value"]}

    want = {}
    for key, _, value in rows:
        want[key] = value if key not in want else 0.5 * want[key] + 0.5 * value
    for block_rows in (3, 1000):
        out = custom.fold_by_key(df, ["id"], "seq", ["value"], smooth, "id STRING, value DOUBLE", block_rows=block_rows)
        assert {r.id: r.value for r in out.collect()} == want
