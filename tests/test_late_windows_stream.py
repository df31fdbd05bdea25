"""Late windows on a stream: a stopped and restarted query emits what the batch form does."""

import os

from pyspark.sql import functions as F

from kestrel.plans import sensors
from kestrel.streaming import jobs
from kestrel.streaming.emissions import emission_batches, emitted_windows
from oracle import _norm, data_dir
from streaming_helpers import arrive, split_table, stream_of

SHAPE = {"order": "seq", "key": "id", "ts": "ts", "value": "temperature", "size": 15, "delay": 3}


def _rows(df, columns):
    return sorted((tuple(_norm(x) for x in r) for r in df.select(*columns).collect()), key=repr)


def test_first_results_and_revisions_after_a_restart(spark, tmp_path):
    root = data_dir("sf0.001")
    parts = split_table(spark, root, "readings", "seq", 4, str(tmp_path / "parts"))
    inbox, out = str(tmp_path / "in"), str(tmp_path / "out")
    write = emission_batches(out, **SHAPE, lateness=60, run_id="one")
    for some in (parts[:2], parts[2:]):  # the second query resumes from the first one's checkpoint
        arrive(some, inbox)
        valid = stream_of(spark, "readings", inbox).where("temperature IS NOT NULL AND NOT isnan(temperature)")
        jobs.start_batches(valid, write, str(tmp_path / "ck")).awaitTermination(300)
    columns = ["id", "window_start", "emit_seq", "min_temperature", "last_ts"]
    want = sensors.window_allowed_lateness(spark, root)
    assert _rows(emitted_windows(spark, out, "one", **SHAPE, flush=True), columns) == _rows(want, columns)
    assert _rows(emitted_windows(spark, out, "one", **SHAPE), columns) == _rows(want.where("emit_seq IS NOT NULL"), columns)


def test_a_replayed_batch_changes_nothing(spark, tmp_path):
    write = emission_batches(str(tmp_path), **SHAPE, lateness=60, run_id="x")
    rows = [(1, "a", 100, 20.0), (2, "a", 103, 30.0), (3, "a", 110, 18.0), (4, "a", 102, 15.0), (5, "b", 170, 31.0), (6, "a", 99, 5.0),
            (7, "a", 101, 9.0)]
    frame = lambda some: spark.createDataFrame(some, "seq LONG, id STRING, ts LONG, temperature DOUBLE")
    for batch_id, some in ((0, rows[:2]), (1, rows[2:4]), (1, rows[2:4]), (2, rows[4:]), (3, [])):
        write(frame(some), batch_id)
    got = emitted_windows(spark, str(tmp_path), "x", **SHAPE, flush=True)
    assert _rows(got, got.columns) == _rows(frame([]).select("id", "ts", "seq", "temperature", "ts").union(spark.createDataFrame(
        [("a", 90, 3, 20.0, 103), ("a", 90, 4, 15.0, 102), ("a", 105, 5, 18.0, 110), ("b", 165, None, 31.0, 170)],
        "id STRING, w LONG, e LONG, m DOUBLE, t LONG")).toDF(*got.columns), got.columns)
    late = spark.read.parquet(str(tmp_path / "late")).where(F.col("run") == "rx")
    assert sorted(x.seq for x in late.collect()) == [6, 7]
