"""Streaming forms: replayed in several micro-batches they equal the batch jobs, and resume after a stop."""

import os

import pytest
from pyspark.sql import functions as F

from kestrel.plans import lines, sensors, text
from kestrel.plans.inputs import lines_to_readings
from kestrel.streaming import jobs
from oracle import _norm, data_dir
from streaming_helpers import arrive, split_table, stream_of

SCALE = "sf0.001"


def _rows(df, cols):
    return sorted(tuple(_norm(x) for x in r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def work(tmp_path_factory):
    return str(tmp_path_factory.mktemp("streams"))


def _replay(spark, work, table, order, parts=3):
    prepared = os.path.join(work, f"{table}-parts")
    if not os.path.exists(prepared):
        split_table(spark, data_dir(SCALE), table, order, parts, prepared)
    return sorted(os.path.join(prepared, p) for p in os.listdir(prepared))


def test_running_word_count_resumes_after_stop(spark, work):
    jobs.enable_state_store(spark)
    parts = _replay(spark, work, "word_lines", "line_id")
    inbox, out, ck = (os.path.join(work, d) for d in ("wc-in", "wc-out", "wc-ck"))
    arrive(parts[:2], inbox)
    q = jobs.start(jobs.running_word_count_stream(stream_of(spark, "word_lines", inbox)), "parquet", ck, path=out)
    q.awaitTermination(300)
    arrive(parts[2:], inbox)  # more files arrive while the query is stopped
    q = jobs.start(jobs.running_word_count_stream(stream_of(spark, "word_lines", inbox)), "parquet", ck, path=out)
    q.awaitTermination(300)
    cols = ["line_id", "pos", "word", "n"]
    assert _rows(spark.read.parquet(out), cols) == _rows(text.word_count_running(spark, data_dir(SCALE)), cols)


def test_jump_alert_stream_matches_batch(spark, work):
    jobs.enable_state_store(spark)
    parts = _replay(spark, work, "sensor_lines", "line_id")
    inbox, out, ck = (os.path.join(work, d) for d in ("ja-in", "ja-out", "ja-ck"))
    arrive(parts, inbox)
    readings = lines_to_readings(stream_of(spark, "sensor_lines", inbox))
    q = jobs.start(jobs.jump_alert_stream(readings, "id", "line_id", "temperature", 10.0), "parquet", ck, path=out)
    q.awaitTermination(300)
    cols = ["line_id", "id", "prev_temperature", "temperature"]
    assert _rows(spark.read.parquet(out), cols) == _rows(lines.jump_alert(spark, data_dir(SCALE)), cols)


def test_rise_alert_stream_matches_batch(spark, work):
    jobs.enable_state_store(spark)
    parts = _replay(spark, work, "sensor_lines", "line_id")
    inbox, out, ck = (os.path.join(work, d) for d in ("ra-in", "ra-out", "ra-ck"))
    arrive(parts, inbox)
    readings = lines_to_readings(stream_of(spark, "sensor_lines", inbox), ["arrived_at"])
    q = jobs.start(jobs.rise_alert_stream(readings, "id", "line_id", "temperature", "arrived_at", 10),
                   "parquet", ck, path=out)
    q.awaitTermination(300)
    cols = ["id", "fired_at", "interval_s"]
    assert _rows(spark.read.parquet(out), cols) == _rows(lines.rise_alert(spark, data_dir(SCALE)), cols)


def test_group_count_update_mode_final_state(spark, work):
    parts = _replay(spark, work, "readings", "seq")
    inbox, ck = (os.path.join(work, d) for d in ("gc-in", "gc-ck"))
    arrive(parts, inbox)
    q = jobs.start(jobs.group_count_stream(stream_of(spark, "readings", inbox)), "memory", ck, mode="update",
                   query_name="group_count_updates")
    q.awaitTermination(300)
    updates = spark.table("group_count_updates")
    final = updates.groupBy("id").agg(F.max("cnt").alias("cnt"))
    assert updates.count() >= final.count()
    assert _rows(final, ["id", "cnt"]) == _rows(sensors.group_count(spark, data_dir(SCALE)), ["id", "cnt"])


def test_lateness_batches_match_batch_job(spark, work):
    parts = _replay(spark, work, "sensor_lines", "line_id")
    inbox, out, ck = (os.path.join(work, d) for d in ("wl-in", "wl-out", "wl-ck"))
    arrive(parts, inbox)
    readings = lines_to_readings(stream_of(spark, "sensor_lines", inbox))
    fn = jobs.lateness_batches(out, "line_id", "id", "ts", "temperature", 15, 3, 60, run_id="first")
    jobs.start_batches(readings, fn, ck).awaitTermination(300)
    # Replaying the last micro-batch, as after a restart, leaves the results unchanged.
    fn(lines_to_readings(spark.read.parquet(parts[-1])), len(parts) - 1)
    final, late = jobs.lateness_results(spark, out, "id", 15)
    root = data_dir(SCALE)
    win_cols = ["id", "window_start", "window_end", "min_temperature", "last_ts"]
    assert _rows(final, win_cols) == _rows(lines.window_lateness(spark, root), win_cols)
    late_cols = ["line_id", "id", "ts", "temperature", "window_start", "wm"]
    assert _rows(late, late_cols) == _rows(lines.late_rows(spark, root), late_cols)
