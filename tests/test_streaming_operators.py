"""The same operator calls on a streaming frame: results equal the batch form after all micro-batches."""

import os

import pytest
from pyspark.sql import functions as F

from kestrel.operators import alerts, keyed, running, words
from kestrel.plans import lines, sensors, text
from kestrel.plans.inputs import lines_to_readings
from oracle import _norm, data_dir
from streaming_helpers import arrive, split_table, stream_of

SCALE = "sf0.001"


def _rows(df, cols):
    return sorted(tuple(_norm(x) for x in r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def replay(spark, tmp_path_factory):
    work = str(tmp_path_factory.mktemp("ops"))
    made = {}

    def inbox(table, order):
        if table not in made:
            parts = split_table(spark, data_dir(SCALE), table, order, 3, os.path.join(work, table + "-parts"))
            folder = os.path.join(work, table + "-in")
            arrive(parts, folder)
            made[table] = folder
        return stream_of(spark, table, made[table])

    def run(df, name):
        out, ck = os.path.join(work, name + "-out"), os.path.join(work, name + "-ck")
        q = df.writeStream.format("parquet").option("checkpointLocation", ck).trigger(availableNow=True).start(out)
        q.awaitTermination(300)
        return spark.read.parquet(out)

    return inbox, run


def _valid(inbox):
    return inbox("readings", "seq").where("temperature IS NOT NULL AND NOT isnan(temperature)") \
        .select("seq", "id", "ts", "temperature", "ingest_ts")


def test_running_sum_and_extremes(spark, replay):
    inbox, run = replay
    root = data_dir(SCALE)
    s = run(running.running_sum(_valid(inbox), "id", "seq", "temperature", "ts"), "rsum")
    assert _rows(s, ["seq", "id", "ts"]) == _rows(sensors.running_sum(spark, root), ["seq", "id", "ts"])
    got = {r.seq: r.running_sum for r in s.collect()}
    want = {r.seq: r.running_sum for r in sensors.running_sum(spark, root).collect()}
    assert all(abs(got[k] - want[k]) <= 1e-9 * max(1.0, abs(want[k])) for k in want)
    m = run(running.running_min_max_ts(_valid(inbox), "id", "seq", "temperature", "ts"), "rminmax")
    cols = ["seq", "id", "min_temperature", "max_ts"]
    assert _rows(m, cols) == _rows(sensors.running_min_max_ts(spark, root), cols)


def test_history_and_seeded_jumps(spark, replay):
    inbox, run = replay
    root = data_dir(SCALE)
    h = run(running.keyed_history(_valid(inbox), "id", "seq", "temperature", 5), "rhist")
    assert _rows(h, ["seq", "id", "history"]) == _rows(sensors.keyed_history(spark, root), ["seq", "id", "history"])
    j = run(running.jump_alerts(_valid(inbox), "id", "seq", "temperature", 10.0, seed=0.0), "rjump")
    cols = ["seq", "id", "prev_temperature", "temperature"]
    assert _rows(j, cols) == _rows(sensors.jump_alert_zero_seed(spark, root), cols)


def test_changelog_and_word_counts(spark, replay):
    inbox, run = replay
    root = data_dir(SCALE)
    readings = lines_to_readings(inbox("sensor_lines", "line_id"))
    c = run(keyed.count_changelog(readings, "id", "line_id"), "rchange")
    cols = ["line_id", "id", "is_add", "cnt"]
    assert _rows(c, cols) == _rows(lines.sensor_count_changelog(spark, root), cols)
    tokens = words.nonempty_tokens(inbox("word_lines", "line_id"), "line", ["line_id"])
    w = run(words.running_word_count(tokens, ["line_id", "pos"]), "rwords")
    cols = ["line_id", "pos", "word", "n"]
    assert _rows(w, cols) == _rows(text.word_count_running(spark, root), cols)


def test_rise_alert_operator_on_a_stream(spark, replay):
    inbox, run = replay
    readings = lines_to_readings(inbox("sensor_lines", "line_id"), ["arrived_at"])
    r = run(alerts.rise_alerts(readings, "id", "line_id", "temperature", "arrived_at", 10), "rrise")
    cols = ["id", "fired_at", "interval_s"]
    assert _rows(r, cols) == _rows(lines.rise_alert(spark, data_dir(SCALE)), cols)


def test_running_arg_min_on_a_stream(spark, replay):
    inbox, run = replay
    readings = lines_to_readings(inbox("sensor_lines", "line_id"))
    out = run(running.running_min_by(readings, "id", "line_id", "temperature", "ts"), "rminby")
    want = lines.sensor_running_min(spark, data_dir(SCALE))
    assert _rows(out, want.columns) == _rows(want, want.columns)
