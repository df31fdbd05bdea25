"""The arrival-block scans on real tables with small blocks: a hot key spans many blocks."""

import pytest
from pyspark.sql import functions as F

from kestrel.operators import keyed, running, watermarks, windows, words
from kestrel.plans import lines, sensors, text
from kestrel.plans.inputs import parsed_lines, valid
from kestrel.sources.tables import read_table
from oracle import assert_same, data_dir

ROOT_SCALE = "sf0.01"
SMALL = 4000  # rows per block: about ten blocks over the table


@pytest.fixture(scope="module")
def root():
    return data_dir(ROOT_SCALE)


def test_running_sum_many_blocks(spark, root):
    df = valid(spark, root, ["seq", "id", "ts", "temperature"])
    assert_same(running.running_sum(df, "id", "seq", "temperature", "ts", SMALL), root, sensors.RUNNING_SUM_SQL)


def test_history_many_blocks(spark, root):
    df = valid(spark, root, ["seq", "id", "temperature"])
    out = running.keyed_history(df, "id", "seq", "temperature", 5, SMALL).select("seq", "id", "history")
    assert_same(out, root, sensors.KEYED_HISTORY_SQL)


def test_seeded_jumps_many_blocks(spark, root):
    df = valid(spark, root, ["seq", "id", "temperature"])
    out = running.jump_alerts(df, "id", "seq", "temperature", 10.0, seed=0.0, block_rows=SMALL)
    assert_same(out.select("seq", "id", "prev_temperature", "temperature"), root, sensors.JUMP_ALERT_ZERO_SEED_SQL)


def test_arg_min_many_blocks(spark, root):
    out = running.running_min_by(parsed_lines(spark, root), "id", "line_id", "temperature", "ts", 1000)
    assert_same(out, root, lines.SENSOR_RUNNING_MIN_SQL)


def test_global_watermark_many_blocks(spark, root):
    df = read_table(spark, root, "readings", ["seq", "id", "ts"])
    out = watermarks.arrival_watermark(df, "seq", "ts", 1, block_rows=SMALL)
    out = out.select("seq", "id", "ts", "wm", watermarks.behind(F.col("ts"), F.col("wm")).alias("behind"))
    assert_same(out, root, sensors.LATENESS_AUDIT_SQL)


def test_allowed_lateness_many_blocks(spark, root):
    df = valid(spark, root, ["seq", "id", "ts", "temperature"])
    out = watermarks.allowed_lateness_emissions(df, "id", "seq", "ts", "temperature", 15, 3, 60, SMALL)
    assert_same(out, root, sensors.WINDOW_ALLOWED_LATENESS_SQL)


def test_count_windows_many_blocks(spark, root):
    df = valid(spark, root, ["seq", "id", "ts", "temperature"])
    assert_same(windows.count_sliding(df, "id", "seq", "temperature", "ts", 10, 2, SMALL), root,
                sensors.WINDOW_COUNT_SLIDING_SQL)
    assert_same(windows.count_tumbling(df, "id", "seq", "temperature", "ts", 10, SMALL), root,
                sensors.WINDOW_COUNT_TUMBLING_SQL)


def test_changelog_many_blocks(spark, root):
    out = keyed.count_changelog(parsed_lines(spark, root), "id", "line_id", 1000)
    assert_same(out.select("line_id", "id", "is_add", "cnt"), root, lines.SENSOR_COUNT_CHANGELOG_SQL)


def test_running_word_count_many_blocks(spark, root):
    lines_ = read_table(spark, root, "word_lines", ["line_id", "line"])
    tokens = words.nonempty_tokens(lines_, "line", ["line_id"])
    out = words.running_word_count(tokens, ["line_id", "pos"], block_rows=3000)
    assert_same(out.select("line_id", "pos", "word", "n"), root, text.WORD_COUNT_RUNNING_SQL)


def test_rise_alerts_many_blocks_equal_one_block(spark, root):
    from kestrel.operators.alerts import rise_alerts

    df = parsed_lines(spark, root, ["arrived_at"])
    one = rise_alerts(df, "id", "line_id", "temperature", "arrived_at", 10)
    many = rise_alerts(df, "id", "line_id", "temperature", "arrived_at", 10, block_rows=500)
    assert sorted(one.collect()) == sorted(many.collect())


def test_gap_sessions_many_blocks(spark, root):
    df = valid(spark, root, ["seq", "id", "ts", "temperature"])
    out = windows.gap_sessions(df, "id", "ts", 10, "seq", "temperature", block_rows=500)
    assert_same(out.select("id", "session_start", "session_end", "n", "min_temperature", "last_ts"), root,
                sensors.WINDOW_SESSION_SQL)


def test_fold_many_blocks(spark, root):
    from kestrel.operators import custom
    from kestrel.plans.extensions import CUSTOM_REDUCE_SQL, min_with_latest

    df = valid(spark, root, ["seq", "id", "ts", "temperature"])
    out = custom.fold_by_key(df, ["id"], "seq", ["temperature", "ts"], min_with_latest,
                             "id STRING, temperature DOUBLE, ts BIGINT", merge=min_with_latest, block_rows=SMALL)
    assert_same(out.select("id", F.col("temperature").alias("min_temperature"), F.col("ts").alias("last_ts")),
                root, CUSTOM_REDUCE_SQL)
