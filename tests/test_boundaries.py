"""Hand-worked boundary cases on a nine-row series (two keys, a late row, ties, exact thresholds)."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kestrel.operators import alerts, routing, running, watermarks, windows

# seq, id, ts, temperature; the clock of row i is the greatest ts among rows 1..i.
ROWS = [
    (1, "a", 100, 20.0),
    (2, "a", 103, 30.0),
    (3, "b", 104, 45.0),
    (4, "a", 101, 18.0),
    (5, "a", 110, 18.0),
    (6, "a", 102, 15.0),
    (7, "b", 114, 46.0),
    (8, "b", 170, 31.0),
    (9, "a", 99, 5.0),
]


@pytest.fixture(scope="module")
def series(spark):
    return spark.createDataFrame(ROWS, "seq BIGINT, id STRING, ts BIGINT, temperature DOUBLE")


@pytest.fixture(params=[1 << 20, 1], ids=["one-block", "many-blocks"])
def block_rows(request):
    return request.param


def _by_seq(df, *cols):
    return [tuple(r) for r in df.orderBy("seq").select(*cols).collect()]


def test_threshold_routing(series):
    out = routing.route_threshold(series, "temperature", 30.0)
    assert [r.seq for r in out.where("route = 'high'").orderBy("seq").collect()] == [3, 7, 8]


def test_running_sum_keeps_first_ts(series, block_rows):
    out = running.running_sum(series, "id", "seq", "temperature", "ts", block_rows).where("id = 'a'")
    assert _by_seq(out, "running_sum", "ts") == [(v, 100) for v in (20.0, 50.0, 68.0, 86.0, 101.0, 106.0)]


def test_running_min(series, block_rows):
    out = running.running_min(series, "id", "seq", "temperature", "ts", block_rows).where("id = 'a'")
    assert _by_seq(out, "min_temperature", "ts") == [(v, 100) for v in (20.0, 20.0, 18.0, 18.0, 15.0, 5.0)]


def test_running_min_by_earliest_wins(series, block_rows):
    out = running.running_min_by(series, "id", "seq", "temperature", "ts", block_rows)
    assert [r[0] for r in _by_seq(out, "min_seq")] == [1, 1, 3, 4, 4, 6, 3, 8, 9]


def test_running_min_latest_and_max_ts(series, block_rows):
    latest = running.running_min_latest(series, "id", "seq", "temperature", "ts", block_rows).where("id = 'a'")
    assert [r[0] for r in _by_seq(latest, "ts")] == [100, 103, 101, 110, 102, 99]
    greatest = running.running_min_max_ts(series, "id", "seq", "temperature", "ts", block_rows).where("id = 'a'")
    assert _by_seq(greatest, "min_temperature", "max_ts") == [
        (20.0, 100), (20.0, 103), (18.0, 103), (18.0, 110), (15.0, 110), (5.0, 110)]


def test_history_is_bounded(series, block_rows):
    out = running.keyed_history(series, "id", "seq", "temperature", 2, block_rows).where("id = 'a'")
    assert [list(r[0]) for r in _by_seq(out, "history")] == [
        [20.0], [20.0, 30.0], [30.0, 18.0], [18.0, 18.0], [18.0, 15.0], [15.0, 5.0]]


def test_tumbling_window_without_watermark(series):
    out = windows.tumbling(series, "id", "ts", 15, windows.min_and_last("temperature", "ts", "seq"))
    got = sorted(tuple(r) for r in out.select("id", "window_start", "min_temperature", "last_ts").collect())
    assert got == [("a", 90, 5.0, 99), ("a", 105, 18.0, 110), ("b", 90, 45.0, 104),
                   ("b", 105, 46.0, 114), ("b", 165, 31.0, 170)]


def test_sessions_merge_exactly_one_gap_apart(series):
    out = windows.sessions(series, "id", "ts", 10, [F.count(F.lit(1)).alias("n")])
    got = sorted(tuple(r) for r in out.select("id", "session_start", "session_end", "n").collect())
    assert got == [("a", 99, 120, 6), ("b", 104, 124, 2), ("b", 170, 180, 1)]


def test_count_windows_drop_incomplete_tails(series, block_rows):
    out = windows.count_tumbling(series, "id", "seq", "temperature", "ts", 2, block_rows)
    got = sorted((r.id, r.first_seq, r.last_seq) for r in out.collect())
    assert got == [("a", 1, 2), ("a", 4, 5), ("a", 6, 9), ("b", 3, 7)]


def test_too_late_rows(series, block_rows):
    classified = watermarks.classify_lateness(series, "seq", "ts", 15, 3, 60, block_rows)
    assert [r.seq for r in classified.where(F.col("class") == "too_late").collect()] == [9]
    wms = [r.wm for r in classified.orderBy("seq").collect()]
    assert wms == [None, 97, 100, 101, 101, 107, 107, 111, 167]


def test_allowed_lateness_revises_window(series, block_rows):
    out = watermarks.allowed_lateness_emissions(series, "id", "seq", "ts", "temperature", 15, 3, 60, block_rows)
    got = sorted((r.emit_seq, r.min_temperature, r.last_ts)
                 for r in out.where("id = 'a' AND window_start = 90").collect())
    # first firing at row 5 (watermark 107 >= 105) with (18, 101), then row 6 revises to (15, 102)
    assert got == [(5, 18.0, 101), (6, 15.0, 102)]


def test_jump_alerts(series, block_rows):
    silent = running.jump_alerts(series, "id", "seq", "temperature", 10.0, block_rows=block_rows)
    assert sorted((r.id, r.prev_temperature, r.temperature) for r in silent.collect()) == [
        ("a", 30.0, 18.0), ("b", 46.0, 31.0)]
    seeded = running.jump_alerts(series, "id", "seq", "temperature", 10.0, seed=0.0, block_rows=block_rows)
    assert sorted((r.id, r.prev_temperature, r.temperature) for r in seeded.collect()) == [
        ("a", 0.0, 20.0), ("a", 30.0, 18.0), ("b", 0.0, 45.0), ("b", 46.0, 31.0)]


def test_rise_alert_with_recorded_clock(series, block_rows):
    clock = F.max("ts").over(Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, 0))
    clocked = series.withColumn("clock", F.timestamp_seconds(clock))
    out = alerts.rise_alerts(clocked, "id", "seq", "temperature", "clock", 10, block_rows)
    got = sorted((r.id, int(r.fired_at.timestamp())) for r in out.collect())
    assert got == [("b", 114), ("b", 124)]


def test_gap_sessions_merge_exactly_one_gap_apart(series, block_rows):
    out = windows.gap_sessions(series, "id", "ts", 10, "seq", "temperature", block_rows)
    got = sorted(tuple(r) for r in out.select("id", "session_start", "session_end", "n", "last_ts").collect())
    assert got == [("a", 99, 120, 6, 99), ("b", 104, 124, 2, 114), ("b", 170, 180, 1, 170)]
