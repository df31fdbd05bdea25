"""Repeated deliveries, time grids, smoothing, cut lines, caller folds and number text: small cases, and streams after a restart."""

import math

import pytest
from pyspark.sql import functions as F
from kestrel.operators import custom, feeds
from kestrel.operators.smoothing import smoothed
from kestrel.plans import extensions, lines, sensors, text
from kestrel.plans.inputs import lines_to_readings
from kestrel.streaming import jobs
from oracle import _norm, data_dir
from streaming_helpers import arrive, split_table, stream_of


def _rows(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def test_deliveries_of_one_reading(spark):
    nan = float("nan")
    rows = [(5, "a", 1, nan), (2, "a", 1, nan), (3, "a", 1, None), (9, "a", 1, None), (4, "a", 1, -0.0), (7, "a", 1, 0.0), (1, "a ", 1, 0.0)]
    df = spark.createDataFrame(rows, "seq LONG, id STRING, ts LONG, temperature DOUBLE")
    found = {x.seq: x.deliveries for x in feeds.distinct_deliveries(df, "seq", ["id", "ts", "temperature"]).collect()}
    assert found == {1: 1, 2: 2, 3: 2, 4: 2}


def test_readings_expire_on_the_grid(spark):
    rows = [(1, "a", 60, 1.0), (2, "a", 60, 2.0), (3, "a", -1, 3.0), (4, "b", 61, 4.0), (5, "c", 1000, 5.0)]
    df = spark.createDataFrame(rows, "seq LONG, id STRING, ts LONG, temperature DOUBLE")
    found = _rows(feeds.latest_on_grid(df, "id", "seq", "ts", "temperature", 60, 120))
    assert sorted(found) == [("a", 0, -1, 3.0), ("a", 60, 60, 2.0), ("a", 120, 60, 2.0), ("b", 120, 61, 4.0), ("b", 180, 61, 4.0),
                             ("c", 1020, 1000, 5.0), ("c", 1080, 1000, 5.0)]


@pytest.mark.parametrize("block_rows", [3, 1 << 21])
def test_smoothing_does_not_depend_on_the_blocks(spark, block_rows, monkeypatch):
    from kestrel.operators import scan

    monkeypatch.setattr(scan, "MIN_BLOCK_ROWS", block_rows)
    rows = [(i, "ab"[i % 7 == 0], float(i * i % 50) if i else 1e300) for i in range(60)]
    last, want = {}, {}
    for i, key, value in rows:
        last[key] = value if key not in last else 0.9 * last[key] + 0.1 * value
        want[i] = last[key]
    df = spark.createDataFrame(rows, "n LONG, k STRING, v DOUBLE")
    found = {x.n: x.smoothed for x in smoothed(df, "k", "n", "v", 0.1, block_rows).collect()}
    assert found.keys() == want.keys() and all(math.isclose(found[i], want[i], rel_tol=1e-12) for i in want)


def test_medians_of_odd_rows(spark):
    # Readings without a time or a sensor, and one stored twice.
    rows = [(1, "a", 10, 1.0), (2, "a", 20, 9.0), (2, "a", 20, 9.0), (3, "a", 30, 4.0), (4, "a", None, 6.0), (5, None, 10, 2.0), (6, None, 30, 4.0)]
    df = spark.createDataFrame(rows, "seq LONG, id STRING, ts LONG, temperature DOUBLE")
    found = feeds.neighbourhood_median(df, "id", "seq", "ts", "temperature", 1)
    assert found.columns == ["seq", "id", "ts", "temperature", "typical"]
    assert _rows(found) == _rows(spark.createDataFrame([(*x, y) for x, y in zip(rows, (6.0, 4.0, 9.0, 6.0, 6.0, 3.0, 3.0))], found.schema))
    times = feeds.neighbourhood_median(df.where("seq < 4"), "id", "seq", "ts", "ts", 1).select("seq", "typical")
    assert _rows(times) == [(1, 15.0), (2, 20.0), (2, 20.0), (3, 25.0)]


def test_lines_from_cut_segments(spark):
    # Made-up segments: CR LF cut in two, an empty segment, a line without its newline, a CR inside a line.
    rows = [(1, 7, "ab"), (2, 8, "x\ny"), (3, 7, "c\r"), (4, 7, "\n\nd\re "), (5, 7, ""), (6, 8, "\n"), (7, 7, "f"), (8, 9, "")]
    df = spark.createDataFrame(rows, "segment_id LONG, conn_id LONG, chunk STRING").withColumn("at", F.timestamp_seconds("segment_id"))
    found = feeds.assembled_lines(df, "conn_id", "segment_id", "chunk", "at").select("conn_id", "line_no", "line", F.unix_seconds("at"))
    assert _rows(found) == [(7, 1, "abc", 4), (7, 2, "", 4), (7, 3, "d\re f", 7), (8, 1, "x", 2), (8, 2, "y", 6)]


@pytest.fixture
def replayed(spark, tmp_path):
    """Runs a job over a table that arrives in three parts, with a stop and a restart after the first two."""

    def run(table, order, job, mode="append", pick=None):
        parts = split_table(spark, data_dir("sf0.001"), table, order, 3, str(tmp_path / "parts"))
        out = []
        for some in (parts[:2], parts[2:]):
            arrive(some, str(tmp_path / "in"))
            keep = lambda batch, batch_id: out.append((batch_id, batch.collect()))
            jobs.start_batches(job(stream_of(spark, table, str(tmp_path / "in"))), keep, str(tmp_path / "ck"), mode).awaitTermination(300)
        return [row for _, batch in sorted(out, key=lambda x: x[0]) for row in batch]
    return run


def _valid(df):
    return df.where("temperature IS NOT NULL AND NOT isnan(temperature)")


def test_a_callers_fold_survives_a_restart(spark, replayed):
    fold = lambda df: custom.fold_by_key(_valid(df), ["id"], "seq", ["temperature", "ts"], extensions.min_with_latest,
                                         "id STRING, temperature DOUBLE, ts BIGINT")
    last = {x.id: (x.temperature, x.ts) for x in replayed("readings", "seq", fold)}
    assert last == {x.id: (x.min_temperature, x.last_ts) for x in extensions.custom_reduce(spark, data_dir("sf0.001")).collect()}


def test_smoothing_survives_a_restart(spark, replayed):
    found = replayed("sensor_lines", "line_id", lambda df: smoothed(lines_to_readings(df), "id", "line_id", "temperature", 0.1))
    want = {x.line_id: x.smoothed for x in lines.sensor_smoothing(spark, data_dir("sf0.001")).collect()}
    assert len(found) == len(want) and all(math.isclose(x.smoothed, want[x.line_id], rel_tol=1e-9) for x in found)


def test_repeats_in_later_batches_are_recognised(spark, replayed):
    job = lambda df: feeds.distinct_deliveries(df, "seq", ["id", "ts", "temperature"])
    last = {x.seq: x.deliveries for x in replayed("readings", "seq", job, "update")}
    assert last == {x.seq: x.deliveries for x in sensors.distinct_readings(spark, data_dir("sf0.001")).collect()}


def test_lines_cut_between_batches(spark, replayed):
    job = lambda df: feeds.assembled_lines(df, "conn_id", "segment_id", "chunk", "received_at")
    found = {(x.conn_id, x.line_no): x.line for x in replayed("socket_feed", "segment_id", job)}
    want = {(x.conn_id, x.line_no): x.line for x in text.socket_lines(spark, data_dir("sf0.001")).collect()}
    assert found.items() <= want.items()
    # Only a connection's last line may still wait for its newline.
    assert all((conn, number + 1) not in want for conn, number in want.keys() - found.keys())
