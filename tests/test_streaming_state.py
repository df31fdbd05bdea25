"""More streaming forms: value, list, map state, retract changelogs, timers, SQL over a stream."""

import os
import time

import pytest
from pyspark.sql import functions as F

from kestrel.plans import lines, sensors
from kestrel.plans.inputs import lines_to_readings
from kestrel.streaming import jobs
from oracle import _norm, data_dir
from streaming_helpers import arrive, split_table, stream_of

SCALE = "sf0.001"


def _rows(df, cols):
    return sorted(tuple(_norm(x) for x in r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def replay(spark, tmp_path_factory):
    work = str(tmp_path_factory.mktemp("state"))
    jobs.enable_state_store(spark)
    made = {}

    def inbox(table, order):
        if table not in made:
            parts = split_table(spark, data_dir(SCALE), table, order, 3, os.path.join(work, table + "-parts"))
            folder = os.path.join(work, table + "-in")
            arrive(parts, folder)
            made[table] = folder
        return stream_of(spark, table, made[table])

    def run(df, name, mode="append"):
        out, ck = os.path.join(work, name + "-out"), os.path.join(work, name + "-ck")
        jobs.start(df, "parquet", ck, mode=mode, path=out).awaitTermination(300)
        return spark.read.parquet(out)

    return inbox, run


def _valid_stream(inbox):
    return inbox("readings", "seq").where("temperature IS NOT NULL AND NOT isnan(temperature)")


def test_previous_value_state(spark, replay):
    inbox, run = replay
    out = run(jobs.previous_value_stream(_valid_stream(inbox), "id", "seq", "temperature"), "prev")
    cols = ["seq", "id", "temperature", "prev_temperature"]
    assert _rows(out, cols) == _rows(sensors.keyed_previous(spark, data_dir(SCALE)), cols)


def test_bounded_history_state(spark, replay):
    inbox, run = replay
    out = run(jobs.history_stream(_valid_stream(inbox), "id", "seq", "temperature", 5), "hist")
    cols = ["seq", "id", "history"]
    assert _rows(out, cols) == _rows(sensors.keyed_history(spark, data_dir(SCALE)), cols)


def test_latest_map_state(spark, replay):
    inbox, run = replay
    hour = F.lpad(F.pmod(F.floor(F.col("ts") / 3600), F.lit(24)).cast("string"), 2, "0")
    out = run(jobs.latest_by_subkey_stream(_valid_stream(inbox), "id", "seq", hour, "temperature"), "map")
    # The last emission of each key holds its final map; maps only grow, so it is the largest.
    final = (out.withColumn("k", F.size("latest")).groupBy("id")
             .agg(F.max_by("latest", "k").alias("latest")))
    assert _rows(final, ["id", "latest"]) == _rows(sensors.keyed_latest_map(spark, data_dir(SCALE)), ["id", "latest"])


def test_retract_changelog_state(spark, replay):
    inbox, run = replay
    readings = lines_to_readings(inbox("sensor_lines", "line_id"))
    out = run(jobs.count_changelog_stream(readings, "id", "line_id"), "changelog")
    cols = ["line_id", "id", "is_add", "cnt"]
    assert _rows(out, cols) == _rows(lines.sensor_count_changelog(spark, data_dir(SCALE)), cols)


def test_table_expression_and_sql_on_a_stream(spark, replay):
    inbox, run = replay
    readings = lines_to_readings(inbox("sensor_lines", "line_id"))
    by_expr, by_sql = lines.select_sensor(readings, "sensor_1", view="sensor_stream")
    want = _rows(lines.stream_table_filter(spark, data_dir(SCALE)), ["line_id", "id", "temperature"])
    assert _rows(run(by_expr, "t-expr"), ["line_id", "id", "temperature"]) == want
    assert _rows(run(by_sql, "t-sql"), ["line_id", "id", "temperature"]) == want


def test_event_time_deadlines(spark, tmp_path):
    # In-order readings, so no row is behind the watermark.
    rows = [(1, "a", 100, 35.0), (2, "a", 110, 20.0), (3, "a", 120, 31.0), (4, "b", 125, 40.0),
            (5, "a", 130, 10.0), (6, "b", 400, 10.0)]
    schema = "seq BIGINT, id STRING, ts BIGINT, temperature DOUBLE"
    folder = str(tmp_path / "in")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)
    stream = spark.readStream.schema(schema).parquet(folder)
    out = jobs.event_deadlines_stream(stream, "id", "seq", "ts", F.col("temperature") > 30.0, 60)
    got = jobs.start(out, "parquet", str(tmp_path / "ck"), path=str(tmp_path / "out"))
    got.awaitTermination(300)
    fired = sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).collect())
    # a: 160 and 180 registered, neither deleted; b: 185 registered; all pass the final watermark (400).
    assert fired == [("a", 160), ("a", 180), ("b", 185)]


def test_native_watermark_windows_append(spark, tmp_path):
    rows = [(1, "a", 100, 20.0), (2, "a", 103, 30.0), (3, "b", 104, 45.0), (4, "a", 101, 18.0),
            (5, "a", 140, 18.0), (6, "a", 102, 15.0), (7, "b", 200, 46.0)]
    schema = "seq BIGINT, id STRING, ts BIGINT, temperature DOUBLE"
    base = str(tmp_path)
    for i, row in enumerate(rows):
        spark.createDataFrame([row], schema).coalesce(1).write.parquet(f"{base}/in/b{i}")
        time.sleep(1.1)  # distinct modification times keep the arrival order
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(f"{base}/in"))
    out = jobs.windowed_stream(stream, "id", "seq", "ts", "temperature", 15, 3)
    jobs.start(out, "parquet", f"{base}/ck", mode="append", path=f"{base}/out").awaitTermination(300)
    got = sorted((r.id, r.window_start, r.window_end) for r in spark.read.parquet(f"{base}/out").collect())
    # Append mode emits a window once, after the watermark (greatest ts - 3) passes its end;
    # b's last window is still open at the end of the input.
    assert got == [("a", 90, 105), ("a", 135, 150), ("b", 90, 105)]


def test_live_processing_time_windows(spark, tmp_path):
    rows = [(1, "a", 100, 20.0), (2, "a", 103, 30.0), (3, "b", 104, 45.0)]
    schema = "seq BIGINT, id STRING, ts BIGINT, temperature DOUBLE"
    folder = str(tmp_path / "in")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)
    stream = spark.readStream.schema(schema).parquet(folder)
    out = jobs.ingest_windows_stream(stream, "id", "seq", "ts", "temperature", "15 seconds", "3 seconds")
    q = jobs.start(out, "memory", str(tmp_path / "ck"), mode="update", query_name="live_windows")
    q.awaitTermination(300)
    got = spark.table("live_windows")
    # Each row lies in five sliding windows of its own processing time.
    assert got.groupBy("id").count().collect() and set(r.id for r in got.collect()) == {"a", "b"}
    assert {r.min_temperature for r in got.where("id = 'a'").collect()} == {20.0}


def test_running_extremes_stay_exact_and_compare_structs():
    import pandas as pd

    from kestrel.streaming.processors import _running_extreme

    big = 2**60
    res, held = _running_extreme(pd.Series([big + 1, big + 5, big + 3]), "max", big + 2)
    assert res.tolist() == [big + 2, big + 5, big + 5] and held == big + 5
    res, held = _running_extreme(pd.Series([{"v": 2.0, "s": 1}, {"v": 1.0, "s": 2}, {"v": 1.0, "s": 3}]), "min", None)
    assert [x["s"] for x in res] == [1, 2, 2] and held == {"v": 1.0, "s": 2}
