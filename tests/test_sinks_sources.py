"""Sinks and sources: file round trips, JDBC upsert and batched append on embedded Derby, readers."""

import json
import os

import pytest
from pyspark.sql import functions as F

from kestrel.functions.readings import reading_csv_line, reading_text
from kestrel.plans import lines, purchases, sensors
from kestrel.sinks import console, files, jdbc, kafka, search
from kestrel.sources import collection, csv_table, json_files
from kestrel.sources import text as text_source
from kestrel.streaming import jobs
from oracle import _norm, data_dir
from streaming_helpers import arrive, split_table, stream_of

SCALE = "sf0.001"


@pytest.fixture(scope="module")
def work(tmp_path_factory):
    return str(tmp_path_factory.mktemp("sinks"))


def _derby(work, name):
    return f"jdbc:derby:{os.path.join(work, name)};create=true"


def test_csv_sink_round_trip(spark, work):
    root = data_dir(SCALE)
    expected = sensors.sink_csv_lines(spark, root)
    valid = expected.sparkSession.read.parquet(os.path.join(root, "readings.parquet")) \
        .where("temperature IS NOT NULL AND NOT isnan(temperature)")
    out = os.path.join(work, "csv")
    files.write_lines(valid, reading_csv_line(F.col("id"), F.col("ts"), F.col("temperature")), out)
    written = sorted(r.value for r in spark.read.text(out).collect())
    assert written == sorted(r.line for r in expected.collect())


def test_bucketed_text_stream_survives_restart(spark, work):
    root = data_dir(SCALE)
    prepared = os.path.join(work, "lines-parts")
    parts = split_table(spark, root, "sensor_lines", "line_id", 2, prepared)
    inbox, out, ck = (os.path.join(work, d) for d in ("ts-in", "ts-out", "ts-ck"))
    for i, part in enumerate(parts):
        arrive([part], inbox)  # the second part arrives while the query is stopped
        parsed = jobs.parsed_line_stream(stream_of(spark, "sensor_lines", inbox), ["arrived_at"])
        q = files.stream_bucketed_lines(parsed, F.date_format("arrived_at", "yyyy-MM-dd--HH"),
                                        reading_text(F.col("id"), F.col("ts"), F.col("temperature")), out, ck)
        q.awaitTermination(300)
    got = sorted((r.bucket, r.value) for r in spark.read.text(out).collect())
    want = sorted((r.bucket, r.line) for r in lines.file_sink_records(spark, root).collect())
    assert got == want


def test_jdbc_upsert_updates_in_place_and_replays(spark, work):
    root = data_dir(SCALE)
    url = _derby(work, "upsert_db")
    current = spark.read.parquet(os.path.join(root, "sensor_temps.parquet"))
    current.write.mode("overwrite").option("createTableColumnTypes", "id VARCHAR(512)").jdbc(url, "SENSOR_TEMP")
    parsed = lines.parse_readings(spark, root)
    first, second = parsed.where("line_id % 2 = 0"), parsed.where("line_id % 2 = 1")
    # Two batches in arrival order; the second is then replayed.
    cut = parsed.approxQuantile("line_id", [0.5], 0)[0]
    early, late = parsed.where(F.col("line_id") <= cut), parsed.where(F.col("line_id") > cut)
    run = jdbc.upsert_batches(url, "SENSOR_TEMP", "id", "temperature", "line_id", target_value="temp")
    run(early, 0)
    run(late, 1)
    run(late, 1)
    got = sorted((r.id, _norm(r.temp)) for r in spark.read.jdbc(url, "SENSOR_TEMP").collect())
    want = sorted((r.id, _norm(r.temp)) for r in lines.jdbc_upsert_table(spark, root).collect())
    assert got == want
    assert first.count() + second.count() == parsed.count()


def test_purchase_etl_stream_appends_and_quarantines(spark, work):
    root = data_dir(SCALE)
    url = _derby(work, "warehouse_db")
    spark.createDataFrame([], "msg_id BIGINT, userid INT, items STRING, create_date STRING, "
                          "date_fallback BOOLEAN, run_id STRING, batch_id BIGINT") \
        .write.mode("overwrite").option("createTableColumnTypes", "run_id VARCHAR(64)").jdbc(url, "PURCHASES")
    prepared = os.path.join(work, "purchase-parts")
    parts = split_table(spark, root, "purchase_messages", "msg_id", 2, prepared)
    inbox, ck, quarantine = (os.path.join(work, d) for d in ("pe-in", "pe-ck", "pe-quarantine"))
    arrive(parts, inbox)
    fn = jobs.purchase_etl_batches(url, "PURCHASES", quarantine, batch_size=5, run_id="first")
    jobs.start_batches(stream_of(spark, "purchase_messages", inbox), fn, ck).awaitTermination(300)
    # A batch replayed after a restart leaves the table unchanged.
    fn(spark.read.parquet(parts[-1]), 1)
    stored = spark.read.jdbc(url, "PURCHASES")
    got = sorted(tuple(r) for r in stored.select("msg_id", "userid", "items", "create_date").collect())
    want = sorted(tuple(r) for r in purchases.purchase_etl(spark, root).collect())
    assert got == want
    flags = [(r.date_fallback, r.create_date) for r in stored.collect()]
    assert all(flag == (when == "1970-01-01 00:00:00") for flag, when in flags)
    # Another run numbers its batches from 0 again and keeps the first run's rows.
    jobs.purchase_etl_batches(url, "PURCHASES", os.path.join(work, "pe-other"), run_id="second")(
        spark.read.parquet(parts[-1]), 1)
    again = spark.read.jdbc(url, "PURCHASES").groupBy("run_id").count().collect()
    assert {r.run_id: r["count"] for r in again}["first"] == len(got) and len(again) == 2
    rejected = jobs.quarantined(spark, quarantine).count()
    assert rejected + len(got) == spark.read.parquet(os.path.join(root, "purchase_messages.parquet")).count()


def test_text_reader_keeps_line_numbers(spark, work):
    folder = os.path.join(work, "texts")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as f:
        f.write("hello you\n\n  spaced\tline \nlast")
    got = sorted((r.line_no, r.line) for r in text_source.read_lines(spark, folder).collect())
    assert got == [(1, "hello you"), (2, ""), (3, "  spaced\tline "), (4, "last")]
    plain = text_source.read_lines(spark, folder, numbered=False)
    assert sorted(r.line for r in plain.collect()) == sorted(line for _, line in got)
    out, ck = os.path.join(work, "numbered-out"), os.path.join(work, "numbered-ck")
    jobs.start(text_source.stream_lines(spark, folder, numbered=True), "parquet", ck, path=out).awaitTermination(300)
    assert sorted((r.line_no, r.line) for r in spark.read.parquet(out).collect()) == got


def test_collections_typed_and_mixed(spark):
    typed = collection.from_rows(spark, [("sensor_1", 1, 35.8), ("sensor_10", 2, 15.4)],
                                 "id STRING, ts BIGINT, temperature DOUBLE")
    assert typed.where("id = 'sensor_1'").count() == 1
    mixed = collection.from_mixed(spark, [1.5, 7, "x", [1, 2]])
    assert [r.kind for r in mixed.collect()] == ["double", "int", "string", "int_array"]


def test_csv_table_with_declared_schema(spark, work):
    folder = os.path.join(work, "csv-in")
    os.makedirs(folder)
    with open(os.path.join(folder, "r.csv"), "w") as f:
        f.write("sensor_1,1547718199,35.8\nsensor_6,1547718201,15.4\nsensor_1,oops,1.0\nsensor_1,1547718205,38.1,extra\n")
    csv_table.register_csv(spark, folder, "id STRING, timestamp BIGINT, temperature DOUBLE", "sensor_file")
    got = sorted(tuple(r) for r in spark.sql("SELECT id, temperature FROM sensor_file WHERE id = 'sensor_1'").collect())
    assert got == [("sensor_1", 35.8), ("sensor_1", 38.1)]


def test_json_envelope_files(spark, work):
    folder = os.path.join(work, "json-in")
    os.makedirs(folder)
    with open(os.path.join(folder, "good.json"), "w", encoding="utf-8") as f:
        json.dump({"RECORDS": [{"movieId": "1", "name": "A", "ratingNum": "7.5"}, {"name": None}]}, f, indent=2)
    with open(os.path.join(folder, "bad.json"), "w", encoding="utf-8") as f:
        f.write('{"RECORDS": [{"name": "trunc')  # made up for the test: a truncated file
    recs, bad = json_files.read_envelopes(spark, folder, "name STRING, ratingNum STRING")
    assert sorted((r.pos, r.name) for r in recs.collect()) == [(0, "A"), (1, None)]
    assert [os.path.basename(r.path) for r in bad.collect()] == ["bad.json"]


def test_search_bulk_body_and_kafka_options():
    body = search.bulk_body("sensor", [{"id": "sensor_1", "temperature": "30.0", "ts": "1"}]).decode()
    action, doc = body.strip().split("\n")
    assert json.loads(action) == {"index": {"_index": "sensor"}}
    assert json.loads(doc)["temperature"] == "30.0"
    opts = kafka.producer_options("broker:9092", "sensor")
    assert opts["topic"] == "sensor" and "key" not in opts


def test_console_label(spark, capsys):
    df = spark.createDataFrame([("sensor_1", 1)], "id STRING, ts BIGINT")
    console.show(df, "high")
    assert "high> " in capsys.readouterr().out


def test_text_stream_reads_each_file_once(spark, work):
    folder, out, ck = (os.path.join(work, d) for d in ("txt-in", "txt-out", "txt-ck"))
    os.makedirs(folder)
    for name, body in (("a.txt", "one\ntwo\n"), ("b.txt", "three\n")):
        with open(os.path.join(folder, name), "w") as f:
            f.write(body)
    jobs.start(text_source.stream_lines(spark, folder), "parquet", ck, path=out).awaitTermination(300)
    with open(os.path.join(folder, "c.txt"), "w") as f:
        f.write("four\n\nfive\n")
    jobs.start(text_source.stream_lines(spark, folder), "parquet", ck, path=out).awaitTermination(300)
    got = sorted(r.line for r in spark.read.parquet(out).collect())
    assert got == sorted(["one", "two", "three", "four", "", "five"])


def test_routes_written_in_one_pass(spark, work):
    root = data_dir(SCALE)
    routed = lines.threshold_side_output(spark, root)
    out = os.path.join(work, "routes")
    lines.write_routes(routed, out)
    high = spark.read.parquet(os.path.join(out, "route=high")).count()
    low = spark.read.parquet(os.path.join(out, "route=low")).count()
    assert (high, low) == (routed.where("route = 'high'").count(), routed.where("route = 'low'").count())


def test_parse_job_writes_rejects(spark, work):
    root = data_dir("odd")
    out = os.path.join(work, "parsed")
    lines.write_parsed(spark, root, out)
    good = spark.read.parquet(os.path.join(out, "readings")).count()
    bad = spark.read.parquet(os.path.join(out, "rejects"))
    total = spark.read.parquet(os.path.join(root, "sensor_lines.parquet")).count()
    assert good + bad.count() == total
    assert bad.columns == ["line_id", "line"]


def test_keyed_reduce_updates_end_at_batch_result(spark, work):
    root = data_dir(SCALE)
    prepared = os.path.join(work, "reduce-parts")
    parts = split_table(spark, root, "readings", "seq", 3, prepared)
    inbox, out, ck = (os.path.join(work, d) for d in ("kr-in", "kr-out", "kr-ck"))
    arrive(parts, inbox)
    valid = stream_of(spark, "readings", inbox).where("temperature IS NOT NULL AND NOT isnan(temperature)")
    summary = jobs.keyed_reduce_stream(valid, "id", "seq", "temperature", "ts")

    def keep(batch, batch_id):
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(out)

    jobs.start_batches(summary, keep, ck, mode="update").awaitTermination(300)
    updates = spark.read.parquet(out)
    final = updates.groupBy("id").agg(F.max_by(F.struct("min_temperature", "last_ts"), "batch_id").alias("s"))
    got = sorted((r.id, r.s.min_temperature, r.s.last_ts) for r in final.collect())
    want = sorted(tuple(r) for r in sensors.keyed_reduce(spark, root).collect())
    assert got == want


def test_route_batches_replay_keeps_one_attempt(spark, work):
    from kestrel.session import one_attempt_per_batch

    root = data_dir(SCALE)
    routed = lines.threshold_side_output(spark, root)
    out = os.path.join(work, "route-batches")
    fn = lines.route_batches(out)
    fn(routed, 0)
    fn(routed, 0)  # the same batch replayed after a restart
    back = one_attempt_per_batch(spark.read.parquet(out))
    assert back.count() == routed.count()
    assert back.where("route = 'high'").count() == routed.where("route = 'high'").count()
