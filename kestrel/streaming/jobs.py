"""Streaming jobs: the stateful and sink-bound jobs as Structured Streaming queries.

Each ``*_stream`` function takes a streaming DataFrame and returns a
streaming DataFrame; ``run_*`` functions start a checkpointed query, so a
stopped query restarted with the same checkpoint resumes where it stopped.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.operators import keyed as keyed_ops
from kestrel.operators import words
from kestrel.operators.scan import DEFAULT_BLOCK_ROWS, Scan, keyed_running
from kestrel.operators.windows import min_and_last, time_windows, window_start
from kestrel.plans.inputs import lines_to_readings
from kestrel.plans.purchases import clean_purchases, quarantine
from kestrel.session import attempt_folder, one_attempt_per_batch, run_folder, stream_run
from kestrel.sinks import jdbc
from kestrel.streaming import processors as P
from kestrel.streaming.state import enable_state_store


def running_word_count_stream(lines: DataFrame) -> DataFrame:
    """``(line_id, pos, word, n)``: the count of each word so far, kept as per-word state."""
    enable_state_store(lines.sparkSession)
    tokens = words.nonempty_tokens(lines, "line", ["line_id"])
    return tokens.groupBy("word").transformWithStateInPandas(
        P.RunningCount("word", ["line_id", "pos"]),
        "line_id BIGINT, pos INT, word STRING, n BIGINT", "append", "None")


def jump_alert_stream(readings: DataFrame, key: str, order: str, value: str, threshold: float,
                      seed: float | None = None) -> DataFrame:
    """Jump alerts with the key's last value kept as state across micro-batches and restarts."""
    enable_state_store(readings.sparkSession)
    return readings.select(key, order, value).groupBy(key).transformWithStateInPandas(
        P.PreviousValueAlert(key, order, value, threshold, seed),
        f"{order} BIGINT, {key} STRING, prev_{value} DOUBLE, {value} DOUBLE", "append", "None")


def history_stream(readings: DataFrame, key: str, order: str, value: str, n: int) -> DataFrame:
    """Every row with the key's last ``n`` values, from a state bounded to ``n`` values."""
    enable_state_store(readings.sparkSession)
    return readings.select(key, order, value).groupBy(key).transformWithStateInPandas(
        P.BoundedHistory(key, order, value, n),
        f"{order} BIGINT, {key} STRING, history ARRAY<DOUBLE>", "append", "None")


def count_changelog_stream(readings: DataFrame, key: str, order: str) -> DataFrame:
    """The retract changelog of the running count per key."""
    enable_state_store(readings.sparkSession)
    return readings.select(key, order).groupBy(key).transformWithStateInPandas(
        P.CountChangelog(key, order), f"{order} BIGINT, {key} STRING, is_add BOOLEAN, cnt BIGINT",
        "append", "None")


def rise_alert_stream(readings: DataFrame, key: str, order: str, value: str, clock: str,
                      interval_s: int) -> DataFrame:
    """Rise alerts with last value and deadline as state and timers on the recorded clock."""
    enable_state_store(readings.sparkSession)
    return (readings.select(key, order, value, clock).withWatermark(clock, "0 seconds")
            .groupBy(key).transformWithStateInPandas(
                P.RiseAlert(key, order, value, clock, interval_s),
                f"{key} STRING, fired_at TIMESTAMP, interval_s INT", "append", "EventTime"))


def group_count_stream(readings: DataFrame, key: str = "id") -> DataFrame:
    """Counts per key; run in ``update`` mode to emit the keys a micro-batch changed."""
    return keyed_ops.group_count(readings, key)


def keyed_reduce_stream(readings: DataFrame, key: str, order: str, value: str, ts: str) -> DataFrame:
    """The reduced summary per key; run in ``update`` mode."""
    return keyed_ops.keyed_reduce(readings, key, order, value, ts)


def start(df: DataFrame, sink: str, checkpoint: str | None = None, mode: str = "append",
          path: str | None = None, query_name: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Start a checkpointed query; by default it reads what is available now and stops.

    Pass the same ``checkpoint`` again to resume a stopped query.  Without
    one, a fresh folder under ``spark.checkpoint.dir`` is used (a new run).
    """
    checkpoint = checkpoint or run_folder(df.sparkSession, query_name or f"{sink}-query")
    writer = df.writeStream.format(sink).outputMode(mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start(path) if path else writer.start()


def start_batches(df: DataFrame, fn, checkpoint: str | None = None, mode: str = "append",
                  trigger: dict | None = None) -> StreamingQuery:
    """Start a checkpointed ``foreachBatch`` query (see :func:`start` for the checkpoint)."""
    checkpoint = checkpoint or run_folder(df.sparkSession, "batches-query")
    writer = (df.writeStream.foreachBatch(fn).outputMode(mode)
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def purchase_etl_batches(url: str, table: str, quarantine_path: str, batch_size: int = 5,
                         properties: dict | None = None, run_id: str | None = None):
    """A ``foreachBatch`` function: clean messages, append rows in JDBC batches, quarantine rejects.

    Rows keep a ``date_fallback`` flag for purchase times that fell back to
    the epoch, and the ``run_id`` and ``batch_id`` that wrote them: a batch
    replayed after a restart first deletes its own earlier rows, so a replay
    adds none twice and other runs' rows stay.  A run is a query with its
    checkpoint, unless ``run_id`` names it; the column ``run_id`` should be a VARCHAR.  Rejects go to one folder per batch attempt; read them with
    :func:`quarantined`.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        mine = run_id or stream_run(batch)
        clean = (clean_purchases(batch).withColumn("run_id", F.lit(mine))
                 .withColumn("batch_id", F.lit(batch_id).cast("bigint")))
        jdbc.execute(batch.sparkSession, url, f'DELETE FROM {table} WHERE "run_id" = \'{mine}\' AND "batch_id" = {int(batch_id)}',
                     properties)
        jdbc.append(clean.select("msg_id", "userid", "items", "create_date", "date_fallback", "run_id", "batch_id"),
                    url, table, batch_size, properties)
        quarantine(batch).write.parquet(attempt_folder(quarantine_path, batch_id, mine))
    return run


def quarantined(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The rejected messages written by :func:`purchase_etl_batches`, one attempt per batch."""
    return one_attempt_per_batch(spark.read.parquet(quarantine_path))


def lateness_batches(out_path: str, order: str, key: str, ts: str, value: str, size: int, delay: int,
                     lateness: int, block_rows: int = DEFAULT_BLOCK_ROWS,
                     run_id: str | None = None):
    """A ``foreachBatch`` function for windows with allowed lateness and a late-row side output.

    The watermark advances after every row: each batch reads the greatest
    event time of the batches before it (one small row per batch), scans its
    own rows in arrival order and classifies them.  It writes, under
    ``batch_id=<n>``, the too-late rows (``late``), its partial window results
    (``windows``) and its greatest event time (``progress``).  A replayed
    batch writes a new attempt folder next to the old one, and readers keep
    one attempt per batch, so results are neither lost nor repeated.  The
    windows are the union of partials re-aggregated.  A run is a query with its
    checkpoint, unless ``run_id`` names it; each run has its own watermark.
    """
    base = out_path.rstrip("/")

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        run_name = run_id or stream_run(batch)
        seen = None
        try:
            earlier_batches = spark.read.parquet(f"{base}/progress/run=r{run_name}")
            last = earlier_batches.where(F.col("batch_id") < batch_id).agg(F.max_by("max_ts", "batch_id")).first()
            seen = last[0]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            # No earlier batch of this run has written progress yet.
        rows = keyed_running(batch, [], [order], [Scan("_seen", "max_before", F.col(ts))], block_rows)
        earlier = F.greatest(F.col("_seen"), F.lit(seen)) if seen is not None else F.col("_seen")
        start_col = window_start(F.col(ts), size)
        wm = earlier - F.lit(delay)
        marked = rows.withColumn("wm", wm).withColumn("window_start", start_col)
        too_late = F.coalesce(F.col("wm") >= F.col("window_start") + F.lit(size + lateness), F.lit(False))
        marked = marked.withColumn("too_late", too_late)
        (marked.where("too_late").select(order, key, ts, value, "window_start", "wm")
         .write.parquet(attempt_folder(f"{base}/late", batch_id, run_name)))
        (marked.where("NOT too_late").groupBy(key, "window_start")
         .agg(F.min(value).alias("min_temperature"), F.max(order).alias("last_order"),
              F.max_by(ts, order).alias("last_ts"))
         .write.parquet(attempt_folder(f"{base}/windows", batch_id, run_name)))
        # Progress last: a batch counts as done for later batches only once its outputs exist.
        newest = F.greatest(F.max(ts), F.lit(seen).cast("bigint")).alias("max_ts")
        batch.agg(newest).write.parquet(attempt_folder(f"{base}/progress", batch_id, run_name))
    return run


def lateness_results(spark: SparkSession, out_path: str, key: str, size: int) -> tuple[DataFrame, DataFrame]:
    """Final windows and late rows written by :func:`lateness_batches`."""
    base = out_path.rstrip("/")
    parts = one_attempt_per_batch(spark.read.parquet(f"{base}/windows"))
    final = (parts.groupBy(key, "window_start")
             .agg(F.min("min_temperature").alias("min_temperature"), F.max_by("last_ts", "last_order").alias("last_ts"))
             .select(key, "window_start", (F.col("window_start") + F.lit(size)).alias("window_end"),
                     "min_temperature", "last_ts"))
    return final, one_attempt_per_batch(spark.read.parquet(f"{base}/late")).drop("run", "batch_id")


def parsed_line_stream(lines: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Valid readings of a stream of ``(line_id, line, ...)`` rows."""
    return lines_to_readings(lines, extra)


def previous_value_stream(readings: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """Every row with the key's previous value, from value state."""
    enable_state_store(readings.sparkSession)
    return readings.select(key, order, value).groupBy(key).transformWithStateInPandas(
        P.PreviousValue(key, order, value),
        f"{order} BIGINT, {key} STRING, {value} DOUBLE, prev_{value} DOUBLE", "append", "None")


def latest_by_subkey_stream(readings: DataFrame, key: str, order: str, subkey, value: str) -> DataFrame:
    """Per key, the map of sub-key to latest value, re-emitted whenever the key changes."""
    enable_state_store(readings.sparkSession)
    staged = readings.select(key, order, subkey.alias("sub_key"), value)
    return staged.groupBy(key).transformWithStateInPandas(
        P.LatestBySubkey(key, order, "sub_key", value), f"{key} STRING, latest MAP<STRING, DOUBLE>",
        "append", "None")


def event_deadlines_stream(readings: DataFrame, key: str, order: str, ts: str, register, delay: int,
                           disorder: int = 60) -> DataFrame:
    """Deadlines ``ts + delay`` kept as event-time timers per key; emitted when they expire.

    Rows up to ``disorder`` seconds behind the newest event time still count;
    deadlines fire that much later.
    """
    enable_state_store(readings.sparkSession)
    staged = (readings.select(key, order, ts, register.alias("register_flag"))
              .withColumn("event_time", F.timestamp_seconds(F.col(ts)))
              .withWatermark("event_time", f"{disorder} seconds"))
    return staged.groupBy(key).transformWithStateInPandas(
        P.EventDeadlines(key, order, ts, "register_flag", delay), f"{key} STRING, deadline BIGINT",
        "append", "EventTime")


def windowed_stream(readings: DataFrame, key: str, order: str, ts: str, value: str, size: int,
                    delay: int, lateness: int = 0) -> DataFrame:
    """Event-time tumbling windows with Spark's native watermark (bounded disorder).

    The watermark delay is ``delay + lateness``: in ``update`` mode a window
    is re-emitted for every batch that changes it until the watermark passes
    its end plus the lateness; in ``append`` mode it is emitted once, final.
    A ``delay`` of 0 with a 1 ms tolerance is the ascending-timestamp case.
    """
    t = F.timestamp_seconds(F.col(ts))
    tolerance = f"{delay + lateness} seconds" if delay + lateness > 0 else "1 millisecond"
    return (readings.withColumn("_event_time", t).withWatermark("_event_time", tolerance)
            .groupBy(key, F.window("_event_time", f"{size} seconds").alias("w"))
            .agg(F.min(value).alias("min_temperature"), F.max_by(ts, order).alias("last_ts"))
            .select(key, F.unix_seconds(F.col("w.start")).alias("window_start"),
                    F.unix_seconds(F.col("w.end")).alias("window_end"), "min_temperature", "last_ts"))


def ingest_windows_stream(readings: DataFrame, key: str, order: str, ts: str, value: str, size: str,
                          slide: str | None = None, offset: str | None = None,
                          tolerance: str = "10 seconds") -> DataFrame:
    """Processing-time windows on a live stream: each row is stamped with the time it is processed.

    Replays of recorded input should use the recorded ingest column with
    :func:`kestrel.operators.windows.time_windows` instead, since live
    processing time is not repeatable.  Run in ``update`` mode.
    """
    stamped = readings.withColumn("ingest_time", F.current_timestamp()).withWatermark("ingest_time", tolerance)
    return time_windows(stamped, key, "ingest_time", size, slide, offset, min_and_last(value, ts, order))
