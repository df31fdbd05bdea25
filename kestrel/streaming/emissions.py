"""First results and revisions of late windows on a stream, exactly as in the batch form.

Spark's own watermark moves once per micro-batch, so it cannot say which row closed
a window.  Here every row meets the watermark of the rows before it, over all
micro-batches.  Windows that may still change are carried from one batch to the next
in a table of their own; it holds one row per key and open window, not their readings.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators.scan import DEFAULT_BLOCK_ROWS, Scan, keyed_running
from kestrel.operators.watermarks import TOO_LATE, lateness_class, window_fire_points
from kestrel.operators.windows import window_start
from kestrel.session import attempt_folder, one_attempt_per_batch, stream_run


def _last_progress(spark: SparkSession, base: str, run: str, batch_id: int | None = None) -> tuple[int | None, str | None]:
    """Greatest event time before a batch (or of all batches), and the folder with the windows left open."""
    try:
        done = spark.read.parquet(f"{base}/progress/run=r{run}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None, None
    if batch_id is not None:
        done = done.where(F.col("batch_id") < batch_id)
    last = done.agg(F.max_by(F.struct("max_ts", "open_windows"), F.struct("batch_id", "attempt"))).first()[0]
    return tuple(last) if last else (None, None)


def _passed(end: Column, newest: int | None, delay: int) -> Column:
    """Whether the watermark had reached a window's end before this batch."""
    return F.lit(False) if newest is None else end + F.lit(delay) <= F.lit(newest)


def emission_batches(out_path: str, order: str, key: str, ts: str, value: str, size: int, delay: int, lateness: int,
                     block_rows: int = DEFAULT_BLOCK_ROWS, run_id: str | None = None):
    """A ``foreachBatch`` function that writes every result a window emits, and the rows that come too late.

    A window emits when the watermark reaches its end (``emit_<order>`` is the row
    that moved it there), then once more for each accepted late row.  Results go to
    ``emissions``, too-late rows to ``late``; read them with :func:`emitted_windows`.
    A batch replayed after a restart starts from the same open windows and writes
    the same rows into a new attempt folder.  Rows of a later batch must come later
    in ``order``.  Each run (a query with its checkpoint, or ``run_id``) is on its own.
    """
    base = out_path.rstrip("/")

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        name = run_id or stream_run(batch)
        newest, open_windows = _last_progress(spark, base, name, batch_id)
        folder = lambda kind: attempt_folder(f"{base}/{kind}", batch_id, name)

        rows = keyed_running(batch.select(order, key, ts, value), [], [order], [Scan("_seen", "max_before", F.col(ts))], block_rows)
        seen = F.greatest(F.col("_seen"), F.lit(newest).cast("bigint"))
        start = window_start(F.col(ts), size)
        marked = rows.withColumn("window_start", start).withColumn("wm", seen - F.lit(delay)).withColumn(
            "class", lateness_class(F.col("wm"), start + F.lit(size), lateness))
        marked.where(F.col("class") == TOO_LATE).select(order, key, ts, value, "window_start", "wm").write.parquet(folder("late"))

        counted = marked.where(F.col("class") != TOO_LATE).select(key, "window_start", order, ts, value, F.lit(False).alias("held"))
        arrivals = batch.select(order, ts)
        if open_windows:
            held = spark.read.parquet(open_windows).withColumn("held", F.lit(True))
            counted = counted.unionByName(held)
            # Open windows need to know when they fire even if this batch has no row for them.
            arrivals = arrivals.unionByName(held.select(F.lit(None).cast("bigint").alias(order), F.col("window_start").alias(ts)).distinct())
        fires = window_fire_points(arrivals, order, ts, size, delay, block_rows)
        end = F.col("window_start") + F.lit(size)
        joined = counted.withColumn("window_end", end).join(fires, "window_end", "left")

        series = Window.partitionBy(key, "window_start").orderBy(order)
        at, fire, following = F.col(order), F.col(f"fire_{order}"), F.col("_next")
        upto = joined.withColumn("_next", F.lead(order).over(series)).withColumn(
            "min_temperature", F.min(value).over(series.rowsBetween(Window.unboundedPreceding, 0)))
        passed = _passed(end, newest, delay)
        first = ~passed & fire.isNotNull() & (at <= fire) & (following.isNull() | (following > fire))
        revised = ~F.col("held") & (passed | F.coalesce(at > fire, F.lit(False)))
        (upto.where(first | revised)
         .select(key, "window_start", F.when(first, fire).otherwise(at).alias(f"emit_{order}"), "min_temperature",
                 F.col(ts).alias("last_ts")).write.parquet(folder("emissions")))

        now = batch.agg(F.greatest(F.max(ts), F.lit(newest).cast("bigint"))).first()[0]
        left = folder("open")
        still = F.lit(True) if now is None else end + F.lit(lateness + delay) > F.lit(now)
        (counted.where(still).groupBy(key, "window_start")
         .agg(F.max(order).alias(order), F.max_by(ts, order).alias(ts), F.min(value).alias(value)).write.parquet(left))
        # Progress last: a batch counts as done for later ones only once its outputs exist.
        spark.createDataFrame([(now, left)], "max_ts BIGINT, open_windows STRING").write.parquet(folder("progress"))
    return run


def emitted_windows(spark: SparkSession, out_path: str, run: str, order: str, key: str, ts: str, value: str, size: int,
                    delay: int, flush: bool = False) -> DataFrame:
    """(key, window_start, emit_<order>, min_temperature, last_ts) written by one run of :func:`emission_batches`.

    With ``flush``, windows that no watermark has reached are added with a null
    ``emit_<order>``, as at the end of the input.
    """
    base = out_path.rstrip("/")
    columns = [key, "window_start", f"emit_{order}", "min_temperature", "last_ts"]
    done = one_attempt_per_batch(spark.read.parquet(f"{base}/emissions").where(F.col("run") == f"r{run}")).select(*columns)
    newest, open_windows = _last_progress(spark, base, run)
    if not flush or not open_windows:
        return done
    waiting = spark.read.parquet(open_windows).where(~_passed(F.col("window_start") + F.lit(size), newest, delay))
    return done.unionByName(waiting.select(key, "window_start", F.lit(None).cast("bigint").alias(f"emit_{order}"),
                                           F.col(value).alias("min_temperature"), F.col(ts).alias("last_ts")))
