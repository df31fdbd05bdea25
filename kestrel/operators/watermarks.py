"""Watermarks and late data, computed exactly in arrival order.

The watermark a row meets on arrival is the greatest event time among the
rows that arrived before it, minus a disorder bound.  It is a prefix maximum
over the whole table in arrival order, computed with the arrival-block scan
(:mod:`kestrel.operators.scan`): a window per block, a capped table of block
maxima, and a broadcast of that small table back to the blocks.  So it is
deterministic (it advances after every row) and never runs in one task.

With a window of ``size`` seconds ending at ``end`` and allowed lateness
``L``, a row is *on time* when it met no watermark or ``wm < end``, *late but
accepted* when ``end <= wm < end + L`` and *too late* when ``wm >= end + L``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.scan import DEFAULT_BLOCK_ROWS, Blocking, Scan, keyed_running
from kestrel.operators.windows import sliding_starts, window_start

ON_TIME, ACCEPTED, TOO_LATE = "on_time", "accepted", "too_late"


def arrival_watermark(df: DataFrame, order: str, ts: str, delay: int, marker: Column | None = None,
                      name: str = "wm", block_rows: int = DEFAULT_BLOCK_ROWS,
                      blocking: Blocking | None = None) -> DataFrame:
    """Add ``name``: greatest ``ts`` among earlier rows minus ``delay`` (null for the first).

    With ``marker``, only rows where it is true advance the watermark.
    """
    value = F.col(ts) if marker is None else F.when(marker, F.col(ts))
    out = keyed_running(df, [], [order], [Scan("_seen", "max_before", value)], block_rows, blocking=blocking)
    return out.withColumn(name, F.col("_seen") - F.lit(delay)).drop("_seen")


def behind(ts: Column, wm: Column) -> Column:
    """True when a watermark exists and the event time is at or behind it."""
    return F.coalesce(ts <= wm, F.lit(False))


def lateness_class(wm: Column, end: Column, lateness: int) -> Column:
    """``on_time``, ``accepted`` or ``too_late`` for a row of the window ending at ``end``."""
    return (F.when(wm.isNull() | (wm < end), F.lit(ON_TIME))
            .when(wm < end + F.lit(lateness), F.lit(ACCEPTED))
            .otherwise(F.lit(TOO_LATE)))


def classify_lateness(df: DataFrame, order: str, ts: str, size: int, delay: int, lateness: int,
                      block_rows: int = DEFAULT_BLOCK_ROWS, blocking: Blocking | None = None) -> DataFrame:
    """Add ``wm``, ``window_start`` and the lateness ``class`` of every row."""
    out = arrival_watermark(df, order, ts, delay, block_rows=block_rows, blocking=blocking)
    start = window_start(F.col(ts), size)
    return (out.withColumn("window_start", start)
            .withColumn("class", lateness_class(F.col("wm"), start + F.lit(size), lateness)))


def lateness_summary(classified: DataFrame) -> DataFrame:
    """Per window start (all keys together): counts of on-time, accepted and too-late rows."""
    return (classified.groupBy("window_start")
            .agg(*[F.count(F.when(F.col("class") == c, 1)).alias(c) for c in (ON_TIME, ACCEPTED, TOO_LATE)]))


def windows_after_lateness(classified: DataFrame, key: str, order: str, ts: str, value: str,
                           size: int) -> DataFrame:
    """Final window results with too-late rows left out (the last revision of each window)."""
    kept = classified.where(F.col("class") != TOO_LATE)
    return (kept.groupBy(key, "window_start")
            .agg(F.min(value).alias("min_temperature"), F.max_by(ts, order).alias("last_ts"))
            .select(key, "window_start", (F.col("window_start") + F.lit(size)).alias("window_end"),
                    "min_temperature", "last_ts"))


def ascending_windows(df: DataFrame, key: str, order: str, ts: str, value: str, size: int,
                      block_rows: int = DEFAULT_BLOCK_ROWS, blocking: Blocking | None = None) -> DataFrame:
    """Tumbling windows under an ascending-time watermark.

    A row is dropped when the greatest earlier event time has reached its
    window's end; equal times are never late.  Open windows are included.
    """
    marked = arrival_watermark(df, order, ts, 0, block_rows=block_rows, blocking=blocking)
    start = window_start(F.col(ts), size)
    kept = marked.where(F.col("wm").isNull() | (F.col("wm") < start + F.lit(size)))
    return (kept.groupBy(key, start.alias("window_start"))
            .agg(F.min(value).alias("min_temperature"), F.max_by(ts, order).alias("last_ts"))
            .select(key, "window_start", (F.col("window_start") + F.lit(size)).alias("window_end"),
                    "min_temperature", "last_ts"))


def sliding_counts_with_watermark(df: DataFrame, key: str, order: str, ts: str, size: int, slide: int,
                                  delay: int, block_rows: int = DEFAULT_BLOCK_ROWS,
                                  blocking: Blocking | None = None) -> DataFrame:
    """Row counts per key and sliding window; a row is left out of windows its watermark has closed."""
    marked = arrival_watermark(df, order, ts, delay, block_rows=block_rows, blocking=blocking)
    exploded = marked.select(key, "wm", F.explode(sliding_starts(F.col(ts), size, slide)).alias("window_start"))
    counted = exploded.where(F.col("wm").isNull() | (F.col("wm") < F.col("window_start") + F.lit(size)))
    return counted.groupBy(key, "window_start").agg(F.count(F.lit(1)).alias("n"))


def window_fire_points(df: DataFrame, order: str, ts: str, size: int, delay: int,
                       block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """For every window end ``E`` that has rows, the first arrival whose watermark reaches ``E``.

    The watermark including row ``r`` is the greatest event time up to ``r``
    minus ``delay``, so it first reaches ``E`` at the first row with
    ``ts >= E + delay``.  That is a suffix minimum of arrival order over event
    time, taken per window bucket and then across buckets with the block scan.
    Returns ``(window_end, fire_<order>)``; the fire point is null when no row
    ever reaches ``E``.
    """
    shift = size * (delay // size)
    inner = delay % size
    bucket = window_start(F.col(ts), size)
    per_bucket = (df.groupBy(bucket.alias("b"))
                  .agg(F.min(F.when(F.col(ts) - bucket >= F.lit(inner), F.col(order))).alias("within"),
                       F.min(order).alias("whole")))
    # The bucket that decides a window's firing may itself hold no rows, so
    # every window's deciding bucket is added as a candidate.
    empty = F.lit(None).cast(per_bucket.schema["whole"].dataType)
    deciding = per_bucket.select((F.col("b") + F.lit(size + shift)).alias("b"),
                                 empty.alias("within"), empty.alias("whole"))
    buckets = (per_bucket.unionByName(deciding).groupBy("b")
               .agg(F.min("within").alias("within"), F.min("whole").alias("whole")))
    # Blocks of ``block_rows`` window buckets each, fixed in event time, so no
    # pass over the input is needed to size them.  Their number follows the
    # time span, so the join back is left to the planner (no broadcast hint).
    bucket_blocks = Blocking(0, size * block_rows, 2, counted=False)
    later = keyed_running(buckets.withColumn("_desc", -F.col("b")), [], ["_desc"],
                          [Scan("after", "min_before", F.col("whole"))], block_rows, blocking=bucket_blocks)
    return later.select((F.col("b") - F.lit(shift)).alias("window_end"),
                        F.least(F.col("within"), F.col("after")).alias(f"fire_{order}"))


def allowed_lateness_emissions(df: DataFrame, key: str, order: str, ts: str, value: str, size: int,
                               delay: int, lateness: int, block_rows: int = DEFAULT_BLOCK_ROWS,
                               blocking: Blocking | None = None) -> DataFrame:
    """Every result a window with allowed lateness emits: its first firing and each late revision.

    A window fires right after the first arrival whose watermark reaches its
    end (``emit_<order>`` = that arrival) if it holds counted rows by then;
    afterwards every counted row of the window re-emits it (``emit_<order>``
    = the row itself).  A window that never fires emits once at the end with
    a null ``emit_<order>``.  Too-late rows are not counted.
    """
    classified = classify_lateness(df, order, ts, size, delay, lateness, block_rows, blocking)
    counted = classified.where(F.col("class") != TOO_LATE)
    fires = window_fire_points(df, order, ts, size, delay, block_rows)
    fire = F.col(f"fire_{order}")
    rows = (counted.withColumn("window_end", F.col("window_start") + F.lit(size))
            .join(fires, on="window_end", how="left"))
    w = Window.partitionBy(key, "window_start").orderBy(order)
    nxt = F.lead(order).over(w)
    o = F.col(order)
    rows = rows.select(key, "window_start", order, ts, fire,
                       F.min(value).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("min_temperature"),
                       nxt.alias("_next"))
    first_fire = fire.isNotNull() & (o <= fire) & (F.col("_next").isNull() | (F.col("_next") > fire))
    revision = fire.isNotNull() & (o > fire)
    never = fire.isNull() & F.col("_next").isNull()
    emit = F.when(first_fire, fire).when(revision, o)
    return (rows.where(first_fire | revision | never)
            .select(key, "window_start", emit.alias(f"emit_{order}"), "min_temperature",
                    F.col(ts).alias("last_ts")))
