"""Keyed windows: tumbling, sliding, offset, session and count windows.

Event time is an integer column of epoch seconds; windows are ``[start,
start + size)`` aligned to the epoch.  Every window aggregate is a plain
``groupBy(key, window)``, so Spark combines partial aggregates before the
shuffle and a hot key costs no more than its number of windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.running import arrival_number
from kestrel.operators.scan import DEFAULT_BLOCK_ROWS, Blocking, Scan, parallelism_of, blocks_for, keyed_running


def window_start(ts: Column, size: int, offset: int = 0) -> Column:
    """Start of the ``size``-second tumbling window holding ``ts`` (floor, also for negatives)."""
    return ts - F.pmod(ts - F.lit(offset), F.lit(size))


def min_and_last(value: str, ts: str, order: str) -> list[Column]:
    """The window reducer: lowest ``value`` and the ``ts`` of the last-arrived row."""
    return [F.min(value).alias("min_temperature"), F.max_by(ts, order).alias("last_ts")]


def tumbling(df: DataFrame, key: str, ts: str, size: int, aggs: list[Column]) -> DataFrame:
    """Aggregate per key and ``size``-second tumbling window of ``ts``."""
    start = window_start(F.col(ts), size)
    return (df.groupBy(key, start.alias("window_start")).agg(*aggs)
            .withColumn("window_end", F.col("window_start") + F.lit(size)))


def sliding_starts(ts: Column, size: int, slide: int) -> Column:
    """Array of the starts of every ``size``/``slide`` window holding ``ts``."""
    last = window_start(ts, slide)
    k = size // slide
    return F.array(*[last - F.lit(i * slide) for i in range(k)])


def time_windows(df: DataFrame, key: str, t: str, size: str, slide: str | None, offset: str | None,
                 aggs: list[Column]) -> DataFrame:
    """Aggregate per key and timestamp window (tumbling, sliding or offset), via Spark's ``window``."""
    w = F.window(t, size, slide or size, offset or "0 seconds")
    agged = df.groupBy(key, w.alias("w")).agg(*aggs)
    return agged.select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        *[c for c in agged.columns if c not in (key, "w")])


def sessions(df: DataFrame, key: str, ts: str, gap: int, aggs: list[Column]) -> DataFrame:
    """Per key, sessions of ``ts`` separated by gaps longer than ``gap`` seconds.

    Readings exactly ``gap`` apart share a session.  ``session_end`` is the
    session's greatest ``ts`` plus ``gap``.  Built on Spark's
    ``session_window``, which also runs on a stream (append mode, with a
    watermark on the event time).  It merges sessions inside each input
    partition before the shuffle but finishes each key's sessions in one
    task; for large batch tables use :func:`gap_sessions`.
    """
    t = F.timestamp_seconds(F.col(ts))
    sw = F.session_window(t, f"{gap} seconds")
    agged = df.groupBy(key, sw.alias("s")).agg(*aggs)
    return agged.select(key, F.unix_seconds(F.col("s.start")).alias("session_start"),
                        F.unix_seconds(F.col("s.end")).alias("session_end"),
                        *[c for c in agged.columns if c not in (key, "s")])


def count_tumbling(df: DataFrame, key: str, order: str, value: str, ts: str, size: int,
                   block_rows: int = DEFAULT_BLOCK_ROWS, blocking: Blocking | None = None) -> DataFrame:
    """Every ``size`` consecutive rows of a key form a window; incomplete tails are dropped."""
    numbered = arrival_number(df, key, order, block_rows, blocking=blocking)
    win = ((F.col("rn") - 1) / F.lit(size)).cast("long") + 1
    return (numbered.groupBy(key, win.alias("window_no"))
            .agg(F.count(F.lit(1)).alias("_n"), F.min(order).alias(f"first_{order}"),
                 F.max(order).alias(f"last_{order}"), F.min(value).alias("min_temperature"),
                 F.max_by(ts, order).alias("last_ts"))
            .where(F.col("_n") == size).drop("_n"))


def count_sliding(df: DataFrame, key: str, order: str, value: str, ts: str, size: int, slide: int,
                  block_rows: int = DEFAULT_BLOCK_ROWS, blocking: Blocking | None = None) -> DataFrame:
    """On every ``slide``-th row of a key, summarise its last ``size`` rows (or fewer).

    Each row is copied to the (at most ``size / slide``) firings that include
    it and the firings are aggregated, so no key is ever held in one window
    frame.
    """
    numbered = arrival_number(df, key, order, block_rows, blocking=blocking)
    rn = F.col("rn")
    first_fire = ((rn + F.lit(slide - 1)) / F.lit(slide)).cast("long") * slide
    ends = F.sequence(first_fire, rn + F.lit(size - 1), F.lit(slide))
    fired = numbered.select(key, order, value, ts, "rn", F.explode(ends).alias("j"))
    return (fired.groupBy(key, "j")
            .agg(F.count(F.lit(1)).alias("n"), F.min(value).alias("min_temperature"),
                 F.max_by(order, "rn").alias(f"end_{order}"), F.max_by(ts, "rn").alias("last_ts"),
                 F.max("rn").alias("_last_rn"))
            # a firing exists only once its j-th row has arrived
            .where(F.col("_last_rn") == F.col("j"))
            .select(key, f"end_{order}", "n", "min_temperature", "last_ts"))


def min_by_window(df: DataFrame, key: str, ts: str, size: int, value: str, order: str) -> DataFrame:
    """Per key and window, the whole row with the lowest ``value`` (earliest arrival wins ties)."""
    start = window_start(F.col(ts), size)
    best = F.min(F.struct(F.col(value).alias("v"), F.col(order).alias("o"), F.col(ts).alias("t")))
    return (df.groupBy(key, start.alias("window_start")).agg(best.alias("b"))
            .select(key, "window_start", F.col("b.o").alias(order), F.col("b.t").alias(ts),
                    F.col("b.v").alias(value)))


def gap_sessions(df: DataFrame, key: str, ts: str, gap: int, order: str, value: str,
                 block_rows: int = DEFAULT_BLOCK_ROWS, blocking: Blocking | None = None) -> DataFrame:
    """Per key, sessions of ``ts`` split where consecutive times are more than ``gap`` apart.

    Event time is cut into buckets ``gap`` seconds wide.  Two readings of one
    bucket are less than ``gap`` apart, so only a bucket's earliest reading
    can open a session, and it does exactly when the key's previous bucket
    is empty or ended more than ``gap`` earlier (an equi-join of each bucket
    with the one before it).  Every bucket then belongs to the latest start
    at or before it: one arrival-block scan over the bucket table, which is
    far smaller than the readings for a busy sensor and spread over many
    tasks for a hot one.  Returns ``(key, session_start, session_end, n,
    min_temperature, last_ts)`` with ``session_end`` = greatest time +
    ``gap`` and ``last_ts`` the time of the last-arrived reading.
    """
    t = F.col(ts)
    bucket = F.floor(t / F.lit(gap)).cast("long")
    buckets = df.groupBy(key, bucket.alias("_k")).agg(
        F.min(ts).alias("_lo"), F.max(ts).alias("_hi"), F.count(F.lit(1)).alias("_n"),
        F.min(value).alias("_min"), F.max_by(ts, order).alias("_last_ts"), F.max(order).alias("_last"))
    before = buckets.select(key, (F.col("_k") + 1).alias("_k"), F.col("_hi").alias("_prev_hi"))
    starts = buckets.join(before, on=[key, "_k"], how="left").withColumn(
        "_start", F.when(F.col("_prev_hi").isNull() | (F.col("_lo") - F.col("_prev_hi") > F.lit(gap)),
                         F.col("_lo")))
    if blocking is None:
        lo, hi, n = df.agg(F.min(ts), F.max(ts), F.count(F.lit(1))).first()
        blocking = blocks_for(None if lo is None else lo // gap, None if hi is None else hi // gap, n,
                              block_rows, parallelism=parallelism_of(df))
    sess = keyed_running(starts, [key], ["_k"], [Scan("session_start", "max", F.col("_start"))], block_rows,
                         blocking=blocking)
    return (sess.groupBy(key, "session_start")
            .agg((F.max("_hi") + F.lit(gap)).alias("session_end"), F.sum("_n").alias("n"),
                 F.min("_min").alias("min_temperature"), F.max_by("_last_ts", "_last").alias("last_ts")))
