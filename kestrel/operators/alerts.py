"""Stateful alerts: rise alerts with processing-time deadlines, and event-time deadlines.

**Rise alert.**  Per key keep the last value (0.0 before the first row) and
at most one deadline.  A row above the last value sets ``deadline = clock +
interval`` unless one is set; a row below it clears the deadline; an equal
row does nothing.  A deadline fires when any row (of any key) arrives with
``clock >= deadline``, before that row is applied; firing emits an alert,
clears the deadline and keeps the last value.  Deadlines after the final
clock value never fire.

The clock rises with arrival order, so a deadline set by key ``k`` can only
be reached before ``k``'s next row if that next row's clock reaches it too.
Each key can therefore be replayed on its own rows plus the final clock
value.  A fall always clears the deadline, so a key's series is cut into
*stretches* that end at each fall, and these are cut again at the bounds of
arrival blocks, so that no stretch is one task however long it rises:

1. For each piece at a block's edge, a table tells which deadline the piece
   hands on for every deadline that it may be handed.
2. The tables of a stretch are looked up one after another, which gives the
   deadline at the start of each piece.
3. All pieces are replayed at once, each from its own deadline.

Rows equal to the one before change nothing and are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.running import keyed_previous
from kestrel.operators.scan import BLOCK, DEFAULT_BLOCK_ROWS, Blocking, Scan, keyed_running, plan_blocks

# What a replayed row stands for; real rows are rises or falls.
_CARRIED, _RISE, _FALL, _LEFT = 0, 1, 2, 3


def deadlines_handed_on(clocks: np.ndarray, interval: int) -> np.ndarray:
    """For each rise of a piece that can be the first to reach a deadline set before the piece: the last deadline set from there on.

    ``clocks`` are the sorted clock values of the rises.  A deadline set before
    the piece lies at most one interval after its start, which bounds the result.
    """
    if not len(clocks):
        return clocks
    fires = np.searchsorted(clocks, clocks + interval)
    last = np.where(fires < len(clocks), fires, np.arange(len(clocks)))
    while not np.array_equal(further := last[last], last):
        last = further
    return clocks[last[:fires[0] + 1]] + interval


def _tables(interval: int):
    @F.pandas_udf("array<bigint>")
    def run(clocks: pd.Series) -> pd.Series:
        return clocks.map(lambda x: deadlines_handed_on(np.asarray(x, np.int64), interval))

    return run


def _carry(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pieces sorted by key, stretch and block: the deadline at the start of each, and the one that a stretch without a fall leaves."""
    stretch, block, deadline = None, None, None
    for batch in batches:
        out = []
        for key, number, this, clocks, left, fell in zip(*(batch[x] for x in ("id", "seg", BLOCK, "clocks", "left", "fell"))):
            if (key, number) != stretch:
                if deadline is not None:
                    out.append((*stretch, block, deadline, _LEFT))
                stretch, deadline = (key, number), None
            elif deadline is not None:
                out.append((key, number, this, deadline, _CARRIED))
            block = this
            at = 0 if deadline is None else np.searchsorted(clocks[:len(left)], deadline)
            if fell:
                deadline = None
            elif at < len(left):
                deadline = int(left[at])
        yield pd.DataFrame(out, columns=["id", "seg", BLOCK, "clock_us", "step"])
    if deadline is not None:
        yield pd.DataFrame([(*stretch, block, deadline, _LEFT)], columns=["id", "seg", BLOCK, "clock_us", "step"])


def _replay(interval: int):
    """Fires the deadlines of sorted pieces; rows of one piece may span several batches."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        piece, deadline = None, None
        for batch in batches:
            fired = []
            for *this, clock, step in zip(*(batch[x].tolist() for x in ("id", "seg", BLOCK, "clock_us", "step"))):
                if step == _LEFT:
                    fired.append((this[0], clock))
                    continue
                if this != piece:
                    piece, deadline = this, None
                if step == _CARRIED:
                    deadline = clock
                    continue
                if deadline is not None and clock >= deadline:
                    fired.append((this[0], deadline))
                    deadline = None
                if step == _FALL:
                    deadline = None
                elif deadline is None:
                    deadline = clock + interval
            yield pd.DataFrame(fired, columns=["id", "fired_at_us"])

    return run


def last_clock(df: DataFrame, clock: str) -> Column:
    """The greatest ``clock`` of all rows in epoch microseconds, as a scalar subquery."""
    return df.select(F.max(F.unix_micros(F.col(clock)))).scalar()


def rise_alerts(df: DataFrame, key: str, order: str, value: str, clock: str, interval_s: int,
                block_rows: int = DEFAULT_BLOCK_ROWS, blocking: Blocking | None = None,
                prev: str | None = None, end_clock: Column | None = None) -> DataFrame:
    """Alerts ``(key, fired_at, interval_s)`` for rises not followed by a fall within ``interval_s``.

    ``clock`` is a timestamp that never decreases along ``order`` (the
    processing time of each row).  ``prev`` may name a column that already
    holds each row's previous value of its key (null for the first row), so
    a caller that also needs it computes it once.  ``end_clock`` may give the
    final clock value of the input (epoch microseconds) as a scalar subquery
    over a cheaper frame; otherwise it is the maximum of ``clock`` over ``df``.
    Rows equal to the one before neither set nor clear a deadline, so they are
    dropped before stretches are formed.  On a streaming frame the rule runs as
    a keyed state machine with event-time timers on the clock.
    """
    if df.isStreaming:
        from kestrel.streaming.jobs import rise_alert_stream

        return rise_alert_stream(df, key, order, value, clock, interval_s)
    base = df.select(key, order, value, clock, *([prev] if prev else []))
    blocking = blocking or plan_blocks(base, order, block_rows)
    base = base.withColumn(BLOCK, blocking.column(order))
    if prev:
        with_prev = base.withColumn("_prev", F.coalesce(F.col(prev), F.lit(0.0)))
    else:
        with_prev = keyed_previous(base, key, order, value, block_rows, default=0.0, name="_prev",
                                   blocking=blocking)
    flagged = with_prev.select(key, order, clock, BLOCK,
                          (F.col(value) > F.col("_prev")).alias("rise"),
                          (F.col(value) < F.col("_prev")).alias("fall"))
    falls = keyed_running(flagged, [key], [order],
                          [Scan("_falls", "sum", F.col("fall").cast("long"))], block_rows, blocking=blocking)
    rows = falls.where("rise OR fall").select(
        F.col(key).alias("id"), (F.col("_falls") - F.col("fall").cast("long")).alias("seg"), BLOCK, F.col(order).alias("place"),
        F.unix_micros(F.col(clock)).alias("clock_us"), F.when(F.col("fall"), _FALL).otherwise(_RISE).alias("step"))
    interval_us = int(interval_s) * 1_000_000

    # Only a block's first and last stretch of a key can go on in other blocks.
    block = Window.partitionBy("id", BLOCK)
    edges = rows.withColumn("low", F.min("seg").over(block)).withColumn("high", F.max("seg").over(block)).where("seg IN (low, high)")
    pieces = edges.groupBy("id", "seg", BLOCK).agg(
        F.sort_array(F.collect_list(F.when(F.col("step") == _RISE, F.col("clock_us")))).alias("clocks"),
        (F.max("step") == _FALL).alias("fell"))
    tables = pieces.withColumn("left", _tables(interval_us)("clocks")).repartition("id", "seg").sortWithinPartitions("id", "seg", BLOCK)
    end_us = last_clock(df, clock) if end_clock is None else end_clock
    carried = tables.mapInPandas(_carry, f"id STRING, seg BIGINT, {BLOCK} BIGINT, clock_us BIGINT, step INT").where(
        (F.col("step") == _CARRIED) | (F.col("clock_us") <= end_us))
    ordered = (rows.unionByName(carried, allowMissingColumns=True).repartition("id", "seg", BLOCK)
               .sortWithinPartitions("id", "seg", BLOCK, F.asc_nulls_first("place")))
    fired = ordered.select("id", "seg", BLOCK, "clock_us", "step").mapInPandas(
        _replay(interval_us), "id STRING, fired_at_us BIGINT")
    return fired.select(F.col("id").alias(key), F.timestamp_micros("fired_at_us").alias("fired_at"),
                        F.lit(int(interval_s)).alias("interval_s"))


def event_deadlines(df: DataFrame, key: str, order: str, ts: str, register, delay: int) -> DataFrame:
    """Deadlines ``ts + delay`` per key that expire uncancelled.

    Each row registers (``register`` true) or deletes (false) the deadline
    ``ts + delay`` of its key; for every ``(key, deadline)`` the last action
    in arrival order decides, and registered deadlines expire at the end.
    On a streaming frame the deadlines are event-time timers that fire as the
    watermark passes them.
    """
    if df.isStreaming:
        from kestrel.streaming.jobs import event_deadlines_stream

        return event_deadlines_stream(df, key, order, ts, register, delay)
    deadline = F.col(ts) + F.lit(delay)
    last = F.max_by(register, F.col(order))
    return (df.groupBy(key, deadline.alias("deadline")).agg(last.alias("_registered"))
            .where(F.col("_registered")).select(key, "deadline"))
