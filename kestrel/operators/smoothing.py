"""Exponential smoothing in arrival order, spread over arrival blocks.

Each row turns the smoothed value before it into ``(1 - w) * before + w * value``, a
linear function, and linear functions in a row make one linear function again.  So
every stretch of a key's series is folded on its own, from zero, together with the
factor that is left of whatever comes before; the stretches' functions are applied
one after another, and each row gets the part of the value carried into its stretch.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.scan import BLOCK, DEFAULT_BLOCK_ROWS, Blocking, plan_blocks


def _fold_stretches(weight: float, key: str, order: str, value: str):
    """Rows sorted by key, block and order, each with its smoothed value from zero and the factor left of the past."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, own, left = None, 0.0, 1.0
        for batch in batches:
            owns, lefts = [], []
            for stretch, x in zip(zip(batch[key], batch[BLOCK]), batch[value].tolist()):
                if stretch != current:
                    current, own, left = stretch, 0.0, 1.0
                own = (1 - weight) * own + weight * x
                left *= 1 - weight
                owns.append(own)
                lefts.append(left)
            yield batch.assign(own=owns, left=lefts)
    return run


def _carry(key: str):
    """Stretches sorted by key and block, each with the smoothed value that the ones before it hand on."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, carried = None, 0.0
        for batch in batches:
            before = []
            for name, first, own, left in zip(batch[key], batch["first"], batch["own"], batch["left"]):
                if name != current:
                    current, carried = name, first  # the first value smoothed with itself is itself
                before.append(carried)
                carried = own + left * carried
            yield pd.DataFrame({key: batch[key], BLOCK: batch[BLOCK], "before": before})
    return run


def smoothed(df: DataFrame, key: str, order: str, value: str, weight: float, block_rows: int = DEFAULT_BLOCK_ROWS,
             blocking: Blocking | None = None) -> DataFrame:
    """Every row (order, key, value) with ``smoothed``: ``1 - weight`` of the key's smoothed value before it and ``weight`` of its own.

    A key's first row is its own smoothed value.  On a streaming frame the last
    smoothed value of each key is kept as state.
    """
    rows = df.select(order, key, value)
    names = {x.name: x.dataType.simpleString() for x in rows.schema}
    shape = ", ".join(f"`{x}` {kind}" for x, kind in names.items())
    if df.isStreaming:
        from kestrel.streaming.processors import Smoothing
        from kestrel.streaming.state import enable_state_store

        enable_state_store(df.sparkSession)
        return rows.groupBy(key).transformWithStateInPandas(Smoothing(key, order, value, weight), f"{shape}, smoothed DOUBLE",
                                                            "append", "None")
    blocking = blocking or plan_blocks(rows, order, block_rows)
    blocked = rows.withColumn(BLOCK, blocking.column(order)).repartition(key, BLOCK).sortWithinPartitions(key, BLOCK, order)
    folded = blocked.mapInPandas(_fold_stretches(weight, key, order, value), f"{shape}, {BLOCK} BIGINT, own DOUBLE, `left` DOUBLE")
    stretches = folded.groupBy(key, BLOCK).agg(F.min_by(value, order).alias("first"), F.max_by("own", order).alias("own"),
                                               F.max_by("left", order).alias("left"))
    before = (stretches.repartition(key).sortWithinPartitions(key, BLOCK)
              .mapInPandas(_carry(key), f"`{key}` {names[key]}, {BLOCK} BIGINT, before DOUBLE"))
    return folded.join(before, [key, BLOCK]).select(order, key, value, (F.col("own") + F.col("left") * F.col("before")).alias("smoothed"))
