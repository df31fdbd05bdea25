"""Caller-supplied functions: folds, mapped partitions with hooks, whole-window functions.

These run Python over pandas batches that Spark partitions and shuffles; they
are the extension points for logic that has no built-in expression.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kestrel.operators.scan import BLOCK, DEFAULT_BLOCK_ROWS, Blocking, plan_blocks
from kestrel.operators.windows import window_start


def fold_by_key(df: DataFrame, keys: list[str], order: str, fields: list[str],
                reducer: Callable[[dict, dict], dict], schema: str,
                merge: Callable[[dict, dict], dict] | None = None,
                block_rows: int = DEFAULT_BLOCK_ROWS, blocking: Blocking | None = None) -> DataFrame:
    """Fold ``reducer(acc, row) -> acc`` over each key's rows in arrival order.

    Rows are sorted by Spark and streamed through the reducer, so no key is held
    in memory whole, and any reducer gives the same answer at every table size.
    One key's rows pass through one task, unless ``merge(earlier, later)`` is
    given, which joins the results of two neighbouring stretches of a series:
    each key is then folded per arrival block and the blocks are merged.
    ``schema`` lists the key columns followed by ``fields``.  On a streaming
    frame the accumulator is kept as state across micro-batches and restarts,
    and a key's result is emitted again whenever rows of it arrive.
    """
    source = df.select(*keys, order, *fields)
    if df.isStreaming:
        from kestrel.streaming.processors import CallerFold
        from kestrel.streaming.state import enable_state_store

        enable_state_store(df.sparkSession)
        state = StructType([x for x in StructType.fromDDL(schema) if x.name in fields])
        return source.groupBy(*keys).transformWithStateInPandas(CallerFold(keys, order, fields, reducer, state), schema, "append", "None")
    if merge is None:
        return _fold_sorted(source, keys, order, fields, reducer, schema)
    blocking = blocking or plan_blocks(source, order, block_rows)
    blocked = source.withColumn(BLOCK, blocking.column(order))
    partial = _fold_sorted(blocked, [*keys, BLOCK], order, fields, reducer, f"{BLOCK} BIGINT, {schema}")
    return _fold_sorted(partial, keys, BLOCK, fields, merge, schema)


def _fold_sorted(df: DataFrame, keys: list[str], order: str, fields: list[str],
                 reducer: Callable[[dict, dict], dict], schema: str) -> DataFrame:
    """One row per key: ``reducer`` over its rows, streamed in sorted order."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, acc = None, None
        for batch in batches:
            done = []
            rows = zip(zip(*(batch[k] for k in keys)), zip(*(batch[f] for f in fields)))
            for key, values in rows:
                item = dict(zip(fields, values))
                if key == current:
                    acc = reducer(acc, item)
                    continue
                if acc is not None:
                    done.append(dict(zip(keys, current)) | acc)
                current, acc = key, item
            yield pd.DataFrame(done, columns=[*keys, *fields])
        if acc is not None:
            yield pd.DataFrame([dict(zip(keys, current)) | acc], columns=[*keys, *fields])

    return df.repartition(*keys).sortWithinPartitions(*keys, order).mapInPandas(run, schema)


def map_with_setup(df: DataFrame, open_fn: Callable[[int], object],
                   map_fn: Callable[[object, pd.DataFrame, int], pd.DataFrame],
                   close_fn: Callable[[object], None], schema: str) -> DataFrame:
    """Map each partition with a resource opened once per task and always closed.

    ``open_fn(task_index)`` returns a resource, ``map_fn(resource, batch,
    task_index)`` maps one pandas batch, ``close_fn(resource)`` runs at the end
    even if mapping fails.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        index = ctx.partitionId() if ctx is not None else 0
        resource = open_fn(index)
        try:
            for batch in batches:
                yield map_fn(resource, batch, index)
        finally:
            close_fn(resource)

    return df.mapInPandas(run, schema)


def window_apply(df: DataFrame, key: str, ts: str, size: int,
                 fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
                 batched: bool = False) -> DataFrame:
    """Apply ``fn`` to all rows of each key and ``size``-second window at once.

    Rows are clustered by ``(key, window_start)`` and sorted, then streamed
    through :func:`pyspark.sql.DataFrame.mapInPandas`; a window split across
    two Arrow batches is carried over, so ``fn`` always sees whole windows.
    With ``batched=False`` ``fn`` gets one window's rows at a time; with
    ``batched=True`` it gets a frame of several whole windows and must group
    them itself (much faster for vectorised functions).  Windows are bounded
    by their length, so no group grows with the table.
    """
    windowed = df.withColumn("window_start", window_start(F.col(ts), size))
    clustered = (windowed.repartition(key, "window_start")
                 .sortWithinPartitions(key, "window_start"))
    keys = [key, "window_start"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for batch in batches:
            if carry is not None:
                batch = pd.concat([carry, batch], ignore_index=True)
            if batch.empty:
                continue
            last = tuple(batch.iloc[-1][k] for k in keys)
            tail = (batch[keys[0]] == last[0]) & (batch[keys[1]] == last[1])
            carry, whole = batch[tail], batch[~tail]
            if not whole.empty:
                yield from _apply(whole)
        if carry is not None and not carry.empty:
            yield from _apply(carry)

    def _apply(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if batched:
            yield fn(frame)
        else:
            yield pd.concat([fn(g) for _, g in frame.groupby(keys, sort=False)], ignore_index=True)

    return clustered.mapInPandas(run, schema)


def map_column(df: DataFrame, column: str, fn: Callable[[pd.Series], pd.Series], return_type: str,
               name: str | None = None) -> DataFrame:
    """Add ``name`` (default: replace ``column``) computed by a vectorised caller function.

    ``fn`` maps a pandas Series to a Series of the same length; it runs as a
    pandas UDF on Arrow batches.  Prefer built-in column expressions when one
    exists: they stay inside generated code.
    """
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(name or column, udf(F.col(column)))


def flat_map(df: DataFrame, fn: Callable[[dict], Iterator[dict]], schema: str) -> DataFrame:
    """Zero or more output rows per input row, from a caller function over one row at a time.

    Runs over Arrow batches with :func:`pyspark.sql.DataFrame.mapInPandas`,
    so rows stay in their partitions (no shuffle); ``fn`` gets each row as a
    dict and yields dicts with the fields of ``schema``.  Use ``explode`` of
    a built-in expression instead whenever the split can be written as one.
    """
    fields = [f.strip().split()[0].strip("`") for f in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [row for rec in batch.to_dict("records") for row in fn(rec)]
            yield pd.DataFrame(out, columns=fields)

    return df.mapInPandas(run, schema)
