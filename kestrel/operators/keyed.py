"""Keyed summaries: counts, reduced state, latest value per sub-key, retract changelogs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.running import arrival_number
from kestrel.operators.scan import DEFAULT_BLOCK_ROWS, Blocking


def group_count(df: DataFrame, key: str, name: str = "cnt") -> DataFrame:
    """Number of rows per key."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def keyed_reduce(df: DataFrame, key: str, order: str, value: str, ts: str) -> DataFrame:
    """Per key: the lowest ``value`` and the ``ts`` of the last-arrived row."""
    return df.groupBy(key).agg(F.min(value).alias("min_temperature"), F.max_by(ts, order).alias("last_ts"))


def latest_by_subkey(df: DataFrame, key: str, subkey: Column, order: str, value: str,
                     name: str = "latest") -> DataFrame:
    """Per key, a map from sub-key to the ``value`` of the last-arrived row with that sub-key.

    Aggregated per ``(key, sub-key)`` first, so each map holds at most one
    entry per distinct sub-key.  On a streaming frame the map is kept as map
    state and re-emitted whenever the key changes.
    """
    if df.isStreaming:
        from kestrel.streaming.jobs import latest_by_subkey_stream

        return latest_by_subkey_stream(df, key, order, subkey, value).withColumnRenamed("latest", name)
    per_sub = df.groupBy(key, subkey.alias("_sub")).agg(F.max_by(value, order).alias("_v"))
    return per_sub.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct("_sub", "_v"))).alias(name))


def upsert_latest(current: DataFrame, updates: DataFrame, key: str, order: str, value: str,
                  target_value: str) -> DataFrame:
    """The table after applying ``updates`` as upserts in arrival order: the last arrival per key wins.

    ``current`` holds ``(key, target_value)``; keys without updates keep
    their row, new keys are inserted and nothing is deleted.  Updates are
    reduced to one row per key (combined inside each task) before the join.
    """
    latest = updates.groupBy(key).agg(F.max_by(value, order).alias("_new"))
    merged = current.join(latest, on=key, how="full_outer")
    return merged.select(key, F.when(F.col("_new").isNotNull(), F.col("_new"))
                         .otherwise(F.col(target_value)).alias(target_value))


def count_changelog(df: DataFrame, key: str, order: str, block_rows: int = DEFAULT_BLOCK_ROWS,
                    blocking: Blocking | None = None) -> DataFrame:
    """A retract changelog of the running count per key.

    The ``k``-th row of a key yields ``(false, k - 1)`` when ``k > 1`` and
    always ``(true, k)``: the old count is withdrawn, the new one added.
    """
    numbered = arrival_number(df.select(key, order), key, order, block_rows, name="_k", blocking=blocking)
    k = F.col("_k")
    changes = F.array(
        F.struct(F.lit(False).alias("is_add"), (k - 1).alias("cnt")),
        F.struct(F.lit(True).alias("is_add"), k.alias("cnt")),
    )
    changes = F.when(k > 1, changes).otherwise(F.slice(changes, 2, 1))
    return numbered.select(order, key, F.inline(changes))
