"""Running aggregates per key in arrival order: one output row per input row.

All of them go through :func:`kestrel.operators.scan.keyed_running`, which
keeps a hot key spread over many tasks.  ``blocking`` may carry arrival
blocks planned from a cheaper upstream table (see
:func:`kestrel.operators.scan.plan_blocks`); otherwise they are planned from
``df``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.scan import DEFAULT_BLOCK_ROWS, Blocking, Scan, keyed_running


def _run(df: DataFrame, key: str, order: str, scans: list[Scan], block_rows: int,
         blocking: Blocking | None) -> DataFrame:
    return keyed_running(df, [key], [order], scans, block_rows, blocking=blocking)


def running_sum(df: DataFrame, key: str, order: str, value: str, ts: str,
                block_rows: int = DEFAULT_BLOCK_ROWS, blocking: Blocking | None = None) -> DataFrame:
    """Sum of ``value`` so far, with ``ts`` frozen at the key's first row."""
    out = _run(df, key, order, [Scan("running_sum", "sum", F.col(value)),
                                Scan("_first_ts", "first", F.col(ts))], block_rows, blocking)
    return out.select(order, key, F.col("_first_ts").alias(ts), "running_sum")


def running_min(df: DataFrame, key: str, order: str, value: str, ts: str,
                block_rows: int = DEFAULT_BLOCK_ROWS, blocking: Blocking | None = None) -> DataFrame:
    """Lowest ``value`` so far, with ``ts`` frozen at the key's first row."""
    out = _run(df, key, order, [Scan("min_temperature", "min", F.col(value)),
                                Scan("_first_ts", "first", F.col(ts))], block_rows, blocking)
    return out.select(order, key, F.col("_first_ts").alias(ts), "min_temperature")


def running_min_max_ts(df: DataFrame, key: str, order: str, value: str, ts: str,
                       block_rows: int = DEFAULT_BLOCK_ROWS, blocking: Blocking | None = None) -> DataFrame:
    """Lowest ``value`` so far paired with the greatest ``ts`` so far."""
    out = _run(df, key, order, [Scan("min_temperature", "min", F.col(value)),
                                Scan("max_ts", "max", F.col(ts))], block_rows, blocking)
    return out.select(order, key, "min_temperature", "max_ts")


def running_min_by(df: DataFrame, key: str, order: str, value: str, ts: str,
                   block_rows: int = DEFAULT_BLOCK_ROWS, blocking: Blocking | None = None) -> DataFrame:
    """The row holding the lowest ``value`` so far (earliest arrival wins a tie).

    Returns the current row's ``ts`` beside ``min_temperature``, the order
    value of the row holding the minimum (``min_<order>``) and its ``ts``
    (``min_ts``).
    """
    arg = F.struct(F.col(value).alias("v"), F.col(order).alias("o"), F.col(ts).alias("t"))
    out = _run(df, key, order, [Scan("_argmin", "min", arg)], block_rows, blocking)
    return out.select(order, key, ts,
                      F.col("_argmin.v").alias("min_temperature"),
                      F.col("_argmin.o").alias(f"min_{order}"),
                      F.col("_argmin.t").alias("min_ts"))


def running_min_latest(df: DataFrame, key: str, order: str, value: str, ts: str,
                       block_rows: int = DEFAULT_BLOCK_ROWS, blocking: Blocking | None = None) -> DataFrame:
    """Lowest ``value`` so far beside the current (last-arrived) row's ``ts``."""
    out = _run(df, key, order, [Scan("min_temperature", "min", F.col(value))], block_rows, blocking)
    return out.select(order, key, ts, "min_temperature")


def keyed_previous(df: DataFrame, key: str, order: str, value: str,
                   block_rows: int = DEFAULT_BLOCK_ROWS, default=None, name: str | None = None,
                   blocking: Blocking | None = None) -> DataFrame:
    """Attach the key's previous ``value`` in arrival order (``default`` for the first row)."""
    name = name or f"prev_{value}"
    out = _run(df, key, order, [Scan("_prev_scan", "prev", F.col(value))], block_rows, blocking)
    prev = F.col("_prev_scan") if default is None else F.coalesce(F.col("_prev_scan"), F.lit(default))
    return out.withColumn(name, prev).drop("_prev_scan")


def keyed_history(df: DataFrame, key: str, order: str, value: str, n: int,
                  block_rows: int = DEFAULT_BLOCK_ROWS, name: str = "history",
                  blocking: Blocking | None = None) -> DataFrame:
    """Attach the key's last ``n`` values up to and including this row, oldest first."""
    return _run(df, key, order, [Scan(name, "last_n", F.col(value), n)], block_rows, blocking)


def arrival_number(df: DataFrame, key: str, order: str, block_rows: int = DEFAULT_BLOCK_ROWS,
                   name: str = "rn", blocking: Blocking | None = None) -> DataFrame:
    """Number each key's rows 1, 2, 3, ... in arrival order."""
    return _run(df, key, order, [Scan(name, "count", F.lit(1))], block_rows, blocking)


def jump_alerts(df: DataFrame, key: str, order: str, value: str, threshold: float,
                seed: float | None = None, block_rows: int = DEFAULT_BLOCK_ROWS,
                blocking: Blocking | None = None) -> DataFrame:
    """Rows whose ``value`` differs from the key's previous value by more than ``threshold``.

    With ``seed=None`` a key's first row never alerts; with a seed (such as
    0.0) the first row is compared with the seed.
    """
    prev = f"prev_{value}"
    out = keyed_previous(df, key, order, value, block_rows, default=seed, name=prev, blocking=blocking)
    return out.where(F.col(prev).isNotNull() & (F.abs(F.col(value) - F.col(prev)) > F.lit(threshold)))
