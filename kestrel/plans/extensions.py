"""Jobs that run caller-supplied Python over readings: folds, mapped partitions, window functions.

Each job here also serves as a worked example of its extension point.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.readings import reading_text
from kestrel.operators import custom
from kestrel.plans.inputs import valid

WINDOW_S = 15


def min_with_latest(acc: dict, row: dict) -> dict:
    """The window reducer: keep the lower temperature and the later-arrived row's ts."""
    return {"temperature": min(acc["temperature"], row["temperature"]), "ts": row["ts"]}


def custom_reduce(spark: SparkSession, root: str) -> DataFrame:
    """Fold the min-with-latest reducer over each sensor's readings in arrival order."""
    df = valid(spark, root, ["seq", "id", "ts", "temperature"])
    out = custom.fold_by_key(df, ["id"], "seq", ["temperature", "ts"], min_with_latest,
                             "id STRING, temperature DOUBLE, ts BIGINT", merge=min_with_latest)
    return out.select("id", F.col("temperature").alias("min_temperature"), F.col("ts").alias("last_ts"))


CUSTOM_REDUCE_SQL = """
SELECT id, min(temperature) AS min_temperature, arg_max(ts, seq) AS last_ts FROM readings
WHERE temperature IS NOT NULL AND NOT isnan(temperature) GROUP BY id
"""


class _Formatter:
    """A per-task resource: renders readings and counts what it rendered."""

    def __init__(self, task_index: int):
        self.task_index = task_index
        self.rendered = 0

    def render(self, batch: pd.DataFrame) -> pd.Series:
        self.rendered += len(batch)
        return ("SensorReading(" + batch["id"] + "," + batch["ts"].astype(str) + ","
                + batch["temperature"].map(repr) + ")")


def _open(task_index: int) -> _Formatter:
    return _Formatter(task_index)


def _map(fmt: _Formatter, batch: pd.DataFrame, task_index: int) -> pd.DataFrame:
    return pd.DataFrame({"seq": batch["seq"], "text": fmt.render(batch), "task_index": task_index})


def _close(fmt: _Formatter) -> None:
    fmt.rendered = 0


def map_with_setup(spark: SparkSession, root: str) -> DataFrame:
    """Render each reading with a formatter opened once per task; rows carry the task index."""
    df = valid(spark, root, ["seq", "id", "ts", "temperature"])
    return custom.map_with_setup(df, _open, _map, _close, "seq BIGINT, text STRING, task_index INT")


def _window_stats(windows: pd.DataFrame) -> pd.DataFrame:
    """Count, mean, spread and last-arrived ts of every whole window in ``windows``."""
    ordered = windows.sort_values("seq")
    g = ordered.groupby(["id", "window_start"], sort=False)
    out = g.agg(n=("temperature", "size"), mean_temperature=("temperature", "mean"),
                tmax=("temperature", "max"), tmin=("temperature", "min"), last_ts=("ts", "last"))
    out["spread"] = out["tmax"] - out["tmin"]
    out = out.reset_index()
    return out[["id", "window_start", "n", "mean_temperature", "spread", "last_ts"]]


def window_apply(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and 15 s window, statistics computed by a function that sees the whole window."""
    df = valid(spark, root, ["seq", "id", "ts", "temperature"])
    return custom.window_apply(df, "id", "ts", WINDOW_S, _window_stats,
                               "id STRING, window_start BIGINT, n BIGINT, mean_temperature DOUBLE, "
                               "spread DOUBLE, last_ts BIGINT", batched=True)


WINDOW_APPLY_SQL = """
WITH v AS (SELECT *, ts - ((ts % 15) + 15) % 15 AS ws FROM readings
           WHERE temperature IS NOT NULL AND NOT isnan(temperature))
SELECT id, ws AS window_start, count(*) AS n, avg(temperature) AS mean_temperature,
       max(temperature) - min(temperature) AS spread, arg_max(ts, seq) AS last_ts FROM v GROUP BY id, ws
"""


def console_lines(spark: SparkSession, root: str, label: str = "readings") -> DataFrame:
    """The lines the console sink prints for each valid reading: '<label>> SensorReading(...)'."""
    df = valid(spark, root, ["seq", "id", "ts", "temperature"])
    text = reading_text(F.col("id"), F.col("ts"), F.col("temperature"))
    return df.select("seq", F.concat(F.lit(f"{label}> "), text).alias("line"))


CONSOLE_LINES_SQL = """
SELECT seq, 'readings> SensorReading(' || id || ',' || CAST(ts AS VARCHAR) || ',' || CAST(temperature AS VARCHAR) || ')' AS line
FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature)
"""
