"""Console sink: print rows, optionally prefixed by a label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def labelled(text: Column, label: str | None) -> Column:
    """``<label>> <text>``, or the text alone without a label."""
    return F.concat(F.lit(f"{label}> "), text) if label else text


def show(df: DataFrame, label: str | None = None, n: int = 20) -> None:
    """Print the first ``n`` rows of a batch frame under a label."""
    df.select(labelled(F.to_json(F.struct(*df.columns)), label).alias("row")).show(n, truncate=False)


def stream(df: DataFrame, label: str | None = None) -> StreamingQuery:
    """Print every micro-batch of a streaming frame under a label."""
    out = df.select(labelled(F.to_json(F.struct(*df.columns)), label).alias("row"))
    return out.writeStream.format("console").option("truncate", "false").start()
