"""Part-file sinks: headerless CSV lines and text lines bucketed by hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery


def write_lines(df: DataFrame, line: Column, path: str, mode: str = "append") -> None:
    """Write one text line per row into part files under ``path`` (no header, no quoting)."""
    df.select(line.alias("value")).write.mode(mode).text(path)


def write_bucketed_lines(df: DataFrame, bucket: Column, line: Column, path: str, mode: str = "append") -> None:
    """Write one text line per row into ``path/bucket=<bucket>/part-*`` files."""
    df.select(bucket.alias("bucket"), line.alias("value")).write.mode(mode).partitionBy("bucket").text(path)


def stream_bucketed_lines(df: DataFrame, bucket: Column, line: Column, path: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Stream text lines into one folder per bucket.

    The file sink commits each micro-batch's files in its log under the
    checkpoint, so after a restart finished buckets are neither lost nor
    rewritten.
    """
    writer = (df.select(bucket.alias("bucket"), line.alias("value")).writeStream
              .format("text").partitionBy("bucket").option("checkpointLocation", checkpoint)
              .outputMode("append"))
    return writer.trigger(**(trigger or {"availableNow": True})).start(path)


def stream_lines(df: DataFrame, line: Column, path: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Stream one text line per row into part files under ``path``."""
    writer = (df.select(line.alias("value")).writeStream.format("text")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return writer.trigger(**(trigger or {"availableNow": True})).start(path)
