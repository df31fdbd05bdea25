"""Replay a stored table as a stream of files that arrive in order."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from kestrel.sources.tables import TABLE_SCHEMAS, read_table


def split_table(spark, root: str, name: str, order: str, parts: int, dest: str) -> list[str]:
    """Write table ``name`` as ``parts`` folders of consecutive ``order`` ranges; returns them in order."""
    df = read_table(spark, root, name)
    bounds = df.select(F.percentile_approx(order, [i / parts for i in range(1, parts)], 10000)).first()[0]
    edges = [None, *bounds, None]
    out = []
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(order) > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(order) <= edges[i + 1])
        path = os.path.join(dest, f"part-{i:03d}")
        part.coalesce(1).write.parquet(path)
        out.append(path)
    return out


def arrive(files: list[str], inbox: str) -> None:
    """Move prepared parquet part files into the watched folder, one part after another."""
    os.makedirs(inbox, exist_ok=True)
    for folder in files:
        for f in sorted(os.listdir(folder)):
            if f.endswith(".parquet"):
                os.link(os.path.join(folder, f), os.path.join(inbox, os.path.basename(folder) + "-" + f))
        time.sleep(1.1)


def stream_of(spark, name: str, inbox: str):
    """The watched folder as a stream, one file per micro-batch."""
    return (spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFilesPerTrigger", 1)
            .parquet(inbox))
