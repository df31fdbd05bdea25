"""Text lines from a TCP socket (not replayable; for demos and tests against a live feed)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """An unbounded stream of ``value`` lines read from ``host:port``."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()
