"""Kafka topics as streams of string messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def consumer_options(brokers: str, topic: str, group: str | None = None,
                     starting: str = "earliest", extra: dict | None = None) -> dict:
    """Options of Spark's Kafka source: subscribe to ``topic`` from ``starting`` offsets."""
    opts = {"kafka.bootstrap.servers": brokers, "subscribe": topic, "startingOffsets": starting,
            "failOnDataLoss": "true"}
    if group:
        opts["kafka.group.id"] = group
    return {**opts, **(extra or {})}


def read_topic(spark: SparkSession, brokers: str, topic: str, group: str | None = None,
               starting: str = "earliest", extra: dict | None = None) -> DataFrame:
    """Messages as ``(partition, offset, message, received_at)``; needs Spark's Kafka connector.

    Partition and offset are kept so arrival order can be restored within a
    partition.  Progress lives in the query's checkpoint, so a restarted
    query resumes where it stopped.
    """
    reader = spark.readStream.format("kafka")
    for k, v in consumer_options(brokers, topic, group, starting, extra).items():
        reader = reader.option(k, v)
    return reader.load().select("partition", "offset", F.col("value").cast("string").alias("message"),
                                F.col("timestamp").alias("received_at"))
