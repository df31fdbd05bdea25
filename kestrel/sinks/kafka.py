"""Kafka sink: each row's text as a keyless message."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery


def producer_options(brokers: str, topic: str, extra: dict | None = None) -> dict:
    """Options of Spark's Kafka sink; delivery is at least once."""
    return {"kafka.bootstrap.servers": brokers, "topic": topic, "kafka.acks": "all", **(extra or {})}


def stream_messages(df: DataFrame, value: Column, brokers: str, topic: str, checkpoint: str,
                    extra: dict | None = None) -> StreamingQuery:
    """Publish ``value`` (cast to string) without a key; needs Spark's Kafka connector."""
    writer = df.select(value.cast("string").alias("value")).writeStream.format("kafka")
    for k, v in producer_options(brokers, topic, extra).items():
        writer = writer.option(k, v)
    return writer.option("checkpointLocation", checkpoint).start()


def write_messages(df: DataFrame, value: Column, brokers: str, topic: str, extra: dict | None = None) -> None:
    """Batch form of :func:`stream_messages`."""
    writer = df.select(value.cast("string").alias("value")).write.format("kafka")
    for k, v in producer_options(brokers, topic, extra).items():
        writer = writer.option(k, v)
    writer.save()
