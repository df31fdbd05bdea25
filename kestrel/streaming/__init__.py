"""Structured Streaming forms of the stateful jobs.

Stateful operators that must emit one row per input row (running counts,
alerts, histories, changelogs) are ``transformWithStateInPandas`` processors
keyed by sensor or word, with Spark's RocksDB state store and checkpoints.
Aggregates whose latest value per micro-batch is enough use Spark's native
``update`` mode.  Every query writes to a sink with a ``checkpointLocation``
so it resumes after a stop without losing or repeating results.
"""
