"""State store settings for keyed streaming state."""

from __future__ import annotations

from pyspark.sql import SparkSession

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def enable_state_store(spark: SparkSession) -> None:
    """Use RocksDB for streaming state (required by ``transformWithStateInPandas``)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
