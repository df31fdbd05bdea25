"""Stored input tables.

Each input is one Parquet table under a folder, read with Spark's vectorised
Parquet reader; callers select only the columns they use so the scan prunes
the rest and filters are pushed into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Files that a micro-batch of a stream reads at most, so that a backlog is worked off in parts.
FILES_PER_BATCH = 100

# Columns of the input tables, for reading with a fixed schema (no inference).
TABLE_SCHEMAS = {
    "readings": "seq BIGINT, id STRING, ts BIGINT, temperature DOUBLE, ingest_ts TIMESTAMP",
    "sensor_lines": "line_id BIGINT, line STRING, arrived_at TIMESTAMP",
    "purchase_messages": "msg_id BIGINT, message STRING, received_at TIMESTAMP",
    "word_lines": "line_id BIGINT, file STRING, line_no INT, line STRING",
    "movie_files": "path STRING, body STRING, modified_at TIMESTAMP",
    "book_json": "rec_id BIGINT, payload STRING",
    "socket_feed": "segment_id BIGINT, conn_id BIGINT, chunk STRING, received_at TIMESTAMP",
    "sensor_temps": "id STRING, temp DOUBLE",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    df = reader.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Read table ``name`` as a stream of its files (replay of a recorded feed)."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(root, name))
