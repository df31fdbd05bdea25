"""JDBC sinks: batched appends and upserts keyed by id.

Upserts reduce each micro-batch to the last arrival per key, stage it with a
bulk JDBC write and apply one ``MERGE`` statement, so the database sees one
statement per batch instead of one per row, and replaying a batch after a
restart leaves the same table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append(df: DataFrame, url: str, table: str, batch_size: int = 5, properties: dict | None = None) -> None:
    """Insert every row, ``batch_size`` rows per JDBC batch."""
    (df.write.mode("append").option("batchsize", batch_size)
     .jdbc(url, table, properties=properties or {}))


def execute(spark: SparkSession, url: str, statement: str, properties: dict | None = None) -> int:
    """Run one SQL statement over a JDBC connection opened on the Spark driver."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        try:
            return stmt.executeUpdate(statement)
        finally:
            stmt.close()
    finally:
        conn.close()


def merge_statement(table: str, staging: str, key: str, value: str) -> str:
    """A standard SQL ``MERGE`` that updates matched keys and inserts new ones (no deletes).

    Column names are quoted the way Spark's JDBC writer creates them.
    """
    k, v = f'"{key}"', f'"{value}"'
    return (f"MERGE INTO {table} t USING {staging} s ON t.{k} = s.{k} "
            f"WHEN MATCHED THEN UPDATE SET {v} = s.{v} "
            f"WHEN NOT MATCHED THEN INSERT ({k}, {v}) VALUES (s.{k}, s.{v})")


def duplicate_key_statement(table: str, staging: str, key: str, value: str) -> str:
    """The upsert of MySQL, which has no ``MERGE``; ``key`` needs a unique index."""
    return (f"INSERT INTO {table} (`{key}`, `{value}`) SELECT `{key}`, `{value}` FROM {staging} "
            f"ON DUPLICATE KEY UPDATE `{value}` = VALUES(`{value}`)")


def upsert_latest(df: DataFrame, url: str, table: str, key: str, value: str, order: str,
                  target_value: str | None = None, staging: str | None = None,
                  properties: dict | None = None,
                  statement: Callable[[str, str, str, str], str] = merge_statement) -> None:
    """Upsert the last-arrived ``value`` per ``key`` of ``df`` into ``table``."""
    target_value = target_value or value
    staging = staging or f"{table}_STAGE"
    latest = df.groupBy(key).agg(F.max_by(value, order).alias(target_value))
    (latest.write.mode("overwrite").option("truncate", "true")
     .option("createTableColumnTypes", f"{key} VARCHAR(512)")
     .jdbc(url, staging, properties=properties or {}))
    execute(df.sparkSession, url, statement(table, staging, key, target_value), properties)


def upsert_batches(url: str, table: str, key: str, value: str, order: str, target_value: str | None = None,
                   properties: dict | None = None,
                   statement: Callable[[str, str, str, str], str] = merge_statement) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that upserts each micro-batch in arrival order.

    ``statement`` writes the database's upsert; :func:`duplicate_key_statement`
    suits databases without ``MERGE``.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(batch, url, table, key, value, order, target_value, properties=properties,
                      statement=statement)
    return run
