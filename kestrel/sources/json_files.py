"""JSON envelope files read with a declared schema, one multi-line document per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"


def read_envelopes(spark: SparkSession, path: str, record_schema: str) -> tuple[DataFrame, DataFrame]:
    """Records of every file's ``RECORDS`` array, and the paths of unreadable files.

    Returns ``(records, unreadable)``: records as ``(path, pos, *fields)``,
    unreadable files as ``(path)``.
    """
    schema = f"RECORDS ARRAY<STRUCT<{record_schema}>>, {CORRUPT} STRING"
    files = (spark.read.schema(schema).option("multiLine", "true").option("mode", "PERMISSIVE")
             .option("columnNameOfCorruptRecord", CORRUPT).json(path)
             .withColumn("path", F.input_file_name()))
    unreadable = F.col(CORRUPT).isNotNull() | F.col("RECORDS").isNull()
    bad = files.where(unreadable).select("path")
    good = files.where(~unreadable)
    records = good.select("path", F.posexplode("RECORDS").alias("pos", "rec")).select("path", "pos", "rec.*")
    return records, bad
