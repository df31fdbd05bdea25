"""Text files, one row per line, as a table or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import FILES_PER_BATCH


def read_lines(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Every line of every text file under ``path`` as ``(file, line_no, line)``.

    Lines end with ``\\n`` or ``\\r\\n``; a final terminator adds no empty line.
    Exact numbers need each file in one row; with ``numbered=False`` the column
    ``line_no`` is left out and files of any size are split over tasks.
    """
    return _lines(spark.read.format("text"), path, numbered)


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_BATCH,
                 numbered: bool = False) -> DataFrame:
    """Text files arriving in ``path`` as a stream of ``(file, line)`` rows, or ``(file, line_no, line)``.

    Run with ``trigger(availableNow=True)`` to read the files present at
    start once and stop; the checkpoint records which files were read, so a
    restart skips them.
    """
    reader = spark.readStream.format("text").option("maxFilesPerTrigger", max_files_per_trigger)
    return _lines(reader, path, numbered)


def _lines(reader, path: str, numbered: bool) -> DataFrame:
    files = reader.option("wholetext", numbered).load(path).select(F.input_file_name().alias("file"), "value")
    if not numbered:
        return files.withColumnRenamed("value", "line")
    body = F.regexp_replace("value", r"\r?\n\z", "")
    return (files.where("value <> ''").select("file", F.posexplode(F.split(body, r"\r?\n", -1)).alias("pos", "line"))
            .select("file", (F.col("pos") + 1).cast("int").alias("line_no"), "line"))
