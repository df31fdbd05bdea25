"""Typed inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.numbers import DECIMAL_TEXT, epoch_seconds
from kestrel.functions.readings import reading_line_fields, valid_readings
from kestrel.functions.text import split_fields, trim_control
from kestrel.operators.scan import DEFAULT_BLOCK_ROWS, Blocking, plan_blocks
from kestrel.session import prepare
from kestrel.sources.tables import read_table


def readings(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """All rows of the ``readings`` table."""
    prepare(spark)
    return read_table(spark, root, "readings", columns)


def valid(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Readings whose temperature is neither null nor NaN, with only ``columns``."""
    cols = list(dict.fromkeys([*columns, "temperature"]))
    return valid_readings(readings(spark, root, cols)).select(*columns)


def line_blocking(spark: SparkSession, root: str) -> Blocking:
    """Arrival blocks for jobs over sensor lines, sized from the raw ``line_id`` column.

    Planning from the stored column avoids parsing the lines an extra time;
    the raw row count bounds the number of valid lines.
    """
    return plan_blocks(read_table(spark, root, "sensor_lines", ["line_id"]), "line_id")


def word_line_blocking(spark: SparkSession, root: str, tokens_per_line: int = 16) -> Blocking:
    """Arrival blocks over ``line_id`` for jobs over the tokens of text lines.

    A block holds about ``DEFAULT_BLOCK_ROWS`` tokens if lines average
    ``tokens_per_line`` tokens.
    """
    return plan_blocks(read_table(spark, root, "word_lines", ["line_id"]), "line_id",
                       max(1, DEFAULT_BLOCK_ROWS // tokens_per_line))


def decode_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add the decoded reading struct ``r`` to each raw line."""
    return lines.withColumn("r", reading_line_fields(F.col(line)))


def parsed_lines(spark: SparkSession, root: str, extra: list[str] | None = None) -> DataFrame:
    """Valid sensor lines as typed readings ``(line_id, id, ts, temperature, *extra)``."""
    prepare(spark)
    raw = read_table(spark, root, "sensor_lines", ["line_id", "line", *(extra or [])])
    return lines_to_readings(raw, extra)


def lines_to_readings(raw: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Keep the valid lines of a ``(line_id, line, ...)`` frame, typed as readings.

    The same rule as :func:`kestrel.functions.readings.reading_line_fields`,
    written as consecutive projections so each field is split, trimmed and
    matched once per line.
    """
    keep = ["line_id", *(extra or [])]
    parts = raw.select(*keep, split_fields(F.col("line"), ",").alias("_f"))
    fields = parts.select(*keep, F.get("_f", 0).alias("id"), F.get("_f", 1).alias("_ts"),
                          trim_control(F.get("_f", 2)).alias("_t"))
    typed = fields.select(*keep, "id", epoch_seconds(F.col("_ts")).alias("ts"),
                          F.when(F.col("_t").rlike(DECIMAL_TEXT), F.col("_t").try_cast("double")).alias("_v"))
    finite = typed.select(*keep, "id", "ts",
                          F.when(~F.col("_v").isin(float("inf"), float("-inf")), F.col("_v")).alias("temperature"))
    return finite.where(F.col("ts").isNotNull() & F.col("temperature").isNotNull()).select(
        "line_id", "id", "ts", "temperature", *(extra or []))


def rejected_lines(raw: DataFrame) -> DataFrame:
    """The invalid lines of a ``(line_id, line, ...)`` frame, unchanged."""
    return decode_lines(raw).where(~F.col("r.valid")).select("line_id", "line")
