"""Sensor readings: the line format, validity and text renderings.

A reading is ``(id, ts, temperature)``: a sensor id kept exactly as sent
(case, spaces and Unicode matter), the event time in epoch seconds and a
temperature.  Raw lines look like ``sensor_1002,1773450000,31.4``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.numbers import epoch_seconds, finite_double
from kestrel.functions.text import split_fields, trim_control

# Column layout of a typed reading table declared for CSV input.
READING_CSV_SCHEMA = "id STRING, timestamp BIGINT, temperature DOUBLE"


def reading_line_fields(line: Column) -> Column:
    """Decode a comma-separated reading line into a struct.

    Fields: ``id`` (first field, unchanged), ``ts`` (second field when it is
    1-18 ASCII digits with an optional minus, else null), ``temperature``
    (third field, trimmed of characters <= U+0020, when it is a finite decimal
    number, else null) and ``valid`` (all three present).  Fields after the
    third are ignored; NaN, Infinity, units and separators are not numbers.
    """
    parts = split_fields(line, ",")
    ts = epoch_seconds(F.get(parts, 1))
    temperature = finite_double(trim_control(F.get(parts, 2)))
    valid = line.isNotNull() & ts.isNotNull() & temperature.isNotNull()
    return F.struct(
        F.get(parts, 0).alias("id"),
        ts.alias("ts"),
        temperature.alias("temperature"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def is_valid_temperature(col: Column) -> Column:
    """A measured temperature: neither null nor NaN (-999.0 counts as a value)."""
    return col.isNotNull() & ~F.isnan(col)


def valid_readings(readings: DataFrame, temperature: str = "temperature") -> DataFrame:
    """Keep the readings whose temperature is neither null nor NaN."""
    return readings.where(is_valid_temperature(F.col(temperature)))


def reading_text(id_col: Column, ts_col: Column, temp_col: Column) -> Column:
    """``SensorReading(<id>,<ts>,<temperature>)``.

    The temperature is written the way the JVM prints a double (shortest
    round-trip digits, ``30.0``, ``1.0E7``); Spark's string cast of a double
    follows the same rule.
    """
    return F.concat(F.lit("SensorReading("), id_col, F.lit(","), ts_col.cast("string"),
                    F.lit(","), temp_col.cast("string"), F.lit(")"))


def reading_csv_line(id_col: Column, ts_col: Column, temp_col: Column) -> Column:
    """``id,ts,temperature`` with no quoting and no spaces added."""
    return F.concat(id_col, F.lit(","), ts_col.cast("string"), F.lit(","), temp_col.cast("string"))


def reading_label(id_col: Column) -> Column:
    """The label ``<id> temperature``; the id is kept exactly as sent."""
    return F.concat(id_col, F.lit(" temperature"))


def search_document(id_col: Column, ts_col: Column, temp_col: Column) -> Column:
    """A string map with the keys ``id``, ``temperature`` and ``ts``."""
    return F.create_map(
        F.lit("id"), id_col,
        F.lit("temperature"), temp_col.cast("string"),
        F.lit("ts"), ts_col.cast("string"),
    )
