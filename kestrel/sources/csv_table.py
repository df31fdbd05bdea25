"""Headerless CSV files registered as typed tables.

Fields are split on commas (no quoting) and converted by strict rules: an
integer field must be ASCII digits with an optional minus, a double field a
finite decimal number once characters <= U+0020 are trimmed, and a string
field is kept unchanged.  A row with a field that fails its type is left
out; fields past the schema are ignored.  These are the same rules as the
reading-line parser, whichever columns a query later reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

from kestrel.functions.numbers import EPOCH_SECONDS_TEXT, INTEGER_TEXT, finite_double
from kestrel.functions.text import split_fields, trim_control


def typed_fields(line, schema: StructType) -> tuple[list, object]:
    """Column expressions for each schema field of a CSV line, and a validity flag."""
    parts = split_fields(line, ",")
    cols, ok = [], line.isNotNull()
    for i, field in enumerate(schema.fields):
        raw = F.get(parts, i)
        if isinstance(field.dataType, LongType):
            value = F.when(raw.rlike(EPOCH_SECONDS_TEXT), raw.cast("bigint"))
        elif isinstance(field.dataType, IntegerType):
            value = F.when(raw.rlike(INTEGER_TEXT), raw.try_cast("int"))
        elif isinstance(field.dataType, DoubleType):
            value = finite_double(trim_control(raw))
        elif isinstance(field.dataType, StringType):
            value = raw
        else:
            raise TypeError(f"unsupported CSV column type {field.dataType}")
        cols.append(value.alias(field.name))
        ok = ok & value.isNotNull()
    return cols, F.coalesce(ok, F.lit(False))


def decode_csv(lines: DataFrame, schema: str | StructType, line: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Typed rows of a frame of CSV lines; invalid rows are dropped."""
    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    cols, ok = typed_fields(F.col(line), struct)
    return lines.where(ok).select(*(keep or []), *cols)


def register_csv(spark: SparkSession, path: str, schema: str, name: str, stream: bool = False) -> DataFrame:
    """Read headerless CSV files with a declared schema (nothing inferred) and register view ``name``."""
    reader = spark.readStream.format("text") if stream else spark.read.format("text")
    df = decode_csv(reader.load(path), schema)
    df.createOrReplaceTempView(name)
    return df
