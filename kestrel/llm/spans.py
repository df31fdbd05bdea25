"""Shared helpers: hashes of byte spans, scratch tables and row keys."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from kestrel.session import run_folder

_BASE = 0x9E3779B97F4A7C15  # any odd number has an inverse modulo 2^64
_tables: dict[str, np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    out = np.ones(count, np.uint64)
    done = 1
    while done < count:
        step = min(done, count - done)
        out[done:done + step] = out[:step] * np.uint64(pow(base, done, 1 << 64))
        done += step
    return out


def _table(name: str, base: int, count: int) -> np.ndarray:
    """Powers of ``base`` up to ``count``, kept for the life of the Python worker."""
    if name not in _tables or len(_tables[name]) < count:
        _tables[name] = _powers(base, 1 << max(16, (count - 1).bit_length()))
    return _tables[name]


def scramble(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers, so that every bit depends on all others."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


class SpanHashes:
    """64-bit hashes of any spans of one byte string, each in constant time.

    Equal spans have equal hashes wherever they start.  The hash is a
    polynomial modulo 2^64 over the bytes, so memory is 8 bytes per byte.
    """

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.prefix = np.zeros(n + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _table("up", _BASE, n + 1)[:n], out=self.prefix[1:])
        self.shift = _table("down", pow(_BASE, -1, 1 << 64), n + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return scramble((self.prefix[end] - self.prefix[start]) * self.shift[start])

    def sliding(self, width: int) -> np.ndarray:
        """Hashes of all spans of ``width`` bytes, by start."""
        count = len(self.prefix) - width
        return scramble((self.prefix[width:] - self.prefix[:-width]) * self.shift[:count])


def short_batches(spark: SparkSession) -> None:
    """Hands Python workers at most 1,000 texts or 4 MB at a time, so that long texts fit in their memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def quoted(name: str) -> Column:
    """The column of exactly this name, dots and other signs included."""
    return F.col("`" + name.replace("`", "``") + "`")


def renamed(docs: DataFrame, *used: str) -> tuple:
    """``docs`` under column names that no operator uses inside, and the new names of the columns ``used``."""
    new = {name: f"own_{i}" for i, name in enumerate(docs.columns)}
    return docs.toDF(*new.values()), *(new[x] for x in used)


def named_back(rows: DataFrame, docs: DataFrame, *added: str) -> DataFrame:
    """Rows of :func:`renamed` under the names of ``docs``, and columns ``added``, which replace any of the same name."""
    return rows.select(*(F.col(f"own_{i}").alias(name) for i, name in enumerate(docs.columns) if name not in added), *added)


def text_bytes(array: pa.Array):
    """The UTF-8 bytes of each string of an Arrow array as numpy views; null gives no bytes."""
    empty = np.zeros(0, np.uint8)
    for value in array.cast(pa.large_binary()):
        buffer = value.as_buffer()
        yield empty if buffer is None else np.frombuffer(buffer, np.uint8)


def row_key(id_column: str, text_column: str) -> Column:
    """A 16-byte key of a row's id and text, the same for rows that repeat both."""
    return F.unhex(F.md5(F.concat(F.coalesce(F.col(id_column).cast("string"), F.lit("none")), F.lit("\u0001"),
                                  F.coalesce(F.col(text_column), F.lit("")))))


def stored(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """``df`` written once as a table in the shared checkpoint folder and read back.

    Later stages read the files, so a lost executor costs no recomputation.
    ``compression`` names a codec for them in place of the session's.
    """
    spark = df.sparkSession
    path = run_folder(spark, label)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


class Record:
    """The type of a vectorised function that returns several named values for each row."""

    def __init__(self, **fields: T.DataType):
        self.type = T.StructType([T.StructField(name, kind) for name, kind in fields.items()])

    def array(self, rows: list[tuple]) -> pa.Array:
        """An Arrow array of one tuple for each row."""
        schema = to_arrow_schema(self.type)
        columns = list(zip(*rows, strict=True)) or [()] * len(schema)
        return pa.StructArray.from_arrays([pa.array(x, field.type) for x, field in zip(columns, schema, strict=True)],
                                          fields=list(schema))
