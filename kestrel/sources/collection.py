"""Tables built from values given in code, typed or mixed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# The tagged layout of a stream of mixed values: a kind and one typed field per kind.
MIXED_SCHEMA = "kind STRING, d DOUBLE, i BIGINT, s STRING, a ARRAY<BIGINT>"


def from_rows(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """A table of ``rows`` with an explicit schema."""
    return spark.createDataFrame(list(rows), schema)


def from_mixed(spark: SparkSession, values: Iterable) -> DataFrame:
    """A table of mixed values: each becomes ``(kind, d, i, s, a)`` with only its own field set."""
    out = []
    for v in values:
        if isinstance(v, bool) or v is None:
            raise TypeError(f"unsupported value {v!r}")
        if isinstance(v, float):
            out.append(("double", v, None, None, None))
        elif isinstance(v, int):
            out.append(("int", None, v, None, None))
        elif isinstance(v, str):
            out.append(("string", None, None, v, None))
        elif isinstance(v, (list, tuple)) and all(isinstance(x, int) for x in v):
            out.append(("int_array", None, None, None, list(v)))
        else:
            raise TypeError(f"unsupported value {v!r}")
    return spark.createDataFrame(out, MIXED_SCHEMA)
