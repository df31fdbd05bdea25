"""Projections, filters, routing by threshold or tags, and stream merging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIGH, LOW = "high", "low"


def project(df: DataFrame, columns: list[str | Column]) -> DataFrame:
    """Pick, reorder or derive fields."""
    return df.select(*columns)


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (case-sensitive, untrimmed)."""
    return df.where(F.col(column) == F.lit(value))


def filter_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Rows whose ``column`` starts with ``prefix`` exactly (case-sensitive, untrimmed)."""
    return df.where(F.col(column).startswith(prefix))


def route_threshold(df: DataFrame, value: str, threshold: float, route: str = "route") -> DataFrame:
    """Add ``route``: ``'high'`` when ``value > threshold``, else ``'low'``.

    The threshold itself is low.  Both outputs come from this one column, so a
    single pass over the input feeds the main and the side output.
    """
    return df.withColumn(route, F.when(F.col(value) > F.lit(threshold), F.lit(HIGH)).otherwise(F.lit(LOW)))


def split_routes(df: DataFrame, route: str = "route", main: str = HIGH) -> tuple[DataFrame, DataFrame]:
    """The main output (``route == main``) and the side output (all other rows)."""
    return df.where(F.col(route) == main), df.where(F.col(route) != main)


def tag_threshold(df: DataFrame, value: str, threshold: float, tags: str = "tags") -> DataFrame:
    """Give each row a tag list: ``['high']`` above the threshold, else ``['low']``."""
    return df.withColumn(tags, F.array(F.when(F.col(value) > F.lit(threshold), F.lit(HIGH))
                                       .otherwise(F.lit(LOW))))


def select_tags(df: DataFrame, wanted: list[str], tags: str = "tags") -> DataFrame:
    """Rows whose tag list overlaps ``wanted``."""
    return df.where(F.arrays_overlap(F.col(tags), F.array(*[F.lit(t) for t in wanted])))


def union_all(*frames: DataFrame) -> DataFrame:
    """Merge frames of one type by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def connect_map(high: DataFrame, low: DataFrame, high_cols: list[Column], low_cols: list[Column]) -> DataFrame:
    """Map two differently shaped frames into one, each by its own projection.

    Columns that only one side produces are null on the other side.
    """
    return high.select(*high_cols).unionByName(low.select(*low_cols), allowMissingColumns=True)
