"""Tokens and word counts over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import space_tokens
from kestrel.operators.scan import DEFAULT_BLOCK_ROWS, Blocking, Scan, keyed_running


def tokenize(df: DataFrame, line: str, keep: list[str], token: str = "token") -> DataFrame:
    """One row per piece between single spaces, with its 1-based ``pos`` in the line.

    Leading and inner empty pieces are kept; see
    :func:`kestrel.functions.text.space_tokens`.
    """
    return df.select(*keep, F.posexplode(space_tokens(F.col(line))).alias("_p", token)) \
        .select(*keep, (F.col("_p") + 1).cast("int").alias("pos"), token)


def nonempty_tokens(df: DataFrame, line: str, keep: list[str], token: str = "word") -> DataFrame:
    """Non-empty tokens, numbered 1, 2, ... among the line's non-empty tokens."""
    tokens = F.filter(space_tokens(F.col(line)), lambda t: t != F.lit(""))
    return df.select(*keep, F.posexplode(tokens).alias("_p", token)) \
        .select(*keep, (F.col("_p") + 1).cast("int").alias("pos"), token)


def word_count(tokens: DataFrame, token: str = "token") -> DataFrame:
    """Occurrences of each distinct token (the empty token included)."""
    return tokens.groupBy(F.col(token).alias("word")).agg(F.count(F.lit(1)).alias("n"))


def running_word_count(tokens: DataFrame, order: list[str], word: str = "word",
                       block_rows: int = DEFAULT_BLOCK_ROWS, blocking: Blocking | None = None) -> DataFrame:
    """For every token occurrence, the count of that word so far in ``order``.

    Frequent words are spread over arrival blocks, so the most common word
    does not end up in a single task.
    """
    return keyed_running(tokens, [word], order, [Scan("n", "count", F.lit(1))], block_rows, blocking=blocking)
