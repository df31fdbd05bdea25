"""String cleaning and splitting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing characters with code points up to U+0020
# (space and the ASCII control characters, including CR, LF, VT, NUL).
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def trim_control(col: Column) -> Column:
    """Strip leading and trailing characters with code points <= U+0020.

    Spark's ``trim`` only removes spaces, so CR, tabs or NUL bytes around a
    field would survive it.
    """
    return F.regexp_replace(col, _EDGE_CONTROL, "")


def split_fields(col: Column, sep: str) -> Column:
    """Split on a literal one-character separator, keeping every piece."""
    return F.split(col, _regex_literal(sep), -1)


def space_tokens(line: Column) -> Column:
    """Pieces between single spaces (U+0020), split the way a JVM ``split`` does.

    Trailing empty pieces are dropped; leading and inner empty pieces (from a
    leading or doubled space) are kept.  An empty line yields one empty token,
    a non-empty line of only spaces yields none.  Tabs and other characters
    stay inside tokens.
    """
    trimmed = F.rtrim(line)  # removes trailing U+0020 only
    return (F.when(line.isNull(), F.lit(None))
            .when((F.length(line) > 0) & (F.length(trimmed) == 0), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def _regex_literal(sep: str) -> str:
    return "\\" + sep if sep in r".$|()[]{}^?*+\\" else sep
