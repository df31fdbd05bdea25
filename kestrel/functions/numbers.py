"""Strict numeric text checks.

Spark's casts are lenient (``cast('1e3' as decimal)`` works, ``cast(' 5' as
int)`` trims), so fields from untrusted text are matched against an exact
pattern before they are cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional minus and 1 to 18 ASCII digits: always fits a BIGINT.
EPOCH_SECONDS_TEXT = r"^-?[0-9]{1,18}\z"
# Optional sign, digits, optional point and fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Optional minus and ASCII digits (range is checked by the cast).
INTEGER_TEXT = r"^-?[0-9]+\z"


def finite_double(text: Column) -> Column:
    """``text`` as a double when it is a finite decimal number, else null."""
    value = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    return F.when(value.isNotNull() & ~value.isin(float("inf"), float("-inf")), value)


def epoch_seconds(text: Column) -> Column:
    """``text`` as a BIGINT when it is 1-18 ASCII digits with an optional minus."""
    return F.when(text.rlike(EPOCH_SECONDS_TEXT), text.cast("bigint"))


def int32(text: Column) -> Column:
    """``text`` as an INT when it is an ASCII integer that fits in 32 bits."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))
