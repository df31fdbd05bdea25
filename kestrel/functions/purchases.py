"""Purchase messages: ``user<TAB>item<TAB>yyyy-MM-dd HH:mm:ss<TAB><LF>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kestrel.functions.numbers import int32
from kestrel.functions.text import split_fields, trim_control

# Format of a purchase time, and the value that replaces a time that is not
# a real calendar time in that exact format.
PURCHASE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
FALLBACK_TIME = "1970-01-01 00:00:00"
_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def canonical_time(text: Column) -> Column:
    """``text`` when it is exactly ``yyyy-MM-dd HH:mm:ss`` naming a real time, else null.

    The parse is strict (30 February or hour 24 give null) and the value must
    format back to the same text, which rules out unpadded fields.
    """
    parsed = F.try_to_timestamp(text, F.lit(PURCHASE_TIME_FORMAT))
    ok = text.rlike(_TIME_SHAPE) & parsed.isNotNull() & (F.date_format(parsed, PURCHASE_TIME_FORMAT) == text)
    return F.when(ok, text)


def purchase_fields(message: Column) -> Column:
    """Decode a purchase message into a struct.

    Fields: ``userid`` (32-bit integer or null), ``items`` (trimmed item text),
    ``create_date`` (canonical time or the fallback), ``date_fallback`` (the
    time was replaced) and ``accepted`` (at least three fields and a valid
    user id).  Trimming removes characters <= U+0020 at both ends.
    """
    parts = split_fields(message, "\t")
    user = int32(trim_control(F.get(parts, 0)))
    item = trim_control(F.get(parts, 1))
    when = canonical_time(trim_control(F.get(parts, 2)))
    accepted = message.isNotNull() & (F.size(parts) >= 3) & user.isNotNull()
    return F.struct(
        user.alias("userid"),
        item.alias("items"),
        F.coalesce(when, F.lit(FALLBACK_TIME)).alias("create_date"),
        when.isNull().alias("date_fallback"),
        F.coalesce(accepted, F.lit(False)).alias("accepted"),
    )
