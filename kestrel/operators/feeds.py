"""Feeds put in order: repeated deliveries, irregular times and text cut into pieces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.scan import DEFAULT_BLOCK_ROWS, Blocking, Scan, keyed_running


def distinct_deliveries(df: DataFrame, order: str, fields: list[str], name: str = "deliveries") -> DataFrame:
    """Each row once, as it first arrived, with the number of its deliveries.

    Rows are one when all ``fields`` are equal: null equals null, NaN equals NaN and
    -0.0 equals 0.0.  On a streaming frame the rows seen are kept as state, however
    old; run it in ``update`` mode, where a repeat sends the row again with its new
    number.
    """
    once = df.groupBy(*fields).agg(F.min(order).alias(order), F.count(F.lit(1)).alias(name))
    return once.select(order, *fields, name)


def latest_on_grid(df: DataFrame, key: str, order: str, ts: str, value: str, step: int, expiry: int) -> DataFrame:
    """(key, grid_ts, reading_ts, value): the latest reading of each key at every multiple of ``step`` seconds.

    A reading counts at a grid time when it is not after it and less than ``expiry``
    seconds old; among readings of one time the last to arrive wins.  Only a key's
    latest reading before each grid time is carried forward, so no gap costs more
    than ``expiry / step`` rows and no key is sorted whole.
    """
    newest = F.max_by(F.struct(F.col(ts).alias("reading_ts"), F.col(order).alias("arrival"), F.col(value)), F.struct(ts, order))
    here = (df.groupBy(key, (F.col(ts) + F.pmod(-F.col(ts), F.lit(step))).alias("grid_ts"))
            .agg(newest.alias("reading")))
    last = F.col("reading.reading_ts") + F.lit(expiry - 1)
    carried = here.where(last >= F.col("grid_ts")).select(key, "reading", F.explode(F.sequence("grid_ts", last, F.lit(step).cast("bigint")))
                                                          .alias("grid_ts"))
    return (carried.groupBy(key, "grid_ts").agg(F.max("reading").alias("reading"))
            .select(key, "grid_ts", "reading.reading_ts", f"reading.{value}"))


def assembled_lines(segments: DataFrame, conn: str, order: str, chunk: str, arrived: str, block_rows: int = DEFAULT_BLOCK_ROWS,
                    blocking: Blocking | None = None) -> DataFrame:
    """(conn, line_no, line, arrived): lines put together from the pieces in which a connection sent them.

    Lines end with LF or CR LF, even where a segment ends between the two.  Text after
    a connection's last newline is its last line, unless it is empty; on a stream it
    waits for its newline.  ``arrived`` is the arrival of the segment that ends the
    line.  Each piece learns its line's number from the newlines before it, so a busy
    connection is spread over arrival blocks and only a line's own pieces meet.
    """
    rows = segments.select(conn, order, chunk, arrived)
    if segments.isStreaming:
        from kestrel.streaming.processors import LineAssembler
        from kestrel.streaming.state import enable_state_store

        enable_state_store(segments.sparkSession)
        return rows.groupBy(conn).transformWithStateInPandas(
            LineAssembler(conn, order, chunk, arrived), f"{conn} BIGINT, line_no BIGINT, line STRING, {arrived} TIMESTAMP", "append", "None")
    newlines = F.length(chunk) - F.length(F.replace(F.col(chunk), F.lit("\n"), F.lit("")))
    counted = keyed_running(rows.withColumn("_newlines", newlines.cast("long")), [conn], [order],
                            [Scan("_upto", "sum", F.col("_newlines"))], block_rows, blocking=blocking)
    pieces = counted.select(conn, order, arrived, (F.col("_upto") - F.col("_newlines") + 1).alias("_first"),
                            F.posexplode(F.split(chunk, "\n", -1)).alias("_at", "_piece"), F.col("_newlines"))
    lines = (pieces.groupBy(conn, (F.col("_first") + F.col("_at")).alias("line_no"))
             .agg(F.array_sort(F.collect_list(F.struct(order, "_piece"))).alias("_pieces"), F.max(arrived).alias(arrived),
                  F.max(F.col("_at") < F.col("_newlines")).alias("_ended")))
    text = F.array_join("_pieces._piece", "")
    return (lines.select(conn, "line_no", text.alias("line"), arrived, "_ended").where(F.col("_ended") | (F.col("line") != ""))
            .select(conn, "line_no", F.regexp_replace("line", "\r\\z", "").alias("line"), arrived))


def neighbourhood_median(df: DataFrame, key: str, order: str, ts: str, value: str, reach: int, name: str = "typical",
                         block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Every row with the median of its own value and of its key's ``reach`` values before and after it in time.

    Rows of one time are ordered by arrival.  The values before and after come from
    two scans over blocks of event time, one in each direction.
    """
    # Time and arrival are turned in place, so that the second scan shuffles them once.
    turn = {x: -F.col(x) for x in (ts, order)}
    before = keyed_running(df, [key], [ts, order], [Scan("_before", "last_n", F.col(value), reach + 1)], block_rows)
    after = Scan("_after", "last_n", turn.get(value, F.col(value)), reach + 1)
    around = keyed_running(before.withColumns(turn), [key], [ts, order], [after], block_rows).withColumns(turn)
    # The row's own value is the last of both lists and counts once.
    values = F.array_sort(F.concat("_before", F.slice("_after", 1, F.size("_after") - 1)))
    middle = lambda shift: F.get("_values", ((F.size("_values") - shift) / 2).cast("int"))
    return around.withColumn("_values", values).select(*df.columns, ((middle(1) + middle(0)) / 2).alias(name))
