"""Prefix scans in arrival order that stay parallel under key skew.

A running aggregate ("the sum so far at every reading of a sensor") is the
textbook ``Window.partitionBy(key).orderBy(seq)`` frame.  That sends every row
of a key to one task, so one sensor holding a third of the data would run in
one task.  These helpers cut each key's series into *arrival blocks* -
contiguous ranges of the order column holding about ``block_rows`` rows of the
whole table - and run the scan in three steps:

1. a window per ``(key, block)`` gives the value within the block;
2. a small table of block totals gets an exclusive prefix over the blocks of
   each key;
3. joining that prefix back and combining finishes every row.

Step 1 is the only shuffle of whole rows (the same one a plain window does);
the block totals are aggregates of the input, combined inside each task, so
their exchange carries one row per key and block per task.  Blocks are sized from the table's order range and
row count (:func:`plan_blocks`); every table gets the same plan, whatever its size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of the whole table per arrival block at most, and the number of blocks up
# to which the one-row-per-block table of a global scan is broadcast.
DEFAULT_BLOCK_ROWS = 1 << 21
BROADCAST_BLOCKS = 1 << 15
# A table gets at least four blocks per core of the cluster, each of at least
# MIN_BLOCK_ROWS rows, so a hot key is spread over every core.
MIN_BLOCK_ROWS = 1 << 16
BLOCKS_PER_CORE = 4

BLOCK = "_arrival_block"


@dataclass(frozen=True)
class Blocking:
    """How a table is cut into arrival blocks: ``block = (order - lo) div width``.

    ``counted`` is true when ``blocks`` is a known count; a one-row-per-block
    table is broadcast only then, and only up to ``BROADCAST_BLOCKS``.
    """

    lo: int
    width: int
    blocks: int
    counted: bool = True

    @property
    def single(self) -> bool:
        return self.blocks <= 1

    def column(self, order_col: str) -> Column:
        if self.single:
            return F.lit(0).cast("long")
        return F.floor((F.col(order_col) - F.lit(self.lo)) / F.lit(self.width)).cast("long")


def plan_blocks(df: DataFrame, order_col: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> Blocking:
    """Choose arrival blocks of about ``block_rows`` rows from the order column's range and count.

    One small aggregate (minimum, maximum, count) runs to size the blocks.
    """
    lo, hi, n = df.agg(F.min(order_col), F.max(order_col), F.count(F.lit(1))).first()
    return blocks_for(lo, hi, n, block_rows, parallelism_of(df))


def blocks_for(lo: int | None, hi: int | None, n: int, block_rows: int = DEFAULT_BLOCK_ROWS,
               parallelism: int = 1) -> Blocking:
    """Blocks for ``n`` rows whose order values lie in ``[lo, hi]``.

    Enough blocks for ``block_rows`` rows each and for ``BLOCKS_PER_CORE``
    blocks per core (no block under ``MIN_BLOCK_ROWS`` rows for that rule).
    ``n`` may be an upper bound (such as the row count of a raw table before
    invalid rows are dropped): that only makes blocks smaller.
    """
    if not n or lo is None:
        return Blocking(int(lo or 0), 1, 1)
    want = max(-(-n // block_rows), min(BLOCKS_PER_CORE * parallelism, -(-n // MIN_BLOCK_ROWS)))
    span = int(hi) - int(lo) + 1
    width = max(1, -(-span // want))
    return Blocking(int(lo), int(width), -(-span // width))


def parallelism_of(df: DataFrame) -> int:
    """Cores of the cluster running ``df`` (default parallelism)."""
    try:
        return int(df.sparkSession.sparkContext.defaultParallelism)
    except Exception:  # sessions without a SparkContext (Spark Connect)
        return int(df.sparkSession.conf.get("spark.default.parallelism", "1") or 1)


@dataclass(frozen=True)
class Scan:
    """One running value to compute.

    ``kind`` is one of:

    - ``sum``, ``min``, ``max``: over rows up to and including the current one;
    - ``max_before``, ``min_before``: over strictly earlier rows (null for the first);
    - ``count``: number of rows so far (1 for the first);
    - ``first``: value of the first row;
    - ``prev``: value of the row immediately before (null for the first);
    - ``last_n``: array of the last ``n`` values up to the current row, oldest first.

    ``min``/``max`` accept struct columns, so ``min(struct(v, seq))`` gives an
    arg-min with the earliest arrival winning ties.
    """

    name: str
    kind: str
    value: Column
    n: int = 0


def keyed_running(df: DataFrame, keys: list[str], order: list[str], scans: list[Scan],
                  block_rows: int = DEFAULT_BLOCK_ROWS,
                  blocking: Blocking | None = None) -> DataFrame:
    """Add the running values in ``scans`` to every row of ``df``.

    ``keys`` partition the series (empty for one series over the whole
    table), ``order`` is a unique arrival order whose first column defines
    the arrival blocks.  If ``df`` already has the block column it is reused
    (and kept in the output).  On a streaming frame the same values come from
    per-key state (``transformWithStateInPandas``), micro-batch by micro-batch.
    """
    if df.isStreaming:
        return _streaming_running(df, keys, order, scans)
    # A frame that already carries arrival blocks (from an earlier scan over
    # the same rows) keeps them, so the block statistics are computed once.
    if BLOCK not in df.columns:
        blocking = blocking or plan_blocks(df, order[0], block_rows)
        d = df.withColumn(BLOCK, blocking.column(order[0]))
    else:
        d = df
    part = [*keys, BLOCK]
    w = Window.partitionBy(*part).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)

    local_cols = {}
    for s in scans:
        v, c = s.value, f"_l_{s.name}"
        if s.kind in ("sum", "min", "max"):
            local_cols[c] = getattr(F, s.kind)(v).over(upto)
        elif s.kind in ("max_before", "min_before"):
            agg = F.max if s.kind == "max_before" else F.min
            local_cols[c] = agg(v).over(before)
        elif s.kind == "count":
            local_cols[c] = F.row_number().over(w).cast("long")
        elif s.kind == "first":
            local_cols[c] = F.first(v).over(upto)
        elif s.kind == "prev":
            local_cols[c] = F.lag(v).over(w)
        elif s.kind == "last_n":
            local_cols[c] = F.collect_list(v).over(w.rowsBetween(-(s.n - 1), 0))
        else:
            raise ValueError(f"unknown scan kind {s.kind!r}")
    local_cols["_l_pos"] = F.row_number().over(w)
    local = d.select("*", *[col.alias(name) for name, col in local_cols.items()])

    # Block totals.  They come from the input rows and are cut down inside each
    # task before their small exchange, so the rows are shuffled only once (for
    # the window above).
    okey = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    aggs, lasts = [], []
    for s in scans:
        v = s.value
        if s.kind == "sum":
            aggs.append(F.sum(v).alias(s.name))
        elif s.kind in ("min", "min_before"):
            aggs.append(F.min(v).alias(s.name))
        elif s.kind in ("max", "max_before"):
            aggs.append(F.max(v).alias(s.name))
        elif s.kind == "count":
            aggs.append(F.count(F.lit(1)).alias(s.name))
        elif s.kind == "first":
            aggs.append(F.min_by(v, okey).alias(s.name))
        elif s.kind == "prev":
            aggs.append(F.max_by(v, okey).alias(s.name))
        elif s.kind == "last_n":
            lasts.append(_last_of_blocks(d, part, order, s))
    totals = reduce(lambda a, b: a.join(b, part), [*([d.groupBy(*part).agg(*aggs)] if aggs else []), *lasts])

    # Exclusive prefix over each key's blocks.
    wb = Window.partitionBy(*keys).orderBy(BLOCK) if keys else Window.orderBy(BLOCK)
    earlier = wb.rowsBetween(Window.unboundedPreceding, -1)
    prefix_cols = []
    for s in scans:
        t, p = F.col(s.name), f"_p_{s.name}"
        if s.kind in ("sum", "count"):
            prefix_cols.append(F.sum(t).over(earlier).alias(p))
        elif s.kind in ("min", "min_before"):
            prefix_cols.append(F.min(t).over(earlier).alias(p))
        elif s.kind in ("max", "max_before"):
            prefix_cols.append(F.max(t).over(earlier).alias(p))
        elif s.kind == "first":
            prefix_cols.append(F.first(t).over(wb.rowsBetween(Window.unboundedPreceding,
                                                              Window.currentRow)).alias(p))
        elif s.kind == "prev":
            prefix_cols.append(F.lag(t).over(wb).alias(p))
        elif s.kind == "last_n":
            prefix_cols.append(F.flatten(F.collect_list(t).over(wb.rowsBetween(-(s.n - 1), -1))).alias(p))
    prefix = totals.select(*part, *prefix_cols)
    if not keys and blocking and blocking.counted and blocking.blocks <= BROADCAST_BLOCKS:
        # One row per block, and few blocks: safe to broadcast.
        prefix = F.broadcast(prefix)
    joined = local.join(prefix, on=part, how="left")

    out = []
    for s in scans:
        lc, pc = F.col(f"_l_{s.name}"), F.col(f"_p_{s.name}")
        if s.kind == "sum":
            out.append(F.when(pc.isNull(), lc).otherwise(pc + lc).alias(s.name))
        elif s.kind == "count":
            out.append((F.coalesce(pc, F.lit(0)) + lc).cast("long").alias(s.name))
        elif s.kind in ("min", "min_before"):
            out.append(F.least(pc, lc).alias(s.name))
        elif s.kind in ("max", "max_before"):
            out.append(F.greatest(pc, lc).alias(s.name))
        elif s.kind == "first":
            out.append(pc.alias(s.name))
        elif s.kind == "prev":
            out.append(F.when(F.col("_l_pos") == 1, pc).otherwise(lc).alias(s.name))
        elif s.kind == "last_n":
            both = F.concat(F.coalesce(pc, F.slice(lc, 1, 0)), lc)
            out.append(_last_n(both, s.n).alias(s.name))
    return joined.select(*df.columns, *out)


def _last_of_blocks(rows: DataFrame, part: list[str], order: list[str], scan: Scan) -> DataFrame:
    """The last ``n`` values of each key and block, oldest first.

    Spark applies the limit on the row number inside each task too, so a block
    sends at most ``n`` rows from each task.
    """
    from_end = F.row_number().over(Window.partitionBy(*part).orderBy(*map(F.desc, order)))
    ends = rows.select(*part, scan.value.alias("_value"), from_end.alias("_from_end")).where(F.col("_from_end") <= scan.n)
    values = F.sort_array(F.collect_list(F.struct("_from_end", "_value")), asc=False)["_value"]
    return ends.groupBy(*part).agg(F.array_compact(values).alias(scan.name))


def _streaming_running(df: DataFrame, keys: list[str], order: list[str], scans: list[Scan]) -> DataFrame:
    """Running values on a stream: one state machine per key keeps the carried values."""
    from pyspark.sql.types import ArrayType, LongType, StructField, StructType

    from kestrel.streaming.processors import RunningScan
    from kestrel.streaming.state import enable_state_store

    if not keys:
        raise ValueError("a streaming running value needs a key; use a watermark for global event time")
    enable_state_store(df.sparkSession)
    cols = {f"v{i}": s.value for i, s in enumerate(scans)}
    staged = df.select(*df.columns, *[c.alias(n) for n, c in cols.items()])
    types = {f.name: f.dataType for f in staged.schema.fields}
    specs, state_fields, out_fields = [], [], [f for f in df.schema.fields]
    for i, s in enumerate(scans):
        vt = types[f"v{i}"]
        if s.kind == "count":
            st = ot = LongType()
        elif s.kind == "last_n":
            st = ot = ArrayType(vt)
        else:
            st = ot = vt
        specs.append((s.name, s.kind, f"v{i}", s.n))
        state_fields.append(StructField(f"s{i}", st))
        out_fields.append(StructField(s.name, ot))
    processor = RunningScan(order, list(df.columns), specs, StructType(state_fields))
    return staged.groupBy(*keys).transformWithStateInPandas(
        processor, StructType(out_fields), "append", "None")


def _last_n(arr: Column, n: int) -> Column:
    start = F.greatest(F.size(arr) - F.lit(n - 1), F.lit(1))
    return F.slice(arr, start, F.lit(n))
