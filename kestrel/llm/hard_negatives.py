"""Hard negatives: rows of another class that lie nearly as close to an anchor as its own class.

Scores are exact integer inner products.  Several candidates share one
multiplication: their components, made non-negative by a bias, are packed into
separate fields of one wide integer.  The products with an anchor's components add
up in every field at once, and the fields are taken apart at the end.  A field is as
wide as the largest possible sum, so none runs over into the next.

Vectors are stored in blocks of rows.  Every block of anchors meets every block of
rows in a task of its own, which returns the best few rows for each anchor; Spark
merges these.  No task or driver ever holds all anchors or all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.spans import quoted, stored

BLOCK_ROWS = 1 << 15
LEAST_BLOCK_ROWS = 1 << 10
ANCHOR_ROWS = 1 << 10

_BLOCK = "block int, rows int, ids binary, labels binary, vectors binary"
_POSITIVES = "anchor_block int, anchor_id long, positive_id long, positive_score long"
_NEGATIVES = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of all anchors (one per line) with all rows, as 64-bit integers.

    Integers of up to 53 bits are held exactly by float64, whose matrix product is
    the fastest; wider fields take unsigned 64-bit integers.
    """
    bias = [int(max(-x.min(initial=0), x.max(initial=0))) for x in (anchors, rows)]
    dims = anchors.shape[1]
    width = max(1, (4 * dims * bias[0] * bias[1]).bit_length())
    if width > 63:
        raise OverflowError("inner products of these vectors may not fit into 64 bits")
    kind, bits = (np.float64, 53) if width <= 53 else (np.uint64, 64)
    fields = bits // width
    left = (anchors + bias[0]).astype(kind)
    right = np.zeros((-(-len(rows) // fields) * fields, dims), np.int64)
    right[:len(rows)] = rows + bias[1]
    wide = sum((right[i::fields] << width * i for i in range(fields)), np.zeros((1, dims), np.int64)).astype(kind)
    products = (left @ wide.T).astype(np.uint64)
    scores = np.empty((len(anchors), len(right)), np.int64)
    for i in range(fields):
        scores[:, i::fields] = products >> np.uint64(width * i) & np.uint64((1 << width) - 1)
    # (x + p)(y + q) summed is xy + px + qy + pq: what the biases added goes again.
    added = bias[1] * anchors.sum(1)[:, None] + (bias[0] * rows.sum(1) + dims * bias[0] * bias[1])[None, :]
    return scores[:, :len(rows)] - added


def best(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, the earlier place first among equals."""
    near = np.arange(len(scores))
    if len(scores) > count:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - count)[len(scores) - count])
    return near[np.argsort(-scores[near], kind="stable")[:count]]


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by block and id as one row for each block; of rows with one id the first counts."""
    held: list[tuple] = []

    def block() -> pa.RecordBatch:
        _, ids, labels, vectors = zip(*held, strict=True)
        dims = max(map(len, vectors))
        table = np.zeros((len(vectors), dims), np.int32)
        for line, vector in zip(table, vectors, strict=True):
            line[:len(vector)] = vector
        parts = [np.array(ids, np.int64).tobytes(), np.array(labels, np.int64).tobytes(), table.tobytes()]
        return pa.RecordBatch.from_arrays([pa.array([held[0][0]], pa.int32()), pa.array([len(held)], pa.int32()),
                                           *(pa.array([x], pa.binary()) for x in parts)], ["block", "rows", "ids", "labels", "vectors"])

    for batch in batches:
        vectors = batch.column("vector")
        lists = np.split(vectors.flatten().to_numpy(), np.cumsum(vectors.value_lengths().to_numpy())[:-1])
        for row in zip(*(batch.column(x).to_pylist() for x in ("block", "id", "label")), lists, strict=True):
            if held and held[0][0] != row[0]:
                yield block()
                held.clear()
            if not held or held[-1][1] != row[1]:
                held.append(row)
    if held:
        yield block()


def _blocks(rows: DataFrame, count: int, size: int) -> DataFrame:
    """Packs ``count`` rows into blocks of about ``size``."""
    blocks = max(1, -(-count // size))
    return stored(rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).repartition(blocks, "block")
                  .sortWithinPartitions("block", "id", "label", "vector").mapInArrow(_pack, _BLOCK), "vector-blocks")


def _opened(row: dict, side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, labels = (np.frombuffer(row[side + x], np.int64) for x in ("ids", "labels"))
    return ids, labels, np.frombuffer(row[side + "vectors"], np.int32).reshape(len(ids), -1).astype(np.int64)


def _same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both with as many components; a shorter vector goes on with zeros."""
    dims = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, dims - x.shape[1]))) for x in (a, b))


def _find_positives(count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in (x for batch in batches for x in batch.to_pylist()):
            anchors, own, left = _opened(tile, "anchor_")
            ids, labels, right = _opened(tile, "")
            left, right = _same_width(left, right)
            found = []
            for label in np.unique(own):
                mine, theirs = np.flatnonzero(own == label), np.flatnonzero(labels == label)
                if not len(theirs):
                    continue
                for anchor, scores in zip(anchors[mine], packed_scores(left[mine], right[theirs]), strict=True):
                    others = np.flatnonzero(ids[theirs] != anchor)
                    at = others[best(scores[others], count)]
                    found += [(tile["anchor_block"], int(anchor), *x) for x in zip(ids[theirs[at]].tolist(), scores[at].tolist(), strict=True)]
            yield _rows(found, ["anchor_block", "anchor_id", "positive_id", "positive_score"])

    return run


def _find_negatives(count: int, low: int, high: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in (x for batch in batches for x in batch.to_pylist()):
            anchors, own, left = _opened(tile, "anchor_")
            ids, labels, right = _opened(tile, "")
            table = packed_scores(*_same_width(left, right))
            place = {int(x): i for i, x in enumerate(anchors)}
            found = []
            for wanted in tile["wanted"]:
                at = place[wanted["anchor_id"]]
                score = wanted["positive_score"]
                # Whole numbers n with low * score <= 100 * n <= high * score.
                near = np.flatnonzero((table[at] >= -(-low * score // 100)) & (table[at] <= high * score // 100) & (labels != own[at]))
                near = near[best(table[at][near], count)]
                found += [(wanted["anchor_id"], wanted["positive_id"], score, *x)
                          for x in zip(ids[near].tolist(), table[at][near].tolist(), strict=True)]
            yield _rows(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return run


def _rows(found: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = zip(*found, strict=True) if found else [()] * len(names)
    kinds = [pa.int32() if x == "anchor_block" else pa.int64() for x in names]
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], names)


def _first(rows: DataFrame, keys: list[str], score: str, tie: str, count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), tie)
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low_percent: int = 30,
                   high_percent: int = 90, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding",
                   label_column: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that ``anchors`` selects.

    Components become ``floor(scale * x)``.  An anchor's positives are the
    ``positives`` rows of its label with the highest inner product.  For each of
    them, its negatives are the ``negatives`` highest rows of other labels that score
    between ``low_percent`` and ``high_percent`` percent of the positive.  Smaller ids
    win ties.  Ids and labels are integers.  Rows with a null id or label, a null
    vector, or a null or infinite component or NaN take no part; of rows that repeat
    an id only one does; a shorter vector goes on with zeros.  Components beyond 32
    bits, or products that may pass 64 bits, are an error.
    """
    vector = F.transform(quoted(vector_column), lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(quoted(vector_column), lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    usable = quoted(id_column).isNotNull() & quoted(label_column).isNotNull() & quoted(vector_column).isNotNull() & finite
    rows = vectors.filter(usable).select(quoted(id_column).cast("long").alias("id"), quoted(label_column).cast("long").alias("label"),
                                         vector.cast("array<int>").alias("vector"), anchors.alias("anchor"))
    total, chosen = rows.agg(F.count("*"), F.count_if("anchor")).first()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    size = min(BLOCK_ROWS, max(LEAST_BLOCK_ROWS, total // (4 * cores)))
    blocks = _blocks(rows.drop("anchor"), total, size)
    asked = _blocks(rows.filter("anchor").drop("anchor"), chosen, ANCHOR_ROWS)
    asked = asked.select(*[F.col(x).alias(f"anchor_{x}") for x in asked.columns])

    def tiles(anchor_blocks: DataFrame) -> DataFrame:
        """Each block of anchors beside each block of rows."""
        last = max(0, -(-total // size) - 1)
        return anchor_blocks.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(last)))).join(blocks, "block")

    near = stored(_first(tiles(asked).mapInArrow(_find_positives(positives), _POSITIVES), ["anchor_block", "anchor_id"],
                         "positive_score", "positive_id", positives).drop("rank"), "positives")
    wanted = near.groupBy("anchor_block").agg(F.collect_list(F.struct("anchor_id", "positive_id", "positive_score")).alias("wanted"))
    found = tiles(asked.join(wanted, "anchor_block")).mapInArrow(_find_negatives(negatives, low_percent, high_percent), _NEGATIVES)
    return _first(found, ["anchor_id", "positive_id", "positive_score"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
