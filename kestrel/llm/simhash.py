"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds one bit for each bit of a 64-bit hash: whether it is set in
over half of the document's word shingles.  Documents are linked when their
fingerprints differ in few bits.  A fingerprint is cut into one block more than
bits may differ, so a close pair has a block in common; pairs are joined on
blocks and verified by Hamming distance.

Thousands of close variants of one page share most blocks, and joining them
pairwise would grow with the square of their number.  Blocks with more than
``block_rows`` fingerprints are therefore joined through *midpoints*: two
fingerprints at most two bits apart are each at most one bit away from a common
value, so each is keyed by itself and its one-bit neighbours.  At most 65
fingerprints can share a midpoint.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.components import components
from kestrel.llm.spans import named_back, renamed, stored

SEED = 42
BITS = 64


def fingerprint(words: list[bytes], shingle_words: int) -> int:
    """The fingerprint of a text's words; no words give zero."""
    if not words:
        return 0
    text = b" ".join(words)
    ends = np.cumsum([len(x) + 1 for x in words]) - 1
    last = ends[min(shingle_words, len(words)) - 1:].tolist()
    first = [0, *(ends[:len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(text[a:b], SEED) for a, b in zip(first, last, strict=True)], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(text: Column, shingle_words: int) -> Column:
    """Signed 64-bit fingerprints of texts; A-Z are lower-cased, words lie between ASCII white space."""

    @F.arrow_udf(T.LongType())
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint((x.as_py() or "").encode().lower().split(), shingle_words) for x in texts], pa.int64())

    return run(text)


def _meeting_points(max_bits: int) -> Column:
    """Values that two fingerprints share exactly when they differ in ``max_bits`` bits or fewer."""
    flipped = [F.col("print").bitwiseXOR(F.lit(_signed(1 << i))) for i in range(BITS)]
    if max_bits == 2:
        return F.array(*(F.struct(F.lit(0).alias("bit"), x.alias("value")) for x in (F.col("print"), *flipped)))
    return F.array(*(F.struct(F.lit(i).alias("bit"), F.least("print", x).alias("value")) for i, x in enumerate(flipped)))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def links(prints: DataFrame, max_bits: int = 2, block_rows: int = 64) -> DataFrame:
    """Links (a, b) between close values of the column ``print``, which holds each fingerprint once.

    Two fingerprints are connected through these links if and only if a chain of
    steps of at most ``max_bits`` (1 or 2) differing bits joins them.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    edges = [BITS * i // (max_bits + 1) for i in range(max_bits + 2)]
    blocks = F.array(*(F.struct(F.lit(i).alias("block"),
                                F.shiftrightunsigned("print", a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("value"))
                       for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))))
    keyed = prints.select("print", F.inline(blocks))
    busy = keyed.groupBy("block", "value").count().filter(F.col("count") > block_rows).drop("count")

    calm = keyed.join(busy, ["block", "value"], "left_anti")
    pairs = (calm.withColumnRenamed("print", "a").join(calm.withColumnRenamed("print", "b"), ["block", "value"])
             .filter((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
             .select("a", "b"))

    crowded = keyed.join(busy, ["block", "value"], "left_semi").select("print").distinct()
    met = (crowded.select("print", F.inline(_meeting_points(max_bits))).groupBy("bit", "value")
           .agg(F.collect_list("print").alias("prints")).filter(F.size("prints") > 1))
    return pairs.unionByName(met.select(F.array_min("prints").alias("a"), F.explode("prints").alias("b")).filter("a < b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row for each document: row, id, fingerprint, component_id and ``kept``.

    ``component_id`` is the smallest id among all documents that a chain of
    links reaches; its document is the one kept.  Null and blank texts have
    fingerprint zero and are linked like any others.  Null ids count as larger
    than all others; of rows that repeat the smallest id, the first is kept.
    ``row`` numbers the rows of ``docs`` as :func:`drop_near_duplicates` does.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                              fingerprints(F.col(text_column), shingle_words).alias("print")), "fingerprints")
    first = F.min(F.struct(F.col("id").isNull().alias("unknown"), "id", "row")).alias("first")
    prints = rows.groupBy("print").agg(first)
    groups = components(links(prints.select("print"), max_bits))
    owners = (prints.join(groups, prints["print"] == groups["node"]).groupBy("component").agg(F.min("first").alias("owner")))
    linked = groups.join(owners, "component").select(F.col("node").alias("print"), "owner")
    owned = prints.join(linked, "print", "left").select("print", F.coalesce("owner", "first").alias("owner"))
    return rows.join(owned, "print").select(
        "row", "id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.col("owner.id").alias("component_id"), (F.col("row") == F.col("owner.row")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one of each group; ``docs`` should be read from storage."""
    kept = near_duplicates(docs, shingle_words, max_bits, id_column, text_column).filter("kept")
    numbered = renamed(docs)[0].withColumn("_row", F.monotonically_increasing_id())
    return named_back(numbered.join(kept.select(F.col("row").alias("_row")), "_row", "left_semi"), docs)
