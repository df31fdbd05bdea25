"""Balanced shards of documents, with equal texts kept together.

Longest processing time first: groups of equal texts, sorted by size, go one by
one to the least loaded shard, which a heap finds.  Only groups large enough to
matter for the balance are scheduled one by one; all others are packed by the
hash of their text into a fixed number of small bins, which are scheduled like
groups.  The driver therefore sees a bounded number of units, whatever the
number of documents.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.spans import quoted, stored

BINS = 8192
SLOT_ROWS = 100_000  # rows numbered together


def schedule(sizes: list[tuple[int, object]], shards: int) -> dict[object, int]:
    """Shard of each unit, given (size, unit): largest first, each to the least loaded shard."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for size, unit in sorted(sizes, key=lambda x: (-x[0], str(x[1]))):
        load, shard = heap[0]
        placed[unit] = shard
        heapq.heapreplace(heap, (load + size, shard))
    return placed


def assign_shards(docs: DataFrame, shards: int = 8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document: doc_id (named as in ``docs``), size, text_crc32, shard and slot.

    ``size`` is the text's UTF-8 bytes plus 1; a null text counts as empty.
    Shards are near equal in total size unless one group of equal texts exceeds
    a shard's share.  ``slot`` numbers each shard's rows from 0 without gaps.
    An empty table gives no rows.
    """
    text = F.coalesce(quoted(text_column), F.lit(""))
    rows = stored(docs.select(quoted(id_column).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                              F.crc32(text).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("digest"))
                  .withColumn("bin", F.pmod(F.xxhash64("digest"), F.lit(BINS)).cast("int")), "document-sizes")
    groups = rows.groupBy("digest", "bin").agg(F.sum("size").alias("size"))
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    # Groups above one bin's mean share are scheduled alone; there are fewer than BINS of them.
    large = [(x["size"], bytes(x["digest"])) for x in groups.filter(F.col("size") * BINS > total[0]).toLocalIterator()]
    small = [(x["size"], x["bin"]) for x in groups.filter(F.col("size") * BINS <= total[0]).groupBy("bin")
             .agg(F.sum("size").alias("size")).toLocalIterator()]
    placed = schedule(large + small, shards)

    spark = docs.sparkSession
    alone = spark.createDataFrame([(x, placed[x]) for _, x in large], "digest binary, alone int")
    packed = spark.createDataFrame([(x, placed[x]) for _, x in small], "bin int, packed int")
    sharded = (rows.join(F.broadcast(alone), "digest", "left").join(F.broadcast(packed), "bin", "left")
               .withColumn("shard", F.coalesce("alone", "packed")))
    return number_rows(sharded, total[1]).select(F.col("id").alias(id_column), "size", "text_crc32", "shard", "slot")


def number_rows(sharded: DataFrame, count: int) -> DataFrame:
    """Adds ``slot``, a gapless number from 0 within each shard.

    Rows are numbered inside hashed parts of about ``SLOT_ROWS`` rows; the parts
    of a shard follow one another.
    """
    rows = sharded.withColumn("part", F.pmod(F.xxhash64("id", "digest"), F.lit(1 + count // SLOT_ROWS)))
    sizes = rows.groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("shard", "part").orderBy("id", "digest")
    return (rows.withColumn("place", F.row_number().over(inside)).join(offsets, ["shard", "part"])
            .withColumn("slot", F.col("offset") + F.col("place") - 1))
