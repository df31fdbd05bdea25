"""Removal of long byte strings that a corpus repeats, by blockwise suffix sorting.

Every suffix of the corpus whose first ``length`` bytes occur at another
position marks those bytes for removal.  Sorting all suffixes at once would
move each byte of the corpus many times, so suffixes are dealt into buckets
and one bucket is sorted at a time:

1. *Buckets.*  A suffix's bucket is the smallest hash among the 64-byte strings
   within its first ``length`` bytes.  Equal starts always share a bucket, and
   neighbouring suffixes mostly share one too, so a bucket holds a few short
   *contexts* (runs of neighbouring suffixes with the text they need).  A
   bucket with one context has nothing to compare; contexts that occur several
   times over are repeats as a whole.  Only hashes move up to this point.
2. *Sorting.*  The other contexts' texts are gathered by bucket.  Suffixes at
   positions in a difference cover modulo 7 are ranked first; any two suffixes
   reach such a position together within 6 steps, so their long ties are
   resolved by comparing at most 16 bytes and two precomputed ranks.
3. *Busy buckets*, with more than ``bucket_contexts`` different contexts or
   ``BUCKET_BYTES`` of text, are split further: their windows are counted by a
   128-bit digest, which needs no bucket in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.spans import Record, SpanHashes, named_back, renamed, row_key, scramble, stored, text_bytes

COVER_MODULUS = 7
COVER = (0, 1, 3)  # every difference modulo 7 is a difference of two of these
GRAM = 64  # bytes of the strings whose smallest hash names a bucket
BLOCK = 1 << 22  # bytes of a document scanned at a time
BATCH = 1 << 20  # bytes of contexts sorted at a time, whole buckets at least
BUCKET_BYTES = 1 << 22  # text of a bucket that is sorted in one task
WINDOWS = 1 << 17  # windows of a busy bucket returned at a time
NEIGHBOURS = 1 << 12  # window starts of a document that are joined to spans together

_CONTEXTS = "key binary, start long, suffixes int, bucket long, digest long, overlaps boolean"
_TEXTS = "key binary, start long, bucket long, busy boolean, whole boolean, body binary"
_SPANS = "key binary, start long, stop long"
_WINDOWS = "key binary, start long, high long, low long, whole boolean"


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values, in linear time."""
    count = len(values) - width + 1
    blocks = np.concatenate([values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)])
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def contexts_of(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring suffixes with one bucket: start, suffixes, bucket, digest, overlaps.

    ``overlaps`` marks runs in which a suffix may repeat a neighbour.
    """
    gram = min(GRAM, length)
    hashes = SpanHashes(data)
    grams = hashes.sliding(gram)
    width = length - gram + 1
    bucket = _window_minimum(grams, width)
    start = np.concatenate([[0], np.flatnonzero(bucket[1:] != bucket[:-1]) + 1])
    stop = np.append(start[1:], len(bucket))
    again = np.concatenate([[0], np.cumsum(grams[width:] == bucket[:-1])])
    # Contexts may be long, and sums of powers are alike for some long texts that differ; a hash of the bytes is not.
    text, digest = memoryview(data), xxhash.xxh3_64_intdigest
    digests = [digest(text[a:b]) for a, b in zip(start.tolist(), (stop - 1 + length).tolist(), strict=True)]
    return (start, stop - start, bucket[start], np.array(digests, np.uint64), again[stop - 1] > again[start])


def repeated_starts(data: np.ndarray, valid: np.ndarray, length: int) -> np.ndarray:
    """Marks the valid positions whose next ``length`` bytes also follow another valid position.

    ``data`` holds all texts of some buckets; ``length`` is at least 32.
    """
    size = len(data)
    padded = np.concatenate([data, np.zeros(length + 2 * 8, np.uint8)])
    words = np.zeros(size + length + 8, np.uint64)
    for shift in range(8):
        part = padded[shift:shift + (len(padded) - shift) // 8 * 8].view(">u8")
        words[shift::8][:len(part)] = part[:len(words[shift::8])]

    # Ranks of the cover sample: strings of growing reach, each made of up to three ranked parts.
    reach, span = 7, 7 * ((length - 6) // 7)
    position = np.arange(size)
    sample = np.flatnonzero(np.isin(position % COVER_MODULUS, COVER))
    slot = np.full(size + length, len(sample))
    slot[sample] = np.arange(len(sample))
    rank = np.unique(words[sample] >> np.uint64(8), return_inverse=True)[1]
    bits = max(1, int(len(sample)).bit_length())
    parts = 3 if 3 * bits <= 63 else 2
    while reach < span:
        joined, offset = rank.astype(np.int64), 0
        ranks = np.append(rank, 0)
        for _ in range(parts - 1):
            step = min(reach // 7 * 7, span - reach - offset)
            if step > 0:
                offset += step
                joined = joined << bits | ranks[slot[sample + offset]]
        rank = np.unique(joined, return_inverse=True)[1]
        reach += offset

    marked = np.zeros(size, bool)
    for step in range(COVER_MODULUS):
        mine = np.flatnonzero(valid & np.isin((position + step) % COVER_MODULUS, COVER))
        ranked = rank[slot[mine + step]]
        tied = np.bincount(ranked, minlength=1)[ranked] > 1
        mine, ranked = mine[tied], ranked[tied].astype(np.uint64)
        if not len(mine):
            continue
        head = words[mine] >> np.uint64(64 - 8 * step) if step else np.zeros(len(mine), np.uint64)
        last, before = words[mine + length - 8], words[mine + length - 16]
        order = np.argsort(scramble(scramble(scramble(ranked) + head) + last) + before)
        same = np.ones(len(order) - 1, bool)
        for value in (ranked, head, last, before):
            value = value[order]
            same &= value[1:] == value[:-1]
        marked[mine[order[1:][same]]] = True
        marked[mine[order[:-1][same]]] = True
    return marked


def _scan(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for key, data in zip(batch.column("key"), text_bytes(batch.column("text")), strict=True):
                for at in range(0, len(data) - length + 1, BLOCK):
                    found = contexts_of(data[at:at + BLOCK + length - 1], length)
                    rows.append((key.as_py(), at, *found))
                    held += len(found[0])
                if held > 200_000:
                    yield _context_rows(rows)
                    rows, held = [], 0
            if rows:
                yield _context_rows(rows)

    return run


def _context_rows(rows: list[tuple]) -> pa.RecordBatch:
    keys, at, start, suffixes, bucket, digest, overlaps = zip(*rows, strict=True)
    sizes = [len(x) for x in start]
    columns = [
        pa.array(keys, pa.binary()).take(pa.array(np.repeat(np.arange(len(keys)), sizes))),
        pa.array(np.concatenate(start) + np.repeat(np.array(at), sizes)),
        pa.array(np.concatenate(suffixes).astype(np.int32)),
        pa.array(np.concatenate(bucket).view(np.int64)),
        pa.array(np.concatenate(digest).view(np.int64)),
        pa.array(np.concatenate(overlaps)),
    ]
    return pa.RecordBatch.from_arrays(columns, ["key", "start", "suffixes", "bucket", "digest", "overlaps"])


def _cut(length: int):
    """Cuts the wanted contexts out of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], 0
            for key, data, wanted in zip(batch.column("key"), text_bytes(batch.column("text")), batch.column("wanted"),
                                         strict=True):
                for x in wanted.as_py():
                    body = data[x["start"]:x["start"] + x["suffixes"] + length - 1].tobytes()
                    rows.append({"key": key.as_py(), "start": x["start"], "bucket": x["bucket"], "busy": x["busy"],
                                 "whole": x["whole"], "body": body})
                    held += len(body)
                if held > BLOCK:
                    yield _text_rows(rows)
                    rows, held = [], 0
            if rows:
                yield _text_rows(rows)

    return run


def _text_rows(rows: list[dict]) -> pa.RecordBatch:
    kinds = {"key": pa.binary(), "start": pa.int64(), "bucket": pa.int64(), "busy": pa.bool_(), "whole": pa.bool_(),
             "body": pa.binary()}
    return pa.RecordBatch.from_pylist(rows, pa.schema(kinds))


def _runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marked.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def _sort_buckets(length: int):
    """Sorts the suffixes of whole buckets and returns the repeated spans of contexts seen once."""

    def solve(group: list[tuple]) -> pa.RecordBatch:
        keys, starts, whole, bodies = zip(*group, strict=True)
        sizes = np.array([len(x) for x in bodies])
        first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        data = np.frombuffer(b"".join(bodies), np.uint8)
        valid = np.zeros(len(data), bool)
        for at, size in zip(first, sizes, strict=True):
            valid[at:at + size - length + 1] = True
        marked = repeated_starts(data, valid, length)
        low, high = _runs(marked)
        owner = np.searchsorted(first, low, "right") - 1
        open_ = ~np.array(whole)[owner]
        low, high, owner = low[open_], high[open_], owner[open_]
        begin = np.array(starts)[owner] + low - first[owner]
        return pa.RecordBatch.from_arrays([pa.array([keys[i] for i in owner], pa.binary()), pa.array(begin, pa.int64()),
                                           pa.array(begin + (high - low) + length - 1, pa.int64())],
                                          ["key", "start", "stop"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[tuple] = []
        held, last = 0, None
        for batch in batches:
            columns = [batch.column(x).to_pylist() for x in ("bucket", "key", "start", "whole", "body")]
            for bucket, *row in zip(*columns, strict=True):
                if bucket != last and held >= BATCH:
                    yield solve(group)
                    group, held = [], 0
                last = bucket
                group.append(tuple(row))
                held += len(row[-1])
        if group:
            yield solve(group)

    return run


def _digests(length: int):
    """Every window of a busy bucket's contexts with a 128-bit digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half = length // 2
        for batch in batches:
            for row in batch.to_pylist():
                hashes = SpanHashes(np.frombuffer(row["body"], np.uint8))
                count = len(row["body"]) - length + 1
                for first in range(0, count, WINDOWS):
                    at = np.arange(first, min(first + WINDOWS, count))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["key"]] * len(at), pa.binary()), pa.array(at + row["start"]),
                         pa.array(hashes.of(at, at + half).view(np.int64)),
                         pa.array(hashes.of(at + half, at + length).view(np.int64)), pa.array([row["whole"]] * len(at))],
                        ["key", "start", "high", "low", "whole"])

    return run


def _joined(length: int):
    """Spans that sorted windows of ``length`` bytes cover; neighbouring windows make one span."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("starts")
            sizes = lists.value_lengths().to_numpy()
            owner, start = np.repeat(np.arange(len(sizes)), sizes), lists.flatten().to_numpy()
            first = np.append(True, (np.diff(start) != 1) | (np.diff(owner) != 0))[:len(start)]
            last = np.append(first[1:], True)[:len(start)]
            yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(owner[first])), pa.array(start[first]),
                                              pa.array(start[last] + length)], ["key", "start", "stop"])

    return run


def repeated_spans(docs: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text",
                   bucket_contexts: int = 4096) -> DataFrame:
    """Spans of ``length`` bytes or more whose every window of ``length`` bytes occurs elsewhere too.

    Returns (key, start, stop) with byte offsets; ``key`` is :func:`row_key`.
    Spans of one document may touch or overlap.
    """
    if length < 32:
        raise ValueError("length must be 32 bytes or more")
    keyed = docs.select(row_key(id_column, text_column).alias("key"), F.col(text_column).alias("text"))
    contexts = stored(keyed.mapInArrow(_scan(length), _CONTEXTS), "suffix-contexts")

    different = contexts.groupBy("bucket", "digest").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "start", "suffixes")).alias("one"),
        F.max("overlaps").alias("overlaps"))
    buckets = (different.groupBy("bucket").agg(F.count("*").alias("kinds"), F.max("overlaps").alias("open"),
                                               F.sum(F.col("one.suffixes") + (length - 1)).alias("size"))
               .filter((F.col("kinds") > 1) | F.col("open")))
    copied = different.filter("copies > 1").select("bucket", "digest")
    whole = (contexts.join(copied, ["bucket", "digest"], "left_semi")
             .select("key", "start", (F.col("start") + F.col("suffixes") + (length - 1)).alias("stop")))

    wanted = (different.join(buckets.drop("open"), "bucket")
              .select("one.*", "bucket", ((F.col("kinds") > bucket_contexts) | (F.col("size") > BUCKET_BYTES)).alias("busy"),
                      (F.col("copies") > 1).alias("whole"))
              .groupBy("key").agg(F.collect_list(F.struct("start", "suffixes", "bucket", "busy", "whole")).alias("wanted")))
    texts = stored(keyed.join(wanted, "key").mapInArrow(_cut(length), _TEXTS), "suffix-texts")
    calm = texts.filter("not busy").repartition("bucket").sortWithinPartitions("bucket")
    spans = whole.unionByName(calm.mapInArrow(_sort_buckets(length), _SPANS))

    windows = texts.filter("busy").mapInArrow(_digests(length), _WINDOWS)
    many = windows.groupBy("high", "low").agg(F.count("*").alias("n")).filter("n > 1").select("high", "low")
    busy = (windows.filter("not whole").join(many, ["high", "low"], "left_semi")
            .groupBy("key", F.expr(f"start div {NEIGHBOURS}")).agg(F.sort_array(F.collect_list("start")).alias("starts")))
    return spans.unionByName(busy.select("key", "starts").mapInArrow(_joined(length), _SPANS))


_KEPT = Record(n_bytes=T.LongType(), n_removed=T.LongType(), n_spans=T.LongType(), kept=T.BinaryType())


@F.arrow_udf(_KEPT.type)
def _keep(text: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for data, found in zip(text_bytes(text), spans.to_pylist(), strict=True):
        kept, at, removed, runs = [], 0, 0, 0
        for start, stop in sorted((x["start"], x["stop"]) for x in found or ()):
            if start > at or not runs:
                kept.append(data[at:start].tobytes())
                runs, at = runs + 1, start
            removed += max(0, stop - at)
            at = max(at, stop)
        kept.append(data[at:].tobytes())
        rows.append((len(data), removed, runs, b"".join(kept)))
    return _KEPT.array(rows)


def remove_repeats(docs: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text",
                   bucket_contexts: int = 4096) -> DataFrame:
    """Adds struct ``repeats``: n_bytes, n_removed, n_spans and ``kept``, the remaining bytes of each text.

    A byte goes when a string of ``length`` bytes that covers it starts at any
    other position of the corpus too, the same text included.  Texts are taken
    as UTF-8 bytes, so ``kept`` may begin or end inside a character.  A null or
    short text loses nothing; a null text has no bytes.  Rows that repeat both
    id and text are copies of each other like any others.
    """
    rows, id_column, text_column = renamed(docs, id_column, text_column)
    found = repeated_spans(rows, length, id_column, text_column, bucket_contexts)
    spans = found.groupBy(F.col("key").alias("_key")).agg(F.collect_list(F.struct("start", "stop")).alias("_spans"))
    kept = (rows.withColumn("_key", row_key(id_column, text_column)).join(spans, "_key", "left")
            .withColumn("repeats", _keep(F.col(text_column), F.col("_spans"))))
    return named_back(kept, docs, "repeats")
