"""Removal of benchmark passages from training documents.

Words are runs of digits, letters and non-ASCII characters with A-Z
lower-cased.  A benchmark item gives windows of ``window_words`` neighbouring
words; a shorter item is one window.  The windows form a hash set that is
broadcast; every document's own windows are hashed in one pass, looked up, and
each hit is verified word for word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.spans import Record, SpanHashes, named_back, quoted, renamed, stored, text_bytes

_LETTERS = bytes(b | 0x20 if 0x41 <= b <= 0x5A else b for b in range(256))
FOLDED = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in _LETTERS)
_IS_WORD = np.frombuffer(FOLDED, np.uint8) != 0x20

_RUN = T.StructType([T.StructField(x, T.LongType()) for x in ("word", "end_word", "start", "stop")])
_FOUND = Record(n_words=T.LongType(), runs=T.ArrayType(_RUN), items=T.ArrayType(T.StringType()))


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(FOLDED).split()


def index_windows(items: Iterable[tuple[str, str]], window_words: int) -> dict:
    """The hash set of a block of benchmark items, as plain arrays.

    For each width (shorter items are windows of their own width) it holds the sorted
    hashes of all windows, where each lies in ``text`` and whose it is, and a table of
    marks for a first look.  A window takes 28 bytes at most.
    """
    names, texts, parts, offset = [], [], defaultdict(list), 0
    for item, raw in items:
        text = b" ".join(words_of(raw))
        if not text:
            continue
        data = np.frombuffer(text, np.uint8)
        ends = np.append(np.flatnonzero(data == 0x20), len(data))
        begins = np.concatenate([[0], ends[:-1] + 1])
        width = min(window_words, len(ends))
        low, high = begins[:len(ends) - width + 1], ends[width - 1:]
        parts[width].append((SpanHashes(data).of(low, high), (low + offset).astype(np.int32), (high + offset).astype(np.int32),
                             np.full(len(low), len(names), np.int32)))
        names.append(item)
        texts.append(text)
        offset += len(text) + 1
    widths = {}
    for width in list(parts):
        hashes, *where = map(np.concatenate, zip(*parts.pop(width), strict=True))
        order = np.argsort(hashes)
        marks = np.zeros(1 << max(12, (4 * len(hashes)).bit_length()), bool)
        marks[hashes & np.uint64(len(marks) - 1)] = True
        widths[width] = (hashes[order], *(x[order] for x in where), marks)
    return {"names": names, "text": b" ".join(texts), "widths": widths}


def find_windows(index: dict, data: np.ndarray) -> tuple[int, list[dict], list[str]]:
    """Number of words, maximal runs of hit words with their bytes, and the items they come from."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], _IS_WORD[data], [False]]).view(np.int8)))
    starts, stops = edges[::2], edges[1::2]
    count = len(starts)
    text = b" ".join(data.tobytes().translate(FOLDED).split())
    ends = np.cumsum(stops - starts + 1) - 1
    begins = ends - (stops - starts)
    own = SpanHashes(np.frombuffer(text, np.uint8)) if count else None
    hit = np.zeros(count + 1, np.int64)
    items: set[int] = set()
    for width, (hashes, low, high, owner, marks) in index["widths"].items():
        if count < width:
            continue
        first, last = begins[:count - width + 1], ends[width - 1:]
        found = own.of(first, last)
        likely = np.flatnonzero(marks[found & np.uint64(len(marks) - 1)])
        places = np.searchsorted(hashes, found[likely]), np.searchsorted(hashes, found[likely], "right")
        same = np.flatnonzero(places[0] < places[1])
        for at, a, b in zip(*(x[same].tolist() for x in (likely, *places)), strict=True):
            window = text[first[at]:last[at]]
            holders = {int(owner[i]) for i in range(a, b) if index["text"][low[i]:high[i]] == window}
            if holders:
                items |= holders
                hit[at] += 1
                hit[at + width] -= 1
    edges = np.flatnonzero(np.diff(np.concatenate([[0], (np.cumsum(hit)[:count] > 0).astype(np.int8), [0]])))
    runs = [{"word": a, "end_word": b, "start": int(starts[a]), "stop": int(stops[b - 1])} for a, b in edges.reshape(-1, 2).tolist()]
    return count, runs, sorted({index["names"][i] for i in items})


@F.arrow_udf(T.ArrayType(_RUN))
def _joined(lists: pa.Array) -> pa.Array:
    """Runs found by several blocks of items, merged where they overlap or touch."""
    out = []
    for runs in lists.to_pylist():
        kept: list[dict] = []
        for run in sorted(runs or (), key=lambda x: x["word"]):
            if kept and run["word"] <= kept[-1]["end_word"]:
                if run["end_word"] > kept[-1]["end_word"]:
                    kept[-1] |= {"end_word": run["end_word"], "stop": run["stop"]}
            else:
                kept.append(dict(run))
        out.append(kept)
    return pa.array(out, lists.type)


def mark_contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = 13, one_in: int = 20,
                       text_column: str = "text", item_column: str = "item_id", item_text: str = "text",
                       block_bytes: int = 32 << 20) -> DataFrame:
    """Adds struct ``benchmark``: n_words, n_hit, items, runs and ``contaminated`` to every row.

    A word is hit inside any occurrence of a window; a document is contaminated
    when at least one word in ``one_in`` is hit.  ``items`` are the ids, sorted
    as strings, whose windows occur; ``runs`` gives the hit words and their byte
    offsets.  Null texts have no words; items without words have no window;
    repeated items count once and a null id is called "null".

    The benchmark's size is measured first.  Up to ``block_bytes`` of text is
    broadcast at once; a larger benchmark is scanned for block by block.
    """
    items = benchmark.select(F.coalesce(quoted(item_column).cast("string"), F.lit("null")).alias("item"),
                             quoted(item_text).alias("text")).filter("text is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // block_bytes
    rows, text = renamed(docs, text_column)
    if blocks == 1:
        found = rows.withColumn("_found", _scanner(docs, items, window_words)(text))
        return named_back(found.withColumn("benchmark", _judged(F.col("_found"), one_in)), docs, "benchmark")
    numbered = rows.withColumn("_row", F.monotonically_increasing_id())
    parts = []
    for block in range(blocks):
        mine = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        parts.append(stored(numbered.select("_row", _scanner(docs, mine, window_words)(text).alias("found"))
                            .select("_row", "found.*"), "benchmark-hits"))
    found = (reduce(DataFrame.unionByName, parts).groupBy("_row")
             .agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("runs")).alias("runs"),
                  F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
             .withColumn("runs", _joined("runs")))
    judged = (numbered.join(found.select("_row", F.struct("n_words", "runs", "items").alias("_found")), "_row")
              .withColumn("benchmark", _judged(F.col("_found"), one_in)))
    return named_back(judged, docs, "benchmark")


def _scanner(docs: DataFrame, items: DataFrame, window_words: int):
    shared = docs.sparkSession.sparkContext.broadcast(
        index_windows(((x["item"], x["text"]) for x in items.toLocalIterator()), window_words))

    @F.arrow_udf(_FOUND.type)
    def scan(texts: pa.Array) -> pa.Array:
        return _FOUND.array([find_windows(shared.value, x) for x in text_bytes(texts)])

    return scan


def _judged(found: Column, one_in: int) -> Column:
    hit = F.aggregate(found["runs"], F.lit(0).cast("long"), lambda n, x: n + x["end_word"] - x["word"])
    return F.struct(found["n_words"].alias("n_words"), hit.alias("n_hit"), found["items"].alias("items"),
                    found["runs"].alias("runs"), ((hit > 0) & (hit * one_in >= found["n_words"])).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that are not contaminated."""
    rows, text = renamed(docs, text_column)
    return named_back(mark_contamination(rows, benchmark, text_column=text, **options).filter("not benchmark.contaminated"), docs)


@F.arrow_udf(T.StringType())
def without_runs(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """Texts without the bytes of the given runs; null stays null."""
    out = []
    for text, cuts in zip(texts.to_pylist(), runs.to_pylist(), strict=True):
        if text is not None and cuts:
            data, at, kept = text.encode(), 0, []
            for cut in cuts:
                kept.append(data[at:cut["start"]])
                at = cut["stop"]
            text = b"".join([*kept, data[at:]]).decode()
        out.append(text)
    return pa.array(out, pa.string())


def cut_passages(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """Every row of ``docs``, with the benchmark passages cut out of its text."""
    rows, text = renamed(docs, text_column)
    marked = mark_contamination(rows, benchmark, text_column=text, **options)
    return named_back(marked.withColumn(text, without_runs(text, "benchmark.runs")), docs)
