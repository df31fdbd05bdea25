"""Exact duplicates among texts that may differ in white space only.

Texts go to partitions by length and content hash.  A compressed radix trie
(a Patricia trie) holds the full byte strings, so equality never rests on the
hash alone; a terminal node keeps the row that owns its text and the number of
rows that brought it.  Each task first folds its own rows in tries of bounded
size, so a text copied into a third of all rows crosses the network once for
each task.  The second pass reads its partition sorted by length and hash:
the subtree of one header is complete as soon as the next header begins, is
written out and dropped, and it is Spark's sort that spills.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.spans import named_back, renamed

WHITE_SPACE = b" \t\n\r\x0b\x0c"
TRIE_BYTES = 1 << 23  # text that a task holds before it passes its terminals on

_OWNERS = "size long, digest binary, body binary, n_chars long, id long, row long, n long"


class PatriciaTrie:
    """A compressed radix trie from byte strings to values; edges carry whole runs of bytes."""

    def __init__(self):
        self.root: list = [b"", None, {}]  # label, value, children by first byte

    def merge(self, key: bytes, value: tuple, combine) -> bool:
        """Stores ``value``, combined with the key's earlier value; tells whether the key is new."""
        node, at = self.root, 0
        while True:
            if at == len(key):
                new = node[1] is None
                node[1] = value if new else combine(node[1], value)
                return new
            child = node[2].get(key[at])
            if child is None:
                node[2][key[at]] = [key[at:], value, {}]
                return True
            label = child[0]
            if not key.startswith(label, at):
                shared = _shared(label, key[at:at + len(label)])
                lower = [label[shared:], child[1], child[2]]
                child[:] = [label[:shared], None, {label[shared]: lower}]
                at += shared
            else:
                at += len(label)
            node = child

    def items(self) -> Iterator[tuple[bytes, tuple]]:
        stack = [(b"", self.root)]
        while stack:
            before, (label, value, children) = stack.pop()
            key = before + label
            if value is not None:
                yield key, value
            stack.extend((key, child) for child in children.values())


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common start of two byte strings, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    return low


def _better(a: tuple, b: tuple) -> tuple:
    """The owner is the row with most characters, then the smallest id (null last), then the first row."""
    first = min(a, b, key=lambda x: (-x[0], x[1] is None, x[1] or 0, x[2]))
    return *first[:3], a[3] + b[3]


def _header(body: bytes) -> tuple[int, bytes]:
    return len(body), hashlib.sha256(body).digest()


def _rows(trie: PatriciaTrie) -> pa.RecordBatch:
    found = [(*_header(body), body, *value) for body, value in trie.items()]
    kinds = [pa.int64(), pa.binary(), pa.binary(), *[pa.int64()] * 4]
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*found, strict=True), kinds, strict=True)],
                                      ["size", "digest", "body", "n_chars", "id", "row", "n"])


def _fold_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Owners among a task's own rows."""
    trie, held = PatriciaTrie(), 0
    for batch in batches:
        ids, numbers = batch.column("id").to_pylist(), batch.column("row").to_pylist()
        for text, *row in zip(batch.column("text"), ids, numbers, strict=True):
            text = text.as_py() or ""
            body = text.encode().translate(None, WHITE_SPACE)
            if trie.merge(body, (len(text), *row, 1), _better):
                held += len(body) + 100
            if held > TRIE_BYTES:
                yield _rows(trie)
                trie, held = PatriciaTrie(), 0
    if held:
        yield _rows(trie)


def _fold_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Owners of whole groups; rows come sorted by length and hash."""
    trie, header = PatriciaTrie(), None
    done: list[tuple] = []

    def finished() -> pa.RecordBatch:
        kinds = [pa.binary(), *[pa.int64()] * 3]
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*done, strict=True), kinds, strict=True)],
                                          ["text_digest", "keep_id", "keep_row", "group_size"])

    for batch in batches:
        columns = [batch.column(x) for x in ("size", "digest", "body", "n_chars", "id", "row", "n")]
        for size, digest, body, *value in zip(*columns, strict=True):
            mine = size.as_py(), digest.as_py()
            if mine != header:
                done.extend((header[1], *x[1:]) for _, x in trie.items())
                trie, header = PatriciaTrie(), mine
            trie.merge(body.as_py(), tuple(x.as_py() for x in value), _better)
        if len(done) > 10_000:
            yield finished()
            done.clear()
    done.extend((header[1], *x[1:]) for _, x in trie.items())
    if done:
        yield finished()


@F.arrow_udf(T.BinaryType())
def text_digest(texts: pa.Array) -> pa.Array:
    """SHA-256 of a text's UTF-8 bytes without white space; null counts as empty."""
    return pa.array([_header((x.as_py() or "").encode().translate(None, WHITE_SPACE))[1] for x in texts], pa.binary())


def mark_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Adds struct ``copies`` to every row: text_digest, keep_id, group_size and ``kept``.

    Texts are equal when they match without ASCII white space; null and blank
    texts are equal to the empty text.  Of equal texts the row with the most
    characters stays, then the one with the smallest integer id (null last);
    of rows that repeat the same id and text, the first.  Rows are told apart
    by their place in the input, so ``docs`` should be read from storage.
    """
    table, id_column, text_column = renamed(docs, id_column, text_column)
    numbered = table.withColumn("_row", F.monotonically_increasing_id())
    rows = numbered.select(F.col(id_column).cast("long").alias("id"), F.col("_row").alias("row"),
                           F.col(text_column).alias("text"))
    owners = (rows.mapInArrow(_fold_rows, _OWNERS)
              .repartition("size", "digest").sortWithinPartitions("size", "digest")
              .mapInArrow(_fold_owners, "text_digest binary, keep_id long, keep_row long, group_size long")
              .select(F.col("text_digest").alias("_digest"), F.struct("*").alias("_owner")))
    marked = (numbered.withColumn("_digest", text_digest(text_column)).join(owners, "_digest")
              .withColumn("copies", F.struct("_owner.text_digest", "_owner.keep_id", "_owner.group_size",
                                             (F.col("_row") == F.col("_owner.keep_row")).alias("kept"))))
    return named_back(marked, docs, "copies")


def drop_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one of each text."""
    table, own_id, own_text = renamed(docs, id_column, text_column)
    return named_back(mark_duplicates(table, own_id, own_text).filter("copies.kept"), docs)
