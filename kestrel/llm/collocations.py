"""Collocations: phrases whose words stand together more often than chance has it.

Phrases are counted in each task by a trie over word ids, two levels deep, whose
leaves are hash containers; a container that grows too large bursts into one for
each second word.  When the trie is full, its largest containers leave as sorted
runs.  The runs of all tasks are stored and merged by ranges of phrases, so that a
frequent first word is spread over many ranges.

A phrase can only be frequent if all phrases inside it are.  Most are rare, so quick
passes count the hashes of words, of pairs and of triples first, each without what
the one before has ruled out, and only phrases without a rare part reach the trie.
The hashes that occur often enough are passed on as marks in a table of bits of fixed
size: what shares a mark by accident costs time, never a count.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.spans import SpanHashes, quoted, scramble, stored

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_FOLDED = bytes(0x0A if b in _BREAKS else 0x20 if b == 0x09 else b | 0x20 if 0x41 <= b <= 0x5A else b for b in range(256))
_BREAK = 0  # id of piece ends and of words that no frequent phrase holds

MARK_BITS = 1 << 27  # the table of marks takes 16 MB, whatever the size of the corpus
ROOM = 600_000  # phrases in a task's trie, at about 200 bytes each
BURST = 4096  # phrases in a container that still has one first word
REMEMBERED_WORDS = 500_000
HELD_CODES = 4_000_000  # hashes counted together in a task
TASK_WORDS = 1 << 25  # words that one trie counts, where there are enough for all cores
HASHED_WORDS = 3  # longest phrases whose hashes are counted before the trie is filled
RANK_PARTS = 64

_HASHED = "lang string, code long, n long"
_RUNS = "lang string, phrase string, n long"


class Marks:
    """A table of bits that tells which words and pairs may be frequent."""

    def __init__(self, cells: np.ndarray):
        self.cells = cells

    def hold(self, codes: np.ndarray) -> np.ndarray:
        at = codes & np.uint64(MARK_BITS - 1)
        return (self.cells[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def word_codes(text: np.ndarray, lang: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a folded text, and which words end their piece."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], ((text != 0x20) & (text != 0x0A)).view(np.int8), [0]])))
    start, stop = edges[::2], edges[1::2]
    seed = np.uint64(xxhash.xxh64_intdigest(lang.encode()))
    codes = scramble(SpanHashes(text).of(start, stop) + seed)
    piece = np.searchsorted(np.flatnonzero(text == 0x0A), start)
    return codes, np.append(piece[1:] != piece[:-1], True)[:len(codes)]


def possible_phrases(codes: np.ndarray, whole: np.ndarray, longest: int, marks: Marks | None,
                     marked: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For two words up to ``longest``: where phrases start that may be frequent, and their hashes.

    ``whole`` tells which neighbouring words stand in one piece and are not rare.
    Phrases of up to ``marked`` words are looked up in ``marks``; longer ones only
    need parts that may be frequent.
    """
    mixed = codes
    for length in range(2, longest + 1):
        mixed = scramble(mixed[:-1]) + codes[length - 1:]
        if length > 2:
            whole = whole[:-1] & whole[1:]
        at = np.flatnonzero(whole)
        if length <= marked:
            often = marks.hold(mixed[at])
            whole[at] = often
            at = at[often]
        yield at, mixed[at]


class WordTable:
    """Ids of words, counted through over all languages; rare words have none."""

    def __init__(self, marks: Marks):
        self.marks = marks
        self.clear()

    def clear(self) -> None:
        self.languages: dict[str, dict[bytes, int]] = {}
        self.texts: list[tuple[str, bytes]] = [("", b"")]
        self.codes = [np.zeros(1, np.uint64)]
        self.seen = 0

    def forget_rare(self) -> int:
        """Makes room for new words and returns how many are left; these keep their ids."""
        for lang, known in self.languages.items():
            self.languages[lang] = {word: i for word, i in known.items() if i != _BREAK} | {b"\n": _BREAK}
        self.seen = len(self.texts) - 1
        return self.seen

    def ids(self, lang: str, text: bytes) -> np.ndarray:
        """Ids of all words of a folded text, with breaks between its pieces."""
        known = self.languages.setdefault(lang, {b"\n": _BREAK})
        words = [*filter(None, text.replace(b"\n", b" \n ").split(b" "))]
        new = list(set(words) - known.keys())
        if new:
            codes, _ = word_codes(np.frombuffer(b" ".join(new), np.uint8), lang)
            often = self.marks.hold(codes)
            ids = np.where(often, np.cumsum(often) + len(self.texts) - 1, _BREAK)
            known.update(zip(new, ids.tolist(), strict=True))
            self.texts += [(lang, new[i]) for i in np.flatnonzero(often)]
            self.codes.append(codes[often])
            self.seen += len(new)
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words))


class _Burst(defaultdict):
    """Containers of phrases with one first word, by their second word."""


class PhraseTrie:
    """Counts of phrases, as tuples of word ids."""

    def __init__(self, room: int = ROOM, burst: int = BURST):
        self.room, self.burst = room, burst
        self.held = 0  # phrases held at most
        self.single: Counter[int] = Counter()
        self.root: defaultdict[int, dict] = defaultdict(dict)

    def add_words(self, words: list[int]) -> None:
        self.held += len(words)
        self.single.update(words)

    def add(self, phrases: list[tuple[int, ...]]) -> None:
        """Counts phrases of two words or more."""
        self.held += len(phrases)
        root = self.root
        for phrase in phrases:
            box = root[phrase[0]]
            if box.__class__ is _Burst:
                box = box[phrase[1]]
            box[phrase] = box.get(phrase, 0) + 1

    def containers(self) -> list[tuple[int, tuple[int, ...], dict]]:
        """Size, path and content of every container, once those that are too large have burst."""
        found = []
        for first, box in self.root.items():
            if box.__class__ is dict and len(box) > self.burst and any(len(x) > 2 for x in box):
                parts = _Burst(dict)
                for phrase, n in box.items():
                    parts[phrase[1]][phrase] = n
                box = self.root[first] = parts
            if box.__class__ is _Burst:
                found += [(len(x), (first, second), x) for second, x in box.items()]
            else:
                found.append((len(box), (first,), box))
        return found

    def spill(self, everything: bool = False) -> Iterator[dict[tuple[int, ...], int]]:
        """Takes out whole containers, the largest first, until half of the room is free."""
        if not everything and self.held <= self.room:
            return
        boxes = self.containers()
        self.held = sum(x[0] for x in boxes) + len(self.single)
        if not everything and self.held <= self.room // 2:
            return
        if self.single:
            yield {(word,): n for word, n in self.single.items()}
            self.held -= len(self.single)
            self.single.clear()
        for size, path, box in sorted(boxes, key=lambda x: -x[0]):
            if not everything and self.held <= self.room // 2:
                return
            yield box
            self.held -= size
            if len(path) == 1:
                del self.root[path[0]]
            else:
                del self.root[path[0]][path[1]]


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """The folded texts of each language, joined by line feeds."""
    texts = defaultdict(list)
    for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.large_binary()), strict=True):
        texts[lang].append(text.as_py())
    for lang, parts in texts.items():
        yield lang, b"\n".join(parts).translate(_FOLDED)


def _hashed(length: int, marks: Broadcast | None):
    """Counts of the hashes of phrases of ``length`` words whose parts ``marks`` holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: defaultdict[str | None, list[np.ndarray]] = defaultdict(list)

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, codes in held.items():
                codes, n = np.unique(np.concatenate(codes), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang], pa.string()).take(pa.array(np.zeros(len(codes), np.int8))),
                                                  pa.array(codes.view(np.int64)), pa.array(n)], ["lang", "code", "n"])
            held.clear()

        for batch in batches:
            for lang, text in _by_language(batch):
                codes, last = word_codes(np.frombuffer(text, np.uint8), lang)
                if length == 1:
                    held[lang].append(codes)
                elif len(codes) >= length:
                    often = marks.value.hold(codes)
                    *_, (_, found) = possible_phrases(codes, often[:-1] & often[1:] & ~last[:-1], length, marks.value, length - 1)
                    held[None].append(found)
            if sum(len(x) for codes in held.values() for x in codes) > HELD_CODES:
                yield from counted()
        yield from counted()

    return run


def _counter(longest: int, marks: Broadcast):
    """Counts all phrases that ``marks`` leaves over and returns them as sorted runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTable(marks.value)
        trie = PhraseTrie()

        def sorted_runs(everything: bool) -> Iterator[pa.RecordBatch]:
            for box in trie.spill(everything):
                rows = sorted((words.texts[x[0]][0], b" ".join([words.texts[i][1] for i in x]), n) for x, n in box.items())
                lang, phrase, n = zip(*rows, strict=True) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(phrase, pa.binary()).cast(pa.string()),
                                                  pa.array(n, pa.int64())], ["lang", "phrase", "n"])

        for batch in batches:
            for lang, text in _by_language(batch):
                count_phrases(words.ids(lang, text), longest, words, trie)
            full = words.seen > REMEMBERED_WORDS and words.forget_rare() > REMEMBERED_WORDS // 2
            yield from _joined(sorted_runs(full))
            if full:
                words.clear()
        yield from _joined(sorted_runs(True))

    return run


def _joined(runs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Small runs together, so that each batch has 50,000 rows or so."""
    held, rows = [], 0
    for run in runs:
        held.append(run)
        rows += len(run)
        if rows >= 50_000:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, rows = [], 0
    if rows:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def count_phrases(ids: np.ndarray, longest: int, words: WordTable, trie: PhraseTrie) -> None:
    """Counts all phrases of up to ``longest`` words that hold no break and no rare part."""
    trie.add_words(ids[ids != _BREAK].tolist())
    words.codes = [np.concatenate(words.codes)]
    whole = (ids[:-1] != _BREAK) & (ids[1:] != _BREAK)
    found = possible_phrases(words.codes[0][ids], whole, min(longest, len(ids)), words.marks, HASHED_WORDS)
    for length, (start, _) in enumerate(found, 2):
        trie.add(list(zip(*[ids[start + i].tolist() for i in range(length)], strict=True)))


def _cells(hashed: DataFrame, least: int) -> np.ndarray:
    """Marks of the hashes that occur ``least`` times or more; the driver sees ``MARK_BITS`` bits at most, as 64-bit cells."""
    often = hashed.groupBy("code").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    cells = (often.select(F.col("code").bitwiseAND(MARK_BITS - 1).alias("at")).groupBy(F.expr("at div 64").alias("cell"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(at % 64 as int)))").alias("bits")).toArrow())
    table = np.zeros(MARK_BITS // 64, np.uint64)
    table[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return table


def frequent_phrases(docs: DataFrame, longest: int = 5, least: int = 100, text_column: str = "text",
                     lang_column: str = "lang") -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, n) of all phrases of up to ``longest`` words with ``least`` occurrences, and (lang, total) of all words.

    A-Z are lower-cased.  Phrases never cross ``. , ; : ! ?`` or the end of a
    line; words stand between spaces and tabs.  Null texts are empty, a null
    language is called "und".
    """
    share = docs.sparkSession.sparkContext.broadcast
    texts = docs.select(F.coalesce(quoted(lang_column), F.lit("und")).alias("lang"), quoted(text_column).alias("text")).filter(
        "text is not null")
    words = stored(texts.mapInArrow(_hashed(1, None), _HASHED), "word-hashes")
    cells = _cells(words, least)
    for length in range(2, min(longest, HASHED_WORDS) + 1):
        cells |= _cells(texts.mapInArrow(_hashed(length, share(Marks(cells))), _HASHED), least)
    # Each trie returns most of the frequent phrases once, so fewer tries over more text leave fewer runs to merge.
    # Two for each core even out texts of different length.
    tries = max(2 * docs.sparkSession.sparkContext.defaultParallelism, -(-(words.agg(F.sum("n")).first()[0] or 0) // TASK_WORDS))
    runs = stored(texts.coalesce(tries).mapInArrow(_counter(longest, share(Marks(cells))), _RUNS), "phrase-runs")
    merged = runs.repartitionByRange("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return (stored(merged.filter(F.col("n") >= least), "frequent-phrases"),
            words.groupBy("lang").agg(F.sum("n").alias("total")))


def score_phrases(frequent: DataFrame, totals: DataFrame, covered_percent: int = 100, first: int = 2000) -> DataFrame:
    """The ``first`` best phrases of each language by the score of their weakest cut.

    A cut after k words has the score ``floor(1000 * a * n / (l * r))``: how much
    more often the phrase occurs (a) than its parts (l and r) would meet by chance
    among n words.  The smallest k wins ties.  A phrase is left out when a longer
    frequent one that contains it occurs at least ``covered_percent`` percent as often.
    """
    words = F.split("phrase", " ")
    phrases = frequent.filter(F.size(words) > 1).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")

    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("head"),
        part(F.col("k") + 1, F.size("words") - F.col("k")).alias("tail"))
    heads = frequent.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = frequent.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    scored = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(totals, "lang").withColumn(
        "top", (exact("a") * 1000).cast("decimal(23,0)") * exact("total")).withColumn("bottom", exact("l") * exact("r")).withColumn(
        "score", F.expr("top div bottom"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r", "total")).alias("cut"))

    spans = F.expr("""flatten(transform(sequence(2, size(words) - 1), m -> transform(sequence(1, size(words) - m + 1),
                      i -> array_join(slice(words, i, m), ' '))))""")
    inside = (phrases.filter(F.size("words") > 2).select("lang", "a", F.explode(F.array_distinct(spans)).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    left = weakest.join(inside, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered_percent))

    order = [F.desc("cut.score"), F.desc("a"), "phrase"]
    salted = left.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS)))
    best = salted.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).filter(
        F.col("rank") <= first)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= first)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r",
                         F.col("cut.total").alias("n"), "cut.score")


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, covered_percent: int = 100, first: int = 2000,
                 text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score) of the strongest phrases of each language.

    See :func:`frequent_phrases` for what a phrase is and :func:`score_phrases`
    for the order.  Repeated rows count each time; an empty table gives no rows.
    """
    frequent, totals = frequent_phrases(docs, longest, least, text_column, lang_column)
    return score_phrases(frequent, totals, covered_percent, first)
