"""The main text of web pages, without boilerplate.

A page's markup is read into blocks of text.  Blocks inside elements that never
hold an article's text (menus, footers, forms, adverts and the like) are left
out, and so are those outside the article where a page marks one.

What is left may still hold boilerplate without a mark: lines that a host
repeats.  Suffix arrays over the words of a host's pages find long runs that
more than half of its different pages share.  Where no article is marked, the
words that such runs cover are removed.  In a marked article only whole blocks
that they cover go, such as a notice below every article; shared words inside a
block belong to it.  Where runs cover most words of a host's articles, these are
versions of one article, and stay whole.  A large host's pages are dealt to many
parts, each with its own suffix array.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.spans import Record, quoted, stored

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split())
LEFT_OUT = frozenset("""applet aside audio button canvas datalist dialog embed fieldset footer form head iframe input map math menu
    nav noscript object script select style svg template textarea title video""".split())
ROLES_LEFT_OUT = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# Class names and ids that mark boilerplate: made of these words, and of others that only say where or in what it lies.
_MARKS = """ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|banner|breadcrumbs?|comments?|commentlist|disqus|respond|cookies?|consent|gdpr
    |notices?|alert|popup|modal|overlay|footer|masthead|menu|nav|navbar|navigation|newsletter|subscribe|signup|pager|pagination|related
    |recommend[a-z]*|share|sharing|social|sidebar|toolbar|widget"""
_PLACES = """site|page|main|global|primary|secondary|top|bottom|left|right|header|inner|outer|box|container|wrapper|wrap|area|section
    |block|bar|body|content|text|list|items?|links?|icons?|buttons?|form|posts?|articles?|entry|story|stories|slot|unit|div|[0-9]+"""
MARKED_OUT = re.compile(rf"(?:(?:{_PLACES})[_-]+)*(?:{_MARKS})(?:[_-]+(?:{_MARKS}|{_PLACES}))*", re.X | re.I)
ARTICLES = 10  # different articles of a host that tell its notices from passages that one article takes from another
_SPACE = re.compile(r"\s+")
_DEALT = {"host": "string", "parts": "long", "part": "long", "least": "int", "row": "long"}
_PARSED = Record(marked=T.BooleanType(), blocks=T.ArrayType(T.StringType()))


@lru_cache(1 << 14)
def marked_out(names: str) -> bool:
    """Whether one of the names, as a whole, marks boilerplate: ``site-footer`` does, ``has-footer`` does not."""
    return any(map(MARKED_OUT.fullmatch, names.split()))


class _Named:
    """An element whose class or id marks boilerplate, and the next such element around it.

    It is left out unless an article turns up inside; then those around it hold the article too.
    """

    def __init__(self, around: _Named | None):
        self.around, self.kept = around, False

    def keep(self) -> None:
        at = self
        while at and not at.kept:
            at.kept, at = True, at.around


class _Page(HTMLParser):
    """Collects blocks of text with whether each lies in the marked article."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool, _Named | None]] = []  # tag, left out, in article, marked by name
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # where elements of each tag are open, and blocks of any tag
        self.pieces: list[tuple[bool, list[tuple[_Named | None, str]]]] = []
        self.text: list[tuple[_Named | None, str]] = []
        self.inside = False

    def close_block(self) -> None:
        if self.text:
            self.pieces.append((self.inside, self.text))
            self.text = []

    def blocks(self) -> list[tuple[bool, str]]:
        """All blocks with text, once the whole page is read."""
        found = ((inside, _SPACE.sub(" ", "".join(x for named, x in text if named is None or named.kept)).strip())
                 for inside, text in self.pieces)
        return [x for x in found if x[1]]

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.text.append((None, " "))
        if tag in BLOCKS:
            self.close_block()
        if tag in VOID:
            return
        if tag == "p" or tag == "li":  # these end where the next one begins
            self._end(tag, inside_block=True)
        given = dict(attrs)
        _, out, inside, named = self.open[-1] if self.open else ("", False, False, None)
        header = tag == "header" and not inside
        role = (given.get("role") or "").lower()
        by_name = marked_out(f"{given.get('class') or ''} {given.get('id') or ''}")
        out = out or tag in LEFT_OUT or header or "hidden" in given or given.get("aria-hidden") == "true" or role in ROLES_LEFT_OUT
        if not out and (tag in ("article", "main") or role in ("article", "main")):
            inside = True
            if named and not (by_name and tag == "article"):  # comments are articles too, named as such
                named.keep()
        elif by_name and tag not in ("html", "body"):
            named = _Named(named)
        for kind in self._kinds(tag):
            self.places[kind].append(len(self.open))
        self.open.append((tag, out, inside, named))

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.close_block()
        self._end(tag)

    @staticmethod
    def _kinds(tag: str) -> tuple[str, ...]:
        return (tag, "") if tag in BLOCKS and tag not in ("p", "li") else (tag,)

    def _end(self, tag: str, inside_block: bool = False) -> None:
        """Closes the innermost element of this tag and all that is open in it; with ``inside_block``, none beyond the block around."""
        places, blocks = self.places[tag], self.places[""]
        if not places or inside_block and blocks and blocks[-1] > places[-1]:
            return
        at = places[-1]
        for left, *_ in self.open[at:]:
            for kind in self._kinds(left):
                self.places[kind].pop()
        del self.open[at:]

    def handle_data(self, data):
        _, out, inside, named = self.open[-1] if self.open else ("", False, False, None)
        if not out:
            if inside != self.inside:
                self.close_block()
                self.inside = inside
            self.text.append((named, data))


def page_blocks(html: str) -> tuple[bool, list[str]]:
    """Whether the page marks its article, and the blocks of the article or else of the whole page."""
    page = _Page()
    page.feed(html)
    page.close()
    page.close_block()
    blocks = page.blocks()
    article = [text for inside, text in blocks if inside]
    return (True, article) if article else (False, [text for _, text in blocks])


@F.arrow_udf(_PARSED.type)
def _parse(pages: pa.Array) -> pa.Array:
    return _PARSED.array([page_blocks(x.as_py() or "") for x in pages])


def _unique_words(run_words: int):
    @F.arrow_udf(T.ArrayType(T.StringType()))
    def run(pages: pa.Array, repeats: pa.Array, marked: pa.Array) -> pa.Array:
        """Blocks without what repeated runs cover: words, or whole blocks of a marked article.

        Each page's words are counted through.
        """
        out = []
        for blocks, starts, article in zip(pages.to_pylist(), repeats.to_pylist(), marked.to_pylist(), strict=True):
            if not starts:
                out.append(blocks)
                continue
            covered = {at + i for at in starts for i in range(run_words)}
            kept, at = [], 0
            for block in blocks:
                words = block.split(" ")
                left = " ".join(x for i, x in enumerate(words, at) if i not in covered)
                at += len(words)
                if left:
                    kept.append(block if article else left)
            out.append(kept)
        return pa.array(out, pa.list_(pa.string()))

    return run


def common_runs(pages: list[list[str]], run_words: int, share: float) -> list[str]:
    """Runs of ``run_words`` words that at least ``share`` of the pages hold, by a suffix array of their words.

    The pages' words are put in one stream and its suffixes sorted by their
    first ``run_words`` words, so that equal runs are neighbours.  A page with
    fewer words is one run.
    """
    stream = [word for page in pages for word in page + [""] * (run_words - len(page))]
    sizes = np.array([max(len(page), run_words) for page in pages])
    rank = pa.array(stream, pa.string()).dictionary_encode().indices.to_numpy().astype(np.int64)
    width = 1
    while width < run_words:  # ranks by the first words, then by up to twice as many
        step = min(width, run_words - width)
        after = np.append(rank[step:] + 1, np.zeros(min(step, len(rank)), np.int64))
        rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1]
        width += step

    page = np.repeat(np.arange(len(pages)), sizes)
    starts = np.flatnonzero(np.arange(len(stream)) + run_words <= np.cumsum(sizes)[page])
    suffixes = starts[np.lexsort((page[starts], rank[starts]))]
    new_run = np.diff(rank[suffixes], prepend=-1) != 0
    new_page = new_run | (np.diff(page[suffixes], prepend=-1) != 0)
    heads = np.flatnonzero(new_run)
    held = np.add.reduceat(new_page.astype(np.int64), heads)
    return [" ".join(stream[at:at + run_words]).rstrip() for at in suffixes[heads[held >= share * len(pages)]].tolist()]


def _starts(words: list[str], runs: set[str], run_words: int) -> dict[int, str]:
    """Where any of ``runs`` begins in a page, and which."""
    found = ((at, " ".join(words[at:at + run_words])) for at in range(max(len(words) - run_words, 0) + 1))
    return {at: run for at, run in found if run in runs}


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compressed texts, as those of all pages move between tasks; a task hands on one row of each key."""
    seen = set()
    for batch in batches:
        keys = batch.column("key").to_pylist()
        new = [i for i, key in enumerate(keys) if key not in seen and not seen.add(key)]
        rows = batch.take(pa.array(new, pa.int64()))
        packed = pa.array([zlib.compress(x.encode(), 1) for x in rows.column("text").to_pylist()], pa.binary())
        yield pa.RecordBatch.from_arrays([*(rows.column(x) for x in _DEALT), packed], [*_DEALT, "packed"])


def _texts(pages: pa.Table) -> list[str]:
    return [zlib.decompress(x).decode() for x in pages["packed"].to_pylist()]


def host_repeats(pages: DataFrame, run_words: int, share: float = 0.5, block_bytes: int = 1 << 22, least: str = "2") -> DataFrame:
    """(row, starts): word positions where a run begins that more than ``share`` of the host's different pages hold.

    Beside them stand the host, the page's ``words`` and how many of these the
    runs cover.  ``pages`` has row, host and blocks.  Pages with the same words count once,
    and a run needs two pages at least.  A page with fewer words is one run.
    Hosts with fewer than ``least`` different pages, an expression over the
    columns of ``pages``, repeat nothing.

    A host's pages are dealt to parts of about ``block_bytes``, each with a
    suffix array of its own.  What more than a share of all pages hold, at least
    that share holds in some part; such runs are then counted in every part.
    """
    texts = (pages.select("row", "host", F.array_join("blocks", " ").alias("text"), F.expr(least).cast("int").alias("least"))
             .filter("text <> ''").withColumn("content", F.unhex(F.md5(F.concat_ws("\n", "host", "text")))))
    contents = texts.groupBy("host", "content").agg(F.sum(F.octet_length("text")).alias("bytes"), F.max("least").alias("least"))
    totals = stored(contents.groupBy("host").agg(F.count("*").alias("total"), F.ceil(F.sum("bytes") / block_bytes).alias("parts"),
                                                 F.max("least").alias("least")), "page-hosts")
    large = F.broadcast(totals.filter("parts > 1").select("host", "parts"))  # at most one for each block of text

    def dealt(key: str, runs: DataFrame | None = None) -> DataFrame:
        """One page of each key, in parts; only of hosts that have any of ``runs``, if given."""
        rows = texts if runs is None else texts.join(runs.select("host").distinct(), "host", "left_semi")
        rows = rows.join(large, "host", "left").withColumn("parts", F.coalesce("parts", F.lit(1).cast("long")))
        rows = rows.withColumn("part", F.pmod(F.xxhash64(key), "parts")).select(*_DEALT, F.col(key).alias("key"), "text")
        return rows.mapInArrow(_packed, ", ".join(f"{x} {kind}" for x, kind in _DEALT.items()) + ", packed binary")

    def frequent(pages: pa.Table) -> pa.Table:
        different = set(_texts(pages))
        whole = pages["parts"][0].as_py() == 1
        few = whole and len(different) < max(2, pages["least"][0].as_py())
        runs = [] if few else common_runs([x.split(" ") for x in different], run_words, share)
        return pages.select(["host", "parts"]).take(np.zeros(len(runs), np.int64)).append_column("run", pa.array(runs, pa.string()))

    def counted(pages: pa.Table, runs: pa.Table) -> pa.Table:
        wanted = set(runs["run"].to_pylist())
        held = Counter(run for x in set(_texts(pages)) for run in set(_starts(x.split(" "), wanted, run_words).values()))
        return (pages.select(["host", "parts"]).take(np.zeros(len(held), np.int64))
                .append_column("run", pa.array(held.keys(), pa.string())).append_column("pages", pa.array(held.values(), pa.int64())))

    def located(pages: pa.Table, runs: pa.Table) -> pa.Table:
        wanted = set(runs["run"].to_pylist())
        texts = [x.split(" ") for x in _texts(pages)]
        starts = [list(_starts(x, wanted, run_words)) for x in texts]
        covered = [len({at + i for at in found for i in range(run_words) if at + i < len(x)})
                   for x, found in zip(texts, starts, strict=True)]
        found = pages.select(["host", "row"]).append_column("starts", pa.array(starts, pa.list_(pa.int32())))
        found = found.append_column("words", pa.array(map(len, texts), pa.int64())).append_column("covered", pa.array(covered, pa.int64()))
        return found.filter(pa.array([bool(x) for x in starts], pa.bool_()))

    def with_runs(key: str, runs: DataFrame):
        """Each part's pages beside all runs of their host."""
        parts = runs.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        return dealt(key, runs).groupBy("host", "part").cogroup(parts.groupBy("host", "part"))

    run_type = "host string, parts long, run string"
    candidates = stored(dealt("content").groupBy("host", "part").applyInArrow(frequent, run_type).distinct(), "page-runs")
    shared = stored(
        with_runs("content", candidates).applyInArrow(counted, run_type + ", pages long").groupBy("host", "parts", "run")
        .agg(F.sum("pages").alias("pages")).join(totals.select("host", "total", "least"), "host")
        .filter((F.col("total") >= F.col("least")) & (F.col("pages") > 1) & (F.col("pages") > F.col("total") * share))
        .select("host", "parts", "run"), "shared-runs")
    return stored(with_runs("row", shared).applyInArrow(
        located, "host string, row long, starts array<int>, words long, covered long"), "page-repeats")


def extract_main_text(pages: DataFrame, html_column: str = "html", url_column: str = "url", run_words: int = 10) -> DataFrame:
    """Every row of ``pages`` with column ``main_text`` in place of its html and of any column of that name.

    White space inside a block becomes one space; blocks are joined by line
    feeds.  Null and empty pages, and pages without any text of their own, have
    an empty text.  Pages whose url names no host share one group.  A host's
    marked articles are compared with each other, its other pages likewise.
    """
    others = [x for x in pages.columns if x not in (html_column, "main_text")]
    host = F.coalesce(F.lower(F.regexp_extract(quoted(url_column), r"^\w+://([^/?#]+)", 1)), F.lit(""))
    parsed = stored(pages.select(
        F.struct(*map(quoted, others)).alias("page"), F.monotonically_increasing_id().alias("row"), host.alias("host"),
        _parse(quoted(html_column)).alias("parsed"))
        .select("page", "row", F.concat(F.when(F.col("parsed.marked"), "articles ").otherwise("pages "), "host").alias("host"),
                "parsed.*"), "page-blocks", "zstd")
    repeats = host_repeats(parsed, run_words, least=f"if(marked, {ARTICLES}, 2)")
    versions = repeats.groupBy("host").agg(F.sum("words").alias("words"), F.sum("covered").alias("covered")).filter(
        "host like 'articles %' and 2 * covered > words")
    repeats = repeats.join(versions, "host", "left_anti").select("row", "starts")
    cleaned = parsed.join(repeats, "row", "left").withColumn("blocks", _unique_words(run_words)("blocks", "starts", "marked"))
    return cleaned.select("page.*", F.array_join("blocks", "\n").alias("main_text"))
