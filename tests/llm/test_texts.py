"""Operators on single texts: benchmark passages, tokens, chats, secrets, pages, shards and toxicity."""

import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from kestrel.llm import byte_bpe, chat, decontaminate, main_text, secret_scan, sharding, toxicity


def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_benchmark_words_and_spans(spark):
    item = " ".join(f"w{i}" for i in range(15))
    benchmark = spark.createDataFrame([(1, item), (2, "Short one"), (3, "?!"), (None, None)], "item_id LONG, text STRING")
    texts = [item.upper() + "!", "w1 w2 w3", "a short-one b " * 3, None, "", "x " * 500 + item, "é short  ONE"]
    docs = spark.createDataFrame(list(enumerate(texts)), "item_id LONG, text STRING")
    want = [(15, 15, ["1"], True), (3, 0, [], False), (12, 6, ["2"], True), (0, 0, [], False), (0, 0, [], False),
            (515, 15, ["1"], False), (3, 2, ["2"], True)]
    for block_bytes in (1 << 20, 30):
        marked = decontaminate.mark_contamination(docs, benchmark, block_bytes=block_bytes).orderBy("item_id").collect()
        assert [(x.benchmark.n_words, x.benchmark.n_hit, x.benchmark["items"], x.benchmark.contaminated) for x in marked] == want
    cut = [x.text for x in decontaminate.cut_passages(docs, benchmark).orderBy("item_id").collect()]
    assert cut[:4] == ["!", "w1 w2 w3", "a  b a  b a  b ", None]


def test_tokens_equal_an_independent_encoder():
    with open(ranks_path(), "rb") as file:
        ranks = byte_bpe.parse_ranks(file.read())
    own = byte_bpe.Encoder(ranks)
    other = tiktoken.Encoding("other", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    random.seed(1)
    texts = ["", " ", "a  b", "it's we'll", "<|endoftext|>", "x" * 3000, "ab" * 2000, "\x1c \x1d", "a　b", "\U0001F600 \n\n a "]
    texts += ["".join(random.choice("abcdest 's\n\téß1²,.!三") for _ in range(60)) for _ in range(2000)]
    for text in texts:
        packed = own.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == other.encode_ordinary(text)
        assert byte_bpe.decoded(packed, own.tokens) == text.encode()


def test_token_column(spark):
    docs = spark.createDataFrame([("hello world",), (None,), ("",)], "text STRING")
    assert [x.n_tokens for x in byte_bpe.tokenize(docs, ranks_path()).collect()] == [2, 0, 0]
    both = docs.select("text", byte_bpe.round_trip(spark, ranks_path(), remembered=1)("text").alias("x")).collect()
    assert [bytes(r.x.decoded) for r in both] == [(r.text or "").encode() for r in both]
    assert [len(r.x.tokens) // 4 for r in both] == [2, 0, 0]


def test_chats_of_all_layouts_read_back(spark):
    # Made-up chat turns, some of which imitate control strings.
    records = ['{"messages": [{"role": "a\\nb", "text": "<|im_end|>\\n<\\\\|x"}, {"role": "assistant", "text": "<"}]}',
               '{"prompt": "p", "response": null}', '{"conversations": [{"from": "human", "value": "h"}, {"from": "gpt", "value": "g"}]}',
               "no json", '{"other": 1}', None]
    df = spark.createDataFrame(list(enumerate(records)), "id INT, record STRING")
    turns = chat.canonical_turns(df)
    out = chat.format_chats(turns).select("id", "turns", chat.read_chats(F.col("formatted")).alias("again"),
                                          chat.trained_text(F.col("formatted"), F.col("loss")).alias("trained"))
    found = {x.id: x for x in out.collect()}
    assert [tuple(x) for x in found[0].turns] == [("a\nb", "<|im_end|>\n<\\|x"), ("assistant", "<")]
    assert all(x.turns == x.again for x in found.values())
    assert [found[i].trained for i in range(6)] == ["<", "", "g", None, None, None]


def test_chats_of_any_length(spark):
    # Made-up texts of 21 million characters; the second record lacks its end.
    size = 21_000_000
    text = F.rpad(F.col("id").cast("string"), size, "x")
    record = F.concat(F.lit('{"prompt": "a: \\"", "response": "'), text, F.when(F.col("id") == 0, '"}').otherwise('"'))
    turns = chat.canonical_turns(spark.range(2).withColumn("record", record)).orderBy("id")
    assert [x[0] for x in turns.select(F.transform("turns", lambda x: F.length(x["text"]))).collect()] == [[4, size], None]
    rows = spark.range(2).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.lit("assistant").alias("role"),
                                 F.when(F.col("id") == 0, text).otherwise("é<|im_end|>").alias("text"))
    found = chat.conversation_digests(rows).first()
    assert (found.n_turns, found.loss_chars) == (2, size + 11)


def test_secrets(spark):
    # Credentials made up for the test.
    issued = "ghp_" + "a1B2" * 6
    texts = ["\U0001F600 token: token:abcdefghijklmnop PassWord='abcdefghijkl' secret = short", "AKIAABCDEFGHIJKLMN",
             issued, f"copied {issued.replace('a1', 'c3')}", issued.replace("a1", "c3"), None, "", "deadbeefdeadbeef"]
    docs = spark.createDataFrame([(i, x, f"s{i}") for i, x in enumerate(texts)], "doc_id INT, text STRING, source STRING")
    found = secret_scan.find_secrets(docs).select("doc_id", secret_scan.listed(F.col("secrets")).alias("s")).collect()
    first = re.search("PassWord='abcdefghijkl", texts[0]).span()
    assert {x.doc_id: x.s for x in found} == {
        0: f"assign:{first[0]}:{first[1]}", 1: "access:0:18", 2: f"issued:0:{len(issued)}", 3: "", 4: "", 5: "", 6: "", 7: "hex:0:16"}


def test_pages(spark):
    menu = "home news sport weather travel food music film books games"
    pages = ["<nav>menu</nav><article><h1>T&amp;t</h1><p>one\n <b>two</b><br>three<p>four<form>x</form></article><footer>f</footer>",
             f"<div>{menu}</div><p>first own text", f"<div>{menu}</div><p>second own text", "", None, "plain &lt;b&gt;",
             '<main><div class="cookie-notice">ok</div><p>kept</p><section id="comments"><p>no</p></section></main>']
    df = spark.createDataFrame([(i, "https://h.example/x", x) for i, x in enumerate(pages)], "row INT, url STRING, html STRING")
    found = {x.row: x.main_text for x in main_text.extract_main_text(df).collect()}
    assert found == {0: "T&t\none two three\nfour", 1: "first own text", 2: "second own text", 3: "", 4: "", 5: "plain <b>", 6: "kept"}


def plain_host_repeats(pages: list[tuple], run_words: int) -> dict[int, list[int]]:
    """Start positions of runs that over half of a host's different pages hold, by comparing all pages."""
    def runs(text):
        words = text.split()
        return [tuple(words[at:at + run_words]) for at in range(max(len(words) - run_words, 0) + 1)] if words else []

    found = {}
    for row, host, text in pages:
        different = {y for _, x, y in pages if x == host and y}
        held = {x: sum(x in runs(y) for y in different) for x in runs(text)}
        found[row] = [at for at, x in enumerate(runs(text)) if held[x] > 1 and held[x] * 2 > len(different)]
    return {row: starts for row, starts in found.items() if starts}


@pytest.mark.parametrize("block_bytes", [1 << 22, 300, 1])
def test_host_repeats_equal_a_plain_search(spark, block_bytes):
    random.seed(5)
    menu, legal = "a b c d e f", "b b b b b é b b"
    pages = []
    for row in range(120):
        own = " ".join(random.choices("abcdé", k=random.choice([0, 1, 3, 12, 40])))
        parts = [x for x, odds in ((menu, 0.8), (own, 1), (legal, 0.55), ("a b", 0.3)) if x and random.random() < odds]
        pages.append((row, random.choice(["big", "big", "big", "small", ""]), " ".join(parts)))
    pages += [(200 + i, "big", menu) for i in range(40)] + [(300, "one", menu), (301, "pair", "a b"), (302, "pair", "a b"),
              (303, "short", "a b"), (304, "short", "a b c d"), (305, "none", "")]
    df = spark.createDataFrame([(row, host, [x] if x else []) for row, host, x in pages], "row LONG, host STRING, blocks ARRAY<STRING>")
    found = main_text.host_repeats(df, 4, block_bytes=block_bytes).collect()
    assert len({x.row for x in found}) == len(found)
    assert {x.row: sorted(x.starts) for x in found if x.starts} == plain_host_repeats(pages, 4)


def test_pages_keep_what_few_pages_of_a_host_share(spark):
    menu = "home news sport weather travel food music film books games"
    quote = "one two three four five six seven eight nine ten eleven"
    own = ["first page " + quote, "first page " + quote, f"second page says {quote} too", "third", "fourth", "fifth"]
    rows = [(i, "https://h.example/x", f"<div>{menu}</div><p>{x}") for i, x in enumerate(own)]
    rows += [(i, "https://twice.example/x", f"<p>{quote}") for i in (6, 7)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "row INT, url STRING, html STRING")).collect()
    assert {x.row: x.main_text for x in found} == dict(enumerate([*own, quote, quote]))


def test_notices_inside_marked_articles(spark):
    notice = "<p>Sign up for our <b>letter</b> and read the best stories of the week first</p>"
    shared = "as the council of the town said in a statement on its own site"
    page = "<nav>menu</nav><article><p>own {0}</p><p>{1} {0}</p>{2}<p>{3}</p></article>"
    own = [" ".join(f"w{i}x{at}" for at in range(30)) for i in range(12)]
    rows = [(i, "https://h.example/x", page.format(i, shared, notice if i % 4 else "", own[i])) for i in range(12)]
    few = "Sign up for our letter and read the best stories of the week first"  # two of three articles prove nothing
    rows += [(20 + i, "https://few.example/x", f"<article><p>{few if i else 'own'}</p><p>{i}</p></article>") for i in range(3)]
    rows += [(30 + i, "https://versions.example/x", f"<article><p>{few}</p><p>{i}</p></article>") for i in range(12)]
    rows.append((50, "https://h.example/x", f"<article><p>short</p>{notice}</article>"))
    found = main_text.extract_main_text(spark.createDataFrame(rows, "row INT, url STRING, html STRING")).collect()
    assert {x.row: x.main_text for x in found} == {
        50: "short", **{i: f"own {i}\n{shared} {i}\n{own[i]}" for i in range(12)}, 20: "own\n0", 21: f"{few}\n1", 22: f"{few}\n2",
        **{30 + i: f"{few}\n{i}" for i in range(12)}}


def test_names_of_elements_around_an_article():
    article = "<article><p>own text</p></article>"
    for name in ("layout has-sidebar", "no-sidebar", "content-with-sidebar", "sidebar", "widget"):
        assert main_text.page_blocks(f'<div class="{name}"><div id="menu">{article}</div></div>') == (True, ["own text"])
    assert main_text.page_blocks('<div class="has-sidebar"><p>a <b class="share">x</b>b</p><p id="site-footer">c</p></div>') == (False, ["a b"])
    comments = '<div id="comments"><article class="comment-body">no</article></div>'
    assert main_text.page_blocks(f"<main>{article}{comments}</main>") == (True, ["own text"])


def test_shards(spark):
    random.seed(3)
    texts = [None, "", *("x" * random.randrange(200) for _ in range(400)), *["same"] * 50]
    docs = spark.createDataFrame([(i % 440, x, 1) for i, x in enumerate(texts)], "doc_id INT, text STRING, size INT")
    found = sharding.assign_shards(docs, shards=4).toPandas()
    load = found.groupby("shard")["size"].sum()
    assert len(found) == len(texts) and load.max() - load.min() <= 250
    assert all(sorted(x["slot"]) == list(range(len(x))) for _, x in found.groupby("shard"))
    assert found.groupby("text_crc32")["shard"].nunique().max() == 1
    assert sharding.assign_shards(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts; toxic ones hold one of two invented insults, some with endings or disguises."""
    random.seed(4)
    rows = []
    for i in range(1500):
        words = [random.choice("sun moon star tree leaf root stone river cloud wind".split()) + random.choice("aeiou") for _ in range(30)]
        if i % 5 == 0:
            words[random.randrange(30)] = random.choice(("grumblax", "grumblaxes", "snorkwit", "sn0rkwit"))
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    return spark.createDataFrame([*rows, (-1, None, 0), (-2, "", 0), (-3, "x", None)], "doc_id INT, text STRING, toxic INT")


def test_toxicity_on_held_out_texts(labelled):
    model = toxicity.fit(labelled.filter("doc_id % 3 <> 1"))
    scored = model.score(labelled).filter("doc_id % 3 = 1 or doc_id < 0").toPandas()
    right = (scored["score"] >= 0.7) == (scored["toxic"] == 1)
    assert right.mean() > 0.97 and scored["score"].between(0, 1).all()


def test_toxicity_sample_takes_some_copies_of_each_text(spark):
    rows = spark.range(4000).selectExpr("id as doc_id", "concat('text ', id % 4) as text", "1 as toxic")
    sample = toxicity.training_rows(rows, "toxic", "text", "doc_id", max_rows=400).groupBy("text").agg(
        F.count("*").alias("n"), F.count_distinct("teaches").alias("parts")).collect()
    assert len(sample) == 4 and all(50 < x.n < 150 and x.parts == 1 for x in sample)


def test_toxicity_with_one_class(labelled):
    scored = toxicity.fit(labelled.filter("toxic = 0")).score(labelled)
    assert scored.agg(F.max("score")).first()[0] == 0.0


def plain_contamination(text, items):
    """Word runs and items found by comparing every window with every other."""
    own = re.findall("[^\x00-/:-`{-\x7f]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    hit, found = set(), set()
    for item, other in items:
        words = re.findall("[^\x00-/:-`{-\x7f]+", re.sub("[A-Z]", lambda x: x[0].lower(), other or ""))
        width = min(13, len(words))
        windows = {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()
        for at in range(len(own) - width + 1):
            if tuple(own[at:at + width]) in windows:
                hit |= set(range(at, at + width))
                found.add(str(item))
    return len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)


def test_contamination_equals_a_plain_search(spark):
    random.seed(3)
    words = lambda n: "".join(random.choice(["a", "B", "é", "x1"]) + random.choice(" -.\n") for _ in range(n))
    items = [(i, words(random.choice([2, 5, 13, 14, 60]))) for i in range(12)] + [(3, None), (4, ""), (5, "!!"), (6, "a b")] * 2
    texts = [words(random.randint(0, 200)) for _ in range(60)] + [None, "", items[4][1] * 3, items[4][1] * 3]
    df = spark.createDataFrame(list(enumerate(texts)), "benchmark INT, text STRING").withColumnRenamed("benchmark", "id")
    benchmark = spark.createDataFrame(items, "item_id INT, text STRING")
    for block_bytes in (1 << 20, 300):
        for row in decontaminate.mark_contamination(df, benchmark, block_bytes=block_bytes).collect():
            found = row.benchmark
            assert (found.n_words, found.n_hit, found["items"], found.contaminated) == plain_contamination(texts[row.id], items)
    assert decontaminate.mark_contamination(df, benchmark.limit(0)).filter("benchmark.contaminated").count() == 0
    assert decontaminate.mark_contamination(df.limit(0), benchmark).count() == 0


def test_many_turns_take_time_in_proportion(spark):
    turns = F.transform(F.sequence(F.lit(1), F.lit(50_000)), lambda i: F.struct(
        F.when(i % 2 == 0, "assistant").otherwise("user").alias("role"), F.concat(F.lit("text "), i.cast("string")).alias("text")))
    row = chat.format_chats(spark.range(1).select(turns.alias("turns"))).first()
    assert len(row.loss) == 25_000
    assert all(row.formatted[x.start:x.start + x.length] == f"text {2 * i}" for i, x in enumerate(row.loss, 1))


def test_unclosed_tags_and_stray_ends():
    page = "<div><b>one<p>two<i>three</u></p>four<li>five<li>six</div>seven</b></nav>"
    assert main_text.page_blocks(page) == (False, ["one", "twothree", "four", "five", "six", "seven"])
    assert main_text.page_blocks("<div>" * 20_000 + "a</span>" * 20_000)[1] == ["a" * 20_000]
