"""Hard negatives, collocations and quality rules against plain versions of their rules."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import collocations, fertility, hard_negatives


@pytest.mark.parametrize("size", [1, 100, 30_000])
def test_packed_scores_are_exact(size):
    random.seed(size)
    left, right = (np.array([[random.randint(-size, size) for _ in range(9)] for _ in range(n)]) for n in (4, 7))
    assert (hard_negatives.packed_scores(left, right) == left @ right.T).all()


def test_packed_scores_of_wide_and_zero_components():
    wide = np.array([[2**27, -2**27]])
    assert hard_negatives.packed_scores(wide, -wide).tolist() == [[-(2**55)]]
    assert hard_negatives.packed_scores(np.zeros((1, 2), int), np.zeros((3, 2), int)).tolist() == [[0, 0, 0]]
    with pytest.raises(OverflowError):
        hard_negatives.packed_scores(wide * 64, wide * 64)


def plain_negatives(rows, every=10):
    rows = {i: (tuple(math.floor(256 * x) for x in v), label) for i, v, label, _ in reversed(rows)
            if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for anchor in (x for x in rows if x % every == 0):
        mine, label = rows[anchor]
        scores = {i: sum(map(lambda a, b: a * b, mine, v)) for i, (v, _) in rows.items()}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in order if i != anchor and rows[i][1] == label][:5]:
            near = [i for i in order if rows[i][1] != label and 30 * scores[positive] <= 100 * scores[i] <= 90 * scores[positive]]
            out += [(anchor, positive, rank, i, scores[positive], scores[i]) for rank, i in enumerate(near[:10], 1)]
    return sorted(out)


def test_hard_negatives_equal_a_plain_search(spark, monkeypatch):
    random.seed(5)
    rows = [(i, [random.gauss(0.2, 0.4) for _ in range(4)], random.randint(0, 3), "x") for i in range(300)]
    rows += [(i, [0.5, 0.25, 0.5, 0.25], i % 2, "tied") for i in range(300, 360)]
    rows += [(400, [0.5], 1, "short"), (410, [], 1, "empty"), (420, None, 1, None), (430, [math.nan] * 4, 1, None),
             (440, [math.inf] * 4, 1, None), (450, [None, 1.0], 1, None), (460, [1.0] * 4, None, None), (None, [1.0] * 4, 1, None)]
    monkeypatch.setattr(hard_negatives, "LEAST_BLOCK_ROWS", 50)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 10)
    df = spark.createDataFrame([*rows, *rows[:40]], "vec_id LONG, embedding ARRAY<DOUBLE>, label INT, block STRING")
    found = hard_negatives.hard_negatives(df, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows)
    assert hard_negatives.hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def plain_collocations(docs, longest, least, first):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = lang or "und"
        folded = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", folded):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        covered = {p for x, a in often.items() for size in range(2, len(x)) for i in range(len(x) - size + 1)
                   if a >= found[p := x[i:i + size]]}
        rows = []
        for p, a in often.items():
            if p not in covered:
                score, k = min((1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:first], 1)]
    return sorted(out)


def test_collocations_equal_plain_counts(spark, monkeypatch):
    random.seed(6)
    vocabulary = ["The", "the", "of", "é", "New", "York", "a\x00b", "x" * 3000, "word"]
    texts = ["".join(random.choice(vocabulary) + random.choice([" ", " ", "  ", "\t", ", ", ".", "\n", "\x0b", "\x1c"])
                     for _ in range(random.randint(0, 400))) for _ in range(60)]
    docs = [(random.choice(["en", "de", None]), x) for x in texts] + [("en", None), ("xx", ""), ("en", "new york city " * 50)] * 2
    df = spark.createDataFrame([(*x, 1) for x in docs], "lang STRING, text STRING, n INT").repartition(3)
    want = plain_collocations(docs, 5, 4, 200)
    assert len(want) > 200
    assert sorted(map(tuple, collocations.collocations(df, least=4, first=200).collect())) == want
    assert collocations.collocations(df.limit(0)).count() == 0


def test_phrase_trie_bursts_and_spills_without_losing_counts():
    random.seed(7)
    phrases = [tuple(random.randint(1, 9) for _ in range(random.randint(2, 4))) for _ in range(20_000)]
    trie, counts = collocations.PhraseTrie(room=500, burst=20), Counter()
    for at in range(0, len(phrases), 1000):
        trie.add(phrases[at:at + 1000])
        for box in trie.spill():
            counts.update(box)
        assert sum(x[0] for x in trie.containers()) <= 500
    assert any(len(path) == 2 for _, path, _ in trie.containers())
    for box in trie.spill(everything=True):
        counts.update(box)
    assert counts == Counter(phrases)


def test_word_table_forgets_rare_words_only():
    cells = np.zeros(collocations.MARK_BITS // 64, np.uint64)
    at = collocations.word_codes(np.frombuffer(b"often", np.uint8), "en")[0] & np.uint64(collocations.MARK_BITS - 1)
    cells[at >> np.uint64(6)] = np.uint64(1) << (at & np.uint64(63))
    table = collocations.WordTable(collocations.Marks(cells))
    text = b"rare often\nseldom often"
    before = table.ids("en", text).tolist()
    assert before == [0, 1, 0, 0, 1] and table.seen == 3
    assert table.forget_rare() == 1 and table.ids("en", text).tolist() == before


def test_scores_beyond_64_bits_are_exact(spark):
    big = 9 * 10**14
    frequent = spark.createDataFrame([("en", "a", big), ("en", "b", big + 1), ("en", "a b", big - 1)], "lang STRING, phrase STRING, n LONG")
    totals = spark.createDataFrame([("en", 7 * 10**17)], "lang STRING, total LONG")
    row = collocations.score_phrases(frequent, totals).first()
    assert row.score == 1000 * (big - 1) * 7 * 10**17 // (big * (big + 1))


def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def plain_counts(text):
    words = re.findall("[^ \t-\r]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search("[^ \t-\r]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + j for i, x in enumerate(windows) if often[x] > 1 for j in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_quality_counts_equal_plain_counts(spark):
    random.seed(8)
    texts = [None, "", " \n\t", "one", "a\x1cb\xa0c d", "# a\n# a\n\n\n a\n# a", "é \U0001F600 | <b>", "x" * 50_000]
    texts += [" ".join(random.choice("ab") for _ in range(random.randint(1, 60))) for _ in range(80)]
    texts += [" ".join(map(str, range(30))) + "\n" + " ".join(map(str, range(12)))]
    df = spark.createDataFrame([(i, x, None, "q") for i, x in enumerate(texts)], "id INT, text STRING, lang STRING, quality STRING")
    for row in fertility.judge_quality(df.drop("quality").withColumn("found", F.lit(1)), model_path()).collect():
        want = plain_counts(texts[row.id])
        assert tuple(row.quality[:5]) == want
        assert row.quality.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert row.quality.kept == (not row.quality.base_failed)
    assert fertility.judge_quality(df.limit(0), model_path()).count() == 0


def test_texts_unlike_their_language_are_rejected(spark):
    random.seed(9)
    words = "the of and to in is was for that with people time year government house water old new great small".split()
    prose = [" ".join(random.choice(words) for _ in range(100)) for _ in range(300)]
    odd = [" ".join("".join(random.choice("qxzjkvw") for _ in range(9)) for _ in range(30)), " ".join(["ߗ߷ the"] * 3 + [chr(0x7c0 + i) for i in range(60)])]
    df = spark.createDataFrame(list(enumerate([*prose, *[prose[0]] * 400, *odd])), "id INT, text STRING").withColumn("lang", F.lit("en"))
    judged = fertility.judge_quality(df, model_path(), least_texts=50)
    assert {x.id for x in judged.filter("not quality.kept").collect()} <= {700, 701}
    measured = {x.id: x.quality for x in judged.filter("id >= 699").collect()}
    assert measured[701].byte_share > 0.5 > measured[700].byte_share == measured[699].byte_share == 0
    assert measured[700].chars_per_token < measured[699].chars_per_token / 1.5
