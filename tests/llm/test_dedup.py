"""Duplicate operators against brute force on small tables with odd rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from kestrel.llm import components, exact_dedup, repeats, simhash

SCHEMA = "doc_id LONG, text STRING, row STRING, kept STRING"  # with names that the operators use themselves
WORDS = "the cat sat on a mat while rain fell over old roofs and nobody came".split()


def rows(count: int = 60) -> list[tuple]:
    """Made-up texts: copies, near copies, white space only, nulls, repeated rows and long repeats."""
    random.seed(5)
    passage = " ".join(random.choice(WORDS) for _ in range(120))
    texts = [None, "", " \n\t", "One word", "one  word", "été \U0001F600", "a" * 3000, passage, passage]
    while len(texts) < count:
        own = " ".join(random.choice(WORDS) for _ in range(random.randrange(1, 80)))
        texts += [own, own + " .", f"{own} {passage[random.randrange(200):]}"]
    table = [(i, text, "x", None) for i, text in enumerate(texts)]
    return [*table, table[-1], table[7], (None, "no id", None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA)


def test_trie_keeps_every_string():
    random.seed(2)
    keys = [bytes(random.choice(b"ab") for _ in range(random.randrange(12))) for _ in range(500)]
    trie = exact_dedup.PatriciaTrie()
    new = sum(trie.merge(key, (1,), lambda a, b: (a[0] + b[0],)) for key in keys)
    assert {k: v[0] for k, v in trie.items()} == Counter(keys) and new == len(set(keys))


def test_exact_duplicates(docs):
    groups = defaultdict(list)
    for row in rows():
        groups[re.sub(r"[\x20\x09-\x0D]", "", row[1] or "")].append(row)
    want = Counter()
    for group in groups.values():
        owner = min(group, key=lambda x: (-len(x[1] or ""), x[0] is None, x[0] or 0))
        want.update((x[0], owner[0], len(group)) for x in group)
    marked = exact_dedup.mark_duplicates(docs).select("doc_id", "copies.*").collect()
    assert Counter((x.doc_id, x.keep_id, x.group_size) for x in marked) == want
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(x >> bit & 1 for x in hashes) > len(hashes))


def grouped(values: list[int], close) -> list[int]:
    """For each value, the index of its group's first member."""
    owner = list(range(len(values)))

    def find(x: int) -> int:
        while owner[x] != x:
            x = owner[x]
        return x

    for i in range(len(values)):
        for j in range(i):
            if close(values[i], values[j]):
                a, b = sorted((find(i), find(j)))
                owner[b] = a
    return [find(i) for i in range(len(values))]


def test_near_duplicates(docs):
    table = rows()
    prints = [plain_fingerprint(x[1]) for x in table]
    groups = grouped(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    least = {}
    for row, group in zip(table, groups, strict=True):
        if row[0] is not None:
            least[group] = min(least.get(group, row[0]), row[0])
    found = simhash.near_duplicates(docs).collect()
    assert Counter((x.id, x.fingerprint, x.component_id) for x in found) == Counter(
        (row[0], f"{value:016x}", least.get(group)) for row, value, group in zip(table, prints, groups, strict=True))
    assert simhash.drop_near_duplicates(docs).count() == len(set(groups))


@pytest.mark.parametrize("max_bits", [1, 2])
@pytest.mark.parametrize("block_rows", [1, 64])
def test_links_of_crowded_blocks(spark, max_bits, block_rows):
    values = [(i // 10 * 0x1234567 ^ 1 << i % 10) - (1 << 63) * (i % 7 == 0) for i in range(60)]
    values = list(dict.fromkeys(values))
    df = spark.createDataFrame([(x,) for x in values], "print LONG")
    found = {frozenset((x.a, x.b)) for x in simhash.links(df, max_bits, block_rows).collect()}
    bits = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    assert grouped(values, lambda a, b: frozenset((a, b)) in found) == grouped(values, lambda a, b: bits(a, b) <= max_bits)


def test_components_of_a_chain_and_no_links(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(3, 3), (None, 1), (100, 90)], "a LONG, b LONG")
    assert {x.node: x.component for x in components.components(chain).collect()} == {i: 0 for i in range(41)} | {90: 90, 100: 90}
    assert components.components(chain.limit(0)).count() == 0


def plain_removal(texts: list[str | None], length: int) -> list[bytes]:
    data = [(x or "").encode() for x in texts]
    seen = Counter(x[i:i + length] for x in data for i in range(len(x) - length + 1))
    out = []
    for x in data:
        gone = bytearray(len(x))
        for i in range(len(x) - length + 1):
            if seen[x[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        out.append(bytes(byte for byte, cut in zip(x, gone, strict=True) if not cut))
    return out


@pytest.mark.parametrize("bucket_contexts", [1, 4096])
def test_repeated_strings(docs, bucket_contexts):
    table = rows()
    want = Counter(zip((x[0] for x in table), plain_removal([x[1] for x in table], 100), strict=True))
    found = repeats.remove_repeats(docs, 100, bucket_contexts=bucket_contexts).select("doc_id", "repeats.*").collect()
    assert Counter((x.doc_id, bytes(x.kept)) for x in found) == want
    assert all(x.n_bytes == x.n_removed + len(x.kept) for x in found)


@pytest.mark.parametrize("length", [32, 37, 61])
def test_difference_cover_ranks(length):
    random.seed(length)
    data = np.frombuffer(bytes(random.choice(b"ab") for _ in range(400)) * 3, np.uint8)
    valid = np.arange(len(data)) <= len(data) - length
    text = data.tobytes()
    seen = Counter(text[i:i + length] for i in np.flatnonzero(valid))
    want = [bool(ok) and seen[text[i:i + length]] > 1 for i, ok in enumerate(valid)]
    assert repeats.repeated_starts(data, valid, length).tolist() == want


def test_runs_of_one_sign_and_texts_with_equal_sums(spark):
    """Made-up texts: runs that fill more than one bucket may hold, and a pair of long texts whose sums of powers are equal."""
    swapped = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    texts = ["-" * (2_300_000 + i) for i in range(2)] + [swapped, swapped.translate(str.maketrans("ab", "ba"))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING")
    found = {x.doc_id: x.n_removed for x in repeats.remove_repeats(df, 400).select("doc_id", "repeats.n_removed").collect()}
    want = plain_removal(texts[2:], 400)
    assert found == {0: 2_300_000, 1: 2_300_001, 2: 4096 - len(want[0]), 3: 4096 - len(want[1])}


def test_empty_tables(docs):
    none = docs.limit(0)
    assert exact_dedup.mark_duplicates(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
