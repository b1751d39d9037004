import random
from collections import defaultdict

import pytest
import xxhash

from sluice.llm import simhash_dedup
from sluice.llm.components import components


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(items, linked):
    """Smallest reachable id per id, by comparing everything with everything."""
    root = {i: i for i in items}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(items)
    for k, i in enumerate(ids):
        for j in ids[:k]:
            if linked(items[i], items[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


def close(a, b):
    return (a ^ b).bit_count() <= 4


def test_groups_of_texts_match_all_pairs(spark):
    chance = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n", "One", "one", "É a b", "É a b", "x " * 9]
    for _ in range(60):
        text = chance.choices(words, k=chance.choice([5, 80, 900]))
        texts.append(" ".join(text))
        for _ in range(chance.randrange(3)):
            text[chance.randrange(len(text))] = chance.choice(words)
            texts.append("  ".join(text).upper())
    rows = [(i * 3, t, 1, "a") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int, node string")
    found = {r.doc_id: r for r in simhash_dedup.near_duplicate_groups(docs).collect()}
    marks = {i: plain_simhash(t) for i, t, *_ in rows}
    assert {i: r.fingerprint % (1 << 64) for i, r in found.items()} == marks
    assert {i: r.component_id for i, r in found.items()} == groups(marks, close)


@pytest.mark.parametrize("part", [2048, 40])
def test_crowded_buckets_lose_no_link(spark, monkeypatch, part):
    """Hundreds of fingerprints around a few centres, with the buckets whole and split."""
    monkeypatch.setattr(simhash_dedup, "BUCKET_PART", part)
    chance = random.Random(part)
    centres = [chance.getrandbits(64) for _ in range(4)]
    marks = {}
    for i in range(700):
        mark = chance.choice(centres) if i % 7 else chance.getrandbits(64)
        for _ in range(chance.randrange(12)):
            mark ^= 1 << chance.randrange(64)
        marks[i] = mark
    nodes = spark.createDataFrame([(i, m - (1 << 64) if m >> 63 else m) for i, m in marks.items()], "node long, fingerprint long")
    found = {r.node: r.component for r in components(simhash_dedup.fingerprint_links(nodes)).collect()}
    assert {i: found.get(i, i) for i in marks} == groups(marks, close)


def test_components_of_a_long_chain_and_a_star(spark):
    chance = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(300, 500)] + [(5, 5), (None, 3), (499, 7)]
    chance.shuffle(links)
    found = defaultdict(set)
    for r in components(spark.createDataFrame(links, "a long, b long")).collect():
        found[r.component].add(r.node)
    assert found == {100: set(range(101, 161)), 7: set(range(300, 500))}


def test_empty_table(spark):
    assert simhash_dedup.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
