import math
import random

import numpy as np
import pytest

from sluice.llm import inner_product_search as search


@pytest.mark.parametrize("block, queries", [(8192, 1024), (64, 10)])
def test_matches_scoring_everything(spark, monkeypatch, block, queries):
    monkeypatch.setattr(search, "BLOCK", block)
    monkeypatch.setattr(search, "QUERIES", queries)
    chance = random.Random(block)
    rows = [(i, [chance.gauss(0, 1) * 2 ** -(k / 3) for k in range(8)], 1) for i in range(500)]
    rows += [(1000 + i, [0.5] * 8, 1) for i in range(100)] + [(2000, [0.0] * 8, 1)]
    odd = [(3000, None, 1), (3020, [1.0] * 7 + [None], 1), (3040, [math.nan] * 8, 1), (3060, [math.inf] + [0.0] * 7, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score int")
    vectors = search.integer_vectors(table)
    assert_best(vectors)
    assert {r.vec_id for r in vectors.collect()} == {r[0] for r in rows}


def assert_best(vectors):
    """The 20 best others of every twentieth vector are those that scoring everything finds."""
    found = {}
    for r in search.top_inner_products(vectors, vectors.where("vec_id % 20 = 0"), 20).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    whole = {r.vec_id: r.v for r in vectors.collect()}
    assert set(found) == {i for i in whole if i % 20 == 0}
    for q, best in found.items():
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)[:20]
        assert best == {k + 1: (i, -s) for k, (s, i) in enumerate(scores)}


def test_skips_short_vectors_before_they_are_sent(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK", 50)
    monkeypatch.setattr(search, "QUERIES", 10)
    compared, choose = [], search.pairs_to_compare

    def watched(*args):
        compared.append(choose(*args))
        return compared[0]

    monkeypatch.setattr(search, "pairs_to_compare", watched)
    chance = random.Random(1)
    table = spark.createDataFrame([(i, [chance.gauss(3, 1) * 0.99**i for _ in range(6)]) for i in range(600)], "vec_id long, embedding array<double>")
    assert_best(search.integer_vectors(table))
    # 3 groups of queries and 11 blocks after the first
    assert 0 < compared[0].count() < 3 * 11 / 2


def test_few_vectors_and_none(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 0.0])], "vec_id long, embedding array<float>")
    vectors = search.integer_vectors(table)
    assert [tuple(r) for r in search.top_inner_products(vectors, vectors.where("vec_id = 0")).collect()] == [(0, 1, 1, 4096)]
    assert search.top_inner_products(vectors.limit(0), vectors.limit(0)).collect() == []


@pytest.mark.parametrize("largest", [100, 1 << 29])
def test_a_block_gives_the_best_scores_that_count(largest):
    chance = np.random.default_rng(largest)
    block = chance.integers(-largest, largest, (300, 6)) // (1 + np.arange(6))
    block[40:60] = block[40]  # equal scores
    block[60] = 0
    block = block[np.argsort(-(block.astype(float) ** 2).sum(axis=1), kind="stable")]
    ids = chance.permutation(300)
    ids[:2] = ids[5]  # an id that comes again is never compared with itself
    asked = np.append(np.arange(0, 300, 3), [5, 5])
    queries, query_ids = block[asked], ids[asked]
    scores = [[sum(a * b for a, b in zip(q, v, strict=True)) for v in block.tolist()] for q in queries.tolist()]
    floor = np.array([float("-inf") if i % 4 == 0 else float(sorted(s)[-(i % 50) - 1]) for i, s in enumerate(scores)])
    want = []
    for q, own, least in zip(query_ids.tolist(), scores, floor, strict=True):
        best = sorted((-x, i) for x, i in zip(own, ids.tolist(), strict=True) if i != q and x >= least - abs(least) * 1e-9)
        want += [(q, i, -x) for x, i in best[:7]]
    turn = np.linalg.eigh(block.T.astype(float) @ block)[1][:, ::-1]
    found = search.best_in_block(queries, query_ids, floor, block, ids, turn, 7)
    assert sorted(zip(*(c.tolist() for c in found), strict=True)) == sorted(want)
