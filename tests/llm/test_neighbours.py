"""The neighbour index narrows the search and still finds the true neighbours."""

from __future__ import annotations

import numpy as np

from lotlens.llm.neighbours import WORD, WORDS, BinaryCodes, BlockIndex, _within, nearest_neighbours


def _vectors(n: int) -> np.ndarray:
    """Random groups of vectors around random centres."""
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(200, 64))
    return centres[draw.integers(200, size=n)] + 0.7 * draw.normal(size=(n, 64))


def test_recall_and_share_of_rows_looked_at():
    vectors, ids = _vectors(50_000), np.arange(50_000)
    codes = BinaryCodes.learn(vectors[:5000])
    index, near = BlockIndex(ids, vectors, codes, 10), _within(4)
    found = looked_at = 0
    for query in range(0, 50_000, 1000):
        code = codes.of(vectors[query : query + 1])[0]
        nearest, _ = index.nearest(query, vectors[query], code, near, 111)
        distance = ((vectors - vectors[query]) ** 2).sum(1)
        distance[query] = np.inf
        found += len(np.intersect1d(nearest, np.argsort(distance)[:10]))
        looked_at += len(index.candidates(code, near))
    assert found >= 0.95 * 500 and looked_at < 0.5 * 50 * 50_000


def test_every_code_within_the_certain_radius_is_a_candidate():
    vectors = _vectors(3000)
    codes = BinaryCodes.learn(vectors)
    index = BlockIndex(np.arange(3000), vectors, codes, 10)
    for code in index.codes[::300]:
        near = np.flatnonzero(np.bitwise_count(index.codes ^ code).sum(1) < WORDS * 5)
        assert WORD * WORDS == 256 and np.isin(near, index.candidates(code, _within(4))).all()


def test_blocks_do_not_change_the_neighbours(spark):
    rows = [(i, v.tolist()) for i, v in enumerate(_vectors(600))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    queries = table.where("vec_id % 50 = 0")
    # a radius of no bits compares queries with whole blocks
    one, many = (sorted(map(tuple, nearest_neighbours(table, queries, k=5, radius=0, block=b).collect())) for b in (10_000, 40))
    assert one == many and len(one) == 60
    assert nearest_neighbours(table, queries.limit(0)).count() == 0
