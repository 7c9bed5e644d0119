"""Nearest vectors against plain sums over made-up vectors."""

import math
import random

import pytest

from flowlens.llm import nearest


def plain_search(rows, asks, k):
    """Scores of every pair, in whole numbers."""
    usable = {}
    for number, vector in sorted((r for r in rows if r[1] is not None), key=lambda r: r[0]):
        if all(x is not None and math.isfinite(x) for x in vector):
            usable.setdefault(number, [math.floor(256 * x) for x in vector])
    found = []
    for ask in sorted(asks & usable.keys()):
        scores = [(-sum(a * b for a, b in zip(usable[ask], v)), i) for i, v in usable.items() if i != ask]
        found += [(ask, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return found


def search(spark, rows, every, k=5):
    vectors = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id bigint, embedding array<double>, score int, part int")
    found = nearest.nearest_vectors(vectors, vectors.where(f"vec_id % {every} = 0"), k)
    return sorted(tuple(r) for r in found.collect())


def made_vectors(n, width, seed, spread=0.1):
    draw = random.Random(seed)
    centres = [[draw.gauss(0, spread) for _ in range(width)] for _ in range(5)]
    return [(i, [c + draw.gauss(0, spread) for c in draw.choice(centres)]) for i in range(n)]


@pytest.mark.parametrize("width, spread", [(64, 0.1), (5, 0.02), (37, 3e4), (20, 1e6)])
def test_search_equals_plain_sums(spark, monkeypatch, width, spread):
    monkeypatch.setattr(nearest, "SMALL_GROUP", 100)
    rows = made_vectors(600, width, width, spread)
    assert search(spark, rows, 7) == plain_search(rows, set(range(0, 600, 7)), 5)


def test_bounds_over_many_slices(monkeypatch):
    import numpy as np

    monkeypatch.setattr(nearest, "CANDIDATES", 64)
    rows = made_vectors(2_000, 64, 3)
    matrix = np.floor(256 * np.array([v for _, v in rows]))
    ids = np.arange(len(rows))
    found = nearest.VerticalGroup(ids, matrix).search(ids[::40], matrix[::40], 5)
    expected = plain_search(rows, set(range(0, 2_000, 40)), 5)
    assert list(zip(*(f.tolist() for f in found))) == [(q, i, s) for q, _, i, s in expected]


def test_odd_vectors(spark):
    rows = made_vectors(30, 4, 1)
    rows += [(40, None), (50, [0.1, None, 0.2, 0.3]), (60, [math.nan, 0.0, 0.0, 0.0]), (70, [math.inf, 0.0, 0.0, 0.0])]
    rows += [(80, []), (90, [0.5]), (100, [0.1] * 9)]
    rows += [(i, rows[3][1]) for i in range(110, 130)]
    expected = plain_search(rows, set(range(0, 200, 10)), 5)
    assert search(spark, rows + rows[:20] + [(None, [1.0] * 4)], 10) == expected


def test_few_and_no_vectors(spark):
    assert search(spark, [], 1) == []
    assert search(spark, [(0, [1.0])], 1) == []
    assert search(spark, [(0, [1.0]), (1, [2.0])], 1) == [(0, 1, 1, 256 * 512), (1, 1, 0, 256 * 512)]
