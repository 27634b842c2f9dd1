"""Neighbours against exact distances to every vector."""

import math

import numpy as np

from tessera.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def brute(rows, every, k):
    sound = {i: np.array(v, float) for i, v, _ in rows if v and all(c is not None and math.isfinite(c) for c in v) and any(v)}
    out = []
    for q in sound:
        if q % every == 0:
            near = sorted((float(np.sqrt(((v - sound[q]) ** 2).sum())), i) for i, v in sound.items() if i != q)[:k]
            out += [(q, r + 1, i, s) for r, (s, i) in enumerate(near)]
    return out


def test_recall_and_scores(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((20, 32))
    x = (centres[rng.integers(20, size=3000)] + 0.5 * rng.standard_normal((3000, 32))).astype(np.float32)
    x[100:400] = x[100]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 32, [math.nan] * 32, [math.inf] + [1.0] * 31, [None] + [1.0] * 31]
    rows += [(4000 + 20 * i, v, None) for i, v in enumerate(odd)]
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest_neighbours(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = {(q, r): (i, s) for q, r, i, s in brute(rows, 20, 10)}
    assert got.keys() == want.keys()
    assert sum(got[key] == want[key] for key in want) >= 0.99 * len(want)


def test_few_and_no_vectors(spark):
    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [0.0, 2.0], 1), (2, [1.0, 0.0], 1)]
    got = nearest_neighbours(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in got] == [(0, 1, 2, 0.0), (0, 2, 1, math.sqrt(5))]
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA)).count() == 0
