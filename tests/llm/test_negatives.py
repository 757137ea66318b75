"""Hard negatives against all scores worked out one by one."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicrank.llm import negatives
from civicrank.llm.negatives import DimensionIndex, fixed_point_vectors, hard_negatives


def plain_negatives(rows: list[tuple], anchors: set[int]) -> set[tuple]:
    usable = {}
    for i, label, v in rows:
        if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v):
            usable[i] = min(usable.get(i, (label, [math.inf])), (label, [math.floor(256 * x) for x in v]))
    found = set()
    for a in anchors & set(usable):
        label, vector = usable[a]
        scores = [(-sum(x * y for x, y in zip(vector, v, strict=True)), i, other) for i, (other, v) in usable.items() if i != a and len(v) == len(vector)]
        for positive, i, _ in sorted(s for s in scores if s[2] == label)[:5]:
            window = sorted(s for s in scores if s[2] != label and 30 * -positive <= 100 * -s[0] <= 90 * -positive)
            found |= {(a, i, rank, j, -positive, -score) for rank, (score, j, _) in enumerate(window[:10], 1)}
    return found


def made_up_vectors(n: int, dims: int) -> list[tuple]:
    random = np.random.default_rng(n)
    centres = random.normal(size=(6, dims))
    rows = []
    for i in range(n):
        v = centres[i % 6] + random.normal(size=dims) * 0.7
        rows.append((i, int((i + i // 9) % 6), (v / np.linalg.norm(v)).tolist()))
    # Ties, repeated rows and ids, and vectors that can't take part.
    rows += [(n + i, 1, rows[0][2]) for i in range(30)] + rows[:5]
    rows += [(3, 0, rows[9][2]), (n + 40, None, rows[1][2]), (None, 1, rows[1][2]), (n + 41, 2, None), (n + 42, 2, [None] * dims)]
    return rows + [(n + 43, 2, [math.nan] * dims), (n + 44, 2, [math.inf] * dims), (n + 45, 2, [0.0] * dims), (n + 46, 1, [-x for x in rows[0][2]])]


@pytest.mark.parametrize("n,dims,shard", [(700, 12, 100_000), (700, 20, 90), (9, 5, 3)])
def test_equals_all_scores(spark, monkeypatch, n, dims, shard):
    monkeypatch.setattr(negatives, "MOST_SHARD_VECTORS", shard)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 40)
    rows = made_up_vectors(n, dims)
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<double>, shard string")
    vectors = fixed_point_vectors(table)
    got = hard_negatives(vectors, vectors.filter(F.col("vec_id") % 3 == 0)).collect()
    want = plain_negatives(rows, {i for i, *_ in rows if i is not None and i % 3 == 0})
    assert len(got) == len(want) > 0
    assert {tuple(r) for r in got} == want


def test_empty_table(spark):
    vectors = fixed_point_vectors(spark.createDataFrame([], "vec_id long, label int, embedding array<float>"))
    assert hard_negatives(vectors, vectors).collect() == []


def test_index_keeps_every_score_above_its_threshold():
    random = np.random.default_rng(4)
    vectors = np.floor(random.normal(size=(500, 33)) * 50 * np.linspace(3, 0.1, 33))
    anchors, all_scores = vectors[:40], vectors[:40] @ vectors.T
    for share in (1.0, 0.8, 0.3, 0.0, -0.5, -1.0):
        least = np.ceil(share * all_scores.max(axis=1))
        for row, floor, (places, scores) in zip(all_scores, least, DimensionIndex(vectors).scores_above(anchors, least), strict=True):
            assert places.tolist() == np.flatnonzero(row >= floor).tolist()
            assert (scores == row[places]).all()
