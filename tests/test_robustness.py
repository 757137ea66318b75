"""Ranks under many weightings, and groups of similar areas."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicrank.operators.score import AREA_KEYS, default_indicators
from civicrank.plans import areas, robustness
from tests.conftest import data_root


def test_ranks_equal_separate_rankings(spark, sf001):
    indicators = areas.area_indicators(spark, sf001)
    shares = areas.add_points(indicators, default_indicators(1, 1, 1, 1)).select(*AREA_KEYS, *[i.points_column for i in default_indicators()]).collect()
    two_decimals = lambda x: float(Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP))
    ranks = defaultdict(list)
    for k, weights in enumerate(robustness.weightings()):
        scores = {tuple(s[:2]): two_decimals(weights[0] * s[2] + weights[1] * s[3] + weights[2] * s[4] + weights[3] * s[5]) for s in shares}
        if k % 40 == 0:
            assert scores == {(r.zip, r.borough): r.score for r in areas.rank_areas(indicators, default_indicators(*weights)).collect()}
        for area, score in scores.items():
            ranks[area].append((weights, 1 + sum(other > score for other in scores.values())))
    got = {(r.zip, r.borough): r for r in robustness.area_rank_robustness(spark, sf001).collect()}
    assert set(got) == set(ranks) and len(robustness.weightings()) == 165
    for area, of_area in ranks.items():
        row, all_ranks = got[area], [r for _, r in of_area]
        assert (row.base_rank, row.best_rank, row.worst_rank) == (dict(of_area)[10, 10, 5, 5], min(all_ranks), max(all_ranks))
        assert row.mean_rank == pytest.approx(np.mean(all_ranks)) and row.top10_share == pytest.approx(np.mean([r <= 10 for r in all_ranks]))


@pytest.mark.parametrize("seed", range(6))
def test_groups_are_near_the_best_division(seed):
    random = np.random.default_rng(seed)
    points, weights, k = random.random((8, 4)) ** 2, random.integers(1, 4, 8), 3

    def total(group: np.ndarray) -> float:
        return sum((weights[group == g] * ((points[group == g] - np.average(points[group == g], axis=0, weights=weights[group == g])) ** 2).sum(axis=1)).sum() for g in set(group.tolist()))

    best = min(total(np.array(g)) for g in product(range(k), repeat=len(points)) if len(set(g)) == k)
    found, group = min((robustness.grouped_points(points, weights, k, s) for s in range(robustness.STARTS)), key=lambda r: r[0])
    assert len(set(group.tolist())) == k and found == pytest.approx(total(group)) and found <= 1.1 * best


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_groups_of_stored_areas(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    rows = robustness.area_groups(spark, data_dir).collect()
    spec = default_indicators(1, 1, 1, 1)
    points = areas.add_points(areas.area_indicators(spark, data_dir), spec).select("zip", "borough", *[i.points_column for i in spec]).collect()
    points = {(p[0], p[1]): np.array(p[2:]) for p in points}
    assert {(r.zip, r.borough) for r in rows} == set(points) and len(rows) == len(points)
    members = defaultdict(list)
    for r in rows:
        members[r.group_no].append(points[r.zip, r.borough])
    means = {g: np.mean(m, axis=0) for g, m in members.items()}
    assert sorted(members) == list(range(1, min(5, len({tuple(p) for p in points.values()})) + 1))
    assert [means[g][0] for g in sorted(means)] == sorted((m[0] for m in means.values()), reverse=True)
    for r in rows:
        away = {g: float(np.linalg.norm(points[r.zip, r.borough] - m)) for g, m in means.items()}
        assert r.distance == pytest.approx(away[r.group_no], abs=1e-9) and r.distance <= min(away.values()) + 1e-9
        assert r.areas == len(members[r.group_no])


def test_few_and_equal_points(spark, scratch, monkeypatch):
    rows = [("1", "A", 5.0, 1, 1.0, 1.0), ("2", "A", 5.0, 1, 1.0, 1.0), ("3", "A", 9.0, 4, 1.0, 1.0)]
    table = lambda rows: spark.createDataFrame(rows, "zip string, borough string, property_avg double, ems_count long, lead_avg double, copper_avg double")
    monkeypatch.setattr(robustness, "area_indicators", lambda spark, data_dir: table(rows))
    got = robustness.area_groups(spark, "").orderBy("zip").collect()
    assert [(r.group_no, r.distance, r.areas) for r in got] == [(2, 0, 2), (2, 0, 2), (1, 0, 1)]
    monkeypatch.setattr(robustness, "area_indicators", lambda spark, data_dir: table(rows).filter(F.lit(False)))
    assert robustness.area_groups(spark, "").collect() == robustness.area_rank_robustness(spark, "").collect() == []
