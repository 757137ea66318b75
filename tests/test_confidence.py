"""Ranks of redrawn feeds against drawing and ranking the rows themselves."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from civicrank.plans import areas, confidence
from tests.helpers import rows_of
from tests.test_reports import EMS, NOTICES, TAP, stored

ZIPS = ["10001", "10002", "10003", "10004"]


def city(spark, folder, random):
    """Made-up feeds of four areas, some of them with very few rows."""
    few = [2, 4, 9, 20]
    area = lambda: [z for z, n in zip(ZIPS, few, strict=True) for _ in range(n)]
    water = [("k", "New York", z, str(lead), str(round(lead / 9 + copper, 1))) for z, lead, copper in zip(area(), random.integers(0, 9, 35), random.random(35), strict=True)]
    calls = [("MANHATTAN", z) for z in area()] + [("UNKNOWN", "1")] * 5
    notices = [("p", None, str(v), "MANHATTAN", z, "Y") for z, v in zip(area(), random.integers(100, 999, 35), strict=True)] + [("q", None, "0", "BRONX", "1", "Y")] * 3
    stored(spark, folder, "tap_samples", water, TAP)
    stored(spark, folder, "ems_dispatches", calls, EMS)
    stored(spark, folder, "value_notices", notices, NOTICES)
    return [np.array([ZIPS.index(r[i]) if r[i] in ZIPS else -1 for r in rows]) for rows, i in ((water, 2), (calls, 1), (notices, 4))], water, notices


def test_shares_equal_those_of_drawn_rows(spark, scratch):
    random = np.random.default_rng(5)
    (w, e, p), water, notices = city(spark, scratch, random)
    levels, value = np.array([[float(r[3]), float(r[4])] for r in water]), np.array([float(r[2]) for r in notices])
    ranks = defaultdict(list)
    for _ in range(20_000):
        i, j, k = (random.integers(len(x), size=len(x)) for x in (w, e, p))
        there = [z for z in range(4) if (w[i] == z).any() and (e[j] == z).any() and (p[k] == z).any()]
        x = np.array([[value[k][p[k] == z].mean(), -(e[j] == z).sum(), *-levels[i][w[i] == z].mean(axis=0)] for z in there])
        if len(there):
            low, high = x.min(axis=0), x.max(axis=0)
            scaled = np.where(high == low, 0.5, (x - low) / np.where(high == low, 1, high - low))
            score = (scaled @ [10, 10, 5, 5]).round(2)
            for z, s in zip(there, score, strict=True):
                ranks[ZIPS[z]].append(1 + (score > s).sum())
    rows = confidence.area_rank_confidence(spark, scratch).collect()
    assert {r.zip for r in rows} == set(ZIPS)
    for r in rows:
        own = np.array(ranks[r.zip])
        assert (own < r.rank_low).mean() <= 0.15 and (own <= r.rank_low).mean() >= 0.05
        assert (own > r.rank_high).mean() <= 0.15 and (own >= r.rank_high).mean() >= 0.05
        assert r.rank_low <= r.rank_high and r.top10_share == 1


def test_stored_areas(spark, sf001):
    got = rows_of(confidence.area_rank_confidence(spark, sf001, seed=3))
    scores = {(r.zip, r.borough): r.score for r in areas.area_ranking(spark, sf001).collect()}
    assert {r[:3] for r in got} == {(*area, 1 + sum(other > s for other in scores.values())) for area, s in scores.items()}
    assert all(r[3] <= r[4] and 0 <= r[5] <= 1 for r in got) and sorted(got) == sorted(rows_of(confidence.area_rank_confidence(spark, sf001, seed=3)))


def test_one_area_or_none(spark, scratch):
    for name, rows in (("one", 1), ("none", 0)):
        stored(spark, f"{scratch}/{name}", "tap_samples", [("k", "Bronx", "10451", "1", "1")] * rows, TAP)
        stored(spark, f"{scratch}/{name}", "ems_dispatches", [("BRONX", "10451")] * rows, EMS)
        stored(spark, f"{scratch}/{name}", "value_notices", [("p", None, "5", "BRONX", "10451", "Y")] * rows, NOTICES)
        assert rows_of(confidence.area_rank_confidence(spark, f"{scratch}/{name}")) == [("10451", "BRONX", 1, 1, 1, 1.0)] * rows
