"""Rule-level tests on small rows built here, including odd values."""

from __future__ import annotations

import csv
import math
import random

from pyspark.sql import functions as F

from civicrank.functions import text
from civicrank.operators import clean
from civicrank.operators.aggregate import competition_rank
from civicrank.operators.score import add_points, add_score, default_indicators, fit_bounds, ranking_order
from civicrank.sources import feeds


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_finite_number(spark):
    values = ["3", "3.0", "0.70", " 2.1", "2.1 ", "-1.5", "+2", "1e2", ".5", "5.", "n/a", "<1", "ND", "", None,
              "NaN", "Infinity", "1e999", "1.2.3", "0x10", "1,5", "1.5d"]
    got = _one(spark, values, text.finite_number)
    want = [3.0, 3.0, 0.7, 2.1, 2.1, -1.5, 2.0, 100.0, 0.5, 5.0] + [None] * 12
    assert got == want


def test_whole_number_zip(spark):
    values = ["10001", " 11209 ", "+10001", "010001", "10001.0", "11209-0000", "N/A", "", None, "99999999999"]
    assert _one(spark, values, text.whole_number) == [10001, 11209, 10001, 10001, None, None, None, None, None, None]
    keep = _one(spark, ["11358", "11209", "011358", None], clean.water_zip_ok)
    assert keep == [False, True, False, False]


def test_five_digit_zip(spark):
    values = ["10001", " 10001", "10001 ", "1000", "10001-1234", "", None, "10001\n", "１２３４５"]
    assert _one(spark, values, text.five_digit_zip) == [True] + [False] * 8


def test_property_value_rules(spark):
    values = ["0750000", "3000000000", "0", "2", "002", "0000", "20", "12", "12.5", "-5", "$500", "", None, " 5"]
    digits = _one(spark, values, text.digits_only)
    assert digits == [True, True, True, True, True, True, True, True, False, False, False, False, False, False]
    sentinel = _one(spark, values[:8], text.is_sentinel_value)
    assert sentinel == [False, False, True, True, True, True, False, False]


def test_borough_harmonization_rules(spark):
    df = spark.createDataFrame(
        [("new york",), ("New York ",), ("Richmond / staten island",), ("Staten is",), (None,), ("",)], "b string"
    )
    got = df.select(
        clean.harmonized_borough("water", "b"), clean.harmonized_borough("ems", "b"), clean.harmonized_borough("property", "b")
    ).collect()
    assert got[0][0] == "MANHATTAN"
    assert got[1][0] == "NEW YORK "          # trailing space prevents the rename
    assert got[2][1] == "STATEN ISLAND"
    assert got[3][2] == "STATEN ISLAND"
    assert tuple(got[4]) == (None, None, None)
    assert tuple(got[5]) == ("", "", "")


def _indicators(spark, rows):
    return spark.createDataFrame(
        rows, "zip string, borough string, property_avg double, ems_count bigint, lead_avg double, copper_avg double"
    )


def test_single_area_scores_midpoints(spark):
    ind = _indicators(spark, [("10001", "MANHATTAN", 5.0, 3, 1.0, 0.1)])
    r = add_score(add_points(ind)).collect()[0]
    assert (r.property_points, r.ems_points, r.lead_points, r.copper_points) == (5.0, 5.0, 2.5, 2.5)
    assert r.score == 15.0


def test_no_area_gives_no_rows_and_null_bounds(spark):
    ind = _indicators(spark, [])
    assert add_score(add_points(ind)).count() == 0
    assert all(v is None for v in fit_bounds(ind).collect()[0])


def test_scores_stay_in_range_and_lead_is_monotone(spark):
    rnd = random.Random(7)
    rows = [(f"{10000 + i}", "QUEENS", rnd.uniform(1e5, 1e7), rnd.randint(1, 500), rnd.uniform(0, 20), rnd.uniform(0, 1))
            for i in range(60)]
    scored = add_score(add_points(_indicators(spark, rows))).collect()
    assert all(0 <= r.score <= 30 for r in scored)
    worse = [(z, b, p, e, (lead + 5 if z == "10000" else lead), c) for z, b, p, e, lead, c in rows]
    before = {r.zip: r.score for r in scored}["10000"]
    after = {r.zip: r.score for r in add_score(add_points(_indicators(spark, worse))).collect()}["10000"]
    assert after <= before


def test_weights_bound_the_score(spark):
    rnd = random.Random(3)
    rows = [(f"{10000 + i}", "BRONX", rnd.random(), rnd.randint(1, 9), rnd.random(), rnd.random()) for i in range(30)]
    spec = default_indicators(5, 5, 10, 10)
    scored = add_score(add_points(_indicators(spark, rows), spec), spec).collect()
    assert all(0 <= r.score <= 30 for r in scored)


def test_ties_order_by_zip_then_borough(spark):
    ind = _indicators(spark, [
        ("10002", "QUEENS", 1.0, 1, 1.0, 1.0),
        ("10001", "QUEENS", 1.0, 1, 1.0, 1.0),
        ("10001", "BRONX", 1.0, 1, 1.0, 1.0),
    ])
    ranked = add_score(add_points(ind)).orderBy(*ranking_order()).collect()
    assert [(r.zip, r.borough) for r in ranked] == [("10001", "BRONX"), ("10001", "QUEENS"), ("10002", "QUEENS")]


def test_competition_rank_matches_brute_force(spark):
    rnd = random.Random(11)
    scores = [round(rnd.choice([1.0, 2.5, 2.5, 7.25, 9.0, 9.0, 9.0, 3.3]), 2) for _ in range(200)] + [None, None]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(scores)], "id int, score double").repartition(5)
    got = {r.id: r["rank"] for r in competition_rank(df, "score").collect()}
    non_null = [s for s in scores if s is not None]
    for i, s in enumerate(scores):
        want = 1 + (sum(1 for t in non_null if t > s) if s is not None else len(non_null))
        assert got[i] == want


PLAIN_CASES = ["a,b,c", "a,,b,,", ",,,", "", ",a", "a, b ,c", "x,\"q,r\",y"]


def test_plain_fields_match_split_semantics(spark):
    df = spark.createDataFrame([(s,) for s in PLAIN_CASES], "text string")
    got = [r[0] for r in df.select(feeds.plain_fields("text")).collect()]
    for s, g in zip(PLAIN_CASES, got):
        parts = s.split(",")
        while parts and parts[-1] == "":
            parts.pop()
        assert g == parts


QUOTED_CASES = [
    'a,"b,c",d',
    '"he said ""hi""",x,',
    '',
    ',,',
    '"",z',
    'plain',
    '"unclosed,quote',
    'a,"x"y,b',
]


def test_quoted_fields_match_csv_module(spark):
    df = spark.createDataFrame([(s,) for s in QUOTED_CASES], "text string")
    got = [r[0] for r in df.select(feeds.quoted_fields("text")).collect()]
    for s, g in zip(QUOTED_CASES, got):
        if s.count('"') % 2 == 1:
            assert g is None, s
            continue
        want = next(csv.reader([s])) if s else [""]
        assert g == want, s


def test_approx_medians_within_rank_error(spark):
    rnd = random.Random(5)
    values = [rnd.randint(1, 10_000_000) for _ in range(20_000)]
    df = spark.createDataFrame([(v,) for v in values], "value bigint").repartition(8)
    est = df.agg(F.percentile_approx("value", 0.5, 10000)).collect()[0][0]
    s = sorted(values)
    n, target = len(s), math.ceil(len(s) / 2)
    tol = math.ceil(n / 10000)
    positions = [i + 1 for i, v in enumerate(s) if v == est]
    assert positions and min(abs(p - target) for p in positions) <= tol
