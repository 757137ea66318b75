"""Repeated rows found by their hash."""

from __future__ import annotations

from collections import Counter

from civicrank.operators.aggregate import distinct_rows


def test_rows_differ_in_any_column(spark):
    rows = [("a", None, 1), ("a", None, 1), ("a", "", 1), ("a", "null", 1), ('a","c1":"b', None, 1), ("a", "b", 1), ("a", "b", 2), (None, "a", 1)]
    df = spark.createDataFrame(rows, "x string, `y.z` string, n int")
    assert Counter(r.x for r in distinct_rows(df, ["x"]).collect()) == Counter(r[0] for r in set(rows))
    assert distinct_rows(df.limit(0), ["x"]).collect() == []
