"""The profile of raw feed lines against a plain profile in Python."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from civicrank.functions.text import EXCLUDED_WATER_ZIPS
from civicrank.plans import profiles
from tests.conftest import data_root
from tests.helpers import norm

NUMBER = re.compile(r"\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*", re.ASCII)


def number(text):
    match = NUMBER.fullmatch(text or "")
    return float(match[1]) if match and math.isfinite(float(match[1])) else None


def mean(values):
    return sum(values) / len(values) if values else None


def median(values):
    return sorted(values)[math.ceil(len(values) / 2) - 1] if values else None


def mode(values):
    return min(Counter(values).items(), key=lambda x: (-x[1], x[0]), default=(None, None))


def plain_profile(lines: list[tuple]) -> list:
    lines = [(f, n, feed, x.removesuffix("\r")) for f, n, feed, x in lines]
    headers = {f: x for f, n, _, x in lines if n == 1}
    records = {"water": [], "ems": [], "property": []}
    for file, _, feed, text in lines:
        if text != headers.get(file):
            fields = re.sub(",+$", "", text).split(",") if re.sub(",+$", "", text) else []
            records[feed].append((len(fields), fields + [None] * (40 - len(fields))))
    water = [(r[2], r[5], r[6]) for _, r in records["water"]]
    lead, copper = ([x for x in (number(r[i]) for r in water) if x is not None] for i in (1, 2))
    zip_ok = lambda z: re.fullmatch(r"\s*[+-]?[0-9]+\s*", z or "", re.ASCII) and abs(int(z)) < 2**31 and int(z) not in EXCLUDED_WATER_ZIPS
    clean = [(number(a), number(b)) for z, a, b in water if zip_ok(z) and number(a) is not None and number(b) is not None]
    out = [len(water), mean(lead), mean(copper), *mode([r[1] for r in water if r[1] is not None]), *mode([r[2] for r in water if r[2] is not None])]
    out += [median([a for a, _ in clean]), median([b for _, b in clean])]
    calls = [(r[21], r[19].upper(), r[2]) for _, r in records["ems"] if re.fullmatch("[0-9]{5}", r[21] or "") and r[19] is not None]
    zips = Counter(z for z, _, _ in calls)
    out += [len({c[i] for c in calls}) for i in range(3)] + [mean(list(zips.values())), median(list(zips.values())), *mode([c[0] for c in calls])]
    values = [int(r[12]) for n, r in records["property"] if n >= 32 and re.fullmatch("[0-9]+", r[12] or "") and int(r[12]) not in (0, 2)]
    return out + [len(values), mean(values), median(values), *mode(values)]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_equals_a_plain_profile(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    lines = [tuple(r) for r in spark.read.parquet(f"{data_dir}/feed_lines.parquet").select("file_name", "line_no", "feed", "line").collect()]
    (got,) = profiles.profiles_from_files(spark, data_dir).collect()
    assert [norm(x) for x in got] == [norm(x) for x in plain_profile(lines)]


def test_no_records(spark, scratch):
    spark.createDataFrame([("f", 1, "water", "a,b")], "file_name string, line_no bigint, feed string, line string").write.parquet(f"{scratch}/feed_lines.parquet")
    (row,) = profiles.profiles_from_files(spark, scratch).collect()
    zeros = {"raw_rows", "value_rows", "distinct_zips", "distinct_boroughs", "distinct_call_types"}
    assert row.asDict() == {c: 0 if c in zeros else None for c in row.asDict()}
