"""Loading feed files: every line against Python's own CSV reader."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

import pytest

from civicrank.plans import loads, profiles
from tests.conftest import data_root
from tests.helpers import rows_of

JOBS = [
    (loads.tap_samples_from_files, loads.WATER_TABLE, profiles.profile_water),
    (loads.ems_dispatches_from_files, loads.EMS_TABLE, profiles.profile_ems),
    (loads.value_notices_from_files, loads.PROPERTY_TABLE, profiles.profile_property),
]


def plain_value(text: str, kind: str):
    if kind == "string":
        return text
    if text == "":
        return None
    if kind == "timestamp":
        if not re.fullmatch(r"\d\d/\d\d/\d{4} \d\d:\d\d:\d\d [AP]M", text, re.ASCII):
            raise ValueError(text)
        return dt.datetime.strptime(text, "%m/%d/%Y %I:%M:%S %p")
    if not re.fullmatch(r"[+-]?[0-9]+", text) or not -(2 ** (31 if kind == "int" else 63)) <= int(text) < 2 ** (31 if kind == "int" else 63):
        raise ValueError(text)
    return int(text)


def plain_load(lines: list[tuple], target: loads.FeedTable) -> tuple[set, set]:
    """Accepted rows and the places of rejected lines."""
    lines = [(f, n, x.removesuffix("\r")) for f, n, feed, x in lines if feed == target.feed]
    headers = {f: x for f, n, x in lines if n == 1}
    accepted, rejected = [], []
    for file, n, text in lines:
        if text == headers.get(file):
            continue
        try:
            fields = next(csv.reader([text], strict=False)) if text else [""]
            # The reader closes open quotes by itself, adding nothing.
            if next(csv.reader([text + ",end"]))[-1] != "end":
                raise ValueError("unclosed")
            row = [plain_value(x, kind) for x, kind in zip(fields, target.columns.values(), strict=False)]
            if len(fields) < len(target.columns) or any(fields[list(target.columns).index(c)] == "" for c in target.required):
                raise ValueError("short")
            accepted.append((file, n, *row))
        except ValueError:
            rejected.append((file, n))
    return sorted(accepted, key=str), sorted(rejected)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,target,profile", JOBS, ids=[t.feed for _, t, _ in JOBS])
def test_loads_equal_a_plain_reader(spark, scratch, folder, job, target, profile):
    data_dir = f"{data_root()}/{folder}"
    loaded = job(spark, data_dir, scratch)
    lines = [tuple(r) for r in spark.read.parquet(f"{data_dir}/feed_lines.parquet").select("file_name", "line_no", "feed", "line").collect()]
    accepted, rejected = plain_load(lines, target)
    names = ["file_name", "line_no", *target.columns]
    assert sorted(map(tuple, loaded.select(*names).collect()), key=str) == accepted
    rejects = spark.read.parquet(f"{scratch}/{target.table}_rejects")
    assert sorted((r.file_name, r.line_no) for r in rejects.collect()) == rejected
    assert all(r.reason and r.line is not None for r in rejects.collect())
    # The loaded table has the types of the stored one, and its jobs run on it.
    stored = {f.name: f.dataType for f in spark.read.parquet(f"{data_dir}/{target.table}.parquet").schema}
    assert {f.name: f.dataType for f in loaded.schema if f.name in stored} == stored
    assert profile(spark, scratch).count() == 1


def test_loading_again_replaces_the_rows(spark, sf001, scratch):
    first = rows_of(loads.tap_samples_from_files(spark, sf001, scratch))
    os.remove(f"{scratch}/tap_samples.parquet/_SUCCESS")  # as after a stop
    assert sorted(rows_of(loads.tap_samples_from_files(spark, sf001, scratch)), key=str) == sorted(first, key=str)
    # What was there is kept beside the new table.
    (kept,) = [f for f in os.listdir(scratch) if f.startswith("_tap_samples.parquet.replaced-")]
    assert any(f.endswith(".parquet") for f in os.listdir(f"{scratch}/{kept}"))


def test_made_up_lines_are_rejected_with_a_reason(spark, scratch):
    header = ",".join(loads.WATER_TABLE.columns)
    good = '"W1" x,"a ""b"", c",,02/29/2020 12:00:00 AM,12/31/2021 12:59:59 PM,<1,n/a,more'
    bad = {
        'W2,"open,1,,,1,1': "unclosed_quote", "W3,a,b": "short", "": "short", ",a,b,,,1,1": "empty kit_id",
        "W4,a,b,02/30/2021 01:00:00 AM,,1,1": "unreadable collected_at", "W5,a,b,,13:00,1,1": "unreadable received_at",
        "W6,a,b,01/01/2021 00:10:00 AM,,1,1": "unreadable collected_at",
    }
    lines = [("f", i, "water", x) for i, x in enumerate([header, good + "\r", *bad, header + "\r"], 1)]
    rows = loads.load_feed(spark.createDataFrame(lines, "file_name string, line_no bigint, feed string, line string"), loads.WATER_TABLE, scratch)
    assert [tuple(r) for r in rows.collect()] == [
        ("f", 2, "W1 x", 'a "b", c', "", dt.datetime(2020, 2, 29), dt.datetime(2021, 12, 31, 12, 59, 59), "<1", "n/a")
    ]
    assert {r.line: r.reason for r in spark.read.parquet(f"{scratch}/tap_samples_rejects").collect()} == bad
