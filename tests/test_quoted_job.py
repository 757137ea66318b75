"""The quoted property reader over whole feeds, against Python's csv module
line by line."""

from __future__ import annotations

import csv
import os

import pyarrow.parquet as pq
import pytest

from civicrank.plans import feeds


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quoted_reader_matches_csv_module(spark, folder):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    lines = pq.read_table(f"{data_dir}/feed_lines.parquet").to_pandas()
    lines = lines[lines.feed == "property"]
    texts = [(r.file_name, r.line_no, r.line[:-1] if r.line.endswith("\r") else r.line) for r in lines.itertuples()]
    headers = {f: t for f, n, t in texts if n == 1}
    want = set()
    for file_name, line_no, text in texts:
        if text == headers.get(file_name):
            continue
        try:
            fields = next(csv.reader([text], strict=True)) if text else [""]
        except csv.Error:
            continue

        def at(i):
            return fields[i] if i < len(fields) else None

        want.add((file_name, line_no, len(fields), at(12), at(29), at(30)))
    got = {tuple(r) for r in feeds.read_positional_quoted(spark, data_dir).collect()}
    assert got == want
