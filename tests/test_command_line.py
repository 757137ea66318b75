"""The command-line runner writes a job's result whole."""

from __future__ import annotations

import os

import pytest

from civicrank.__main__ import JOBS, main, parsed_options, run
from civicrank.plans import areas, loads, profiles
from tests.helpers import rows_of, same_rows


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert "area_ranking" in lines and len(lines) == len(JOBS)
    assert "area_ranking_weighted property_weight ems_weight lead_weight copper_weight" in lines


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_run_writes_the_result(spark, sf001, scratch, fmt):
    out = f"{scratch}/ranking"
    run(spark, "area_ranking", sf001, out, fmt)
    if fmt == "csv":
        got = spark.read.option("header", True).schema("zip string, borough string, score double").csv(out)
    else:
        got = spark.read.parquet(out)
    assert same_rows(rows_of(got), rows_of(areas.area_ranking(spark, sf001)))
    with pytest.raises(Exception):
        run(spark, "area_ranking", sf001, out, fmt)


def test_unknown_job(spark, sf001, scratch):
    with pytest.raises(KeyError):
        run(spark, "no_such_job", sf001, f"{scratch}/x")


def test_parameters_reach_the_job(spark, sf001, scratch):
    options = parsed_options(["property_weight=5", "ems_weight=5", "lead_weight=10.0", "copper_weight=10"])
    run(spark, "area_ranking_weighted", sf001, f"{scratch}/out", **options)
    assert same_rows(rows_of(spark.read.parquet(f"{scratch}/out")), rows_of(areas.area_ranking_water_first(spark, sf001)))
    assert parsed_options(["out_dir=hdfs:///a=b"]) == {"out_dir": "hdfs:///a=b"}
    with pytest.raises(TypeError):
        run(spark, "area_ranking", sf001, f"{scratch}/other", weight=1)


def test_from_csv_files_to_a_profile(spark, sf001, scratch):
    """CSV files become lines, lines a table, and the table a profile."""
    lines = spark.read.parquet(f"{sf001}/feed_lines.parquet").orderBy("file_name", "line_no").collect()
    for name in {r.file_name for r in lines}:
        own = [r for r in lines if r.file_name == name]
        os.makedirs(f"{scratch}/raw/{own[0].feed}", exist_ok=True)
        with open(f"{scratch}/raw/{own[0].feed}/{name}", "w", newline="") as file:
            file.write("".join(f"{r.line}\n" for r in own))
    run(spark, "feed_lines_from_csv", f"{scratch}/raw", f"{scratch}/city/feed_lines.parquet")
    run(spark, "ems_dispatches_from_files", f"{scratch}/city", f"{scratch}/copy", out_dir=f"{scratch}/city")
    run(spark, "profile_ems", f"{scratch}/city", f"{scratch}/profile")
    loads.ems_dispatches_from_files(spark, sf001, f"{scratch}/direct")
    assert rows_of(spark.read.parquet(f"{scratch}/profile")) == rows_of(profiles.profile_ems(spark, f"{scratch}/direct"))
