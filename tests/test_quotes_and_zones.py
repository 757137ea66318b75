"""Quotes inside plain CSV fields, hours in any session time zone, sketch
medians within their rank bounds, and outputs refused before any work."""

from __future__ import annotations

import csv
import os

import pytest
from pyspark.sql import functions as F

from civicrank.plans import feeds, profiles
from civicrank.sources.feeds import quoted_fields
from civicrank.streaming import jobs


def test_quotes_read_as_the_csv_module_reads_them(spark):
    # Made-up lines; the last two have a quote that is never closed.
    lines = ['a,5" pipe,c', '5" pipe', '"a,b",c""d,', ',,', '', ',x', '"say ""hi""",6\' 2",z', 'a,""', '"5" pipe,c', '"a""b" "c"",d', 'a,"open,c', '"']
    got = [r[0] for r in spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, text string").orderBy("i").select(quoted_fields()).collect()]
    assert got[:-2] == [next(csv.reader([x])) if x else [""] for x in lines[:-2]]
    assert got[-2:] == [None, None]


def test_hours_do_not_depend_on_the_session_zone(spark, sf001):
    def hours() -> set:
        counts = jobs.ems_hourly_counts_stream(spark, sf001)
        return {tuple(r) for r in counts.select("borough", F.unix_micros("hour_start"), "incidents").collect()}

    zone = spark.conf.get("spark.sql.session.timeZone")
    expected = hours()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert hours() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("partitions", ["1", "8", "40"])
def test_sketch_medians_keep_their_rank_bounds(spark, sf01, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        zips = profiles.ems_median_incidents_approx(spark, sf01).first()
        exact = profiles.profile_ems(spark, sf01).first()
        values = profiles.property_median_approx(spark, sf01).first()
        prices = profiles.profile_property(spark, sf01).first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert (zips.zips, zips.median_per_zip) == (exact.distinct_zips, exact.median_per_zip)
    assert (values.value_rows, values.median_value) == (prices.value_rows, prices.median_value)


def test_existing_output_is_refused_before_any_work(spark, sf001, scratch):
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    runs = f"{root.removeprefix('file:')}/civicrank/area_ranking_from_files"
    before = set(os.listdir(runs)) if os.path.isdir(runs) else set()
    with pytest.raises(FileExistsError):
        feeds.area_ranking_from_files(spark, sf001, output_path=scratch)
    assert (set(os.listdir(runs)) if os.path.isdir(runs) else set()) == before
