"""Repaired areas and zips with high readings.  All rows are made up."""

from __future__ import annotations

from civicrank.plans import areas, repairs
from tests.helpers import rows_of, same_rows
from tests.test_reports import NOTICES, TAP, stored

EMS = "incident_id long, dispatch_area string, borough string, zip string, precinct string"


def test_zips_and_boroughs_are_repaired(spark, scratch):
    water = [("a", "New York", "10001", "1", "1"), ("b", " new  york ", "10001-0000", "1", "1"), ("c", "Unknown", "10001.0", "1", "1"), ("d", None, "N/A", "1", "1")]
    calls = [(1, "M1", "MANHATTAN", "10001", "7"), (2, "M1", "MANHATTAN", "10001", "7"), (3, "M1", "BRONX", "10451", "7"), (4, "M1", "UNKNOWN", None, "7")]
    # Half of the calls are not over half, and a missing precinct is no place.
    calls += [(5, "B1", "BRONX", "10451", "8"), (6, "B1", "BRONX", "10452", "8"), (7, "B1", "BRONX", "", "8"), (8, "M1", "QUEENS", "", None)]
    notices = [("p", None, "5", "STATEN IS", "10301", "Y"), ("q", None, "5", "", "10301", "Y"), ("r", None, "5", "QUEENS", " 10301\t", "Y")]
    stored(spark, scratch, "tap_samples", water, TAP)
    stored(spark, scratch, "ems_dispatches", calls, EMS)
    stored(spark, scratch, "value_notices", notices, NOTICES)
    got = {(r.record_id, r.zip, r.borough) for r in repairs.area_repairs(spark, scratch, f"{scratch}/mended").collect()}
    assert got == {
        ("b", "10001", "MANHATTAN"), ("c", "10001", "MANHATTAN"), ("d", None, None), ("4", "10001", "MANHATTAN"), ("7", None, "BRONX"),
        ("8", None, "QUEENS"), ("q", "10301", "STATEN ISLAND"), ("r", "10301", "QUEENS"),
    }
    mended = spark.read.parquet(f"{scratch}/mended/tap_samples.parquet")
    assert {tuple(r)[:3] for r in mended.collect()} == {("a", "New York", "10001"), ("b", "MANHATTAN", "10001"), ("c", "MANHATTAN", "10001"), ("d", None, "N/A")}
    assert {r.kit_id: r.lead_text for r in mended.collect()} == dict.fromkeys("abcd", "1")


def test_ranking_runs_on_repaired_tables(spark, sf001, scratch):
    repairs.area_repairs(spark, sf001, scratch)
    before, after = (areas.ems_by_area(spark, d).groupBy().sum("ems_count").first()[0] for d in (sf001, scratch))
    assert after > before and areas.area_ranking(spark, scratch).count() >= areas.area_ranking(spark, sf001).count()
    for name in repairs.FEEDS.values():
        old, new = (spark.read.parquet(f"{d}/{name}.parquet") for d in (sf001, scratch))
        assert old.schema == new.schema and same_rows(rows_of(old.drop("zip", "borough")), rows_of(new.drop("zip", "borough")))


def test_high_zips_become_the_excluded_ones(spark, scratch):
    # Quartiles 1 and 2: the limit is 5, which 5 itself isn't above.
    kits = [(f"k{i}", "Queens", f"1100{i}", str(level), "1") for i, level in enumerate([1, 1, 1, 2, 2, 2, 5, 6])]
    stored(spark, scratch, "tap_samples", kits, TAP)
    got = {r.zip: (r.lead_high, r.copper_high, r.outlier) for r in repairs.water_outlier_zips(spark, scratch, f"{scratch}/high").collect()}
    assert {z for z, flags in got.items() if flags == (True, False, True)} == {"11007"} and len(got) == 8
    left = {r.zip for r in areas.water_by_area(spark, scratch, f"{scratch}/high").collect()}
    assert left == set(got) - {"11007"}
    stored(spark, f"{scratch}/one", "tap_samples", kits[-1:], TAP)
    assert [r.outlier for r in repairs.water_outlier_zips(spark, f"{scratch}/one").collect()] == [False]
    stored(spark, f"{scratch}/none", "tap_samples", [], TAP)
    assert repairs.water_outlier_zips(spark, f"{scratch}/none").collect() == []
