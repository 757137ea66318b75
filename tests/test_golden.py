"""Hand-worked results on the small made-up data set of tests/golden.py."""

from __future__ import annotations

import pytest

from civicrank.plans import areas, cleaning, feeds, profiles
from tests.golden import EXPECTED_RANKING, write_golden


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_golden(spark, str(tmp_path_factory.mktemp("golden")))


def test_cleaned_and_area_row_counts(spark, golden):
    assert cleaning.clean_water(spark, golden).count() == 6
    assert cleaning.clean_ems(spark, golden).count() == 12
    assert cleaning.clean_property(spark, golden).count() == 8
    assert areas.water_by_area(spark, golden).count() == 5
    assert areas.ems_by_area(spark, golden).count() == 7
    assert areas.property_by_area(spark, golden).count() == 5


def test_ranking(spark, golden):
    got = [tuple(r) for r in areas.area_ranking(spark, golden).collect()]
    assert got == EXPECTED_RANKING


def test_indicators_and_points(spark, golden):
    ind = {(r.zip, r.borough): r for r in areas.area_indicators(spark, golden).collect()}
    assert ind[("10001", "MANHATTAN")].property_avg == 900000
    assert ind[("10001", "MANHATTAN")].ems_count == 5
    assert ind[("10001", "MANHATTAN")].lead_avg == pytest.approx(2.0)
    pts = {(r.zip, r.borough): tuple(r)[2:] for r in areas.area_components(spark, golden).collect()}
    assert pts[("10001", "MANHATTAN")] == pytest.approx((10, 0, 5, 5))
    assert pts[("11209", "BROOKLYN")] == pytest.approx((5, 7.5, 3.75, 2.5))
    assert pts[("10301", "STATEN ISLAND")] == pytest.approx((0, 10, 0, 0))


def test_bounds_ignore_unjoined_areas(spark, golden):
    b = areas.indicator_bounds(spark, golden).collect()[0]
    # 10451 BRONX has water lead 1 but no property row, so lead_min stays 2.
    assert b.lead_min == pytest.approx(2.0) and b.lead_max == pytest.approx(10.0)
    assert (b.ems_min, b.ems_max) == (1.0, 5.0)


def test_scorecard_ranks(spark, golden):
    got = [(r.zip, r.score, r.rank) for r in areas.area_scorecard(spark, golden).collect()]
    assert got == [("10001", 20.0, 1), ("11209", 18.75, 2), ("10301", 10.0, 3)]


def test_profiles(spark, golden):
    w = profiles.profile_water(spark, golden).collect()[0]
    assert w.raw_rows == 8
    assert w.raw_lead_mean == pytest.approx(115.625)
    assert w.raw_copper_mean == pytest.approx(1.3875)
    assert (w.raw_lead_mode, w.raw_lead_mode_rows) == ("1", 2)
    assert (w.raw_copper_mode, w.raw_copper_mode_rows) == ("0.10", 2)
    assert (w.clean_lead_median, w.clean_copper_median) == (3.0, 0.3)

    e = profiles.profile_ems(spark, golden).collect()[0]
    assert (e.distinct_zips, e.distinct_boroughs, e.distinct_call_types) == (7, 7, 3)
    assert e.mean_per_zip == pytest.approx(12 / 7)
    assert e.median_per_zip == 1
    assert (e.busiest_zip, e.busiest_zip_rows) == ("10001", 5)

    p = profiles.profile_property(spark, golden).collect()[0]
    assert (p.value_rows, p.mean_value, p.median_value, p.mode_value, p.mode_rows) == (8, 550000.0, 500000, 1000000, 2)


def test_distinct_mean_differs_from_area_mean(spark, golden):
    by_zip = {r.zip: r.mean_value for r in profiles.property_mean_by_zip_distinct(spark, golden).collect()}
    assert by_zip["10001"] == 850000.0
    by_area = {(r.zip, r.borough): r.property_avg for r in areas.property_by_area(spark, golden).collect()}
    assert by_area[("10001", "MANHATTAN")] == 900000.0


def test_census_and_search(spark, golden):
    census = profiles.ems_record_census(spark, golden).collect()
    assert len(census) == 9 and {r.total_records for r in census} == {14}
    hits = feeds.feed_line_search(spark, golden, "ems", "10003").collect()
    assert len(hits) == 2


def test_ranking_from_files(spark, golden, tmp_path):
    out = str(tmp_path / "ranking.csv")
    got = [tuple(r) for r in feeds.area_ranking_from_files(spark, golden, out).collect()]
    assert got == EXPECTED_RANKING
    parts = sorted((tmp_path / "ranking.csv").glob("part-*"))
    assert len(parts) == 1
    lines = parts[0].read_text().splitlines()
    assert lines[0] == "zip,borough,score" and lines.count("zip,borough,score") == 1
    assert [tuple(line.split(",")[:2]) for line in lines[1:]] == [r[:2] for r in EXPECTED_RANKING]
    with pytest.raises(FileExistsError):
        feeds.area_ranking_from_files(spark, golden, out)
    again = feeds.area_ranking_from_files(spark, golden, out, mode="overwrite").collect()
    assert [tuple(r) for r in again] == EXPECTED_RANKING
    assert len(list(tmp_path.glob("*ranking.csv*"))) == 2  # new output plus the previous one kept aside


def test_header_report(spark, golden):
    rows = {r.file_name: r for r in feeds.feed_header_removal(spark, golden).collect()}
    assert rows["water_000.csv"].header_lines == 2
    assert rows["property_000.csv"].header == ",".join(f"p{i}" for i in range(32))
    assert rows["property_000.csv"].data_lines == 13
