"""Every exactly-defined job against its DuckDB statement of the rules, on
the small data set and on the copy with nulls, repeated rows and keys."""

from __future__ import annotations

import os

import pytest

from civicrank.plans import areas, cleaning, feeds, profiles, repairs
from civicrank.plans import reference_sql as R
from civicrank.streaming import jobs as streams
from civicrank.streaming import reference_sql as SR
from tests.conftest import data_root
from tests.helpers import diff, duck_rows, rows_of, same_rows

CASES = [
    (areas.water_by_area, R.WATER_BY_AREA),
    (areas.ems_by_area, R.EMS_BY_AREA),
    (areas.property_by_area, R.PROPERTY_BY_AREA),
    (areas.area_indicators, R.AREA_INDICATORS),
    (areas.indicator_bounds, R.INDICATOR_BOUNDS),
    (areas.area_components, R.AREA_COMPONENTS),
    (areas.area_ranking, R.AREA_RANKING),
    (areas.area_scorecard, R.AREA_SCORECARD),
    (areas.area_join_coverage, R.AREA_JOIN_COVERAGE),
    (areas.top_areas, R.TOP_AREAS),
    (areas.best_area_per_borough, R.BEST_AREA_PER_BOROUGH),
    (areas.area_ranking_water_first, R.AREA_RANKING_WATER_FIRST),
    (areas.area_ranking_distinct, R.AREA_RANKING_DISTINCT),
    (areas.area_ranking_by_year, R.AREA_RANKING_BY_YEAR),
    (cleaning.clean_water, R.CLEAN_WATER),
    (cleaning.clean_ems_calls, R.CLEAN_EMS_CALLS),
    (cleaning.clean_ems, R.CLEAN_EMS),
    (cleaning.clean_property, R.CLEAN_PROPERTY),
    (cleaning.water_level_quarantine, R.WATER_LEVEL_QUARANTINE),
    (cleaning.ems_rejects, R.EMS_REJECTS),
    (cleaning.property_rejects, R.PROPERTY_REJECTS),
    (cleaning.cleaning_report, R.CLEANING_REPORT),
    (cleaning.borough_harmonization, R.BOROUGH_HARMONIZATION),
    (profiles.raw_column_profile, R.RAW_COLUMN_PROFILE),
    (profiles.profile_water, R.PROFILE_WATER),
    (profiles.profile_ems, R.PROFILE_EMS),
    (profiles.profile_property, R.PROFILE_PROPERTY),
    (profiles.ems_record_census, R.EMS_RECORD_CENSUS),
    (profiles.water_value_counts, R.WATER_VALUE_COUNTS),
    (profiles.ems_column_value_counts, R.EMS_COLUMN_VALUE_COUNTS),
    (profiles.water_totals_by_zip, R.WATER_TOTALS_BY_ZIP),
    (profiles.property_mean_by_zip_distinct, R.PROPERTY_MEAN_BY_ZIP_DISTINCT),
    (profiles.property_mean_by_borough, R.PROPERTY_MEAN_BY_BOROUGH),
    (profiles.ems_top_zips, R.EMS_TOP_ZIPS),
    (profiles.ems_call_type_by_area, R.EMS_CALL_TYPE_BY_AREA),
    (profiles.ems_incidents_by_area_distinct, R.EMS_INCIDENTS_BY_AREA_DISTINCT),
    (profiles.ems_response_by_area, R.EMS_RESPONSE_BY_AREA),
    (repairs.water_outlier_zips, R.WATER_OUTLIER_ZIPS),
    (repairs.area_repairs, R.AREA_REPAIRS),
    (feeds.ingest_water_feed, R.INGEST_WATER_FEED),
    (feeds.ingest_ems_feed, R.INGEST_EMS_FEED),
    (feeds.ingest_property_feed, R.INGEST_PROPERTY_FEED),
    (feeds.split_feed_fields, R.SPLIT_FEED_FIELDS),
    (feeds.feed_header_removal, R.FEED_HEADER_REMOVAL),
    (feeds.feed_rejects, R.FEED_REJECTS),
    (feeds.feed_spot_checks, R.FEED_SPOT_CHECKS),
    (feeds.feed_ingest_summary, R.FEED_INGEST_SUMMARY),
    (feeds.area_ranking_from_files, R.AREA_RANKING_FROM_FILES),
    (streams.ems_area_counts_stream, SR.EMS_AREA_COUNTS_STREAM),
    (streams.water_area_means_stream, SR.WATER_AREA_MEANS_STREAM),
    (streams.ems_area_incidents_stream, SR.EMS_AREA_INCIDENTS_STREAM),
    (streams.ems_hourly_counts_stream, SR.EMS_HOURLY_COUNTS),
    (streams.ems_incident_upsert, SR.EMS_INCIDENT_UPSERT),
    (streams.area_ranking_stream, SR.AREA_RANKING_STREAM),
    (streams.ems_feed_ingest_stream, SR.EMS_FEED_INGEST_STREAM),
]

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    data_dir = f"{data_root()}/{folder}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} data")
    got = rows_of(job(spark, data_dir))
    want = duck_rows(sql, data_dir)
    assert same_rows(got, want), diff(got, want)


@pytest.mark.parametrize("job,sql", [
    (areas.area_ranking, R.AREA_RANKING),
    (areas.area_scorecard, R.AREA_SCORECARD),
    (feeds.area_ranking_from_files, R.AREA_RANKING_FROM_FILES),
    (areas.top_areas, R.TOP_AREAS),
    (areas.area_ranking_distinct, R.AREA_RANKING_DISTINCT),
    (areas.area_ranking_by_year, R.AREA_RANKING_BY_YEAR),
], ids=["area_ranking", "area_scorecard", "area_ranking_from_files", "top_areas", "area_ranking_distinct",
        "area_ranking_by_year"])
def test_ranking_order_matches_sql(spark, sf01, job, sql):
    got = rows_of(job(spark, sf01))
    want = duck_rows(sql, sf01)
    assert got == want
