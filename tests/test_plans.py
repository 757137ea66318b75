"""Plan checks for the batch jobs: no Python evaluation, RDD scans or pair
products, windows partitioned unless their input is bounded by design, and
scans pruned to the columns a job reads."""

from __future__ import annotations

import pytest

from civicrank.plans import areas, cleaning, feeds, profiles

JOBS = [
    areas.water_by_area, areas.ems_by_area, areas.property_by_area, areas.area_indicators, areas.indicator_bounds,
    areas.area_components, areas.area_ranking, areas.area_scorecard, areas.area_join_coverage, areas.top_areas,
    areas.best_area_per_borough, areas.area_ranking_water_first, areas.area_ranking_distinct,
    areas.area_ranking_by_year,
    cleaning.clean_water, cleaning.clean_ems_calls, cleaning.clean_ems, cleaning.clean_property,
    cleaning.water_level_quarantine, cleaning.ems_rejects, cleaning.property_rejects, cleaning.cleaning_report,
    cleaning.borough_harmonization,
    profiles.raw_column_profile, profiles.profile_water, profiles.profile_ems, profiles.profile_property,
    profiles.ems_record_census, profiles.water_value_counts, profiles.ems_column_value_counts,
    profiles.water_totals_by_zip, profiles.property_mean_by_zip_distinct, profiles.property_mean_by_borough,
    profiles.ems_top_zips, profiles.ems_call_type_by_area, profiles.ems_incidents_by_area_distinct,
    profiles.ems_response_by_area, profiles.property_median_approx, profiles.ems_median_incidents_approx,
    feeds.ingest_water_feed, feeds.ingest_ems_feed, feeds.ingest_property_feed, feeds.read_positional_quoted,
    feeds.split_feed_fields, feeds.feed_header_removal, feeds.feed_rejects, feeds.feed_spot_checks,
    feeds.feed_ingest_summary, feeds.area_ranking_from_files,
]

# Windows without a partition whose input is small by construction: the
# numbering of k top rows, and the histogram of rounded scores (at most
# 3,001 values between 0 and 30).
BOUNDED_GLOBAL_WINDOWS = {"top_areas", "ems_top_zips", "area_scorecard"}

FORBIDDEN = (
    "BatchEvalPythonExec", "ArrowEvalPythonExec", "FlatMapGroupsInPandasExec", "MapInPandasExec",
    "ExternalRDDScanExec", "RDDScanExec", "CartesianProductExec", "BroadcastNestedLoopJoinExec",
)


def _nodes(plan):
    """Every node of a physical plan, subquery plans included."""
    out, stack = [], [plan]
    while stack:
        node = stack.pop()
        out.append(node)
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
        subqueries = node.subqueries()
        stack.extend(subqueries.apply(i) for i in range(subqueries.size()))
    return out


def _kind(node) -> str:
    return node.getClass().getSimpleName()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(spark, sf001, job):
    df = job(spark, sf001)
    nodes = _nodes(df._jdf.queryExecution().sparkPlan())
    kinds = [_kind(n) for n in nodes]
    assert not [k for k in kinds if k in FORBIDDEN], kinds
    for node in nodes:
        if _kind(node) == "WindowExec" and node.partitionSpec().isEmpty():
            assert job.__name__ in BOUNDED_GLOBAL_WINDOWS, job.__name__


@pytest.mark.parametrize("job,table,columns", [
    (areas.water_by_area, "tap_samples", {"zip", "borough", "lead_text", "copper_text"}),
    (areas.ems_by_area, "ems_dispatches", {"zip", "borough"}),
    (areas.property_by_area, "value_notices", {"zip", "borough", "market_value", "mail_flag"}),
    (profiles.ems_response_by_area, "ems_dispatches", {"zip", "borough", "response_seconds"}),
])
def test_scans_read_only_used_columns(spark, sf001, job, table, columns):
    nodes = _nodes(job(spark, sf001)._jdf.queryExecution().sparkPlan())
    scans = [n for n in nodes if _kind(n) == "FileSourceScanExec" and table in n.relation().location().toString()]
    assert scans
    for scan in scans:
        fields = set(scan.requiredSchema().fieldNames())
        assert fields == columns, fields
