"""Run one job from the command line and write its result.

    spark-submit --py-files civicrank.zip civicrank/__main__.py JOB DATA_DIR OUTPUT [--format parquet|csv] [NAME=VALUE ...]
    python -m civicrank JOB DATA_DIR OUTPUT [--format parquet|csv] [NAME=VALUE ...]

DATA_DIR is the folder holding the stored tables; OUTPUT must not exist yet.
CSV output is one folder of part files with a header line, published whole
or not at all.  NAME=VALUE pairs set the job's own parameters, for example
``property_weight=20`` or ``out_dir=hdfs:///city/loaded``; values that read as
numbers are passed as such.  ``python -m civicrank --list`` prints the jobs with
their parameters.

To start from the feeds' CSV files, store their lines first, as the job
``feed_lines_from_csv`` does: DATA_DIR is then the folder with the sub-folders
``water``, ``ems`` and ``property``.  The jobs named ``..._from_files`` go on
from there.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from civicrank.plans import areas, cleaning, confidence, feeds, forecast, loads, profiles, repairs, reports, robustness
from civicrank.sources.sinks import write_csv
from civicrank.streaming import jobs as streams

JOBS = {
    f.__name__: f
    for f in (
        areas.water_by_area, areas.ems_by_area, areas.property_by_area, areas.area_indicators,
        areas.indicator_bounds, areas.area_components, areas.area_ranking, areas.area_scorecard,
        areas.area_join_coverage, areas.top_areas, areas.best_area_per_borough, areas.area_ranking_weighted,
        areas.area_ranking_distinct, areas.area_ranking_by_year, areas.water_by_area_distinct_kits, areas.ems_rate_by_area,
        robustness.area_rank_robustness, robustness.area_groups,
        reports.water_action_levels_by_area, reports.zip_borough_conflicts, reports.parcel_value_history,
        reports.ems_open_incident_peaks, repairs.area_repairs, repairs.water_outlier_zips,
        forecast.ems_daily_forecast, confidence.area_rank_confidence,
        cleaning.clean_water, cleaning.clean_ems_calls, cleaning.clean_ems, cleaning.clean_property,
        cleaning.water_level_quarantine, cleaning.ems_rejects, cleaning.property_rejects,
        cleaning.cleaning_report, cleaning.borough_harmonization,
        profiles.raw_column_profile, profiles.profile_water, profiles.profile_ems, profiles.profile_property,
        profiles.ems_record_census, profiles.water_value_counts, profiles.ems_column_value_counts,
        profiles.water_totals_by_zip, profiles.property_mean_by_zip_distinct, profiles.property_mean_by_borough,
        profiles.ems_top_zips, profiles.ems_call_type_by_area, profiles.ems_incidents_by_area_distinct,
        profiles.ems_response_by_area, profiles.property_median_approx, profiles.ems_median_incidents_approx,
        feeds.ingest_water_feed, feeds.ingest_ems_feed, feeds.ingest_property_feed, feeds.read_positional_quoted,
        feeds.split_feed_fields, feeds.feed_header_removal, feeds.feed_rejects, feeds.feed_spot_checks,
        feeds.feed_ingest_summary, feeds.area_ranking_from_files, feeds.feed_lines_from_csv,
        loads.ems_dispatches_from_files, loads.value_notices_from_files, loads.tap_samples_from_files, profiles.profiles_from_files,
        streams.ems_area_counts_stream, streams.ems_area_incidents_stream, streams.water_area_means_stream, streams.ems_hourly_counts_stream,
        streams.ems_incident_upsert, streams.area_ranking_stream, streams.ems_feed_ingest_stream,
    )
}


def parameters(job: str) -> list[str]:
    """The names of a job's own parameters."""
    return list(inspect.signature(JOBS[job]).parameters)[2:]


def parsed_options(pairs: list[str]) -> dict:
    """NAME=VALUE texts as keyword arguments."""
    options: dict = {}
    for pair in pairs:
        name, _, value = pair.partition("=")
        for kind in (int, float, str):
            try:
                options[name] = kind(value)
                break
            except ValueError:
                continue
    return options


def run(spark: SparkSession, job: str, data_dir: str, output: str, fmt: str = "parquet", **options) -> None:
    """Run ``job`` over ``data_dir`` and write its result to ``output``."""
    if job not in JOBS:
        raise KeyError(f"unknown job {job!r}; known: {', '.join(sorted(JOBS))}")
    if unknown := set(options) - set(parameters(job)):
        raise TypeError(f"{job} has no parameter {', '.join(sorted(unknown))}; it has {', '.join(parameters(job)) or 'none'}")
    result = JOBS[job](spark, data_dir, **options)
    if fmt == "csv":
        write_csv(result, output)
    elif fmt == "parquet":
        result.write.mode("error").parquet(output)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="civicrank", description="Run one civicrank job and write its result.")
    parser.add_argument("--list", action="store_true", help="print the jobs with their parameters and exit")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("options", nargs="*", metavar="NAME=VALUE", help="parameters of the job")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = parser.parse_intermixed_args(argv)
    if args.list:
        print("\n".join(" ".join([job, *parameters(job)]) for job in sorted(JOBS)))
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("JOB, DATA_DIR and OUTPUT are required")
    spark = SparkSession.builder.appName(f"civicrank-{args.job}").getOrCreate()
    run(spark, args.job, args.data_dir, args.output, args.format, **parsed_options(args.options))
    return 0


if __name__ == "__main__":
    sys.exit(main())
