"""Profiles, frequency tables and per-key summaries of the feeds.

The one-row profiles all rest on one table: how often each value occurs in each
column.  It is made in a single read of the feed and written once; means, modes,
distinct counts and medians are then taken from it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicrank.functions.text import finite_number, upper_text
from civicrank.operators import clean
from civicrank.operators.aggregate import column_profile, count_by_keys, counted_lower_medians, most_frequent, top_k, value_counts
from civicrank.sources.feeds import EMS_FIELDS, PROPERTY_FIELDS, PROPERTY_MIN_FIELDS, WATER_FIELDS, split_lines
from civicrank.sources.sinks import write_table
from civicrank.sources.tables import EMS, FEED_LINES, PROPERTY, WATER, read_table
from civicrank.sources.workspace import new_run_dir

# --- the values that a profile counts ------------------------------------------
#
# Each function takes the columns of one feed and gives the (column_name, value)
# pairs of a row, or null for a row that does not count.


def _pairs(**values: Column) -> Column:
    return F.array(*[F.struct(F.lit(name).alias("column_name"), value.cast("string").alias("value")) for name, value in values.items()])


def _water_values(row: DataFrame) -> Column:
    rules = clean.water_rules()
    cleaned = rules["zip"] & rules["lead"] & rules["copper"]
    return _pairs(
        lead_text=row["lead_text"], copper_text=row["copper_text"],
        clean_lead=F.when(cleaned, row["lead_text"]), clean_copper=F.when(cleaned, row["copper_text"]),
    )


def _ems_values(row: DataFrame) -> Column:
    rules = clean.ems_rules()
    return F.when(rules["zip"] & rules["borough"], _pairs(zip=row["zip"], borough=upper_text(row["borough"]), call_type=row["initial_call_type"]))


def _property_values(row: DataFrame, width: Column | None = None) -> Column:
    rules = clean.property_rules(width)
    return F.when(rules["width"] & rules["digits"] & rules["sentinel"], _pairs(property_value=row["market_value"].try_cast("bigint")))


# --- statistics of the counted values --------------------------------------------


def _of(column: str, x: Column | str = "n") -> Column:
    return F.when(F.col("column_name") == column, F.col(x) if isinstance(x, str) else x)


def _mean(column: str) -> Column:
    number = _of(column, finite_number("value"))
    return F.sum(number * F.col("n")) / F.sum(F.when(number.isNotNull(), F.col("n")))


def _rows(column: str) -> Column:
    return F.coalesce(F.sum(_of(column)), F.lit(0)).cast("bigint")


def _mode(column: str, kind: str, value: str, rows: str) -> list[Column]:
    mode = most_frequent(_of(column, F.col("value").cast(kind)), F.col("n"))
    return [mode["value"].alias(value), (-mode["neg_count"]).cast("bigint").alias(rows)]


def _water_statistics(medians: dict) -> list[Column]:
    return [
        _rows("lead_text").alias("raw_rows"), _mean("lead_text").alias("raw_lead_mean"), _mean("copper_text").alias("raw_copper_mean"),
        *_mode("lead_text", "string", "raw_lead_mode", "raw_lead_mode_rows"),
        *_mode("copper_text", "string", "raw_copper_mode", "raw_copper_mode_rows"),
        F.lit(medians.get("clean_lead")).cast("double").alias("clean_lead_median"),
        F.lit(medians.get("clean_copper")).cast("double").alias("clean_copper_median"),
    ]


def _ems_statistics(medians: dict) -> list[Column]:
    """The median's buffer holds at most one entry per five-digit zip."""
    distinct = [F.count_if(F.col("column_name") == c).cast("bigint").alias(f"distinct_{c}s") for c in ("zip", "borough", "call_type")]
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY CASE WHEN column_name = 'zip' THEN n END)")
    return [*distinct, F.avg(_of("zip")).alias("mean_per_zip"), median.cast("bigint").alias("median_per_zip"), *_mode("zip", "string", "busiest_zip", "busiest_zip_rows")]


def _property_statistics(medians: dict) -> list[Column]:
    return [
        _rows("property_value").alias("value_rows"), _mean("property_value").alias("mean_value"),
        F.lit(medians.get("property_value")).cast("bigint").alias("median_value"),
        *_mode("property_value", "bigint", "mode_value", "mode_rows"),
    ]


def _profile(spark: SparkSession, pairs: DataFrame, *statistics) -> DataFrame:
    """One row of ``statistics`` over ``pairs`` (column_name, value)."""
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = write_table(counts, new_run_dir(spark, "value_counts"))
    # Property values are kept whole, as a double can't hold all of their digits.
    whole = _of("property_value", F.col("value").cast("bigint"))
    numbers = counts.filter(F.col("column_name").isin("clean_lead", "clean_copper", "property_value") & F.col("value").isNotNull())
    numbers = numbers.groupBy("column_name", F.struct(finite_number("value").alias("level"), whole.alias("whole")).alias("number")).agg(F.sum("n").alias("n"))
    medians = {c: x.level if x.whole is None else x.whole for c, x in counted_lower_medians(numbers).items()}
    return counts.agg(*[column for part in statistics for column in part(medians)])


# --- profiles ----------------------------------------------------------------------


def profile_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, raw means, raw text modes and clean medians of the levels.

    Means and modes use every raw row (excluded zips included); modes compare
    the text as stored.  Medians are exact lower medians over the cleaned rows.
    """
    tap = read_table(spark, data_dir, WATER)
    return _profile(spark, tap.select(F.inline(_water_values(tap))), _water_statistics)


def profile_ems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct zips, boroughs and call types, mean and lower-median rows
    per zip, and the busiest zip, over the rows ``clean_ems_calls`` keeps."""
    ems = read_table(spark, data_dir, EMS)
    return _profile(spark, ems.select(F.inline(_ems_values(ems))), _ems_statistics)


def profile_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, exact lower median and mode of the valid property values."""
    notices = read_table(spark, data_dir, PROPERTY)
    return _profile(spark, notices.select(F.inline(_property_values(notices))), _property_statistics)


def profiles_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profiles of all three feeds side by side in one row, straight from
    the raw lines of their CSV files, which are read once.

    Fields are bound by position and quotes are not special, so lines with
    quoted commas are profiled as the positional readers see them.
    """
    fields = {
        "lead_text": {"water": WATER_FIELDS["lead"]}, "copper_text": {"water": WATER_FIELDS["copper"]},
        "zip": {"water": WATER_FIELDS["zip"], "ems": EMS_FIELDS["zip"]}, "borough": {"ems": EMS_FIELDS["borough"]},
        "initial_call_type": {"ems": EMS_FIELDS["call_type"]}, "market_value": {"property": PROPERTY_FIELDS["value_text"]},
    }
    at = lambda places: F.coalesce(*[F.when(F.col("feed") == feed, F.get(F.col("fields"), i)) for feed, i in places.items()])
    lines = split_lines(read_table(spark, data_dir, FEED_LINES))
    rows = lines.select("feed", "n_fields", *[at(places).alias(name) for name, places in fields.items()])
    values = (
        F.when(F.col("feed") == "water", _water_values(rows)).when(F.col("feed") == "ems", _ems_values(rows))
        .when(F.col("feed") == "property", _property_values(rows, width=F.col("n_fields") >= PROPERTY_MIN_FIELDS))
    )
    return _profile(spark, rows.select(F.inline(values)), _water_statistics, _ems_statistics, _property_statistics)


# --- water -------------------------------------------------------------------


def water_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency table of the raw borough, zip, lead and copper texts."""
    tap = read_table(spark, data_dir, WATER)
    return value_counts(tap, ["borough", "zip", "lead_text", "copper_text"])


def water_totals_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead and copper totals and sample count per raw zip text, over rows
    whose two levels read as numbers; zips are neither checked nor
    excluded."""
    tap = read_table(spark, data_dir, WATER)
    lead, copper = finite_number("lead_text"), finite_number("copper_text")
    return (
        tap.filter(lead.isNotNull() & copper.isNotNull())
        .groupBy("zip")
        .agg(F.sum(lead).alias("lead_total"), F.sum(copper).alias("copper_total"), F.count(F.lit(1)).alias("samples"))
    )


# --- ems ---------------------------------------------------------------------


def ems_median_incidents_approx(spark: SparkSession, data_dir: str, relative_error: float = 0.25) -> DataFrame:
    """Number of zips and a sketch median of rows per zip, within the given
    relative rank error (0.25 by default), over ``clean_ems_calls`` rows.
    There are at most 100,000 zips, so the sketch is always far finer."""
    accuracy = max(10_000, math.ceil(1.0 / relative_error))
    calls = clean.clean_ems_calls(read_table(spark, data_dir, EMS))
    per_zip = count_by_keys(calls, ["zip"], "n")
    return per_zip.agg(
        F.count(F.lit(1)).alias("zips"),
        F.percentile_approx("n", 0.5, accuracy).cast("bigint").alias("median_per_zip"),
    )


def ems_record_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncleaned records per zip text (null and invalid zips included) with
    the table total on every row; the total is a scalar subquery over the
    same grouped counts, whose shuffle Spark reuses."""
    ems = read_table(spark, data_dir, EMS)
    per_zip = count_by_keys(ems, ["zip"], "records")
    total = per_zip.agg(F.sum("records")).scalar()
    return per_zip.withColumn("total_records", total.cast("bigint"))


def ems_column_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency table of the raw borough, zip and initial call type."""
    ems = read_table(spark, data_dir, EMS)
    return value_counts(ems, ["borough", "zip", "initial_call_type"])


def ems_top_zips(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` zips with the most cleaned dispatch rows, ties to the
    smaller zip text."""
    per_zip = count_by_keys(clean.clean_ems(read_table(spark, data_dir, EMS)), ["zip"], "incidents")
    return top_k(per_zip, [F.col("incidents").desc(), F.col("zip").asc()], k).select("position", "zip", "incidents")


def ems_call_type_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per area and initial call type, with the type's share of the
    area's rows.  The share's denominator is a window over the already
    aggregated (area, call type) table, bounded by the call types of one
    area."""
    rows = clean.clean_ems(read_table(spark, data_dir, EMS), extra=("initial_call_type",))
    counted = count_by_keys(rows.withColumnRenamed("initial_call_type", "call_type"), ["zip", "borough", "call_type"], "incidents")
    area_total = F.sum("incidents").over(Window.partitionBy("zip", "borough"))
    return counted.withColumn("share", F.col("incidents") / area_total)


def ems_incidents_by_area_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area: dispatch rows and distinct incident ids among them."""
    rows = clean.clean_ems(read_table(spark, data_dir, EMS), extra=("incident_id",))
    return rows.groupBy("zip", "borough").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("incident_id").alias("incidents")
    )


def ems_response_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area over the rows ``clean_ems`` keeps: dispatch records, those
    with a response time, and the mean, lower median and 90th percentile of
    the response seconds (discrete: the value at position ceil(p * n) in
    ascending order).  A service-quality view beside the plain count.

    Response times are whole seconds with a bounded range, so each area's
    percentile buffer holds at most one entry per distinct duration, and a
    hot area is reduced per task before its one shuffle.
    """
    rows = clean.clean_ems(read_table(spark, data_dir, EMS), extra=("response_seconds",))
    return rows.groupBy("zip", "borough").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("response_seconds").alias("timed"),
        F.avg("response_seconds").alias("mean_response"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY response_seconds)").cast("bigint").alias("median_response"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY response_seconds)").cast("bigint").alias("p90_response"),
    )


# --- property ----------------------------------------------------------------


def _valid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.valid_property_values(read_table(spark, data_dir, PROPERTY))


def property_median_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Exact count and a sketch median of the valid property values, rank
    error at most ceil(n / accuracy)."""
    values = _valid_values(spark, data_dir)
    return values.agg(
        F.count(F.lit(1)).alias("value_rows"),
        F.percentile_approx("value", 0.5, accuracy).cast("bigint").alias("median_value"),
    )


def property_mean_by_zip_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean value per zip over distinct (zip, upper-cased borough, value)
    combinations; one value under two boroughs of a zip counts twice."""
    values = _valid_values(spark, data_dir).select("zip", upper_text("borough").alias("borough"), "value")
    combos = values.distinct()
    return combos.groupBy("zip").agg(F.avg("value").alias("mean_value"), F.count(F.lit(1)).alias("combinations"))


def property_mean_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean valid value per upper-cased borough (no alias; null is one)."""
    values = _valid_values(spark, data_dir)
    return values.groupBy(upper_text("borough").alias("borough")).agg(
        F.avg("value").alias("mean_value"), F.count(F.lit(1)).alias("value_rows")
    )


# --- all feeds -----------------------------------------------------------------


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls, empty texts and exact distinct values of every column of
    the three raw feeds."""
    parts = [column_profile(read_table(spark, data_dir, name), name) for name in (WATER, EMS, PROPERTY)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
