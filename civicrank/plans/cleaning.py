"""Cleaning jobs, reject lists, the cleaning report and borough mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicrank.functions.text import BOROUGHS
from civicrank.operators import clean
from civicrank.sources.sinks import publish_table
from civicrank.sources.tables import EMS, PROPERTY, WATER, read_table
from civicrank.sources.workspace import new_run_dir


def clean_water(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed water rows from valid, non-excluded zips; see
    ``operators.clean.clean_water``.

    Rows whose lead or copper text does not read as a number are first
    published to their own quarantine table (under ``quarantine_dir``, else
    a fresh folder of the shared work area), so they are kept for repair
    instead of vanishing or failing the job.
    """
    tap = read_table(spark, data_dir, WATER)
    publish_table(clean.water_level_quarantine(tap), quarantine_dir or new_run_dir(spark, "clean_water_quarantine"))
    return clean.clean_water(tap)


def clean_ems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join-ready dispatch rows (zip, borough)."""
    return clean.clean_ems(read_table(spark, data_dir, EMS))


def clean_ems_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatch rows with zip, upper-cased borough and call type."""
    return clean.clean_ems_calls(read_table(spark, data_dir, EMS))


def clean_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete notices with a plain value other than 0 and 2."""
    return clean.clean_property(read_table(spark, data_dir, PROPERTY))


def water_level_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the water rows with unreadable levels to their own table and
    return it, so they can be fixed instead of failing the job."""
    rows = clean.water_level_quarantine(read_table(spark, data_dir, WATER))
    return publish_table(rows, out_dir or new_run_dir(spark, "water_level_quarantine"))


def ems_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the dispatch rows the cleaning drops, with the reason, to their
    own table and return it."""
    rows = clean.ems_rejects(read_table(spark, data_dir, EMS))
    return publish_table(rows, out_dir or new_run_dir(spark, "ems_rejects"))


def property_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the notices the cleaning drops, with the first failed rule, to
    their own table and return it."""
    rows = clean.property_rejects(read_table(spark, data_dir, PROPERTY))
    return publish_table(rows, out_dir or new_run_dir(spark, "property_rejects"))


def _rule_counts(df: DataFrame, source: str, keep, failures: dict) -> DataFrame:
    """One scan: input rows, kept rows and failures per rule, as
    (source, rule, rows) rows."""
    aggs = [F.count(F.lit(1)).alias("input"), F.count_if(keep).alias("kept")]
    aggs += [F.count_if(~ok).alias(name) for name, ok in failures.items()]
    one = df.agg(*aggs)
    rules = ["input", "kept", *failures]
    long = one.unpivot([], rules, "rule", "rows")
    return long.select(F.lit(source).alias("source"), "rule", F.col("rows").cast("bigint").alias("rows"))


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and rule: input rows, kept rows and rows failing each rule
    (whatever else they fail).  One aggregate scan per source."""
    w = clean.water_rules()
    water = _rule_counts(read_table(spark, data_dir, WATER), "water", w["zip"] & w["lead"] & w["copper"], w)
    e = clean.ems_rules()
    ems = _rule_counts(read_table(spark, data_dir, EMS), "ems", e["zip"] & e["borough"], e)
    p = clean.property_rules()
    prop = _rule_counts(read_table(spark, data_dir, PROPERTY), "property", p["width"] & p["digits"] & p["sentinel"], p)
    return water.unionByName(ems).unionByName(prop)


def borough_harmonization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw borough spelling per source, the common name it maps to, its
    row count and whether it can join.  Spellings are counted map-side before
    the one shuffle; the mapping runs on the small counted table."""
    def spellings(name: str, source: str) -> DataFrame:
        return read_table(spark, data_dir, name).select(F.lit(source).alias("source"), F.col("borough").alias("raw_borough"))

    counted = (
        spellings(WATER, "water").unionByName(spellings(EMS, "ems")).unionByName(spellings(PROPERTY, "property"))
        .groupBy("source", "raw_borough").agg(F.count(F.lit(1)).alias("rows"))
    )
    mapped = F.coalesce(
        *[F.when(F.col("source") == s, clean.harmonized_borough(s, "raw_borough")) for s in ("water", "ems", "property")]
    )
    return counted.select(
        "source", "raw_borough", mapped.alias("borough"), "rows",
        F.coalesce(mapped.isin(*BOROUGHS), F.lit(False)).alias("joinable"),
    )


__all__ = [
    "clean_water", "clean_ems", "clean_ems_calls", "clean_property", "water_level_quarantine",
    "ems_rejects", "property_rejects", "cleaning_report", "borough_harmonization",
]
