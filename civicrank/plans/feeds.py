"""Jobs over the raw CSV feed lines: ingest, header report, rejects,
search, and the whole ranking job from raw files to a CSV folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicrank.functions.text import finite_number
from civicrank.operators import clean
from civicrank.operators.score import AREA_KEYS, join_indicators
from civicrank.plans.areas import ems_area_counts, property_area_means, rank_areas, water_area_means
from civicrank.sources import feeds
from civicrank.sources.sinks import publish_table, require_absent, write_csv, write_table
from civicrank.sources.tables import FEED_LINES, read_table
from civicrank.sources.workspace import new_run_dir

# The spot checks for a zip: (feed, text searched anywhere in a line).
SPOT_CHECKS = (("water", "11209"), ("ems", "10003"))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED_LINES)


def _ingest(spark: SparkSession, read: DataFrame, columns: list[str], name: str, out_dir: str | None) -> DataFrame:
    """Publish the accepted rows (``rows``) and the quarantine of rejected
    lines (``quarantine``) under ``out_dir``; return the accepted rows.

    The read lines are staged once, so both tables come from one pass over
    the lines; only rejected lines keep their text.  Each run publishes new versions, so a rerun after a stop
    replaces the rows readers see instead of adding to them.
    """
    out = out_dir or new_run_dir(spark, name)
    text = F.when(F.col("reject").isNotNull(), F.col("text")).alias("text")
    staged = publish_table(read.select(*columns, text, "reject"), f"{out}/_read")
    publish_table(
        staged.filter(F.col("reject").isNotNull()).select(
            "file_name", "line_no", F.lit(name).alias("job"), F.col("text").alias("line"), F.col("reject").alias("reason")
        ),
        f"{out}/quarantine",
    )
    return publish_table(staged.filter(F.col("reject").isNull()).select(*columns), f"{out}/rows")


WATER_COLUMNS = ["file_name", "line_no", "zip", "borough", "lead_level", "copper_level"]
EMS_COLUMNS = ["file_name", "line_no", "call_type", "borough", "zip"]
PROPERTY_COLUMNS = ["file_name", "line_no", "n_fields", "value_text", "borough", "zip"]


def ingest_water_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed water rows by field position; short lines and unreadable
    levels are quarantined with their reason."""
    return _ingest(spark, feeds.read_water_lines(_lines(spark, data_dir)), WATER_COLUMNS, "ingest_water_feed", out_dir)


def ingest_ems_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dispatch rows (call type, borough, zip) by field position; lines
    without field 21 are quarantined."""
    return _ingest(spark, feeds.read_ems_lines(_lines(spark, data_dir)), EMS_COLUMNS, "ingest_ems_feed", out_dir)


def ingest_property_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Property rows with field count, value text, borough and zip; nothing
    is rejected here, the width rule belongs to cleaning."""
    return _ingest(spark, feeds.read_property_lines(_lines(spark, data_dir)), PROPERTY_COLUMNS, "ingest_property_feed", out_dir)


def read_positional_quoted(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Property rows parsed as real CSV records, so quoted commas no longer
    shift fields; lines with an unclosed quote are quarantined."""
    return _ingest(
        spark, feeds.read_property_lines_quoted(_lines(spark, data_dir)), PROPERTY_COLUMNS, "read_positional_quoted", out_dir
    )


def split_feed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-header line as its list of plain comma-separated fields."""
    return feeds.split_lines(_lines(spark, data_dir))


def feed_header_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: header text, total lines, header lines and data lines."""
    flagged = feeds.with_headers(_lines(spark, data_dir))
    return flagged.groupBy("file_name").agg(
        F.first("feed").alias("feed"),
        F.max("header").alias("header"),
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if("is_header").alias("header_lines"),
    ).withColumn("data_lines", F.col("total_lines") - F.col("header_lines"))


def feed_rejects_from_lines(lines: DataFrame) -> DataFrame:
    """Rejected water and dispatch lines: file, line, feed, text, reason."""
    return rejects_from_parsed(feeds.read_feed_lines(lines.filter(F.col("feed").isin("water", "ems"))))


def rejects_from_parsed(parsed: DataFrame) -> DataFrame:
    """The rejected lines of ``read_feed_lines`` output, with reason."""
    return parsed.filter(F.col("reject").isNotNull()).select(
        "file_name", "line_no", "feed", F.col("text").alias("line"), F.col("reject").alias("reason")
    )


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every water and dispatch line the ingest jobs reject, with reason."""
    return feed_rejects_from_lines(_lines(spark, data_dir))


def feed_line_search(spark: SparkSession, data_dir: str, feed: str, needle: str) -> DataFrame:
    """Data lines of one feed containing ``needle`` anywhere."""
    return feeds.search_lines(_lines(spark, data_dir), feed, needle)


def feed_spot_checks(spark: SparkSession, data_dir: str, checks=SPOT_CHECKS) -> DataFrame:
    """The zip spot checks: each (feed, needle) search, one table."""
    lines = _lines(spark, data_dir)
    out = None
    for feed, needle in checks:
        found = feeds.search_lines(lines, feed, needle)
        out = found if out is None else out.unionByName(found)
    return out


def feed_ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: total, header, accepted and rejected lines, so that
    total = header + accepted + rejected_short + rejected_level."""
    lines = _lines(spark, data_dir)
    flagged = feeds.with_headers(lines).withColumn("fields", feeds.plain_fields("text"))
    n = F.size("fields")
    lead = F.get(F.col("fields"), feeds.WATER_FIELDS["lead"])
    copper = F.get(F.col("fields"), feeds.WATER_FIELDS["copper"])
    short = (
        ((F.col("feed") == "water") & (n < feeds.WATER_MIN_FIELDS))
        | ((F.col("feed") == "ems") & (n < feeds.EMS_MIN_FIELDS))
    )
    bad_level = (F.col("feed") == "water") & ~short & (finite_number(lead).isNull() | finite_number(copper).isNull())
    status = (
        F.when(F.col("is_header"), "header").when(short, "short").when(bad_level, "level").otherwise("accepted")
    )
    s = flagged.select("file_name", "feed", status.alias("status"))
    return s.groupBy("file_name").agg(
        F.first("feed").alias("feed"),
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("status") == "header").alias("header_lines"),
        F.count_if(F.col("status") == "accepted").alias("accepted"),
        F.count_if(F.col("status") == "short").alias("rejected_short"),
        F.count_if(F.col("status") == "level").alias("rejected_level"),
    )


def ranking_from_parsed(parsed: DataFrame, work_dir: str) -> DataFrame:
    """Area ranking from ``read_feed_lines`` output: accepted lines get the
    cleaning rules of the stored feeds (the property width rule becomes
    ``n_fields >= 32``), then the usual aggregation, join and scoring."""
    accepted = parsed.filter(F.col("reject").isNull())
    water = accepted.filter((F.col("feed") == "water") & clean.water_zip_ok("zip")).select(
        "zip", clean.harmonized_borough("water").alias("borough"), "lead_level", "copper_level"
    )
    ems = clean.clean_ems(accepted.filter(F.col("feed") == "ems"))
    prop = accepted.filter(F.col("feed") == "property").withColumnRenamed("value_text", "market_value")
    prop = clean.clean_property(prop, width=F.col("n_fields") >= feeds.PROPERTY_MIN_FIELDS)
    joined = join_indicators(property_area_means(prop), water_area_means(water), ems_area_counts(ems))
    indicators = write_table(joined, f"{work_dir}/area_indicators")
    return rank_areas(indicators)


def area_ranking_from_files(spark: SparkSession, data_dir: str, output_path: str | None = None,
                            mode: str = "error") -> DataFrame:
    """The whole ranking job from the stored raw feed lines to a CSV folder.

    Reads the three feeds' lines, quarantines rejected lines, cleans,
    aggregates, joins, scores and writes the ranking as CSV with the header
    ``zip,borough,score`` in ranking order.  The CSV folder appears whole or
    not at all; it must not exist unless ``mode="overwrite"``.  Returns the
    ranking read back from the written CSV.
    """
    return ranking_job(spark, _lines(spark, data_dir), "area_ranking_from_files", output_path, mode)


def csv_lines(spark: SparkSession, water_paths, ems_paths, property_paths) -> DataFrame:
    """The numbered lines of all three feeds' CSV files."""
    return (
        feeds.read_feed_files(spark, water_paths, "water")
        .unionByName(feeds.read_feed_files(spark, ems_paths, "ems"))
        .unionByName(feeds.read_feed_files(spark, property_paths, "property"))
    )


def feed_lines_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of the CSV files in the folders ``water``, ``ems`` and
    ``property`` of ``data_dir``.  Written as ``feed_lines.parquet``, they are
    what all jobs on raw lines read."""
    return csv_lines(spark, *[f"{data_dir}/{feed}" for feed in ("water", "ems", "property")])


def area_ranking_from_csv(spark: SparkSession, water_paths, ems_paths, property_paths,
                          output_path: str | None = None, mode: str = "error") -> DataFrame:
    """The whole ranking job from the feeds' CSV text files themselves.

    Each argument is a path, glob or list of them for one feed's files.  The
    files are read into numbered lines (``read_feed_files``) and then go
    through the same job as ``area_ranking_from_files``.
    """
    lines = csv_lines(spark, water_paths, ems_paths, property_paths)
    return ranking_job(spark, lines, "area_ranking_from_csv", output_path, mode)


def ranking_job(spark: SparkSession, lines: DataFrame, name: str, output_path: str | None = None,
                mode: str = "error") -> DataFrame:
    """Parse, quarantine, rank and write as CSV, from a lines table
    (file_name, line_no, feed, line); see ``area_ranking_from_files``."""
    if output_path and mode != "overwrite":
        require_absent(spark, output_path)
    work = new_run_dir(spark, name)
    # The lines are parsed once; the quarantine and the ranking read that.
    # Only rejected lines keep their text.
    parsed = write_table(
        feeds.read_feed_lines(lines).select(
            "file_name", "line_no", "feed", F.when(F.col("reject").isNotNull(), F.col("text")).alias("text"), "n_fields", "zip", "borough", "value_text",
            "lead_level", "copper_level", "reject",
        ),
        f"{work}/parsed",
    )
    write_table(rejects_from_parsed(parsed), f"{work}/quarantine")
    ranking = ranking_from_parsed(parsed, work)
    target = output_path or f"{work}/ranking.csv"
    # One part file, so the folder reads as one CSV with one header line.
    # Every ranked area has a dispatch zip of five digits under one of five
    # boroughs, so the ranking is small by construction.
    in_order = ranking.coalesce(1).sortWithinPartitions(F.col("score").desc_nulls_last(), *AREA_KEYS)
    write_csv(in_order, target, mode=mode)
    return (
        spark.read.option("header", True).schema("zip string, borough string, score double").csv(target)
        .orderBy(F.col("score").desc_nulls_last(), *AREA_KEYS)
    )


__all__ = [
    "ingest_water_feed", "ingest_ems_feed", "ingest_property_feed", "read_positional_quoted",
    "split_feed_fields", "feed_header_removal", "feed_rejects", "feed_line_search", "feed_spot_checks",
    "feed_ingest_summary", "area_ranking_from_files", "area_ranking_from_csv", "csv_lines", "feed_lines_from_csv", "ranking_job", "ranking_from_parsed",
]
