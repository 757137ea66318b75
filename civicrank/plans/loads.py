"""Loading the feeds' CSV files into the tables that all other jobs read.

One loader serves the three feeds; a ``FeedTable`` names a feed's columns in the
order of its fields, with their types, and those that must not be empty.  Every
line that is no header ends up as a row of the table or, with the reason, among
the rejects.  Both are written under one folder:

    <out_dir>/<table>.parquet      the rows, as every job on that table reads them
    <out_dir>/<table>_rejects      file_name, line_no, line, reason

so ``profile_ems(spark, out_dir)`` profiles what ``ems_dispatches_from_files``
has loaded.  A second run with the same ``out_dir`` replaces
both; the earlier ones are moved aside and kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicrank.functions.times import us_time, utc_now
from civicrank.sources.feeds import data_lines, quoted_fields
from civicrank.sources.sinks import replace_table
from civicrank.sources.tables import EMS, FEED_LINES, PROPERTY, WATER, read_table, table_path
from civicrank.sources.workspace import new_run_dir


@dataclass(frozen=True)
class FeedTable:
    """How the lines of one feed become rows of a table."""

    feed: str
    table: str
    columns: dict[str, str]
    """Type of each field in order: string, timestamp, int or bigint."""
    required: tuple[str, ...]
    stamped: str | None = None
    """A column for the time of loading, which the lines don't have."""


def _columns(names: str, **typed: str) -> dict[str, str]:
    return {name: typed.get(name, "string") for name in names.split()}


WATER_TABLE = FeedTable("water", WATER, _columns(
    "kit_id borough zip collected_at received_at lead_text copper_text", collected_at="timestamp", received_at="timestamp",
), ("kit_id",))

PROPERTY_TABLE = FeedTable("property", PROPERTY, _columns(
    """parcel_key boro_code block lot easement owner_name building_class tax_class lot_front lot_depth stories prior_value
    market_value assessed_value exempt_value notice_date house_number street_name unit land_area gross_sqft year_built
    units_residential units_total condo_number change_reason community_board council_district census_tract borough zip
    mail_flag""", notice_date="timestamp",
), ("parcel_key",))


_EMS_TIMES = "incident_at first_assigned_at first_activated_at first_on_scene_at to_hospital_at hospital_arrival_at closed_at"
EMS_TABLE = FeedTable("ems", EMS, _columns(
    """incident_id incident_at initial_call_type initial_severity final_call_type final_severity first_assigned_at
    valid_dispatch_flag dispatch_seconds first_activated_at first_on_scene_at valid_incident_flag response_seconds
    travel_seconds to_hospital_at hospital_arrival_at closed_at held_flag disposition_code borough dispatch_area zip
    precinct reopen_flag transfer_flag""",
    incident_id="bigint", dispatch_seconds="bigint", response_seconds="bigint", travel_seconds="bigint",
    initial_severity="int", final_severity="int", disposition_code="int", **dict.fromkeys(_EMS_TIMES.split(), "timestamp"),
), ("incident_id", "incident_at"), stamped="loaded_at")


def typed(text: Column, kind: str) -> Column:
    """A field's value; null when it is empty or can't be read."""
    if kind == "string":
        return text
    if kind == "timestamp":
        return us_time(text)
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(kind))


def parsed_lines(lines: DataFrame, target: FeedTable) -> DataFrame:
    """file_name, line_no, the typed columns of ``target``, and for rejected
    lines their text (``line``) and the first ``reason``: 'unclosed_quote',
    'short', or 'empty' or 'unreadable' with the column's name."""
    fields = data_lines(lines.filter(F.col("feed") == target.feed)).withColumn("fields", quoted_fields("text"))
    raw = {name: F.get(F.col("fields"), i) for i, name in enumerate(target.columns)}
    faults = [F.when(F.col("fields").isNull(), "unclosed_quote"), F.when(F.size("fields") < len(raw), "short")]
    faults += [F.when(raw[name] == "", f"empty {name}") for name in target.required]
    faults += [F.when((raw[name] != "") & typed(raw[name], kind).isNull(), f"unreadable {name}") for name, kind in target.columns.items() if kind != "string"]
    reason = F.coalesce(*faults)
    values = [typed(raw[name], kind).alias(name) for name, kind in target.columns.items()]
    read = fields.select("file_name", "line_no", *values, F.when(reason.isNotNull(), F.col("text")).alias("line"), reason.alias("reason"))
    return read.withColumn(target.stamped, utc_now()) if target.stamped else read


def load_feed(lines: DataFrame, target: FeedTable, out_dir: str) -> DataFrame:
    """Write the table and its rejects from raw ``lines`` (file_name, line_no,
    feed, line); return the table as written.  Each line is parsed once."""
    spark = lines.sparkSession
    parsed = parsed_lines(lines, target).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejects = parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
        replace_table(rejects, f"{out_dir}/{target.table}_rejects")
        rows = parsed.filter(F.col("reason").isNull()).drop("line", "reason")
        replace_table(rows, table_path(out_dir, target.table))
    finally:
        parsed.unpersist()
    return read_table(spark, out_dir, target.table)


def ems_dispatches_from_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The dispatch feed's lines as a full dispatch table."""
    return load_feed(read_table(spark, data_dir, FEED_LINES), EMS_TABLE, out_dir or new_run_dir(spark, "loaded_ems"))


def value_notices_from_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The property feed's lines as a full notice table."""
    return load_feed(read_table(spark, data_dir, FEED_LINES), PROPERTY_TABLE, out_dir or new_run_dir(spark, "loaded_property"))


def tap_samples_from_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The water feed's lines as a full test-kit table."""
    return load_feed(read_table(spark, data_dir, FEED_LINES), WATER_TABLE, out_dir or new_run_dir(spark, "loaded_water"))
