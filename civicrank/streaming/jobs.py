"""Streaming versions of the area jobs.

Sources are the stored tables read as file streams in stored order
(``maxFilesPerTrigger`` bounds a micro-batch); new files landing in the
same folder are picked up on the next run.  Aggregation state lives in
Spark's checkpointed state store, so a restart continues without losing or
double-counting rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicrank.functions.text import strip_trailing_cr
from civicrank.functions.times import utc_micros
from civicrank.operators import clean
from civicrank.operators.incidents import INCIDENT_COLUMNS, collapse_incidents
from civicrank.operators.score import AREA_KEYS, join_indicators
from civicrank.plans.areas import rank_areas
from civicrank.sources import feeds
from civicrank.sources.sinks import batch_output, latest_version_before, path_exists, publish_table, read_latest, replace_table, write_batch, write_table
from civicrank.sources.tables import EMS, FEED_LINES, PROPERTY, WATER, read_table_stream
from civicrank.sources.workspace import new_run_dir
from civicrank.streaming.common import held, run_available

AREA_INCIDENTS_SCHEMA = "zip string, borough string, records bigint, incidents bigint"
EMS_COUNT_SCHEMA = "zip string, borough string, ems_count bigint"
WATER_SUMS_SCHEMA = "zip string, borough string, lead_sum double, copper_sum double, samples bigint"
WATER_QUARANTINE_SCHEMA = (
    "kit_id string, zip string, borough string, lead_text string, copper_text string, reason string"
)
RANKING_SCHEMA = "zip string, borough string, score double"
HOURLY_SCHEMA = "borough string, hour_start timestamp, incidents bigint"
LATE_SCHEMA = "zip string, borough string, incident_id bigint, incident_at timestamp_ntz, loaded_at timestamp_ntz"


def _source(spark, data_dir, name, source=None, max_files_per_trigger=None) -> DataFrame:
    """The stream to read: the stored table itself, or a given stream."""
    if source is not None:
        return source
    return read_table_stream(spark, data_dir, name, max_files_per_trigger)


# --- per-area dispatch counts ---------------------------------------------------


def ems_area_counts_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           source: DataFrame | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-area dispatch counts kept current over the dispatch stream.

    A streaming ``groupBy(zip, borough).count()`` in complete mode: after
    each micro-batch the whole (area-sized) count table is published as a
    new version named by the batch id.  Returns the latest version.
    """
    out = out_dir or new_run_dir(spark, "ems_area_counts_stream")
    rows = clean.clean_ems(_source(spark, data_dir, EMS, source, max_files_per_trigger))
    counts = rows.groupBy(*AREA_KEYS).agg(F.count(F.lit(1)).alias("ems_count"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_table(batch, f"{out}/counts", version=f"{batch_id:012d}")

    run_available(counts.writeStream.outputMode("complete").foreachBatch(publish), f"{out}/checkpoint")
    return read_latest(spark, f"{out}/counts", EMS_COUNT_SCHEMA)


# --- per-area water means ----------------------------------------------------------


def water_area_means_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            source: DataFrame | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-area mean lead and copper kept current over the water stream.

    One query, one read of each micro-batch: rows with unreadable levels go
    to that batch's folder under ``quarantine``; the clean rows are summed
    per area and added to the previous version of the published per-area
    sums (``sums``, one row per area), which is the job's only state.  A
    replayed batch rebuilds its version from the one before it.  Returns
    the means of the newest version.
    """
    out = out_dir or new_run_dir(spark, "water_area_means_stream")
    tap = _source(spark, data_dir, WATER, source, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        with held(batch) as batch:
            merge_held(batch, batch_id)

    def merge_held(batch: DataFrame, batch_id: int) -> None:
        version = f"{batch_id:012d}"
        write_batch(clean.water_level_quarantine(batch), f"{out}/quarantine", batch_id)
        counted = clean.clean_water(batch).groupBy(*AREA_KEYS).agg(
            F.sum("lead_level").alias("lead_sum"), F.sum("copper_level").alias("copper_sum"),
            F.count(F.lit(1)).alias("samples"),
        )
        prev = latest_version_before(spark, f"{out}/sums", version)
        previous = spark.read.parquet(prev) if prev else spark.createDataFrame([], WATER_SUMS_SCHEMA)
        merged = previous.unionByName(counted).groupBy(*AREA_KEYS).agg(
            F.sum("lead_sum").alias("lead_sum"), F.sum("copper_sum").alias("copper_sum"),
            F.sum("samples").cast("bigint").alias("samples"),
        )
        publish_table(merged, f"{out}/sums", version=version)

    run_available(tap.writeStream.foreachBatch(merge), f"{out}/checkpoint")
    sums = read_latest(spark, f"{out}/sums", WATER_SUMS_SCHEMA)
    return sums.select(
        *AREA_KEYS,
        (F.col("lead_sum") / F.col("samples")).alias("lead_avg"),
        (F.col("copper_sum") / F.col("samples")).alias("copper_avg"),
        "samples",
    )


def quarantined_water_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows ``water_area_means_stream`` quarantined, each once."""
    return batch_output(spark, f"{out_dir}/quarantine", WATER_QUARANTINE_SCHEMA)


# --- hourly counts with late data -----------------------------------------------------


def ems_hourly_counts_stream(spark: SparkSession, data_dir: str, lateness_hours: float = 48,
                             out_dir: str | None = None, source: DataFrame | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly dispatch counts per borough by incident time.

    A row is late when it was loaded more than ``lateness_hours`` after its
    incident time.  Each micro-batch writes its late rows to the ``late``
    output and counts its on-time rows per (borough, hour); those counts
    are added to the previous version of the published table (``hours``),
    whose size is boroughs times hours, not rows.  Every on-time row counts
    whatever order it arrives in, and the table is the only state, so a
    replayed batch rebuilds its version from the one before it.

    An hour closes once any row, late or not, was loaded ``lateness_hours``
    after the hour's end or later.  Each batch emits to ``closed`` the hours
    that it closes, and closed hours that it added rows to once more with
    their corrected count.  Returns the published table.
    """
    out = out_dir or new_run_dir(spark, "ems_hourly_counts_stream")
    raw = _source(spark, data_dir, EMS, source, max_files_per_trigger)
    lateness_micros = int(lateness_hours * 3600 * 1_000_000)
    hour_micros = 3600 * 1_000_000

    def merge(batch: DataFrame, batch_id: int) -> None:
        with held(batch.select("zip", "borough", "incident_id", "incident_at", "loaded_at")) as batch:
            merge_held(batch, batch_id)

    def merge_held(batch: DataFrame, batch_id: int) -> None:
        version = f"{batch_id:012d}"
        incident, loaded = utc_micros(batch, "incident_at"), utc_micros(batch, "loaded_at")
        late = (loaded - incident) > F.lit(lateness_micros)
        hour = F.timestamp_micros(incident - F.pmod(incident, F.lit(hour_micros)))
        seen = batch.agg(F.max(loaded)).first()[0]
        rows = clean.clean_ems(batch, extra=("incident_id", "incident_at", "loaded_at"))
        write_batch(rows.filter(late), f"{out}/late", batch_id)
        counted = rows.filter(~late).groupBy("borough", hour.alias("hour_start")).agg(F.count(F.lit(1)).alias("incidents"))

        prev_hours = latest_version_before(spark, f"{out}/hours", version)
        prev_mark = latest_version_before(spark, f"{out}/progress", version)
        previous = spark.read.parquet(prev_hours) if prev_hours else spark.createDataFrame([], HOURLY_SCHEMA)
        before = spark.read.parquet(prev_mark).first()[0] if prev_mark else None
        mark = max((x for x in (before, seen) if x is not None), default=None)
        merged = previous.withColumn("added", F.lit(False)).unionByName(counted.withColumn("added", F.lit(True)))
        merged = merged.groupBy("borough", "hour_start").agg(F.sum("incidents").cast("bigint").alias("incidents"), F.max("added").alias("added"))
        if mark is not None:
            closes_at = F.unix_micros("hour_start") + F.lit(hour_micros + lateness_micros)
            news = F.col("added") | (closes_at > F.lit(before)) if before is not None else F.lit(True)
            write_batch(merged.filter((closes_at <= F.lit(mark)) & news).drop("added"), f"{out}/closed", batch_id)
        publish_table(merged.drop("added"), f"{out}/hours", version=version)
        publish_table(spark.createDataFrame([(mark,)], "loaded_micros bigint"), f"{out}/progress", version=version)

    run_available(raw.writeStream.foreachBatch(merge), f"{out}/checkpoint")
    return read_latest(spark, f"{out}/hours", HOURLY_SCHEMA)


def late_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows ``ems_hourly_counts_stream`` set aside as late, each once."""
    return batch_output(spark, f"{out_dir}/late", LATE_SCHEMA)


def closed_hours(spark: SparkSession, out_dir: str) -> DataFrame:
    """Hours ``ems_hourly_counts_stream`` has emitted on closing, and again
    with each correction; the last count of an hour is the highest."""
    return batch_output(spark, f"{out_dir}/closed", HOURLY_SCHEMA)


# --- latest version of each incident -------------------------------------------------------

INCIDENT_SCHEMA = (
    "incident_id bigint, incident_at timestamp_ntz, initial_call_type string, final_call_type string, "
    "closed_at timestamp_ntz, disposition_code int, borough string, zip string, loaded_at timestamp_ntz, versions bigint"
)


def current_incidents(spark: SparkSession, table_dir: str) -> DataFrame:
    """The incident table: the incidents of all merged batches, collapsed."""
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], INCIDENT_SCHEMA)
    return collapse_incidents(spark.read.parquet(table_dir).drop("batch"))


def merge_incident_batch(spark: SparkSession, table_dir: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """Merge one batch of dispatch rows into the incident table.

    The table is partitioned by batch.  A merge collapses the batch's own
    incidents and writes them as its partition, so it costs what the batch
    does however large the table is; a replayed batch replaces its
    partition.  Readers collapse the versions that different batches brought.
    """
    replace_table(collapse_incidents(batch.select(*INCIDENT_COLUMNS)), f"{table_dir}/batch={batch_id}")
    return current_incidents(spark, table_dir)


def ems_incident_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        source: DataFrame | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a table with the latest version of each incident, merging every
    micro-batch of the dispatch stream by incident_id."""
    out = out_dir or new_run_dir(spark, "ems_incident_upsert")
    stream = _source(spark, data_dir, EMS, source, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_incident_batch(spark, f"{out}/incidents", batch, batch_id)

    run_available(stream.writeStream.foreachBatch(merge), f"{out}/checkpoint")
    return current_incidents(spark, f"{out}/incidents")


# --- distinct incidents per area ---------------------------------------------------------------


def ems_area_incidents_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              source: DataFrame | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Dispatch records and distinct incidents per area, kept current over the
    dispatch stream.

    The stream counts every row as a record, and once more, after dropping
    repeated (area, incident) keys, as an incident.  Those keys stay in the
    state store without a time limit, spread by incident, so a resend never
    counts again however late it comes and a busy area loads no single task.
    After each micro-batch the area table is published as a new version.
    """
    out = out_dir or new_run_dir(spark, "ems_area_incidents_stream")
    rows = clean.clean_ems(_source(spark, data_dir, EMS, source, max_files_per_trigger), extra=("incident_id",))
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    records = rows.select(*AREA_KEYS, one.alias("records"), none.alias("incidents"))
    incidents = rows.dropDuplicates([*AREA_KEYS, "incident_id"]).select(*AREA_KEYS, none.alias("records"), one.alias("incidents"))
    counts = records.unionByName(incidents).groupBy(*AREA_KEYS).agg(F.sum("records").alias("records"), F.sum("incidents").alias("incidents"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_table(batch, f"{out}/counts", version=f"{batch_id:012d}")

    run_available(counts.writeStream.outputMode("complete").foreachBatch(publish), f"{out}/checkpoint")
    return read_latest(spark, f"{out}/counts", AREA_INCIDENTS_SCHEMA)


# --- live ranking over all three feeds ---------------------------------------------------------


def area_ranking_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        sources: dict[str, DataFrame] | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The area ranking kept current while the three feeds stream in.

    The cleaned rows of the three streams are mapped to one shape (source,
    zip, borough, two measures), unioned, and summed per (source, area) in
    the state store.  After each micro-batch the complete per-area sums are
    turned into indicators, joined, re-scaled with bounds refitted over the
    areas joined at that moment, and published as a whole.
    """
    out = out_dir or new_run_dir(spark, "area_ranking_stream")
    sources = sources or {}
    water = clean.clean_water(_source(spark, data_dir, WATER, sources.get("water"), max_files_per_trigger))
    ems = clean.clean_ems(_source(spark, data_dir, EMS, sources.get("ems"), max_files_per_trigger))
    prop = clean.clean_property(_source(spark, data_dir, PROPERTY, sources.get("property"), max_files_per_trigger))

    def shaped(df: DataFrame, source: str, a, b) -> DataFrame:
        return df.select(
            F.lit(source).alias("source"), *AREA_KEYS,
            F.col(a).cast("double").alias("a") if a else F.lit(0.0).alias("a"),
            F.col(b).cast("double").alias("b") if b else F.lit(0.0).alias("b"),
        )

    unioned = (
        shaped(water, "water", "lead_level", "copper_level")
        .unionByName(shaped(ems, "ems", None, None))
        .unionByName(shaped(prop, "property", "property_value", None))
    )
    sums = unioned.groupBy("source", *AREA_KEYS).agg(
        F.sum("a").alias("sum_a"), F.sum("b").alias("sum_b"), F.count(F.lit(1)).alias("n")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        state = write_table(batch, f"{out}/sums/batch={batch_id:012d}-{_run_tag()}")
        ranking = rank_areas(_indicators_from_sums(state, f"{out}/indicators/batch={batch_id:012d}-{_run_tag()}"))
        publish_table(ranking, f"{out}/ranking", version=f"{batch_id:012d}")

    run_available(sums.writeStream.outputMode("complete").foreachBatch(publish), f"{out}/checkpoint")
    return read_latest(spark, f"{out}/ranking", RANKING_SCHEMA).orderBy(
        F.col("score").desc_nulls_last(), *AREA_KEYS
    )


def _run_tag() -> str:
    return uuid.uuid4().hex[:8]


def _indicators_from_sums(sums: DataFrame, path: str) -> DataFrame:
    """Joined indicator table from per-(source, area) sums, written once."""
    def part(source: str) -> DataFrame:
        return sums.filter(F.col("source") == source)

    water = part("water").select(
        *AREA_KEYS, (F.col("sum_a") / F.col("n")).alias("lead_avg"), (F.col("sum_b") / F.col("n")).alias("copper_avg")
    )
    ems = part("ems").select(*AREA_KEYS, F.col("n").alias("ems_count"))
    prop = part("property").filter(
        F.col("zip").isNotNull() & (F.col("zip") != "") & F.col("borough").isNotNull() & (F.col("borough") != "")
    ).select(*AREA_KEYS, (F.col("sum_a") / F.col("n")).alias("property_avg"))
    return write_table(join_indicators(prop, water, ems), path)


# --- continuous ingest of dispatch CSV files ----------------------------------------------------

HEADER_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("header", T.StringType())])
EMS_INGEST_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("call_type", T.StringType()),
    T.StructField("borough", T.StringType()),
    T.StructField("zip", T.StringType()),
])


def ems_feed_ingest_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           source: DataFrame | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest dispatch feed lines continuously, exactly once.

    Each micro-batch's lines are read as ``ingest_ems_feed`` reads them:
    header lines (equal to line 1 of their file) are dropped, line 1 of
    every file seen so far being kept in a header table (one row per file)
    that each batch publishes anew from the version before it; accepted rows are written to a
    folder of that batch under ``rows`` and short lines to one under
    ``quarantine``.  A replayed batch writes a newer attempt of the same
    batch, which replaces the older one when read, and the checkpoint
    records which input files were consumed, so every line lands once.
    """
    out = out_dir or new_run_dir(spark, "ems_feed_ingest_stream")
    lines = _source(spark, data_dir, FEED_LINES, source, max_files_per_trigger)
    ems_lines = lines.filter(F.col("feed") == "ems")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        version = f"{batch_id:012d}"
        batch = batch.withColumn("text", strip_trailing_cr(F.col("line")))
        prev = latest_version_before(spark, f"{out}/headers", version)
        earlier = spark.read.parquet(prev) if prev else spark.createDataFrame([], HEADER_SCHEMA)
        own = batch.filter(F.col("line_no") == 1).select("file_name", F.col("text").alias("header"))
        headers = publish_table(
            earlier.unionByName(own).groupBy("file_name").agg(F.max("header").alias("header")),
            f"{out}/headers", version=version,
        )
        flagged = feeds.attach_headers(batch, headers)
        fields = feeds.plain_fields("text")
        read = flagged.filter(~F.col("is_header")).select(
            "file_name", "line_no", "text", F.size(fields).alias("n"),
            F.get(fields, feeds.EMS_FIELDS["call_type"]).alias("call_type"),
            F.get(fields, feeds.EMS_FIELDS["borough"]).alias("borough"),
            F.get(fields, feeds.EMS_FIELDS["zip"]).alias("zip"),
        )
        staged = write_table(read, f"{out}/_staged/batch={batch_id}-{_run_tag()}")
        write_batch(staged.filter(F.col("n") >= feeds.EMS_MIN_FIELDS).select(*EMS_INGEST_SCHEMA.names), f"{out}/rows", batch_id)
        write_batch(
            staged.filter(F.col("n") < feeds.EMS_MIN_FIELDS).select(
                "file_name", "line_no", F.col("text").alias("line"), F.lit("short").alias("reason")
            ),
            f"{out}/quarantine", batch_id,
        )

    run_available(ems_lines.writeStream.foreachBatch(ingest), f"{out}/checkpoint")
    return batch_output(spark, f"{out}/rows", EMS_INGEST_SCHEMA)


__all__ = [
    "ems_area_counts_stream", "water_area_means_stream", "quarantined_water_rows", "ems_hourly_counts_stream",
    "closed_hours", "late_rows", "ems_incident_upsert", "merge_incident_batch", "ems_area_incidents_stream", "area_ranking_stream",
    "ems_feed_ingest_stream",
]
