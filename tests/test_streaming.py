"""Streaming jobs: results after stops and restarts equal the batch jobs."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from civicrank.plans import areas, feeds, profiles, reference_sql as R
from civicrank.sources.tables import read_folder_stream
from civicrank.streaming import jobs
from civicrank.streaming import reference_sql as SR
from tests.helpers import duck_rows, rows_of, same_rows, diff


def _split_table(src: str, folder: str, parts: int) -> list[str]:
    """Cut a stored table into ``parts`` files in stored order; returns the
    file paths (not yet in the landing folder)."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(src)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), p)
        paths.append(p)
    return paths


def _land(paths, landing):
    os.makedirs(landing, exist_ok=True)
    for p in paths:
        os.link(p, os.path.join(landing, os.path.basename(p)))


def _stream(spark, landing, src):
    schema = spark.read.parquet(src).schema
    return read_folder_stream(spark, landing, schema, max_files_per_trigger=1)


def test_area_counts_survive_restart(spark, sf001, scratch):
    src = f"{sf001}/ems_dispatches.parquet"
    parts = _split_table(src, f"{scratch}/parts", 4)
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    _land(parts[:2], landing)
    first = jobs.ems_area_counts_stream(spark, sf001, out, source=_stream(spark, landing, src))
    assert first.agg({"ems_count": "sum"}).collect()[0][0] < areas.ems_by_area(spark, sf001).agg({"ems_count": "sum"}).collect()[0][0]
    _land(parts[2:], landing)
    final = jobs.ems_area_counts_stream(spark, sf001, out, source=_stream(spark, landing, src))
    assert same_rows(rows_of(final), rows_of(areas.ems_by_area(spark, sf001)))
    # A third run with nothing new changes nothing.
    again = jobs.ems_area_counts_stream(spark, sf001, out, source=_stream(spark, landing, src))
    assert same_rows(rows_of(again), rows_of(final))


def test_water_means_and_quarantine(spark, sf001, scratch):
    src = f"{sf001}/tap_samples.parquet"
    parts = _split_table(src, f"{scratch}/parts", 3)
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    _land(parts[:1], landing)
    jobs.water_area_means_stream(spark, sf001, out, source=_stream(spark, landing, src))
    _land(parts[1:], landing)
    final = jobs.water_area_means_stream(spark, sf001, out, source=_stream(spark, landing, src))
    got, want = rows_of(final), rows_of(areas.water_by_area(spark, sf001))
    assert same_rows(got, want), diff(got, want)
    quarantined = jobs.quarantined_water_rows(spark, out).count()
    assert quarantined == len(duck_rows(R.WATER_LEVEL_QUARANTINE, sf001))


def test_ranking_stream_equals_batch_ranking(spark, sf001, scratch):
    sources = {}
    all_parts = {}
    for key, name in (("water", "tap_samples"), ("ems", "ems_dispatches"), ("property", "value_notices")):
        src = f"{sf001}/{name}.parquet"
        all_parts[key] = (_split_table(src, f"{scratch}/parts_{key}", 2), src)
    out = f"{scratch}/out"
    for key, (parts, src) in all_parts.items():
        _land(parts[:1], f"{scratch}/landing_{key}")
    jobs.area_ranking_stream(spark, sf001, out, sources={
        k: _stream(spark, f"{scratch}/landing_{k}", src) for k, (_, src) in all_parts.items()
    })
    for key, (parts, src) in all_parts.items():
        _land(parts[1:], f"{scratch}/landing_{key}")
    final = jobs.area_ranking_stream(spark, sf001, out, sources={
        k: _stream(spark, f"{scratch}/landing_{k}", src) for k, (_, src) in all_parts.items()
    })
    assert rows_of(final) == rows_of(areas.area_ranking(spark, sf001))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hourly_counts_and_late_rows(spark, folder, scratch):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    src = f"{data_dir}/ems_dispatches.parquet"
    parts = _split_table(src, f"{scratch}/parts", 4)
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    _land(parts[:2], landing)
    jobs.ems_hourly_counts_stream(spark, data_dir, out_dir=out, source=_stream(spark, landing, src))
    _land(parts[2:], landing)
    got = rows_of(jobs.ems_hourly_counts_stream(spark, data_dir, out_dir=out, source=_stream(spark, landing, src)))
    want = duck_rows(SR.EMS_HOURLY_COUNTS, data_dir)
    assert same_rows(got, want), diff(got, want)
    late = jobs.late_rows(spark, out).count()
    clean_rows = len(duck_rows(R.CLEAN_EMS, data_dir))
    assert late == clean_rows - sum(r[2] for r in want)
    # The last emission of a closed hour has its final count.
    last = {}
    for borough, hour, incidents in rows_of(jobs.closed_hours(spark, out)):
        last[borough, hour] = max(incidents, last.get((borough, hour), 0))
    assert last and {(b, h, n) for (b, h), n in last.items()} <= set(want)


def test_closed_hours_are_corrected(spark, scratch):
    """Made-up rows out of load order: one on time for an hour that has closed,
    and a late one that closes an hour by itself."""
    types = "incident_id bigint, incident_at timestamp_ntz, zip string, borough string, loaded_at timestamp_ntz"
    at = lambda day, hour: dt.datetime(2022, 3, day, hour, 30)
    batches = [
        [(1, at(1, 5), "10451", "BRONX", at(1, 6)), (2, at(4, 5), "10451", "BRONX", at(4, 6))],
        [(3, at(1, 5), "10451", "BRONX", at(1, 7))],
        [(4, at(2, 5), "10451", "BRONX", at(9, 6))],
        [(5, at(2, 5), None, "BRONX", at(2, 6))],
    ]
    emitted, landing, out = [], f"{scratch}/landing", f"{scratch}/out"
    for rows in batches:
        spark.createDataFrame(rows, types).coalesce(1).write.mode("append").parquet(landing)
        hours = jobs.ems_hourly_counts_stream(spark, "", out_dir=out, source=read_folder_stream(spark, landing, types))
        emitted.append(sorted((h.day, n) for _, h, n in rows_of(jobs.closed_hours(spark, out))))
    assert emitted == [[(1, 1)], [(1, 1), (1, 2)], [(1, 1), (1, 2), (4, 1)], [(1, 1), (1, 2), (4, 1)]]
    assert sorted((h.day, n) for _, h, n in rows_of(hours)) == [(1, 2), (4, 1)]
    assert [r.incident_id for r in jobs.late_rows(spark, out).collect()] == [4]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distinct_incidents_after_every_batch(spark, folder, scratch):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    src = f"{data_dir}/ems_dispatches.parquet"
    parts = _split_table(src, f"{scratch}/parts", 3)
    landing, out = f"{scratch}/landing/ems_dispatches.parquet", f"{scratch}/out"
    # The first part comes again at the end, as resends of a later batch.
    parts.append(f"{scratch}/parts/resent.parquet")
    pq.write_table(pq.read_table(parts[0]), parts[-1])
    for part in parts:
        _land([part], landing)
        got = rows_of(jobs.ems_area_incidents_stream(spark, data_dir, out, source=_stream(spark, landing, src)))
        want = rows_of(profiles.ems_incidents_by_area_distinct(spark, f"{scratch}/landing"))
        assert same_rows(got, want), diff(got, want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_incident_merge_is_idempotent(spark, folder, scratch):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    ems = spark.read.parquet(f"{data_dir}/ems_dispatches.parquet")
    first, second, third = ems.randomSplit([0.4, 0.3, 0.3], seed=3)
    table = f"{scratch}/incidents"
    jobs.merge_incident_batch(spark, table, first, 0)
    jobs.merge_incident_batch(spark, table, second, 1)
    once = rows_of(jobs.merge_incident_batch(spark, table, third, 2))
    twice = rows_of(jobs.merge_incident_batch(spark, table, third, 2))
    assert same_rows(once, twice)
    want = duck_rows(SR.EMS_INCIDENT_UPSERT, data_dir)
    assert same_rows(once, want), diff(once, want)


def test_incident_merge_writes_only_its_batch(spark, sf001, scratch):
    ems = spark.read.parquet(f"{sf001}/ems_dispatches.parquet")
    table, one = f"{scratch}/incidents", spark.createDataFrame(ems.take(1), ems.schema)
    before = jobs.merge_incident_batch(spark, table, ems, 0).count()
    first = {f: os.stat(f"{table}/batch=0/{f}").st_mtime_ns for f in os.listdir(f"{table}/batch=0")}
    after = jobs.merge_incident_batch(spark, table, one, 1)
    assert after.count() == before and after.agg({"versions": "sum"}).first()[0] == ems.count() + 1
    assert spark.read.parquet(f"{table}/batch=1").count() == 1
    assert first == {f: os.stat(f"{table}/batch=0/{f}").st_mtime_ns for f in os.listdir(f"{table}/batch=0")}


def test_incident_versions_do_not_depend_on_the_session_zone(spark, scratch):
    """Made-up versions from the hour that clocks in New York skip."""
    at = lambda minute: dt.datetime(2022, 3, 13, 2, minute)
    rows = [(7, at(0), "SICK", call, at(1), 82, "BRONX", "10451", loaded) for call, loaded in (("OLD", at(10)), ("NEW", dt.datetime(2022, 3, 13, 3, 5)))]
    types = "incident_id bigint, incident_at timestamp_ntz, initial_call_type string, final_call_type string, closed_at timestamp_ntz, disposition_code int, borough string, zip string, loaded_at timestamp_ntz"
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        (row,) = jobs.merge_incident_batch(spark, f"{scratch}/incidents", spark.createDataFrame(rows, types), 0).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row.final_call_type, row.versions) == ("NEW", 2)


def test_feed_ingest_stream_across_batches(spark, sf001, scratch):
    src = f"{sf001}/feed_lines.parquet"
    # Several files per feed; cutting in stored order splits some files
    # across landing files, so headers must carry over between batches.
    parts = _split_table(src, f"{scratch}/parts", 5)
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    _land(parts[:2], landing)
    jobs.ems_feed_ingest_stream(spark, sf001, out, source=_stream(spark, landing, src))
    _land(parts[2:], landing)
    final = jobs.ems_feed_ingest_stream(spark, sf001, out, source=_stream(spark, landing, src))
    got, want = rows_of(final), rows_of(feeds.ingest_ems_feed(spark, sf001))
    assert same_rows(got, want), diff(got, want)


def test_stream_reads_a_table_stored_as_a_folder(spark, sf001, scratch):
    """Large tables are folders of part files; the stream reads those too."""
    data = f"{scratch}/data"
    spark.read.parquet(f"{sf001}/ems_dispatches.parquet").repartition(3).write.parquet(f"{data}/ems_dispatches.parquet")
    got = rows_of(jobs.ems_area_counts_stream(spark, data, f"{scratch}/out"))
    assert same_rows(got, rows_of(areas.ems_by_area(spark, sf001)))
