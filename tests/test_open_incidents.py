"""Daily peaks of open incidents against a count at every moment."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from civicrank.plans import reports
from tests.conftest import data_root

BOROUGHS = {"MANHATTAN", "BRONX", "BROOKLYN", "QUEENS", "STATEN ISLAND"}
COLUMNS = ["incident_id", "incident_at", "initial_call_type", "final_call_type", "closed_at", "disposition_code", "borough", "zip", "loaded_at"]
TYPES = "incident_id bigint, incident_at timestamp_ntz, initial_call_type string, final_call_type string, closed_at timestamp_ntz, disposition_code int, borough string, zip string, loaded_at timestamp_ntz"
DAY = dt.timedelta(days=1)


def plain_peaks(rows: list[dict]) -> dict:
    """(peak, first moment of it, calls) per borough and day."""
    latest = {}
    key = lambda r: (r["loaded_at"], r["closed_at"] or dt.datetime.min)
    ties = ("final_call_type", "incident_at", "initial_call_type", "disposition_code", "borough", "zip")
    for r in sorted(rows, key=lambda r: [(r[c] is None, r[c]) for c in ties]):
        if r["incident_id"] not in latest or key(r) > key(latest[r["incident_id"]]):
            latest[r["incident_id"]] = r
    spans: dict[str, list] = {}
    for r in latest.values():
        borough = (r["borough"] or "").upper()
        borough = "STATEN ISLAND" if borough == "RICHMOND / STATEN ISLAND" else borough
        zip_ok = r["zip"] and len(r["zip"]) == 5 and r["zip"].isascii() and r["zip"].isdigit()
        if borough in BOROUGHS and zip_ok and r["closed_at"] and r["closed_at"] > r["incident_at"]:
            spans.setdefault(borough, []).append((r["incident_at"], r["closed_at"]))
    peaks = {}
    for borough, open_ in spans.items():
        day = min(a for a, _ in open_).replace(hour=0, minute=0, second=0, microsecond=0)
        while day < max(b for _, b in open_):
            here = [(a, b) for a, b in open_ if a < day + DAY and b > day]
            moments = sorted({day, *(a for a, _ in here if a >= day)})
            counts = [(sum(a <= t < b for a, b in here), t) for t in moments]
            if peak := max((n for n, _ in counts), default=0):
                peaks[borough, day.date()] = (peak, min(t for n, t in counts if n == peak), sum(a >= day for a, _ in here))
            day += DAY
    return peaks


def found_peaks(spark, data_dir: str) -> dict:
    rows = reports.ems_open_incident_peaks(spark, data_dir).collect()
    found = {(r.borough, r.day): (r.peak_open, r.peak_at, r.opened) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_incidents(spark, folder):
    rows = [r.asDict() for r in spark.read.parquet(f"{data_root()}/{folder}/ems_dispatches.parquet").select(*COLUMNS).collect()]
    assert found_peaks(spark, f"{data_root()}/{folder}") == plain_peaks(rows)


def test_incidents_over_several_days(spark, scratch):
    # Made-up incidents: some last for days, some end or begin at midnight, and
    # one borough has days without any call.
    rng, start = random.Random(3), dt.datetime(2022, 3, 12)
    rows = []
    for i in range(300):
        at = start + dt.timedelta(hours=rng.randrange(24 * 9), minutes=rng.choice([0, 0, 30]))
        closed = rng.choice([at, None, at + dt.timedelta(minutes=30), at + dt.timedelta(hours=rng.randrange(90)), (at + DAY).replace(hour=0, minute=0)])
        rows.append((i, at, "SICK", "SICK", closed, 82, rng.choice(["BRONX", "QUEENS", "Bronx"]), "10451", at + DAY * 5))
    rows.append((900, start, "SICK", "SICK", start + 20 * DAY, 82, "RICHMOND / STATEN ISLAND", "10301", start + 21 * DAY))
    rows += [(*r[:4], (r[4] or r[1]) + DAY, *r[5:8], r[8] + DAY) for r in rows[:20]] + rows[20:40]
    spark.createDataFrame(rows, TYPES).write.parquet(f"{scratch}/ems_dispatches.parquet")
    want = plain_peaks([dict(zip(COLUMNS, r, strict=True)) for r in rows])
    assert len(want) > 25
    zone = spark.conf.get("spark.sql.session.timeZone")
    assert found_peaks(spark, scratch) == want
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        found = {k: (v[0], v[2]) for k, v in found_peaks(spark, scratch).items()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == {k: (v[0], v[2]) for k, v in want.items()}


def test_a_day_is_kept_as_one_row(spark, scratch):
    # Made-up incidents: 200 on each of two days, every one at its own moment.
    start = dt.datetime(2022, 5, 1, 8)
    at = [start + i % 2 * DAY + dt.timedelta(minutes=i) for i in range(400)]
    rows = [(i, t, "SICK", "SICK", t + dt.timedelta(hours=1), 82, "BRONX", "10451", t + DAY) for i, t in enumerate(at)]
    spark.createDataFrame(rows, TYPES).write.parquet(f"{scratch}/ems_dispatches.parquet")
    peaks = reports.ems_open_incident_peaks(spark, scratch)
    assert spark.read.parquet(*peaks.inputFiles()).count() == peaks.count() == 2


def test_missing_values_and_no_rows(spark, scratch):
    # Made-up incidents around midnight, with missing ids, texts and times.
    night = dt.datetime(2022, 5, 2)
    hours = lambda n: night + dt.timedelta(hours=n)
    rows = [
        (1, hours(-3), None, None, hours(0), None, "BRONX", "10451", hours(9)),
        (2, hours(-2), "SICK", "SICK", hours(30), 82, "BRONX", "10451", hours(40)),
        (3, hours(0), "SICK", "SICK", hours(1), 82, "BRONX", "10451", hours(9)),
        (4, hours(0), "SICK", "SICK", hours(1), 82, None, "10451", hours(9)),
        (5, hours(0), "SICK", "SICK", hours(1), 82, "BRONX", None, hours(9)),
        (6, hours(0), "SICK", "SICK", None, 82, "BRONX", "10451", hours(9)),
        (7, hours(3), "SICK", "SICK", hours(3), 82, "BRONX", "10451", hours(9)),
        (None, hours(100), "SICK", "SICK", hours(101), 82, "QUEENS", "11101", hours(109)),
        (None, hours(100), "SICK", "SICK", hours(101), 82, "QUEENS", "11101", hours(109)),
    ]
    spark.createDataFrame(rows, TYPES).write.parquet(f"{scratch}/ems_dispatches.parquet")
    found = found_peaks(spark, scratch)
    assert found == plain_peaks([dict(zip(COLUMNS, r, strict=True)) for r in rows])
    assert found["BRONX", night.date()] == (2, night, 1)
    spark.createDataFrame([], TYPES).write.parquet(f"{scratch}/none/ems_dispatches.parquet")
    assert found_peaks(spark, f"{scratch}/none") == {}
