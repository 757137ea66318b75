"""The preferred version of each incident against a plain pick."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from civicrank.operators import incidents

TYPES = "incident_id bigint, incident_at timestamp_ntz, initial_call_type string, final_call_type string, closed_at timestamp_ntz, disposition_code int, borough string, zip string, loaded_at timestamp_ntz"
TIMES = ("incident_at", "closed_at", "loaded_at")


def made_up_versions() -> list[tuple]:
    """Made-up versions with many ties and missing values.  The times include
    an hour that clocks in New York skip, and one before 1970."""
    rng = random.Random(5)
    times = [dt.datetime(2022, 3, 13, 2, 30, 0, 123456), dt.datetime(1950, 1, 1, 0, 0, 0, 1), dt.datetime(2023, 7, 1)]
    pick = lambda *values: rng.choice([*values, None])
    return [
        (pick(*range(60)), pick(*times), pick("SICK", ""), pick("SICK", "INJURY"), pick(*times), pick(81, 82), pick("BRONX", "Bronx"), pick("10451", ""), pick(*times))
        for _ in range(600)
    ]


def plain_pick(rows: list[tuple]) -> set[tuple]:
    micros = lambda t: (t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    last = lambda v, key=lambda v: v: (v is None, 0 if v is None else key(v))

    def order(r: tuple) -> tuple:
        _, at, initial, final, closed, code, borough, zip_, loaded = r
        # A version without a loading time goes before all others.
        return (loaded is not None, loaded and -micros(loaded)), last(closed, lambda t: -micros(t)), *map(last, (final, at, initial, code, borough, zip_))

    versions: dict = {}
    for r in rows:
        versions.setdefault(r[0], []).append(r)
    return {(*min(v, key=order), len(v)) for v in versions.values()}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_preferred_version(spark, zone):
    rows, before = made_up_versions(), spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        found = incidents.collapse_incidents(spark.createDataFrame(rows, TYPES)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert len(found) == 61 and {tuple(r) for r in found} == plain_pick(rows)


def test_times_keep_their_type(spark):
    plain = spark.createDataFrame(made_up_versions(), TYPES)
    zoned = plain.withColumns({c: F.col(c).cast("timestamp") for c in TIMES})
    found = incidents.collapse_incidents(zoned)
    assert found.schema[:9] == zoned.schema
    back = found.withColumns({c: F.col(c).cast("timestamp_ntz") for c in TIMES})
    assert set(back.collect()) == set(incidents.collapse_incidents(plain).collect())


def test_each_column_is_shuffled_once(spark):
    rows = spark.createDataFrame([], TYPES)
    key = rows.select(incidents._version_key(rows).alias("key")).schema["key"].dataType
    values = [f.name for f in key if f.dataType != BooleanType()]
    assert sorted(["incident_id", *values]) == sorted(incidents.INCIDENT_COLUMNS)
