"""The forecast against a plain one, and on made-up incidents."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from civicrank.plans import forecast
from tests.conftest import data_root
from tests.test_reports import stored

EMS = "incident_id long, incident_at timestamp_ntz, borough string, zip string"

# Per borough and test day: the incidents, and their mean on that weekday over
# the eight weeks before the test days.
PLAIN_FORECAST = """WITH calls AS (
  SELECT CASE upper(borough) WHEN 'RICHMOND / STATEN ISLAND' THEN 'STATEN ISLAND' ELSE upper(borough) END AS name, incident_id, CAST(incident_at AS DATE) AS day
  FROM read_parquet('{path}') WHERE regexp_full_match(zip, '[0-9]{{5}}')
),
kept AS (SELECT * FROM calls WHERE name IN ('MANHATTAN', 'BRONX', 'BROOKLYN', 'QUEENS', 'STATEN ISLAND')),
counts AS (SELECT name, day, count(DISTINCT incident_id) AS n FROM kept GROUP BY ALL),
days AS (SELECT name, max_day - 1 - CAST(i AS INTEGER) AS day, i FROM (SELECT DISTINCT name FROM kept), (SELECT max(day) AS max_day FROM kept), range(84) r(i)),
filled AS (SELECT days.*, coalesce(n, 0) AS n FROM days LEFT JOIN counts USING (name, day))
SELECT t.name, t.day, any_value(t.n), avg(h.n) FROM filled t JOIN filled h ON t.name = h.name AND t.i % 7 = h.i % 7 AND h.i >= 28 WHERE t.i < 28 GROUP BY ALL"""


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecast_is_no_worse_than_a_plain_one(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    rows = forecast.ems_daily_forecast(spark, data_dir).collect()
    plain = {(name, day): (n, mean) for name, day, n, mean in duckdb.sql(PLAIN_FORECAST.format(path=f"{data_dir}/ems_dispatches.parquet")).fetchall()}
    tested = {(r.borough, r.day): r for r in rows if r.incidents is not None}
    assert {k: r.incidents for k, r in tested.items()} == {k: n for k, (n, _) in plain.items()}
    assert len(rows) == 2 * len(tested) == len({(r.borough, r.day) for r in rows}) and min(r.forecast for r in rows) >= 0
    error = sum(abs(r.forecast - r.incidents) for r in tested.values()) / len(tested)
    assert error <= max(0.5, 1.1 * sum(abs(n - mean) for n, mean in plain.values()) / len(plain))


def calls(counts: dict[int, int], start=dt.datetime(2022, 1, 3)):
    numbered = [(day, k) for day, n in counts.items() for k in range(n)]
    return [(i, start + dt.timedelta(days=day, minutes=k), "Queens", "11101") for i, (day, k) in enumerate(numbered)]


def test_weekly_pattern_is_found_and_test_days_are_not_used(spark, scratch):
    pattern = [9, 1, 2, 3, 4, 5, 0]
    counts = {day: pattern[day % 7] for day in range(200)}
    stored(spark, f"{scratch}/a", "ems_dispatches", calls(counts) + [calls({3: 1})[0]] + calls({200: 1}), EMS)
    rows = sorted(forecast.ems_daily_forecast(spark, f"{scratch}/a").collect(), key=lambda r: r.day)
    assert [r.forecast for r in rows] == pytest.approx([pattern[(172 + i) % 7] for i in range(56)], abs=0.1)
    assert [r.incidents for r in rows] == [pattern[(172 + i) % 7] for i in range(28)] + [None] * 28
    changed = counts | {day: 20 for day in range(172, 200)}
    stored(spark, f"{scratch}/b", "ems_dispatches", calls(changed) + [calls({3: 1})[0]] + calls({200: 1}), EMS)
    other = sorted(forecast.ems_daily_forecast(spark, f"{scratch}/b").collect(), key=lambda r: r.day)
    assert [r.forecast for r in other[:28]] == [r.forecast for r in rows[:28]] and other[30].forecast > rows[30].forecast


def test_one_day_or_none(spark, scratch):
    stored(spark, f"{scratch}/one", "ems_dispatches", calls({0: 2}), EMS)
    rows = forecast.ems_daily_forecast(spark, f"{scratch}/one").collect()
    assert len(rows) == 56 and {r.forecast for r in rows} == {0.0} and {r.incidents for r in rows} == {0, None}
    stored(spark, f"{scratch}/none", "ems_dispatches", [], EMS)
    assert forecast.ems_daily_forecast(spark, f"{scratch}/none").collect() == []
