"""Hand-worked rows for the reports beside the ranking.  All rows are made up."""

from __future__ import annotations

import datetime as dt

from civicrank.plans import reports

TAP = "kit_id string, borough string, zip string, lead_text string, copper_text string"
EMS = "borough string, zip string"
NOTICES = "parcel_key string, notice_date timestamp_ntz, market_value string, borough string, zip string, mail_flag string"


def stored(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_action_levels_use_the_sample_at_nine_tenths(spark, scratch):
    # Ten kits: the ninth level counts, and 15 is not above 15.
    kits = [(f"a{i}", "New York", "10001", str(level), "0.1") for i, level in enumerate([1] * 8 + [15, 99])]
    # Eleven kits: the tenth counts.  One was sent twice.
    kits += [(f"b{i}", "QUEENS", "11358", "2", str(level)) for i, level in enumerate([0.1] * 9 + [1.4, 1.5])]
    kits += [kits[-1], ("c", "Unknown", "10002", "99", "9"), ("d", "Bronx", "1045", "99", "9"), ("e", "Bronx", "10451", "?", "9"), ("f", None, "10451", "1", "1")]
    stored(spark, scratch, "tap_samples", kits, TAP)
    got = {tuple(r) for r in reports.water_action_levels_by_area(spark, scratch).collect()}
    assert got == {("10001", "MANHATTAN", 10, 15.0, 0.1, 1, 0, False), ("11358", "QUEENS", 11, 2.0, 1.4, 0, 2, True)}


def test_conflicts_name_the_home_borough(spark, scratch):
    stored(spark, scratch, "tap_samples", [("a", "Bronx", "10001", "1", "1"), ("b", "New York", "10001", "1", "1")], TAP)
    calls = [("MANHATTAN", "10001")] * 3 + [("BRONX", "10001"), ("QUEENS", "11101"), ("BROOKLYN", "11101"), ("UNKNOWN", "11101"), ("QUEENS", "11102")]
    stored(spark, scratch, "ems_dispatches", calls, EMS)
    stored(spark, scratch, "value_notices", [("p", None, "500", "BRONX", "10001", "Y"), ("p", None, "0", "QUEENS", "10001", "Y")], NOTICES)
    got = {tuple(r) for r in reports.zip_borough_conflicts(spark, scratch).collect()}
    assert got == {
        ("10001", "BRONX", "MANHATTAN", 1, 1, 1, 4 / 7, True),
        ("11101", "QUEENS", "BROOKLYN", 0, 1, 0, 0.5, False),
    }


def test_parcel_periods_follow_each_other(spark, scratch):
    day = lambda n, hour=0: dt.datetime(2022, 3, n, hour)
    notices = [
        ("p", day(1), "100", "Y"), ("p", day(1, 23), "200", "Y"), ("p", day(1, 23), "200", "Y"), ("p", day(4), "200", "Y"),
        ("p", day(6), "300", "Y"), ("p", day(9), "200", "Y"), ("p", day(10), "x", "Y"), ("p", None, "5", "Y"), ("q", day(2), "7", "Y"), ("q", day(3), "8", ""),
    ]
    stored(spark, scratch, "value_notices", [(p, d, v, None, None, f) for p, d, v, f in notices], NOTICES)
    got = {tuple(r) for r in reports.parcel_value_history(spark, scratch).collect()}
    date = lambda n: dt.date(2022, 3, n)
    assert got == {
        ("p", date(1), date(5), 200.0, 4), ("p", date(6), date(8), 300.0, 1), ("p", date(9), None, 200.0, 1),
        ("q", date(2), None, 7.0, 1),
    }
