"""A small hand-made data set whose results are worked out by hand.

All rows are made up for the tests.  Each feed is written both as a stored
table and as raw CSV lines (header, rows, header repeated at the end).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

T0 = dt.datetime(2022, 1, 1, 12, 0, 0)

# (borough, zip, lead text, copper text)
WATER = [
    ("New York", "10001", "1", "0.10"),
    ("MANHATTAN", "10001", "3", "0.30"),
    ("Brooklyn", "11209", "4", "0.40"),
    ("Staten Island", "10301", "10", "0.60"),
    ("Queens", "11358", "900", "9.00"),       # excluded high-reading zip
    ("Bronx", "10451", "1", "0.10"),          # no property row: must not move bounds
    ("Unknown", "10999", "5", "0.50"),        # in all feeds but not a borough
    ("Queens", "", "1.0", "0.1"),             # empty zip: dropped
]

# (copies, incident id, call type, borough, zip)
EMS = [
    (5, None, "SICK", "MANHATTAN", "10001"),
    (2, None, "INJURY", "Brooklyn", "11209"),
    (1, None, "SICK", "RICHMOND / STATEN ISLAND", "10301"),
    (1, None, "CARD", "QUEENS", "11358"),
    (1, 910003, "SICK", "BRONX", "10451"),    # id holds 10003: a false search hit
    (1, None, "SICK", "UNKNOWN", "10999"),
    (1, None, "SICK", "", "10003"),           # empty borough kept
    (1, None, "SICK", "BRONX", ""),           # dropped
    (1, None, "SICK", "BRONX", "1045"),       # dropped
]

# (copies, market value, borough, zip, mail flag)
PROPERTY = [
    (2, "1000000", "Manhattan", "10001", "Y"),
    (1, "700000", "MANHATTAN", "10001", "Y"),
    (1, "500000", "BROOKLYN", "11209", "Y"),
    (1, "100000", "STATEN IS", "10301", "Y"),
    (1, "600000", "QUEENS", "11358", "Y"),
    (1, "200000", "UNKNOWN", "10999", "Y"),
    (1, "300000", "BRONX", "", "Y"),          # kept by cleaning, no area
    (1, "800000", "BROOKLYN", "11209", ""),   # short line: dropped
    (1, "0", "BROOKLYN", "11209", "Y"),       # placeholder
    (1, "002", "BROOKLYN", "11209", "Y"),     # placeholder by value
    (1, "12.5", "BROOKLYN", "11209", "Y"),    # not all digits
    (1, "-5", "BROOKLYN", "11209", "Y"),      # not all digits
]

EXPECTED_RANKING = [("10001", "MANHATTAN", 20.0), ("11209", "BROOKLYN", 18.75), ("10301", "STATEN ISLAND", 10.0)]


def water_rows():
    return [(f"W{i:010d}", b, z, T0, T0, lead, copper) for i, (b, z, lead, copper) in enumerate(WATER)]


def ems_rows():
    out, n = [], 0
    for copies, iid, call, borough, zip_ in EMS:
        for _ in range(copies):
            n += 1
            ident = iid if iid is not None else 1_000_000 + n
            out.append((ident, T0, call, call, T0, 82, borough, zip_, T0 + dt.timedelta(hours=1)))
    return out


def property_rows():
    out, n = [], 0
    for copies, value, borough, zip_, mail in PROPERTY:
        for _ in range(copies):
            n += 1
            out.append((f"{n:010d}", value, borough, zip_, mail))
    return out


WATER_SCHEMA = ("kit_id string, borough string, zip string, collected_at timestamp_ntz, "
                "received_at timestamp_ntz, lead_text string, copper_text string")
EMS_SCHEMA = ("incident_id bigint, incident_at timestamp_ntz, initial_call_type string, final_call_type string, "
              "closed_at timestamp_ntz, disposition_code int, borough string, zip string, loaded_at timestamp_ntz")
PROPERTY_SCHEMA = "parcel_key string, market_value string, borough string, zip string, mail_flag string"


def _csv_lines():
    lines = []
    water_header = "kit_id,borough,zip,collected_at,received_at,lead_ppb,copper_mg_l"
    body = [f"{k},{b},{z},01/01/2022 12:00:00 PM,,{lead},{cu}" for k, b, z, _, _, lead, cu in water_rows()]
    lines += [("water_000.csv", "water", t) for t in [water_header, *body, water_header]]
    ems_header = ",".join(f"e{i}" for i in range(25))
    body = []
    for iid, _, call, _, _, _, borough, zip_, _ in ems_rows():
        f = ["x"] * 25
        f[0], f[2], f[19], f[21] = str(iid), call, borough, zip_
        body.append(",".join(f))
    lines += [("ems_000.csv", "ems", t) for t in [ems_header, *body, ems_header]]
    prop_header = ",".join(f"p{i}" for i in range(32))
    body = []
    for key, value, borough, zip_, mail in property_rows():
        f = ["x"] * 32
        f[0], f[12], f[29], f[30], f[31] = key, value, borough, zip_, mail
        body.append(",".join(f) + "\r")
    lines += [("property_000.csv", "property", t) for t in [prop_header + "\r", *body, prop_header + "\r"]]
    out, counters = [], {}
    for file_name, feed, text in lines:
        counters[file_name] = counters.get(file_name, 0) + 1
        out.append((file_name, counters[file_name], feed, text))
    return out


def write_golden(spark: SparkSession, folder: str) -> str:
    """Write the four tables under ``folder``; returns ``folder``."""
    spark.createDataFrame(water_rows(), WATER_SCHEMA).write.parquet(f"{folder}/tap_samples.parquet")
    spark.createDataFrame(ems_rows(), EMS_SCHEMA).write.parquet(f"{folder}/ems_dispatches.parquet")
    spark.createDataFrame(property_rows(), PROPERTY_SCHEMA).write.parquet(f"{folder}/value_notices.parquet")
    spark.createDataFrame(_csv_lines(), "file_name string, line_no bigint, feed string, line string").write.parquet(
        f"{folder}/feed_lines.parquet"
    )
    return folder
