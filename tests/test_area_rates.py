"""Hand-worked rows for resent water kits and for dispatches per resident."""

from __future__ import annotations

from civicrank.plans import areas


def test_resent_kits_count_once(spark, scratch):
    kit = ("W1", "Queens ", "11101", None, "3", "0.5")
    rows = [kit, kit, ("W1", "QUEENS", "11101", None, "5", "0.5"), ("W2", "Queens ", "11101", None, "3", "0.5")]
    schema = "kit_id string, borough string, zip string, collected_at timestamp, lead_text string, copper_text string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/tap_samples.parquet")
    got = areas.water_by_area_distinct_kits(spark, scratch).collect()
    plain = areas.water_by_area(spark, scratch).collect()
    assert sum(r.samples for r in got) == 3 and sum(r.samples for r in plain) == 4
    assert sum(r.lead_avg * r.samples for r in got) == 11


def test_dispatches_per_thousand_residents(spark, scratch, sf001):
    ems = spark.read.parquet(f"{sf001}/ems_dispatches.parquet").limit(1).drop("zip", "borough")
    calls = spark.createDataFrame([("10001", "MANHATTAN")] * 3 + [("10002", "BRONX"), ("10003", "UNKNOWN")], "zip string, borough string")
    ems.crossJoin(calls).write.parquet(f"{scratch}/ems_dispatches.parquet")
    blocks = [(1, "10001", "Manhattan", 1000), (2, "10001", "MANHATTAN", 500), (3, "10001", "MANHATTAN", None), (4, "10004", "Queens", 80), (5, "10005", "QUEENS", None), (6, None, "QUEENS", 9), (7, "10006", None, 9)]
    spark.createDataFrame(blocks, "block_id long, zip string, borough string, residents long").write.parquet(f"{scratch}/zip_population.parquet")
    got = {tuple(r) for r in areas.ems_rate_by_area(spark, scratch).collect()}
    assert got == {
        ("10001", "MANHATTAN", 3, 1500, 2.0), ("10002", "BRONX", 1, 0, None),
        ("10004", "QUEENS", 0, 80, 0.0), ("10005", "QUEENS", 0, 0, None),
    }
