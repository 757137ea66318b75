"""The paths taken only at large scale, forced on small rows built here:
medians over sorted parts, the shuffled header join, and versioned outputs
that replace earlier attempts without deleting them."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

from pyspark.sql import functions as F

from civicrank.operators.aggregate import exact_lower_median, exact_lower_medians, value_counts
from civicrank.sources import feeds
from civicrank.sources.sinks import batch_output, latest_version_before, publish_table, read_latest, write_batch


def _lower_median(values):
    vals = sorted(v for v in values if v is not None)
    return vals[math.ceil(len(vals) / 2) - 1] if vals else None


def test_exact_median_matches_sorting(spark):
    rng = random.Random(7)
    cases = [
        [rng.randint(-10**12, 10**12) for _ in range(20000)],                   # nearly all distinct
        [rng.choice([1, 2, 3]) for _ in range(5000)] + list(range(4, 3000)),    # heavy repeats
        [5] * 4000 + list(range(3000)),                                         # median inside a run
        [1, 2, 3, 4],
        [42],
    ]
    for values in cases:
        df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x bigint")
        assert exact_lower_median(df, "x") == _lower_median(values)


def test_exact_medians_of_several_columns_at_once(spark):
    rng = random.Random(11)
    wide = [rng.uniform(-1e6, 1e6) for _ in range(6000)]
    narrow = [float(rng.randint(0, 9)) for _ in range(6000)]
    sparse = [None] * 6000
    sparse[17] = 2.5
    df = spark.createDataFrame(list(zip(wide, narrow, sparse)), "a double, b double, c double")
    got = exact_lower_medians(df, ["a", "b", "c"])
    assert got == {"a": _lower_median(wide), "b": _lower_median(narrow), "c": 2.5}


def test_exact_median_of_doubles_and_empty(spark):
    rng = random.Random(3)
    values = [round(rng.uniform(0, 50), 3) for _ in range(10000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert exact_lower_median(df, "x") == _lower_median(values)
    empty = spark.createDataFrame([], "x double")
    assert exact_lower_median(empty, "x") is None


def test_header_join_same_when_shuffled(spark):
    # Made-up feed lines: a header repeated mid-file, a CRLF file and a blank line.
    rows = [
        ("a.csv", 1, "ems", "h1,h2"), ("a.csv", 2, "ems", "1,2"), ("a.csv", 3, "ems", "h1,h2"),
        ("a.csv", 4, "ems", ""), ("b.csv", 1, "water", "x,y\r"), ("b.csv", 2, "water", "x,y"),
        ("b.csv", 3, "water", "x,y,\r"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, feed string, line string")
    cols = ["file_name", "line_no", "is_header"]
    hinted = feeds.with_headers(lines)
    shuffled = feeds.with_headers(lines, broadcast_limit=0)

    def has_broadcast_hint(df):
        return "broadcast" in df._jdf.queryExecution().optimizedPlan().toString().lower()

    assert has_broadcast_hint(hinted) and not has_broadcast_hint(shuffled)
    broadcast = sorted(hinted.select(*cols).collect())
    assert sorted(shuffled.select(*cols).collect()) == broadcast
    assert [r.is_header for r in broadcast] == [True, False, True, False, True, True, False]


def test_published_versions_replace_without_deleting(spark, scratch):
    table = f"{scratch}/table"
    publish_table(spark.createDataFrame([(1,)], "x int"), table, version="000000000001")
    publish_table(spark.createDataFrame([(2,)], "x int"), table, version="000000000002")
    # A replay of batch 2 writes a newer attempt of the same version.
    publish_table(spark.createDataFrame([(3,)], "x int"), table, version="000000000002")
    assert [r.x for r in read_latest(spark, table).collect()] == [3]
    before = latest_version_before(spark, table, "000000000002")
    assert [r.x for r in spark.read.parquet(before).collect()] == [1]
    assert len(os.listdir(table)) == 3


def test_batch_output_counts_each_batch_once(spark, scratch):
    folder = f"{scratch}/rows"
    schema = "x int"
    assert batch_output(spark, folder, schema).count() == 0
    write_batch(spark.createDataFrame([(1,), (2,)], schema), folder, 0)
    write_batch(spark.createDataFrame([(9,)], schema), folder, 1)
    write_batch(spark.createDataFrame([(3,)], schema), folder, 1)   # replayed batch
    assert sorted(r.x for r in batch_output(spark, folder, schema).collect()) == [1, 2, 3]
    assert sorted(r.x for r in batch_output(spark, folder, schema).select(F.col("x")).collect()) == [1, 2, 3]


def test_feed_files_read_back_exactly(spark, sf01, scratch):
    """Round trip: the stored feed lines written out as CSV text files, one
    per file name, read back in many small splits, give the same rows."""
    import pyarrow.parquet as pq

    table = pq.read_table(f"{sf01}/feed_lines.parquet").to_pandas()
    folder = f"{scratch}/files"
    os.makedirs(folder)
    for name, group in table.groupby("file_name"):
        with open(f"{folder}/{name}", "w", newline="", encoding="utf-8") as fh:
            fh.write("".join(line + "\n" for line in group.sort_values("line_no")["line"]))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        stored = spark.read.parquet(f"{sf01}/feed_lines.parquet").select("file_name", "line_no", "feed", "line")
        for feed in ("water", "ems", "property"):
            for limit in (None, 0):
                got = feeds.read_feed_files(spark, f"{folder}/{feed}_*", feed, broadcast_limit=limit)
                want = stored.filter(F.col("feed") == feed)
                assert got.rdd.getNumPartitions() > 1
                assert got.count() == want.count()
                assert got.exceptAll(want).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_ingest_rerun_replaces_rows(spark, sf001, scratch):
    """Running an ingest again into the same folder (as after a stop)
    publishes a newer version; readers see one copy of every row."""
    from civicrank.plans import feeds as feed_jobs

    out = f"{scratch}/ingest"
    first = feed_jobs.ingest_water_feed(spark, sf001, out)
    n = first.count()
    feed_jobs.ingest_water_feed(spark, sf001, out)
    latest = read_latest(spark, f"{out}/rows")
    assert latest.count() == n
    assert latest.exceptAll(first).count() == 0
    assert len([d for d in os.listdir(f"{out}/rows") if d.startswith("v=")]) == 2


def test_ranking_from_csv_files_equals_ranking_from_lines(spark, sf01, scratch):
    """The feeds written out as CSV files (one per file name) and ranked
    from those files give the ranking of the stored lines."""
    import pyarrow.parquet as pq

    from civicrank.plans import feeds as feed_jobs

    table = pq.read_table(f"{sf01}/feed_lines.parquet").to_pandas()
    folder = f"{scratch}/files"
    os.makedirs(folder)
    for name, group in table.groupby("file_name"):
        with open(f"{folder}/{name}", "w", newline="", encoding="utf-8") as fh:
            fh.write("".join(line + "\n" for line in group.sort_values("line_no")["line"]))
    got = feed_jobs.area_ranking_from_csv(
        spark, f"{folder}/water_*", f"{folder}/ems_*", f"{folder}/property_*", f"{scratch}/ranking.csv"
    ).collect()
    want = feed_jobs.area_ranking_from_files(spark, sf01).collect()
    assert got == want and len(got) > 1


def test_exact_median_matches_spark_exact_quantile(spark, sf01):
    """Against Spark's own exact quantile (``approxQuantile`` with zero
    relative error), which also returns the lower median."""
    from civicrank.operators import clean
    from civicrank.sources.tables import PROPERTY, WATER, read_table

    water = clean.clean_water(read_table(spark, sf01, WATER))
    got = exact_lower_medians(water, ["lead_level", "copper_level"])
    for c in ("lead_level", "copper_level"):
        assert got[c] == water.approxQuantile(c, [0.5], 0.0)[0]
    values = clean.valid_property_values(read_table(spark, sf01, PROPERTY)).select("value")
    assert exact_lower_median(values, "value") == int(
        values.approxQuantile("value", [0.5], 0.0)[0]
    )


def test_values_of_a_wide_table_are_counted_a_few_columns_at_a_time(spark, capsys):
    rows = [tuple(None if (i + c) % 5 == 0 else i % (c + 1) for c in range(10)) for i in range(60)]
    names = [f"c{c}" for c in range(10)]
    counts = value_counts(spark.createDataFrame(rows, ", ".join(f"{n} int" for n in names)), names)
    capsys.readouterr()
    counts.explain()
    assert capsys.readouterr().out.count(" Expand ") == 3
    want = Counter((n, None if v is None else str(v)) for row in rows for n, v in zip(names, row, strict=True))
    assert {(r.column_name, r.value): r.rows for r in counts.collect()} == want
