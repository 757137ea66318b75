"""Aggregations, profiles and top-k helpers.

Every grouped aggregate here is a ``groupBy`` whose partial aggregation runs
map-side before the shuffle, so a hot key (one zip holding a large share of
all rows) is collapsed to one row per task before it moves.  Global
statistics reduce to a single row through partial aggregates, never by
collecting rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicrank.sources.sinks import write_table
from civicrank.sources.workspace import new_run_dir

# Columns whose values one task counts together; it holds all that differ.
COUNTED_TOGETHER = 4


def count_by_keys(df: DataFrame, keys: Sequence[str], out: str = "count") -> DataFrame:
    """Rows per distinct key combination; null keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of each distinct row of ``df``.  Rows are the same when all
    their columns are; only a SHA-256 of them and ``columns`` are shuffled."""
    row = F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`").cast("string").alias(f"c{i}") for i, c in enumerate(df.columns)])), 256)
    return df.select(row.alias("_row"), *columns).dropDuplicates(["_row"]).drop("_row")


def value_counts(df: DataFrame, columns: Sequence[str], name_col: str = "column_name",
                 value_col: str = "value", out: str = "rows") -> DataFrame:
    """Frequency table of several columns of a stored table in one shuffle.

    The columns are unpivoted into (column name, value text) pairs and
    counted together; a null value is counted as its own value.  Each task
    reads and counts a few columns, so a wide table takes no more memory.
    """
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    parts = [list(columns[i : i + COUNTED_TOGETHER]) for i in range(0, len(columns), COUNTED_TOGETHER)]
    long = reduce(DataFrame.union, [as_text.select(*part).unpivot([], part, name_col, value_col) for part in parts])
    return long.groupBy(name_col, value_col).agg(F.count(F.lit(1)).alias(out))


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, nulls, empty texts and exact distinct non-null values.

    Each column is read once: columns are unpivoted to (column, value text),
    counted per distinct value (map-side partial aggregation keeps repeated
    values from moving), and the per-value counts are rolled up per column.
    Casting to text is exact for every non-floating type, so distinct texts
    are distinct values.  ``empty_count`` is null for non-text columns.
    """
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    names = [f.name for f in df.schema.fields]
    per_value = value_counts(df, names, "column_name", "value", "n")
    is_text = F.col("column_name").isin(*text_cols) if text_cols else F.lit(False)
    return (
        per_value.groupBy("column_name")
        .agg(
            F.sum("n").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
            F.coalesce(F.sum(F.when(F.col("value") == "", F.col("n"))), F.lit(0)).cast("bigint").alias("empty_count"),
            F.count("value").alias("distinct_count"),
        )
        .select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            F.col("rows").cast("bigint").alias("rows"),
            "null_count",
            F.when(is_text, F.col("empty_count")).cast("bigint").alias("empty_count"),
            F.col("distinct_count").cast("bigint").alias("distinct_count"),
        )
    )


def most_frequent(value: Column, count: Column) -> Column:
    """Aggregate over (value, count) rows: a struct (neg_count, value) whose
    minimum is the most frequent value, ties to the smallest value.  Rows
    with a null value are ignored."""
    return F.min(F.when(value.isNotNull(), F.struct((-count).alias("neg_count"), value.alias("value"))))


def exact_lower_median(df: DataFrame, column: str):
    """The exact lower median of one numeric column; see
    ``exact_lower_medians``."""
    return exact_lower_medians(df, [column])[column]


def exact_lower_medians(df: DataFrame, columns: Sequence[str]) -> dict:
    """Lower medians of numeric columns (the value at position ceil(n/2) in
    ascending order, nulls ignored); None for a column without values.  ``df``
    is read once."""
    columns, medians = list(columns), {}
    by_type: dict[str, list[str]] = {}
    for c in columns:
        by_type.setdefault(df.schema[c].dataType.simpleString(), []).append(c)
    for group in by_type.values():
        long = df.select(*group).unpivot([], group, "column_name", "number")
        medians |= counted_lower_medians(long.groupBy("column_name", "number").agg(F.count(F.lit(1)).alias("n")))
    return {c: medians.get(c) for c in columns}


def counted_lower_medians(counts: DataFrame) -> dict:
    """The lower median of each column from ``counts`` (column_name, number,
    n), one row per distinct number; columns without numbers are left out.

    The counts are sorted and written once.  Sums per written part tell in
    which part each column's median lies, and only that part is counted
    through, so no task sees more than its own part.  One number per column
    reaches the driver.
    """
    in_order = counts.filter(F.col("number").isNotNull()).orderBy("column_name", "number")
    in_order = write_table(in_order.withColumn("part", F.spark_partition_id()), new_run_dir(counts.sparkSession, "sorted_counts"))
    column = Window.partitionBy("column_name")
    before = F.coalesce(F.sum("n").over(column.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = in_order.groupBy("column_name", "part").agg(F.sum("n").alias("n"))
    parts = parts.withColumns({"before": before, "target": F.ceil(F.sum("n").over(column) / 2)})
    parts = parts.filter((F.col("before") < F.col("target")) & (F.col("target") <= F.col("before") + F.col("n"))).drop("n")
    inside = in_order.join(parts, ["column_name", "part"])
    position = F.col("before") + F.sum("n").over(column.orderBy("number"))
    at = inside.withColumn("position", position).filter(F.col("position") >= F.col("target"))
    return {r[0]: r[1] for r in at.groupBy("column_name").agg(F.min("number")).collect()}


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position.

    Spark plans this as a per-task top-k followed by a merge of k rows per
    task (``TakeOrderedAndProject``); numbering happens on those k rows.
    """
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.select(F.row_number().over(w).cast("int").alias(position), *df.columns)


def competition_rank(df: DataFrame, score: str, out: str = "rank") -> DataFrame:
    """Add ``rank`` = 1 + number of rows with a strictly higher ``score``
    (ties share a rank, the next rank skips; null scores rank last).

    ``score`` must have a bounded number of distinct values (a rounded score
    in a fixed range).  Rows are counted per distinct score in parallel, and only
    that small histogram is ranked in one task, so no step moves the full
    table to one place.
    """
    hist = df.groupBy(score).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.col(score).desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        F.col(score).alias("_score"),
        (F.lit(1) + F.coalesce(F.sum("_n").over(w), F.lit(0))).cast("int").alias(out),
    )
    joined = df.join(ranks, df[score].eqNullSafe(ranks["_score"]), "inner")
    return joined.drop("_score")
