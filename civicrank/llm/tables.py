"""Intermediate tables written to the session's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from civicrank.sources.workspace import new_run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and
    read back, so later steps neither recompute it nor depend on the
    executors that made it."""
    path = f"{new_run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, made longer until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
