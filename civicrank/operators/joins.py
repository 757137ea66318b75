"""Choosing between a broadcast and a shuffled join by measured size.

A side is broadcast only after its size has been measured: one aggregate
job sums the bytes of its values plus a fixed cost per row, and returns a
single number.  Sides over the limit are left to a shuffled join, where
adaptive execution can still split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side broadcast to every task by default.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Bytes ``df`` takes as a hash table: text bytes of every value plus a
    fixed cost per row."""
    size = F.lit(64)
    for f in df.schema.fields:
        size = size + F.coalesce(F.octet_length(F.col(f.name).cast("string")), F.lit(0))
    return int(df.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0])


def broadcast_if_small(df: DataFrame, limit: int | None = None) -> DataFrame:
    """``df`` marked for broadcast when its measured size is at most
    ``limit`` bytes, else ``df`` unchanged."""
    bound = DEFAULT_BROADCAST_BYTES if limit is None else limit
    return F.broadcast(df) if estimated_bytes(df) <= bound else df
