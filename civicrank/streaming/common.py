"""Shared plumbing for the streaming jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> None:
    """Start ``writer`` with its checkpoint, process everything available
    now (in as many micro-batches as the source's limits give), and stop."""
    if name:
        writer = writer.queryName(name)
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


@contextmanager
def held(batch: DataFrame) -> Iterator[DataFrame]:
    """A micro-batch that is kept while several steps read it."""
    kept = batch.persist()
    try:
        yield kept
    finally:
        kept.unpersist()
