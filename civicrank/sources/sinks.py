"""Sinks that leave either a complete output or none, and never delete.

Spark's file commit protocol makes one write atomic per job: task files go
to a temporary folder and move into place on job commit, followed by a
``_SUCCESS`` marker.  On top of that, every write here goes to a folder that
did not exist before, so no sink ever overwrites or removes earlier output:

* ``publish_table`` writes each run of a table as a new immutable version
  folder ``v=<version>-<stamp>``; readers take the newest version that
  committed.  A rerun after a crash, or a replayed streaming batch, writes a
  newer folder for the same version, which then wins: rows are replaced,
  never added twice.
* ``write_batch`` / ``batch_output`` do the same for append-style outputs
  made of one folder per streaming batch: each batch id counts once, with
  its newest committed attempt.
* ``write_csv`` writes to a staging folder beside the target and renames it
  into place, so the target is either absent or complete.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION_PREFIX = "v="
_BATCH_PREFIX = "b-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def _stamp() -> str:
    """A unique, time-ordered folder suffix."""
    now = time.time()
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime(now))}{int(now * 1000) % 1000:03d}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return it read back,
    with the lineage cut.  Fails if ``path`` already exists."""
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.parquet(path)


def _committed_children(spark: SparkSession, folder: str, prefix: str) -> list[tuple[str, str]]:
    """(name, path) of the committed sub-folders of ``folder`` whose name
    starts with ``prefix``; empty when ``folder`` does not exist."""
    fs, hpath, jvm = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        p = status.getPath()
        name = p.getName()
        if status.isDirectory() and name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
            out.append((name, p.toString()))
    return out


def publish_table(df: DataFrame, table_dir: str, version: str | None = None) -> DataFrame:
    """Write ``df`` as the newest version of the table kept in ``table_dir``.

    ``version`` orders the versions; streaming batches pass their zero-padded
    batch id, so a replayed batch publishes a newer attempt of the same
    version.  Returns the version just written, read back.
    """
    key = version if version is not None else _stamp()
    path = f"{table_dir.rstrip('/')}/{_VERSION_PREFIX}{key}-{_stamp()}"
    return write_table(df, path)


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest committed version in ``table_dir``, or None."""
    return latest_version_before(spark, table_dir, None)


def latest_version_before(spark: SparkSession, table_dir: str, version: str | None) -> str | None:
    """Path of the newest committed version older than ``version`` (any
    version when ``version`` is None), or None."""
    bound = None if version is None else f"{_VERSION_PREFIX}{version}"
    names = [(n, p) for n, p in _committed_children(spark, table_dir, _VERSION_PREFIX) if bound is None or n < bound]
    return max(names)[1] if names else None


def read_latest(spark: SparkSession, table_dir: str, schema=None) -> DataFrame:
    """The newest committed version of a published table; empty when none
    exists yet and ``schema`` is given."""
    path = latest_version(spark, table_dir)
    if path is None:
        if schema is None:
            raise FileNotFoundError(f"no committed version in {table_dir}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one streaming batch's rows to a new attempt folder of that
    batch under ``folder``."""
    df.write.mode("error").parquet(f"{folder.rstrip('/')}/{_BATCH_PREFIX}{batch_id:012d}-{_stamp()}")


def batch_output(spark: SparkSession, folder: str, schema) -> DataFrame:
    """The rows of every batch written under ``folder``, each batch once
    (its newest committed attempt); empty with ``schema`` when none."""
    newest: dict[str, tuple[str, str]] = {}
    for name, path in _committed_children(spark, folder, _BATCH_PREFIX):
        batch = name[len(_BATCH_PREFIX):len(_BATCH_PREFIX) + 12]
        if batch not in newest or name > newest[batch][0]:
            newest[batch] = (name, path)
    empty = spark.createDataFrame([], schema)
    if not newest:
        return empty
    df = spark.read.parquet(*[p for _, p in sorted(newest.values())])
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in empty.schema.fields])


def require_absent(spark: SparkSession, path: str) -> None:
    """Stop when an output folder is there already."""
    fs, target, _ = _fs(spark, path)
    if fs.exists(target):
        raise FileExistsError(f"output folder exists: {path}")


def _beside(path: str, purpose: str) -> str:
    """A new sibling of ``path`` whose name Spark's readers skip: it begins
    with an underscore and does not look like a partition."""
    parent, name = path.rstrip("/").rsplit("/", 1)
    return f"{parent}/_{name.replace('=', '-')}.{purpose}-{_stamp()}"


def _put_in_place(spark: SparkSession, staging: str, path: str) -> str | None:
    """Rename the complete ``staging`` folder to ``path``.  What was there is
    moved aside and kept; returns where to, if there was anything."""
    fs, target, jvm = _fs(spark, path)
    moved_aside = None
    if fs.exists(target):
        moved_aside = _beside(path, "replaced")
        if not fs.rename(target, jvm.org.apache.hadoop.fs.Path(moved_aside)):
            raise OSError(f"could not move the previous output {path} aside")
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), target):
        raise OSError(f"could not move {staging} to {path}")
    return moved_aside


def replace_table(df: DataFrame, path: str) -> str | None:
    """Write ``df`` as the Parquet table at ``path``, whole or not at all.  An
    earlier table there is moved aside, never removed; returns where to."""
    staging = _beside(path, "staging")
    df.write.mode("error").parquet(staging)
    return _put_in_place(df.sparkSession, staging, path)


def write_csv(df: DataFrame, path: str, sep: str = ",", mode: str = "error") -> str | None:
    """Write ``df`` as a folder of CSV part files with a header line.

    ``mode="error"`` fails when ``path`` exists.  ``mode="overwrite"``
    replaces it: the previous output is moved aside to a sibling folder,
    whose path is returned, and kept.  The new data is written completely to
    a staging folder next to ``path`` and renamed into place, so readers
    never see a partial result and a rerun after a crash starts clean.
    Row order is kept: a sorted ``df`` gives sorted part files.
    """
    if mode not in ("error", "errorifexists", "overwrite"):
        raise ValueError(f"unsupported mode {mode!r}")
    spark = df.sparkSession
    if mode != "overwrite":
        require_absent(spark, path)
    staging = _beside(path, "staging")
    df.write.mode("error").option("header", True).option("sep", sep).csv(staging)
    return _put_in_place(spark, staging, path)
