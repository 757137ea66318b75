"""Shared working folders for written tables and streaming checkpoints.

Jobs that must materialise a table (to cut lineage, to publish a result or
to keep streaming state) write under the folder the cluster names in
``spark.checkpoint.dir``; that folder is shared by all executors.  Each run
takes a fresh sub-folder, so runs never overwrite each other.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    Every session must name one (``spark.checkpoint.dir``).
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path for one run of job ``name``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_root(spark)}/civicrank/{name}/{stamp}-{uuid.uuid4().hex[:12]}"
