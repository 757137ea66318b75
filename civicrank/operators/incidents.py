"""Incidents from dispatch records: resends and revisions collapsed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicrank.functions.times import utc_micros, utc_time

INCIDENT_COLUMNS = [
    "incident_id", "incident_at", "initial_call_type", "final_call_type", "closed_at",
    "disposition_code", "borough", "zip", "loaded_at",
]
# What decides between the versions of an incident, in this order.
_DECIDING = ("loaded_at", "closed_at", "final_call_type", "incident_at", "initial_call_type", "disposition_code", "borough", "zip")
_GREATEST_WINS = ("loaded_at", "closed_at")


def _version_key(rows: DataFrame) -> F.Column:
    """Struct whose minimum is the preferred version: greatest loaded_at,
    then greatest closed_at (null least), then smallest final_call_type
    (nulls last).  Versions equal on all three but different elsewhere are
    ordered by the remaining columns, present values before nulls, smallest
    first, so the pick never depends on arrival order.

    The struct is shuffled for every incident, so it holds each column once,
    as its sort key; ``_chosen`` turns the keys back into columns.
    """
    keys = []
    for c in _DECIDING:
        if c != "loaded_at":
            keys.append(F.col(c).isNull().alias(f"{c}_null"))
        keys.append((-utc_micros(rows, c) if c in _GREATEST_WINS else F.col(c)).alias(c))
    return F.struct(*keys)


def _chosen(rows: DataFrame, name: str) -> F.Column:
    """Column ``name`` of the preferred version, with its type in ``rows``."""
    if name == "incident_id":
        return F.col(name)
    key = F.col(f"best.{name}")
    return (utc_time(-key, rows.schema[name].dataType) if name in _GREATEST_WINS else key).alias(name)


def collapse_incidents(rows: DataFrame) -> DataFrame:
    """One row per incident_id: its preferred version and the number of
    rows (``versions``) it stands for.  ``rows`` may already carry a
    ``versions`` column (incidents collapsed before)."""
    weight = F.col("versions") if "versions" in rows.columns else F.lit(1).cast("bigint")
    best = rows.groupBy("incident_id").agg(
        F.min(_version_key(rows)).alias("best"), F.sum(weight).cast("bigint").alias("versions")
    )
    return best.select(*[_chosen(rows, c) for c in INCIDENT_COLUMNS], "versions")
