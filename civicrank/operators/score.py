"""Area indicators, min-max scaling and the weighted score.

An indicator is one number per area.  Each is rescaled over the ranked
areas with n(x) = (x - min) / (max - min), or 0.5 when every area has the
same value, and earns ``weight * n`` points when higher is better or
``weight * (1 - n)`` when lower is better.  The score is the sum of the
points rounded to two decimals (halves away from zero).

The bounds are one aggregate row.  They reach the per-area arithmetic as
scalar subqueries, which Spark merges into a single aggregate job and
inlines as constants: no cross join, no window over the whole table, and
nothing collected by the caller.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicrank.functions.text import BOROUGHS

AREA_KEYS = ("zip", "borough")


@dataclass(frozen=True)
class Indicator:
    """How one indicator column turns into points."""

    column: str
    bound_prefix: str
    points_column: str
    weight: float
    higher_is_better: bool


def default_indicators(property_weight: float = 10, ems_weight: float = 10,
                       lead_weight: float = 5, copper_weight: float = 5) -> list[Indicator]:
    """Property value (higher is better), dispatch count, lead and copper
    (lower is better), with the standard weights 10, 10, 5, 5."""
    return [
        Indicator("property_avg", "property", "property_points", property_weight, True),
        Indicator("ems_count", "ems", "ems_points", ems_weight, False),
        Indicator("lead_avg", "lead", "lead_points", lead_weight, False),
        Indicator("copper_avg", "copper", "copper_points", copper_weight, False),
    ]


def join_indicators(property_area: DataFrame, water_area: DataFrame, ems_area: DataFrame,
                    boroughs: Sequence[str] = BOROUGHS) -> DataFrame:
    """Inner join of the three per-area tables on the exact (zip, borough)
    text, restricted to the named boroughs.

    Each input is already aggregated and hash-partitioned on the area keys,
    so the joins need no further shuffle; the borough filter is pushed below
    all three aggregations by Catalyst.
    """
    keep = F.col("borough").isin(*boroughs)
    joined = (
        property_area.filter(keep).select(*AREA_KEYS, "property_avg")
        .join(water_area.filter(keep).select(*AREA_KEYS, "lead_avg", "copper_avg"), list(AREA_KEYS), "inner")
        .join(ems_area.filter(keep).select(*AREA_KEYS, "ems_count"), list(AREA_KEYS), "inner")
    )
    return joined.select(*AREA_KEYS, "property_avg", "ems_count", "lead_avg", "copper_avg")


def fit_bounds(indicators: DataFrame, spec: Sequence[Indicator] | None = None) -> DataFrame:
    """One row: minimum and maximum of each indicator (null when empty)."""
    spec = spec or default_indicators()
    aggs = []
    for ind in spec:
        x = F.col(ind.column).cast("double")
        aggs += [F.min(x).alias(f"{ind.bound_prefix}_min"), F.max(x).alias(f"{ind.bound_prefix}_max")]
    return indicators.agg(*aggs)


def scaled(x: Column, lo: Column, hi: Column) -> Column:
    """n(x) = (x - lo) / (hi - lo), or 0.5 when hi = lo."""
    return F.when(hi == lo, F.lit(0.5)).otherwise((x - lo) / (hi - lo))


def add_points(indicators: DataFrame, spec: Sequence[Indicator] | None = None) -> DataFrame:
    """Add one points column per indicator, using bounds fitted over
    ``indicators`` itself (pass a written table: it is read twice)."""
    spec = spec or default_indicators()
    bounds = fit_bounds(indicators, spec)
    cols = {}
    for ind in spec:
        lo = bounds.select(f"{ind.bound_prefix}_min").scalar()
        hi = bounds.select(f"{ind.bound_prefix}_max").scalar()
        n = scaled(F.col(ind.column).cast("double"), lo, hi)
        w = F.lit(float(ind.weight))
        cols[ind.points_column] = w * n if ind.higher_is_better else w * (F.lit(1.0) - n)
    return indicators.withColumns(cols)


def add_points_within(indicators: DataFrame, group: Sequence[str],
                      spec: Sequence[Indicator] | None = None) -> DataFrame:
    """As ``add_points``, with bounds fitted separately within each group
    (a year, for example).  The bounds are one row per group, joined back on
    the group columns; the join lets adaptive execution broadcast them when
    they turn out small and shuffle otherwise."""
    spec = spec or default_indicators()
    bounds = fit_bounds_within(indicators, group, spec)
    joined = indicators.join(bounds, list(group), "inner")
    cols = {}
    for ind in spec:
        lo, hi = F.col(f"{ind.bound_prefix}_min"), F.col(f"{ind.bound_prefix}_max")
        n = scaled(F.col(ind.column).cast("double"), lo, hi)
        w = F.lit(float(ind.weight))
        cols[ind.points_column] = w * n if ind.higher_is_better else w * (F.lit(1.0) - n)
    bound_cols = [f"{ind.bound_prefix}_{m}" for ind in spec for m in ("min", "max")]
    return joined.withColumns(cols).drop(*bound_cols)


def fit_bounds_within(indicators: DataFrame, group: Sequence[str],
                      spec: Sequence[Indicator] | None = None) -> DataFrame:
    """One row per group: minimum and maximum of each indicator in it."""
    spec = spec or default_indicators()
    aggs = []
    for ind in spec:
        x = F.col(ind.column).cast("double")
        aggs += [F.min(x).alias(f"{ind.bound_prefix}_min"), F.max(x).alias(f"{ind.bound_prefix}_max")]
    return indicators.groupBy(*group).agg(*aggs)


def add_score(points: DataFrame, spec: Sequence[Indicator] | None = None, out: str = "score") -> DataFrame:
    """Sum of the points columns, rounded to 2 decimals, halves up."""
    spec = spec or default_indicators()
    total = None
    for ind in spec:
        total = F.col(ind.points_column) if total is None else total + F.col(ind.points_column)
    return points.withColumn(out, F.round(total, 2))


def ranking_order(score: str = "score") -> list[Column]:
    """Best first; ties by zip, then borough; null scores last."""
    return [F.col(score).desc_nulls_last(), F.col("zip").asc(), F.col("borough").asc()]
