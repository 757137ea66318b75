"""How much of the ranking rests on its weights, and what kinds of areas there
are behind one score."""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicrank.operators.score import AREA_KEYS, add_points, default_indicators
from civicrank.plans.areas import area_indicators
from civicrank.sources.sinks import write_table
from civicrank.sources.workspace import new_run_dir

BASE_WEIGHTS = (10.0, 10.0, 5.0, 5.0)


def weightings(step: float = 2.5, total: float = 30.0) -> list[tuple[float, ...]]:
    """All weights of the four indicators that are multiples of ``step``, at
    least one step each, and add up to ``total``."""
    steps = round(total / step)
    return [tuple(step * k for k in w) for w in product(range(1, steps), repeat=4) if sum(w) == steps]


def area_rank_robustness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's rank under the standard weights, and its best, worst and
    mean rank and share of top-ten ranks over all ``weightings``.

    Every area gets one row per weighting with the score that
    ``area_ranking_weighted`` would give it.  Scores have two decimals, so areas
    are counted per weighting and score first, and ranks come from running
    counts over at most 3,001 scores.
    """
    spec = default_indicators(1, 1, 1, 1)
    shares = add_points(area_indicators(spark, data_dir), spec)
    weights = F.array(*[F.struct(F.lit(i).alias("weighting"), *[F.lit(w).alias(ind.column) for w, ind in zip(ws, spec, strict=True)]) for i, ws in enumerate(weightings())])
    each = shares.select(*AREA_KEYS, *[i.points_column for i in spec], F.explode(weights).alias("w"))
    parts = [F.col(f"w.{ind.column}") * F.col(ind.points_column) for ind in spec]
    scores = each.select(*AREA_KEYS, F.col("w.weighting").alias("weighting"), F.round(parts[0] + parts[1] + parts[2] + parts[3], 2).alias("score"))
    scores = write_table(scores, new_run_dir(spark, "weighted_scores"))

    better = Window.partitionBy("weighting").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = scores.groupBy("weighting", "score").agg(F.count(F.lit(1)).alias("areas"))
    ranks = ranks.select("weighting", "score", (1 + F.coalesce(F.sum("areas").over(better), F.lit(0))).cast("int").alias("rank"))
    ranked = scores.join(ranks, ["weighting", "score"])
    rank, base = F.col("rank"), weightings().index(BASE_WEIGHTS)
    return ranked.groupBy(*AREA_KEYS).agg(
        F.max(F.when(F.col("weighting") == base, rank)).alias("base_rank"), F.min(rank).alias("best_rank"), F.max(rank).alias("worst_rank"),
        F.avg(rank).alias("mean_rank"), F.avg((rank <= 10).cast("double")).alias("top10_share"),
    )


# --- groups of similar areas ---------------------------------------------------------

STARTS = 64


def grouped_points(points: np.ndarray, weights: np.ndarray, k: int, seed: int) -> tuple[float, np.ndarray]:
    """Distinct ``points`` in ``k`` groups around their means, from one random
    start: the total of squared distances and each point's group."""
    random = np.random.default_rng(seed)
    # First centres: far from each other, but not always the farthest.
    centres = points[random.integers(len(points), size=1)]
    for _ in range(k - 1):
        away = weights * ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
        centres = np.vstack([centres, points[random.choice(len(points), p=away / away.sum())]])
    total = np.inf
    while True:
        apart = ((points[:, None] - centres) ** 2).sum(axis=2)
        group = apart.argmin(axis=1)
        for empty in set(range(k)) - set(group.tolist()):
            # Its centre moves to the worst placed point of a larger group.
            spare = np.bincount(group, minlength=k)[group] > 1
            group[np.where(spare, apart[np.arange(len(points)), group], -1).argmax()] = empty
        before, total = total, (weights * ((points - centres[group]) ** 2).sum(axis=1)).sum()
        if total >= before * (1 - 1e-12):
            return total, group
        centres = np.stack([np.average(points[group == g], axis=0, weights=weights[group == g]) for g in range(k)])


def area_groups(spark: SparkSession, data_dir: str, k: int = 5, starts: int = STARTS) -> DataFrame:
    """Areas in ``k`` groups of similar indicators, each scaled to 0..1.

    Groups are found by k-means from many random starts, which run side by side,
    one per task; the start with the least total of squared distances counts.
    Areas are pairs of a five-digit zip and one of five boroughs, so all of them
    fit into a task.  Areas with equal indicators are one point.  Groups are
    numbered from the highest mean property value down.
    """
    columns = ["property_avg", "ems_count", "lead_avg", "copper_avg"]
    spec = default_indicators(1, 1, 1, 1)
    points = add_points(area_indicators(spark, data_dir), spec)
    # Points count from the good end; a group is the same seen from either.
    points = write_table(points.select(*AREA_KEYS, *[F.col(i.points_column).alias(c) for i, c in zip(spec, columns, strict=True)]), new_run_dir(spark, "area_points"))
    distinct = points.groupBy(*columns).agg(F.count(F.lit(1)).alias("areas"))

    def run(keys: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(columns, ignore_index=True)
        x, n = group[columns].to_numpy(), group["areas"].to_numpy()
        total, found = grouped_points(x, n, min(k, len(x)), keys[0])
        return group[columns].assign(start=keys[0], total=total, found=found)

    tried = distinct.withColumn("start", F.explode(F.sequence(F.lit(1), F.lit(starts)))).groupBy("start").applyInPandas(
        run, ", ".join(f"{c} double" for c in columns) + ", start int, total double, found int"
    )
    tried = write_table(tried, new_run_dir(spark, "area_groupings"))
    best = tried.agg(F.min(F.struct("total", "start"))["start"]).scalar()
    grouped = points.join(tried.filter(F.col("start") == best), columns)
    means = grouped.groupBy("found").agg(F.count(F.lit(1)).alias("areas"), *[F.avg(c).alias(f"mean_{c}") for c in columns])
    order = Window.orderBy(F.desc("mean_property_avg"), *[f"mean_{c}" for c in columns[1:]])
    means = means.withColumn("group_no", F.row_number().over(order).cast("int"))
    distance = F.sqrt(sum(((F.col(c) - F.col(f"mean_{c}")) ** 2 for c in columns), F.lit(0.0)))
    return grouped.join(means, "found").select(*AREA_KEYS, "group_no", distance.alias("distance"), "areas")
