"""How far an area's rank may be off by chance.

The three feeds are drawn anew many times, each time as many rows as there are,
at random and with replacement, and the areas ranked from what was drawn.  No
row is copied for this.  How many of a feed's rows fall to each area is one
multinomial draw from the areas' shares; the mean over an area's drawn rows needs
only how often each of its values was drawn, which is another.  Work therefore
grows with areas and distinct values, not with rows.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicrank.functions.text import BOROUGHS, non_blank
from civicrank.operators import clean
from civicrank.operators.aggregate import competition_rank
from civicrank.operators.score import AREA_KEYS, add_points_within, add_score
from civicrank.plans.areas import area_indicators, rank_areas
from civicrank.sources.sinks import write_table
from civicrank.sources.tables import EMS, PROPERTY, WATER, read_table
from civicrank.sources.workspace import new_run_dir

REPLICATES = 2000
# Replicates drawn by one task.
BLOCK = 100
# Values of an area that agree in this many leading digits count as equal.
DIGITS = 4
MOST_COUNTS = 4_000_000


def leading_digits(c: str) -> Column:
    """A number's order of magnitude and leading digits; null for zero."""
    power = F.floor(F.log10(F.abs(F.nullif(F.col(c), F.lit(0.0)))))
    return F.struct(power.alias("power"), F.round(F.col(c) / F.pow(F.lit(10.0), power - (DIGITS - 1))).alias("digits"))


def value_counts_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """feed, zip, borough, the values ``a`` and ``b`` and the number ``n`` of
    rows with them, over the cleaned rows of the three feeds: lead and copper for
    water, the property value, and nothing for dispatches."""
    water = clean.clean_water(read_table(spark, data_dir, WATER)).select(F.lit("water").alias("feed"), *AREA_KEYS, F.col("lead_level").alias("a"), F.col("copper_level").alias("b"))
    none = F.lit(0.0).alias("b")
    values = clean.clean_property(read_table(spark, data_dir, PROPERTY)).filter(non_blank(AREA_KEYS))
    values = values.select(F.lit("property").alias("feed"), *AREA_KEYS, F.col("property_value").alias("a"), none)
    calls = clean.clean_ems(read_table(spark, data_dir, EMS)).select(F.lit("ems").alias("feed"), *AREA_KEYS, F.lit(0.0).alias("a"), none)
    rows = water.unionByName(values).unionByName(calls).filter(F.col("borough").isin(*BOROUGHS))
    alike = rows.groupBy("feed", *AREA_KEYS, leading_digits("a").alias("a_digits"), leading_digits("b").alias("b_digits"))
    # The middle of nearly equal values doesn't depend on the order of rows.
    middle = lambda c: ((F.min(c) + F.max(c)) / 2).alias(c)
    return alike.agg(middle("a"), middle("b"), F.count("*").alias("n")).drop("a_digits", "b_digits")


def drawn_counts(areas: DataFrame, replicates: int, seed: int) -> DataFrame:
    """feed, zip, borough, ``block`` and ``drawn``: how many of the feed's drawn
    rows fall to the area in each of the block's replicates.  ``areas`` holds the
    rows ``n`` of each area and ``total`` of the whole feed; an area is a zip in
    one of five boroughs, so all of a feed's areas fit into a task."""

    def draw(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(list(AREA_KEYS), ignore_index=True)
        random = np.random.default_rng([seed, zlib.crc32(key[0].encode()), key[1]])
        total = int(group["total"][0])
        others = total - group["n"].sum()
        size = min(BLOCK, replicates - BLOCK * key[1])
        counts = random.multinomial(total, np.append(group["n"], others) / total, size=size)[:, :-1]
        return group[["feed", *AREA_KEYS]].assign(block=key[1], drawn=list(counts.T))

    blocks = F.explode(F.sequence(F.lit(0), F.lit((replicates - 1) // BLOCK))).alias("block")
    return areas.select("*", blocks).groupBy("feed", "block").applyInPandas(draw, "feed string, zip string, borough string, block int, drawn array<long>")


def drawn_means(values: DataFrame, counts: DataFrame, seed: int) -> DataFrame:
    """feed, zip, borough, ``replicate``, the rows ``drawn`` (at least one) and
    the means ``a`` and ``b`` of their values."""

    def average(key: tuple, own: pd.DataFrame, draws: pd.DataFrame) -> pd.DataFrame:
        own, draws = own.sort_values(["a", "b"], ignore_index=True), draws.sort_values("block")
        random = np.random.default_rng([seed, zlib.crc32("\n".join(key).encode())])
        drawn = np.concatenate(draws["drawn"].to_list()) if len(draws) else np.empty(0, np.int64)
        shares, pairs = own["n"].to_numpy() / own["n"].sum(), own[["a", "b"]].to_numpy()
        step = max(1, MOST_COUNTS // len(own))
        sums = [random.multinomial(drawn[i : i + step], shares) @ pairs for i in range(0, len(drawn), step)]
        there = drawn > 0
        means = np.concatenate(sums)[there] / drawn[there, None]
        result = {"feed": key[0], "zip": key[1], "borough": key[2], "replicate": np.flatnonzero(there), "drawn": drawn[there], "a": means[:, 0], "b": means[:, 1]}
        return pd.DataFrame(result)

    keys = ["feed", *AREA_KEYS]
    return values.groupBy(*keys).cogroup(counts.groupBy(*keys)).applyInPandas(average, "feed string, zip string, borough string, replicate int, drawn long, a double, b double")


def area_rank_confidence(spark: SparkSession, data_dir: str, seed: int = 0, replicates: int = REPLICATES) -> DataFrame:
    """Each area's rank, the ends ``rank_low`` and ``rank_high`` of the middle
    80% of the ranks it has when the feeds are drawn anew, and how often it is
    among the first ten.  Replicates without the area don't count for it.

    2,000 replicates put a share within 0.05 of its true value for all areas of a
    city at once.  The same ``seed`` and tables give the same rows.
    """
    indicators = area_indicators(spark, data_dir)
    base = competition_rank(rank_areas(indicators), "score", "base_rank").drop("score")
    # Only areas that all feeds hold can be ranked, whatever is drawn.
    values = value_counts_by_area(spark, data_dir).join(indicators.select(*AREA_KEYS), list(AREA_KEYS), "left_semi")
    values = write_table(values, new_run_dir(spark, "area_values"))
    totals = {feed: read_table(spark, data_dir, name).count() for feed, name in (("water", WATER), ("ems", EMS), ("property", PROPERTY))}
    total = F.create_map(*[F.lit(x) for item in totals.items() for x in item])[F.col("feed")]
    areas = values.groupBy("feed", *AREA_KEYS).agg(F.sum("n").alias("n")).withColumn("total", total)
    counts = write_table(drawn_counts(areas, replicates, seed), new_run_dir(spark, "drawn_counts"))
    means = drawn_means(values, counts, seed)

    of_feed = lambda feed, c: F.max(F.when(F.col("feed") == feed, F.col(c)))
    drawn = means.groupBy("replicate", *AREA_KEYS).agg(
        of_feed("property", "a").alias("property_avg"), of_feed("ems", "drawn").alias("ems_count"),
        of_feed("water", "a").alias("lead_avg"), of_feed("water", "b").alias("copper_avg"),
    ).dropna()
    drawn = write_table(drawn, new_run_dir(spark, "drawn_indicators"))
    scores = add_score(add_points_within(drawn, ["replicate"]))
    ranked = scores.withColumn("rank", F.rank().over(Window.partitionBy("replicate").orderBy(F.desc("score"))))
    end = lambda share: F.expr(f"cast(percentile_disc({share}) within group (order by rank) as int)")
    spread = ranked.groupBy(*AREA_KEYS).agg(end(0.1).alias("rank_low"), end(0.9).alias("rank_high"), F.avg((F.col("rank") <= 10).cast("double")).alias("top10_share"))
    return base.join(spread, list(AREA_KEYS), "left").select(*AREA_KEYS, "base_rank", "rank_low", "rank_high", "top10_share")
