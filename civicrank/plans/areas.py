"""Area indicators, the ranking and its explanations.

Pipeline: clean each feed (narrow), aggregate it per area (one shuffle per
feed, partial aggregation first), join the three area tables on (zip,
borough) (co-partitioned by those aggregations, so no extra shuffle),
write the joined table, then scale and score it with bounds fitted in one
aggregate over the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicrank.functions.text import BOROUGHS, five_digit_zip, non_blank, upper_text
from civicrank.operators import clean
from civicrank.operators.aggregate import competition_rank, distinct_rows, top_k
from civicrank.operators.score import (
    AREA_KEYS,
    add_points,
    add_points_within,
    add_score,
    default_indicators,
    fit_bounds,
    join_indicators,
    ranking_order,
)
from civicrank.sources.sinks import publish_table
from civicrank.sources.tables import EMS, POPULATION, PROPERTY, WATER, read_table
from civicrank.sources.workspace import new_run_dir

# --- per-area aggregates of cleaned rows -----------------------------------


def water_area_means(clean_water: DataFrame) -> DataFrame:
    """Mean lead and copper and sample count per exact (zip, borough)."""
    return clean_water.groupBy(*AREA_KEYS).agg(
        F.avg("lead_level").alias("lead_avg"),
        F.avg("copper_level").alias("copper_avg"),
        F.count(F.lit(1)).alias("samples"),
    )


def ems_area_counts(clean_ems: DataFrame) -> DataFrame:
    """Dispatch records per exact (zip, borough); a plain row count."""
    return clean_ems.groupBy(*AREA_KEYS).agg(F.count(F.lit(1)).alias("ems_count"))


def property_area_means(clean_property: DataFrame) -> DataFrame:
    """Mean property value and notice count per area, leaving out notices
    whose zip or borough is null or empty."""
    return (
        clean_property.filter(non_blank(["zip", "borough"]))
        .groupBy(*AREA_KEYS)
        .agg(F.avg("property_value").alias("property_avg"), F.count(F.lit(1)).alias("notices"))
    )


# --- jobs --------------------------------------------------------------------


def water_by_area(spark: SparkSession, data_dir: str, excluded_zips: str | None = None) -> DataFrame:
    """Mean lead and copper level per area over the cleaned water rows.

    ``excluded_zips`` is the path of a written list of zips (column ``zip``, as
    ``repairs.water_outlier_zips`` leaves it) to leave out in place of the fixed
    five."""
    tap = read_table(spark, data_dir, WATER)
    if excluded_zips is None:
        return water_area_means(clean.clean_water(tap))
    listed = spark.read.parquet(excluded_zips).select("zip")  # 100,000 five-digit zips at most
    return water_area_means(clean.clean_water(tap, excluded=()).join(F.broadcast(listed), "zip", "left_anti"))


def water_by_area_distinct_kits(spark: SparkSession, data_dir: str) -> DataFrame:
    """``water_by_area`` with rows that were sent twice, equal in every
    column, counted once."""
    return water_area_means(clean.clean_water(read_table(spark, data_dir, WATER).dropDuplicates()))


def ems_rate_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatches per 1,000 residents of each area with dispatches or
    residents; null for an area without residents."""
    named = F.col("borough").isin(*BOROUGHS) & five_digit_zip("zip")
    people = read_table(spark, data_dir, POPULATION).withColumn("borough", upper_text("borough")).filter(named)
    people = people.groupBy(*AREA_KEYS).agg(F.coalesce(F.sum("residents"), F.lit(0)).alias("residents"))
    areas = ems_by_area(spark, data_dir).filter(named).join(people, list(AREA_KEYS), "full")
    areas = areas.na.fill(0, ["ems_count", "residents"])
    rate = 1000 * F.col("ems_count") / F.nullif(F.col("residents"), F.lit(0))
    return areas.select(*AREA_KEYS, "ems_count", "residents", rate.alias("per_1000"))


def ems_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatch records per area over the cleaned dispatch rows."""
    return ems_area_counts(clean.clean_ems(read_table(spark, data_dir, EMS)))


def property_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean property value per area over the cleaned notices."""
    return property_area_means(clean.clean_property(read_table(spark, data_dir, PROPERTY)))


def area_indicator_frame(spark: SparkSession, data_dir: str, excluded_zips: str | None = None) -> DataFrame:
    """The four indicators for areas present in all three feeds (lazy)."""
    return join_indicators(
        property_by_area(spark, data_dir), water_by_area(spark, data_dir, excluded_zips), ems_by_area(spark, data_dir)
    )


def area_indicators(spark: SparkSession, data_dir: str, out_dir: str | None = None, excluded_zips: str | None = None) -> DataFrame:
    """Write the joined indicator table and return it; ``excluded_zips`` as in
    ``water_by_area``.

    Scaling needs two passes over the joined areas (bounds, then points);
    writing the small joined table once lets both read it instead of
    re-running three aggregations over the feeds.
    """
    table_dir = out_dir or new_run_dir(spark, "area_indicators")
    return publish_table(area_indicator_frame(spark, data_dir, excluded_zips), table_dir)


def indicator_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum of each indicator over the joined areas."""
    return fit_bounds(area_indicators(spark, data_dir))


def _components(indicators: DataFrame, spec) -> DataFrame:
    return add_points(indicators, spec)


def area_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per indicator for each joined area, higher always better."""
    spec = default_indicators()
    pts = _components(area_indicators(spark, data_dir), spec)
    return pts.select(*AREA_KEYS, *[i.points_column for i in spec])


def rank_areas(indicators: DataFrame, spec=None) -> DataFrame:
    """(zip, borough, score) best first, from a written indicator table."""
    spec = spec or default_indicators()
    scored = add_score(_components(indicators, spec), spec)
    return scored.select(*AREA_KEYS, "score").orderBy(*ranking_order())


def area_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas ranked by the 0-30 score, best first, every area returned."""
    return rank_areas(area_indicators(spark, data_dir))


def area_ranking_weighted(spark: SparkSession, data_dir: str, property_weight: float = 10,
                          ems_weight: float = 10, lead_weight: float = 5,
                          copper_weight: float = 5) -> DataFrame:
    """The area ranking with chosen non-negative indicator weights; the
    defaults reproduce ``area_ranking``."""
    weights = (property_weight, ems_weight, lead_weight, copper_weight)
    if any(w < 0 for w in weights):
        raise ValueError("weights must be non-negative")
    return rank_areas(area_indicators(spark, data_dir), default_indicators(*weights))


def area_ranking_water_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted ranking that puts tap-water quality first: property 5,
    dispatches 5, lead 10, copper 10."""
    return area_ranking_weighted(spark, data_dir, 5, 5, 10, 10)


def area_ranking_distinct(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The area ranking with repeated records counted once.

    Water kits and property notices sent twice byte for byte count once
    (found by a hash of the whole row), and the dispatch indicator counts distinct
    incidents per area, so resends and revisions no longer inflate it.
    Cleaning, joining and scoring are those of ``area_ranking``.
    """
    water = water_area_means(clean.clean_water(read_table(spark, data_dir, WATER).dropDuplicates()))
    ems = (
        clean.clean_ems(read_table(spark, data_dir, EMS), extra=("incident_id",))
        .groupBy(*AREA_KEYS).agg(F.count_distinct("incident_id").alias("ems_count"))
    )
    notices = distinct_rows(read_table(spark, data_dir, PROPERTY), ["zip", "borough", "market_value", "mail_flag"])
    prop = property_area_means(clean.clean_property(notices))
    table_dir = out_dir or new_run_dir(spark, "area_indicators_distinct")
    return rank_areas(publish_table(join_indicators(prop, water, ems), table_dir))


def area_ranking_by_year(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The area ranking computed separately for each calendar year, to show
    how areas move between years.

    Each cleaned record is placed in the year of its own time: collection
    for water kits, incident for dispatches, notice date for property
    notices; records without that time are left out.  Indicators are
    aggregated per (year, zip, borough), joined within the year, written
    once, and scaled with bounds fitted over that year's joined areas only.
    Columns: year, zip, borough, score and rank (1 + areas of the same year
    with a strictly higher score), ordered by year, then as
    ``area_ranking``.  The rank is a window per year, whose rows are the
    year's areas.
    """
    by = ["year", *AREA_KEYS]
    water = clean.clean_water(read_table(spark, data_dir, WATER), extra=("collected_at",))
    ems = clean.clean_ems(read_table(spark, data_dir, EMS), extra=("incident_at",))
    prop = clean.clean_property(read_table(spark, data_dir, PROPERTY), extra=("notice_date",))
    water_area = (
        water.withColumn("year", F.year("collected_at")).filter(F.col("year").isNotNull()).groupBy(*by)
        .agg(F.avg("lead_level").alias("lead_avg"), F.avg("copper_level").alias("copper_avg"))
    )
    ems_area = (
        ems.withColumn("year", F.year("incident_at")).filter(F.col("year").isNotNull()).groupBy(*by)
        .agg(F.count(F.lit(1)).alias("ems_count"))
    )
    prop_area = (
        prop.withColumn("year", F.year("notice_date"))
        .filter(F.col("year").isNotNull() & non_blank(["zip", "borough"])).groupBy(*by)
        .agg(F.avg("property_value").alias("property_avg"))
    )
    keep = F.col("borough").isin(*BOROUGHS)
    joined = (
        prop_area.filter(keep).join(water_area.filter(keep), by, "inner").join(ems_area.filter(keep), by, "inner")
        .select(*by, "property_avg", "ems_count", "lead_avg", "copper_avg")
    )
    indicators = publish_table(joined, out_dir or new_run_dir(spark, "area_indicators_by_year"))
    spec = default_indicators()
    scored = add_score(add_points_within(indicators, ["year"], spec), spec)
    rank = F.rank().over(Window.partitionBy("year").orderBy(F.col("score").desc_nulls_last())).cast("int")
    return scored.select(F.col("year").cast("int").alias("year"), *AREA_KEYS, "score", rank.alias("rank")).orderBy(
        F.col("year").asc(), *ranking_order()
    )


def area_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators, points, score and competition rank for every ranked area."""
    spec = default_indicators()
    scored = add_score(_components(area_indicators(spark, data_dir), spec), spec)
    ranked = competition_rank(scored, "score")
    return ranked.select(
        *AREA_KEYS, "property_avg", "ems_count", "lead_avg", "copper_avg",
        *[i.points_column for i in spec], "score", "rank",
    ).orderBy(*ranking_order())


def top_areas(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best-scoring areas with their position."""
    ranking = area_ranking(spark, data_dir)
    out = top_k(ranking, ranking_order(), k)
    return out.select("position", *AREA_KEYS, "score")


def best_area_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borough: best area (ties to the smallest zip), area count and
    mean rounded score."""
    ranking = area_ranking(spark, data_dir)
    best = F.min(F.when(F.col("score").isNotNull(), F.struct((-F.col("score")).alias("s"), F.col("zip").alias("z"))))
    return (
        ranking.groupBy("borough")
        .agg(best.alias("_best"), F.count(F.lit(1)).alias("areas"), F.avg("score").alias("mean_score"))
        .select(
            "borough",
            F.col("_best.z").alias("best_zip"),
            (-F.col("_best.s")).alias("best_score"),
            "areas",
            "mean_score",
        )
    )


def area_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which feeds each area appears in, and whether it is ranked.

    One pass: the cleaned rows of the three feeds are tagged with their
    source, unioned and grouped once per area (a null borough is one area).
    """
    def tagged(df: DataFrame, w: int, e: int, p: int) -> DataFrame:
        return df.select(*AREA_KEYS, F.lit(w).alias("w"), F.lit(e).alias("e"), F.lit(p).alias("p"))

    water = tagged(clean.clean_water(read_table(spark, data_dir, WATER)), 1, 0, 0)
    ems = tagged(clean.clean_ems(read_table(spark, data_dir, EMS)), 0, 1, 0)
    prop = tagged(
        clean.clean_property(read_table(spark, data_dir, PROPERTY)).filter(non_blank(["zip", "borough"])), 0, 0, 1
    )
    grouped = water.unionByName(ems).unionByName(prop).groupBy(*AREA_KEYS).agg(
        (F.max("w") == 1).alias("in_water"), (F.max("e") == 1).alias("in_ems"), (F.max("p") == 1).alias("in_property")
    )
    ranked = (
        F.col("in_water") & F.col("in_ems") & F.col("in_property")
        & F.coalesce(F.col("borough").isin(*BOROUGHS), F.lit(False))
    )
    return grouped.withColumn("ranked", ranked)
