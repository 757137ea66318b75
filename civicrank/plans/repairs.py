"""Mending what cleaning throws away: records with a bad zip or borough text
get their area back, and the zips left out for high readings follow the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicrank.functions.text import BOROUGHS, EXCLUDED_WATER_ZIPS, five_digit_zip
from civicrank.operators import clean
from civicrank.operators.joins import broadcast_if_small
from civicrank.sources.sinks import replace_table, write_table
from civicrank.sources.tables import EMS, PROPERTY, WATER, read_table, table_path
from civicrank.sources.workspace import new_run_dir

FEEDS = {"water": WATER, "ems": EMS, "property": PROPERTY}

# (?U) makes \s match every white space of Unicode, no-break spaces too.
_OUTER_SPACE = r"(?U)\A\s+|\s+\z"
_INNER_SPACE = r"(?U)\s+"
_ZIP_WITH_TAIL = r"\A([0-9]{5})(?:\.0|-[0-9]{4})?\z"


# --- zips with high readings -------------------------------------------------


def water_outlier_zips(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean lead and copper per zip, and whether they lie far above the rest.

    A mean is high when it exceeds the third quartile of all zips' means by
    more than three times the distance between the quartiles.  The outliers are
    written to ``out_dir`` as a list (column ``zip``) that
    ``areas.area_indicators`` takes as ``excluded_zips``.  Quartiles are looked up
    among the means, of which there are at most 100,000.
    """
    kits = clean.clean_water(read_table(spark, data_dir, WATER), excluded=()).filter(five_digit_zip("zip"))
    means = kits.groupBy("zip").agg(F.count("*").alias("samples"), F.avg("lead_level").alias("lead_avg"), F.avg("copper_level").alias("copper_avg"))
    means = write_table(means, new_run_dir(spark, "water_zip_means"))
    metals = means.unpivot("zip", ["lead_avg", "copper_avg"], "metal", "mean")
    metal = Window.partitionBy("metal")
    placed = metals.withColumns({"zips": F.count("*").over(metal), "position": F.row_number().over(metal.orderBy("mean", "zip"))})
    quartile = lambda k: F.min(F.when(4 * F.col("position") >= k * F.col("zips"), F.col("mean")))
    quartiles = placed.groupBy("metal").agg(quartile(1).alias("q1"), quartile(3).alias("q3"))
    # A mean that only differs from the limit by rounding isn't above it.
    slack = 1e-9 * (F.abs("mean") + F.abs("q1") + F.abs("q3"))
    high = metals.join(F.broadcast(quartiles), "metal").withColumn("high", F.col("mean") - (F.col("q3") + 3 * (F.col("q3") - F.col("q1"))) > slack)
    flags = high.groupBy("zip").agg(*[F.bool_or((F.col("metal") == f"{m}_avg") & F.col("high")).alias(f"{m}_high") for m in ("lead", "copper")])
    judged = means.join(flags, "zip").withColumns({
        "outlier": F.col("lead_high") | F.col("copper_high"), "excluded_now": F.col("zip").cast("int").isin(*EXCLUDED_WATER_ZIPS),
    })
    replace_table(judged.filter("outlier").select("zip"), out_dir or new_run_dir(spark, "water_outlier_zips"))
    return judged


# --- records without a good area ------------------------------------------------


def trimmed_zip(c: Column | str) -> Column:
    """The five digits of a zip written with outer white space, a final
    ``.0`` or four more digits after a hyphen; else null."""
    digits = F.regexp_extract(F.regexp_replace(c, _OUTER_SPACE, ""), _ZIP_WITH_TAIL, 1)
    return F.nullif(digits, F.lit(""))


def trimmed_borough(feed: str, c: Column | str) -> Column:
    """The common name of a borough written with spare white space; null when
    it is none of the five."""
    name = clean.harmonized_borough(feed, F.regexp_replace(F.regexp_replace(c, _OUTER_SPACE, ""), _INNER_SPACE, " "))
    return F.when(name.isin(*BOROUGHS), name)


def _good_borough(feed: str) -> Column:
    return F.coalesce(clean.harmonized_borough(feed).isin(*BOROUGHS), F.lit(False))


def zips_of_dispatch_areas(ems: DataFrame) -> DataFrame:
    """dispatch_area, precinct and the zip (``home_zip``) that more than half
    of their dispatches with a good zip have."""
    place = ["dispatch_area", "precinct"]
    counts = ems.filter(five_digit_zip("zip")).dropna(subset=place).groupBy(*place, "zip").agg(F.count("*").alias("n"))
    most = counts.groupBy(*place).agg(F.max_by("zip", "n").alias("home_zip"), F.max("n").alias("most"), F.sum("n").alias("n"))
    return most.filter(2 * F.col("most") > F.col("n")).select(*place, "home_zip")


def boroughs_of_zips(tables: dict[str, DataFrame]) -> DataFrame:
    """Each zip (``of_zip``) with the borough that most rows of all feeds file
    it under, of equals the alphabetically first."""
    rows = None
    for feed, table in tables.items():
        good = table.filter(five_digit_zip("zip") & _good_borough(feed)).select("zip", clean.harmonized_borough(feed).alias("borough"))
        rows = good if rows is None else rows.unionByName(good)
    counts = rows.groupBy("zip", "borough").agg((-F.count("*")).alias("order"))
    return counts.groupBy(F.col("zip").alias("of_zip")).agg(F.min(F.struct("order", "borough"))["borough"].alias("home_borough"))


def area_repairs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every record without a good zip or borough, with both as far as they can
    be told, and the three tables written anew with these values in place.

    A zip is read from its trimmed text or else, for a dispatch, taken from its
    dispatch area and precinct; a borough from its trimmed text or else from the
    zip.  The tables under ``out_dir`` differ from those of ``data_dir`` in the
    repaired values alone, so every ranking job runs on either folder.  Only the
    faulty rows are joined; good ones are copied as they are.
    """
    out_dir = out_dir or new_run_dir(spark, "repaired_tables")
    tables = {feed: read_table(spark, data_dir, name) for feed, name in FEEDS.items()}
    # One row per five-digit zip: 100,000 at most.
    homes = F.broadcast(write_table(boroughs_of_zips(tables), new_run_dir(spark, "zip_boroughs")))
    result = None
    for feed, table in tables.items():
        good = five_digit_zip("zip") & _good_borough(feed)
        faulty = table.filter(~good).withColumns({"new_zip": trimmed_zip("zip"), "new_borough": trimmed_borough(feed, "borough")})
        if feed == "ems":
            places = write_table(zips_of_dispatch_areas(table), new_run_dir(spark, "dispatch_area_zips"))
            faulty = faulty.join(broadcast_if_small(places), ["dispatch_area", "precinct"], "left").withColumn("new_zip", F.coalesce("new_zip", "home_zip"))
        faulty = faulty.join(homes, F.col("new_zip") == F.col("of_zip"), "left").withColumn("new_borough", F.coalesce("new_borough", "home_borough"))
        faulty = write_table(faulty.select(*table.columns, "new_zip", "new_borough"), new_run_dir(spark, f"{feed}_repairs"))
        mended = faulty.withColumns({
            "zip": F.when(five_digit_zip("zip"), F.col("zip")).otherwise(F.coalesce("new_zip", "zip")),
            "borough": F.when(_good_borough(feed), F.col("borough")).otherwise(F.coalesce("new_borough", "borough")),
        })
        replace_table(table.filter(good).unionByName(mended.select(*table.columns)), table_path(out_dir, FEEDS[feed]))
        listed = faulty.select(
            F.lit(feed).alias("source"), F.col(table.columns[0]).cast("string").alias("record_id"), F.col("zip").alias("raw_zip"),
            F.col("borough").alias("raw_borough"), F.col("new_zip").alias("zip"), F.col("new_borough").alias("borough"),
        )
        result = listed if result is None else result.unionByName(listed)
    return result
