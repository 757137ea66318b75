"""Forecast of incidents per borough and day, for planning ambulance shifts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicrank.functions.text import BOROUGHS
from civicrank.functions.times import utc_micros
from civicrank.operators import clean
from civicrank.sources.sinks import write_table
from civicrank.sources.tables import EMS, read_table
from civicrank.sources.workspace import new_run_dir

DAY_MICROS = 86_400_000_000
HORIZON = 28
# A model takes its level from the first number of weeks before the forecast,
# and the pattern of the seven weekdays from the second.  The first model is the
# plain mean of each weekday.
MODELS = ((8, 8), (8, 26), (8, 52), (4, 52), (26, 52))
TRIALS = 3


def daily_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct incidents per borough and UTC day (days since 1970)."""
    calls = read_table(spark, data_dir, EMS)
    day = F.floor(utc_micros(calls, "incident_at") / DAY_MICROS).cast("int")
    calls = clean.clean_ems(calls.withColumn("day", day), extra=("incident_id", "day")).filter(F.col("borough").isin(*BOROUGHS))
    return calls.groupBy("borough", "day").agg(F.count_distinct("incident_id").alias("incidents"))


def ems_daily_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per borough and day over the last four complete weeks, beside
    the forecast made before them, and the forecast of the next four.

    Each borough's forecast comes from the one of ``MODELS`` that did best in the
    ``TRIALS`` four-week periods before it, so no forecast rests on the days it
    is for.  The latest day in the data is incomplete and left out.  After the
    first count only rows per borough and day are left, five a day.
    """
    counted = write_table(daily_incidents(spark, data_dir), new_run_dir(spark, "daily_incidents"))
    last = counted.agg((F.max("day") - 1).alias("last_day"), F.min("day").alias("first_day"))
    oldest = 7 * max(max(m) for m in MODELS) + HORIZON * (TRIALS + 1)
    span = F.sequence(F.greatest(F.least("first_day", "last_day"), F.col("last_day") - oldest), F.col("last_day"))
    boroughs = counted.select("borough").distinct().withColumns({c: last.select(c).scalar() for c in last.columns})
    days = boroughs.select("borough", "last_day", F.explode(span).alias("day")).join(counted, ["borough", "day"], "left").na.fill(0, ["incidents"])
    days = write_table(days, new_run_dir(spark, "borough_days"))

    # Period 0 is the future, 1 the test days, later numbers the trials.
    periods = F.explode(F.sequence(F.lit(0), F.lit(TRIALS + 1))).alias("period")
    before = days.select("*", periods).withColumn("age", F.col("last_day") - HORIZON * F.col("period") - F.col("day")).filter("age >= 0")
    within = lambda weeks: F.avg(F.when(F.col("age") < 7 * weeks, F.col("incidents")))
    lengths = sorted({weeks for model in MODELS for weeks in model})
    levels = before.groupBy("borough", "period").agg(*[within(w).alias(f"level_{w}") for w in lengths])
    weekdays = before.groupBy("borough", "period", (F.col("day") % 7).alias("weekday")).agg(*[within(w).alias(f"weekday_{w}") for w in lengths])
    guess = lambda level, pattern: F.coalesce(F.col(f"weekday_{pattern}") * F.try_divide(F.col(f"level_{level}"), F.col(f"level_{pattern}")), F.col(f"level_{level}"), F.lit(0.0))
    models = F.posexplode(F.array(*[guess(*m) for m in MODELS])).alias("model", "forecast")

    ahead = boroughs.select("borough", "last_day", periods).select("*", F.explode(F.sequence(F.lit(1), F.lit(HORIZON))).alias("ahead"))
    ahead = ahead.withColumn("day", F.col("last_day") - HORIZON * F.col("period") + F.col("ahead")).withColumn("weekday", F.col("day") % 7)
    tried = ahead.join(levels, ["borough", "period"], "left").join(weekdays, ["borough", "period", "weekday"], "left")
    tried = tried.select("borough", "period", "day", models).join(days.select("borough", "day", "incidents"), ["borough", "day"], "left")
    tried = write_table(tried, new_run_dir(spark, "tried_forecasts"))

    errors = tried.groupBy("borough", "period", "model").agg(F.sum(F.abs(F.col("forecast") - F.col("incidents"))).alias("error"))
    earlier = Window.partitionBy("borough", "model").orderBy("period").rowsBetween(1, TRIALS)
    errors = errors.withColumn("error", F.coalesce(F.sum("error").over(earlier), F.lit(0.0))).filter("period <= 1")
    best = errors.groupBy("borough", "period").agg(F.min(F.struct("error", "model"))["model"].alias("model"))
    chosen = tried.join(best, ["borough", "period", "model"])
    # Test days before the first day of the data had no incidents.
    incidents = F.when(F.col("period") == 1, F.coalesce("incidents", F.lit(0)))
    return chosen.select("borough", F.date_from_unix_date("day").alias("day"), incidents.cast("bigint").alias("incidents"), "forecast")
