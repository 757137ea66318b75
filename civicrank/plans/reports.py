"""Reports that stand beside the ranking: water above its legal action
levels, zips filed under a wrong borough, the value history of parcels, and
the daily peaks of open incidents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicrank.functions.text import BOROUGHS, five_digit_zip
from civicrank.functions.times import utc_micros
from civicrank.operators import clean
from civicrank.operators.incidents import collapse_incidents
from civicrank.operators.score import AREA_KEYS
from civicrank.sources.sinks import write_table
from civicrank.sources.tables import EMS, PROPERTY, WATER, read_table
from civicrank.sources.workspace import new_run_dir

# Levels above which a water system has to act: ppb of lead, mg/L of copper.
LEAD_ACTION_LEVEL = 15.0
COPPER_ACTION_LEVEL = 1.3

DAY_MICROS = 86_400_000_000


def _real_area() -> Column:
    return five_digit_zip("zip") & F.col("borough").isin(*BOROUGHS)


def water_action_levels_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where tap water exceeds the action levels for lead and copper.

    An area exceeds a level when its 90th percentile, the sample at position
    ceil(0.9 * samples), is above it.  High-reading zips that the ranking
    leaves out are included, and kits sent twice count once.  Samples are
    reduced to counts per distinct level before they are put in order.
    """
    kits = clean.clean_water(read_table(spark, data_dir, WATER).dropDuplicates(), excluded=()).filter(_real_area())
    measures = F.array(*[F.struct(F.lit(m).alias("metal"), F.col(f"{m}_level").alias("level")) for m in ("lead", "copper")])
    levels = kits.select(*AREA_KEYS, F.inline(measures)).groupBy(*AREA_KEYS, "metal", "level").agg(F.count("*").alias("kits"))
    metal = Window.partitionBy(*AREA_KEYS, "metal")
    up_to = metal.orderBy("level").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = levels.withColumns({"samples": F.sum("kits").over(metal), "position": F.sum("kits").over(up_to)})

    def p90(name: str) -> Column:
        return F.min(F.when((F.col("metal") == name) & (10 * F.col("position") >= 9 * F.col("samples")), F.col("level")))

    def above(name: str, limit: float) -> Column:
        return F.coalesce(F.sum(F.when((F.col("metal") == name) & (F.col("level") > limit), F.col("kits"))), F.lit(0))

    return placed.groupBy(*AREA_KEYS).agg(
        F.max("samples").alias("samples"), p90("lead").alias("lead_p90"), p90("copper").alias("copper_p90"),
        above("lead", LEAD_ACTION_LEVEL).alias("lead_above"), above("copper", COPPER_ACTION_LEVEL).alias("copper_above"),
    ).withColumn("exceeds", (F.col("lead_p90") > LEAD_ACTION_LEVEL) | (F.col("copper_p90") > COPPER_ACTION_LEVEL))


def zip_borough_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of zip and borough that contradict the zip's home borough.

    Home is the borough that most cleaned rows of the three feeds file the
    zip under (of equals, the alphabetically first).  ``ranked`` marks pairs
    that all feeds hold, which therefore enter the ranking as a false area.
    """
    feeds = {
        "water_rows": clean.clean_water(read_table(spark, data_dir, WATER)),
        "ems_rows": clean.clean_ems(read_table(spark, data_dir, EMS)),
        "property_rows": clean.clean_property(read_table(spark, data_dir, PROPERTY)),
    }
    rows = None
    for name, feed in feeds.items():
        named = feed.filter(_real_area()).select(*AREA_KEYS, F.lit(name).alias("feed"))
        rows = named if rows is None else rows.unionByName(named)
    pairs = rows.groupBy(*AREA_KEYS).agg(F.count("*").alias("total"), *[F.count_if(F.col("feed") == name).alias(name) for name in feeds])
    of_zip = Window.partitionBy("zip")
    home = F.min(F.struct((-F.col("total")).alias("order"), "borough")).over(of_zip)
    pairs = pairs.withColumns({"home": home, "zip_total": F.sum("total").over(of_zip)})
    return pairs.filter("borough <> home.borough").select(
        *AREA_KEYS, F.col("home.borough").alias("home_borough"), *feeds,
        (-F.col("home.order") / F.col("zip_total")).alias("home_share"),
        F.expr("water_rows > 0 and ems_rows > 0 and property_rows > 0").alias("ranked"),
    )


def parcel_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parcel's value over time, one row per period of equal value.

    The greatest value among a day's notices is that day's.  A period ends
    the day before the value changes; the last one is open (``valid_to``
    null).  Notices without a date or a plain value are left out.
    """
    notices = clean.clean_property(read_table(spark, data_dir, PROPERTY), extra=("parcel_key", "notice_date"))
    days = notices.filter("notice_date is not null").groupBy("parcel_key", F.to_date("notice_date").alias("day"))
    days = days.agg(F.max("property_value").alias("property_value"), F.count("*").alias("notices"))
    in_order = Window.partitionBy("parcel_key").orderBy("day")
    changed = ~F.col("property_value").eqNullSafe(F.lag("property_value").over(in_order))
    periods = days.withColumn("changed", changed).withColumn("period", F.count_if("changed").over(in_order))
    periods = periods.groupBy("parcel_key", "period").agg(
        F.min("day").alias("valid_from"), F.max("property_value").alias("property_value"), F.sum("notices").alias("notices")
    )
    next_from = F.lead("valid_from").over(Window.partitionBy("parcel_key").orderBy("valid_from"))
    return periods.select("parcel_key", "valid_from", F.date_sub(next_from, 1).alias("valid_to"), "property_value", "notices")


def ems_open_incident_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each borough's highest number of incidents open at one moment of a UTC
    day, when that was first reached, and the incidents opened that day.

    An incident is open from its call until it is closed.  Calls and closings
    are steps of +1 and -1, added up per borough and moment.  Each day is swept
    on its own, as if it began with none open.  What is still open at midnight
    raises the whole day alike, so it is added to the day's peak afterwards,
    from a running sum over days.
    """
    incidents = collapse_incidents(read_table(spark, data_dir, EMS))
    opened, closed = utc_micros(incidents, "incident_at"), utc_micros(incidents, "closed_at")
    incidents = clean.clean_ems(incidents.withColumns({"opened": opened, "closed": closed}), extra=("opened", "closed"))
    incidents = incidents.filter(F.col("borough").isin(*BOROUGHS) & (F.col("closed") > F.col("opened")))
    step = lambda at, change, calls: F.struct(F.col(at).alias("at"), F.lit(change).alias("change"), F.lit(calls).alias("calls"))
    steps = incidents.select("borough", F.inline(F.array(step("opened", 1, 1), step("closed", -1, 0))))
    steps = steps.groupBy("borough", "at").agg(F.sum("change").alias("change"), F.sum("calls").alias("calls"))
    steps = steps.withColumn("day", F.floor(F.col("at") / DAY_MICROS))

    def peak(open_now: Column, at: Column) -> Column:
        return F.struct(open_now.alias("open"), (-at).alias("sooner"))

    open_now = F.sum("change").over(Window.partitionBy("borough", "day").orderBy("at"))
    days = steps.withColumn("open", open_now).groupBy("borough", "day").agg(
        F.max(peak(F.col("open"), F.col("at"))).alias("peak"), F.min("at").alias("first_step"),
        F.sum("change").alias("change"), F.sum("calls").alias("opened"),
    )
    days = write_table(days, new_run_dir(spark, "incident_days"))

    # Every day from a borough's first to its last, also those without a step.
    # Midnight counts as a moment of its own unless the day's first step is then.
    span = days.groupBy("borough").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    earlier = Window.partitionBy("borough").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    midnight = F.col("day") * DAY_MICROS
    at_midnight = F.when(~F.col("first_step").eqNullSafe(midnight), peak(F.lit(0).cast("bigint"), midnight))
    days = span.join(days, ["borough", "day"], "left").select(
        "borough", "day", F.greatest("peak", at_midnight).alias("peak"), F.coalesce("opened", F.lit(0)).alias("opened"),
        F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"),
    )
    return days.withColumn("peak_open", F.col("carried") + F.col("peak.open")).filter("peak_open > 0").select(
        "borough", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "peak_open",
        F.timestamp_micros(-F.col("peak.sooner")).alias("peak_at"), "opened",
    )
