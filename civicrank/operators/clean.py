"""Cleaning rules for the three feeds, and the matching reject lists.

Each source has a set of named rules.  The clean operator keeps rows that
pass every rule; the reject operator lists the others with the first rule
they fail, so that every input row lands in exactly one of the two.  All
rules are plain column expressions: cleaning is a narrow ``filter`` +
``select`` with no shuffle, and Catalyst pushes the column selection into
the Parquet scan.

Raw column names are those of the stored tables: ``tap_samples``
(zip, borough, lead_text, copper_text), ``ems_dispatches`` (zip, borough,
initial_call_type) and ``value_notices`` (zip, borough, market_value,
mail_flag).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicrank.functions.text import (
    EXCLUDED_WATER_ZIPS,
    digits_only,
    finite_number,
    five_digit_zip,
    is_sentinel_value,
    non_blank,
    recode,
    upper_text,
    whole_number,
)

# Source-specific borough spellings and the common name they map to, applied
# after upper-casing.
WATER_BOROUGH_ALIASES = {"NEW YORK": "MANHATTAN"}
EMS_BOROUGH_ALIASES = {"RICHMOND / STATEN ISLAND": "STATEN ISLAND"}
PROPERTY_BOROUGH_ALIASES = {"STATEN IS": "STATEN ISLAND"}

BOROUGH_ALIASES = {
    "water": WATER_BOROUGH_ALIASES,
    "ems": EMS_BOROUGH_ALIASES,
    "property": PROPERTY_BOROUGH_ALIASES,
}


def harmonized_borough(source: str, borough: Column | str = "borough") -> Column:
    """Upper-case a raw borough and apply the source's alias."""
    return recode(upper_text(borough), BOROUGH_ALIASES[source])


# --- water -----------------------------------------------------------------

def water_zip_ok(zip_col: Column | str = "zip", excluded=EXCLUDED_WATER_ZIPS) -> Column:
    """Zip reads as a whole number and is not one of the excluded zips."""
    n = whole_number(zip_col)
    return F.coalesce(n.isNotNull() & ~n.isin(*excluded), F.lit(False))


def water_rules(excluded=EXCLUDED_WATER_ZIPS) -> dict[str, Column]:
    """Named water rules, in reporting order; each is true when it passes."""
    return {
        "zip": water_zip_ok("zip", excluded),
        "lead": finite_number("lead_text").isNotNull(),
        "copper": finite_number("copper_text").isNotNull(),
    }


def clean_water(tap: DataFrame, excluded=EXCLUDED_WATER_ZIPS, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed water rows: valid, non-excluded zip and readable levels.

    Columns: zip (as given), borough (upper-cased, ``NEW YORK`` renamed to
    ``MANHATTAN``), lead_level, copper_level, and the raw columns named in
    ``extra`` unchanged.
    """
    rules = water_rules(excluded)
    keep = rules["zip"] & rules["lead"] & rules["copper"]
    return tap.filter(keep).select(
        F.col("zip"),
        harmonized_borough("water").alias("borough"),
        finite_number("lead_text").alias("lead_level"),
        finite_number("copper_text").alias("copper_level"),
        *extra,
    )


def water_level_quarantine(tap: DataFrame) -> DataFrame:
    """Water rows whose lead or copper text is not a finite number, whatever
    their zip, with reason ``lead``, ``copper`` or ``both``."""
    lead_bad = finite_number("lead_text").isNull()
    copper_bad = finite_number("copper_text").isNull()
    reason = (
        F.when(lead_bad & copper_bad, "both").when(lead_bad, "lead").when(copper_bad, "copper")
    )
    return tap.filter(lead_bad | copper_bad).select(
        "kit_id", "zip", "borough", "lead_text", "copper_text", reason.alias("reason")
    )


# --- ems -------------------------------------------------------------------

def ems_rules() -> dict[str, Column]:
    return {
        "zip": five_digit_zip("zip"),
        "borough": F.col("borough").isNotNull(),
    }


def _ems_keep() -> Column:
    r = ems_rules()
    return r["zip"] & r["borough"]


def clean_ems(ems: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Join-ready dispatch rows: five-digit zip, borough present (empty text
    kept), upper-cased and with the Staten Island alias renamed.

    ``extra`` names raw columns to carry along unchanged.
    """
    return ems.filter(_ems_keep()).select(
        F.col("zip"), harmonized_borough("ems").alias("borough"), *extra
    )


def clean_ems_calls(ems: DataFrame) -> DataFrame:
    """As ``clean_ems`` but with the borough only upper-cased (no alias), and
    the initial call type kept as ``call_type``."""
    return ems.filter(_ems_keep()).select(
        F.col("zip"),
        upper_text("borough").alias("borough"),
        F.col("initial_call_type").alias("call_type"),
    )


def ems_rejects(ems: DataFrame) -> DataFrame:
    """Dispatch rows ``clean_ems`` drops, with reason ``zip`` or ``borough``."""
    r = ems_rules()
    reason = F.when(~r["zip"], "zip").otherwise("borough")
    return ems.filter(~_ems_keep()).select(
        "incident_id", "loaded_at", "zip", "borough", reason.alias("reason")
    )


# --- property --------------------------------------------------------------

def property_rules(width: Column | None = None) -> dict[str, Column]:
    """Named property rules in the order they are checked.

    ``width`` is the completeness test; for stored notices it is a present
    ``mail_flag`` (an empty last field means a short exported line).
    """
    if width is None:
        width = non_blank(["mail_flag"])
    digits = digits_only("market_value")
    return {
        "width": width,
        "digits": digits,
        "sentinel": ~(digits & is_sentinel_value("market_value")),
    }


def valid_property_values(notices: DataFrame, width: Column | None = None) -> DataFrame:
    """Notices passing the width, digits and sentinel rules; any zip or
    borough.  Adds ``value`` (64-bit whole number) and ``property_value``
    (double)."""
    r = property_rules(width)
    return notices.filter(r["width"] & r["digits"] & r["sentinel"]).withColumns(
        {
            "value": F.col("market_value").try_cast("bigint"),
            "property_value": F.col("market_value").try_cast("double"),
        }
    )


def clean_property(notices: DataFrame, width: Column | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Complete notices with a plain value other than 0 and 2.

    Columns: zip (as given), borough (upper-cased, ``STATEN IS`` renamed),
    property_value, and the raw columns named in ``extra`` unchanged.
    """
    return valid_property_values(notices, width).select(
        F.col("zip"),
        harmonized_borough("property").alias("borough"),
        F.col("property_value"),
        *extra,
    )


def property_rejects(notices: DataFrame) -> DataFrame:
    """Notices ``clean_property`` drops, with the first rule they fail."""
    r = property_rules()
    reason = (
        F.when(~r["width"], "width").when(~r["digits"], "digits").when(~r["sentinel"], "sentinel")
    )
    return notices.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "parcel_key", "market_value", "borough", "zip", "reason"
    )
