"""Column expressions shared by the cleaning, ingest and profiling code."""

from civicrank.functions.text import (
    BOROUGHS,
    EXCLUDED_WATER_ZIPS,
    digits_only,
    finite_number,
    five_digit_zip,
    is_sentinel_value,
    non_blank,
    recode,
    strip_trailing_cr,
    upper_text,
    whole_number,
)

__all__ = [
    "BOROUGHS",
    "EXCLUDED_WATER_ZIPS",
    "digits_only",
    "finite_number",
    "five_digit_zip",
    "is_sentinel_value",
    "non_blank",
    "recode",
    "strip_trailing_cr",
    "upper_text",
    "whole_number",
]
