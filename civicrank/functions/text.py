"""Text validation and normalisation expressions.

Every helper returns a ``Column`` built from Spark's own functions, so the
work stays inside whole-stage code generation; nothing here runs Python per
row.  Regular expressions use ``\\A`` and ``\\z`` anchors: Java's ``^``/``$``
would also accept a trailing line terminator.

All helpers behave the same with ANSI mode on or off: casts that may fail
use ``try_cast``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five borough names an area must carry to be ranked.
BOROUGHS = ("MANHATTAN", "BRONX", "BROOKLYN", "QUEENS", "STATEN ISLAND")

# Zips whose tap-water readings are far above the rest; left out of the
# water indicator.
EXCLUDED_WATER_ZIPS = (11358, 11421, 11225, 11428, 11433)

_FIVE_DIGITS = r"\A[0-9]{5}\z"
_DIGITS = r"\A[0-9]+\z"
# A run of zeros, optionally followed by a single 2: numerically 0 or 2.
_ZERO_OR_TWO = r"\A0*2?\z"
_SIGNED_INT = r"\A\s*([+-]?[0-9]+)\s*\z"
# Optional sign, digits with an optional point (or a leading point), and an
# optional exponent, surrounded by optional white space.
_DECIMAL = r"\A\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def five_digit_zip(c: Column | str) -> Column:
    """True when the text is exactly five ASCII digits; null text is false."""
    return F.coalesce(_col(c).rlike(_FIVE_DIGITS), F.lit(False))


def digits_only(c: Column | str) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return F.coalesce(_col(c).rlike(_DIGITS), F.lit(False))


def is_sentinel_value(c: Column | str) -> Column:
    """For an all-digit text: true when its numeric value is 0 or 2.

    Works on the digits themselves, so ``002`` and ``0000`` are caught and
    numbers of any length never overflow.
    """
    return F.coalesce(_col(c).rlike(_ZERO_OR_TWO), F.lit(False))


def whole_number(c: Column | str) -> Column:
    """The text as a 32-bit integer when it is one, ignoring surrounding
    white space; null otherwise (decimals, ZIP+4, words, overflow)."""
    core = F.regexp_extract(_col(c), _SIGNED_INT, 1)
    return core.try_cast("int")


def finite_number(c: Column | str) -> Column:
    """The text as a finite double when it reads as a decimal number after
    trimming white space (sign, point and exponent allowed); else null.

    ``n/a``, ``<1``, ``ND``, empty text, NaN and infinities (including
    overflowing exponents) all give null.
    """
    core = F.regexp_extract(_col(c), _DECIMAL, 1)
    value = core.try_cast("double")
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def upper_text(c: Column | str) -> Column:
    """Upper-case by Unicode rules; no trimming; null stays null."""
    return F.upper(_col(c))


def recode(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace listed values exactly; pass every other value through."""
    c = _col(c)
    out = c
    for old, new in mapping.items():
        out = F.when(c == F.lit(old), F.lit(new)).otherwise(out)
    return out


def non_blank(cols: Iterable[Column | str]) -> Column:
    """True when every column is neither null nor the empty string.

    White space alone counts as present.
    """
    cond = F.lit(True)
    for c in cols:
        c = _col(c)
        cond = cond & c.isNotNull() & (c != F.lit(""))
    return cond


def strip_trailing_cr(c: Column | str) -> Column:
    """Remove one trailing carriage return, as left by CRLF files."""
    return F.regexp_replace(_col(c), r"\r\z", "")
