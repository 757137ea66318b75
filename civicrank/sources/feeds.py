"""Positional reading of the raw CSV feed lines.

The feeds arrive as CSV files; ``feed_lines`` holds one row per physical
line (file_name, line_no, feed, line).  Reading follows the feeds' own
export conventions:

* one trailing carriage return per line is removed (CRLF files);
* a header is any line equal to line 1 of its file, wherever it stands, so
  headers repeated mid-file are dropped too;
* the plain reader splits on every comma (quotes are not special) and drops
  trailing empty fields, so a blank line has no fields;
* fields are bound by position, never by header name.

Finding each line's header is a join of the lines with one row per file
(its line 1) on ``file_name``.  The header table grows with the number of
files, not lines; its size is measured first, and when it is under
``HEADER_BROADCAST_BYTES`` it is broadcast, so the lines are matched where
they are read and never shuffled.  A larger header table is joined by a
shuffle on ``file_name``, where adaptive execution splits a skewed file
across tasks.  Everything else is a per-row column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicrank.functions.text import finite_number, strip_trailing_cr
from civicrank.operators.joins import broadcast_if_small
from civicrank.sources.sinks import write_table
from civicrank.sources.workspace import new_run_dir

WATER_FIELDS = {"borough": 1, "zip": 2, "lead": 5, "copper": 6}
EMS_FIELDS = {"call_type": 2, "borough": 19, "zip": 21}
PROPERTY_FIELDS = {"value_text": 12, "borough": 29, "zip": 30}
# Fields a line needs so that every field the reader uses is present.
WATER_MIN_FIELDS = 7
EMS_MIN_FIELDS = 22
PROPERTY_MIN_FIELDS = 32
# Largest header table (one row per file) that is broadcast to every task.
HEADER_BROADCAST_BYTES = 64 * 1024 * 1024

# One CSV field: quoted text (doubled quotes inside) with anything but a comma
# after its closing quote, or a run of characters without a comma that does not
# begin with a quote.  Quotes further on in either are plain text.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+)'
_QUOTED_FIELD = r'\A"((?:[^"]++|"")*+)"([^,]*+)\z'
_CSV_RECORD = rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z"


def read_feed_files(spark: SparkSession, paths: str | list[str], feed: str,
                    broadcast_limit: int | None = None) -> DataFrame:
    """Raw CSV text files of one feed in the lines layout: file_name (base
    name), line_no (1-based position in its file), feed, line (without its
    newline; a carriage return before it is kept, as the readers remove it).

    Files are read in splits by many tasks.  Within one split, lines arrive
    in file order, so a line's position in its split is its row id minus
    the split's smallest row id; the lines of earlier splits of the same
    file are added from a table with one row per split, written once under
    the shared work folder.  That table is broadcast when its measured size
    allows, else joined by a shuffle.
    """
    raw = spark.read.option("lineSep", "\n").text(paths)
    rows = raw.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    splits = rows.groupBy("_path", "_split").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = F.sum("_n").over(
        Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = splits.select("_path", "_split", "_first", F.coalesce(earlier, F.lit(0)).alias("_before"))
    # Written once, so measuring it and joining it do not rescan the files.
    offsets = write_table(offsets, new_run_dir(spark, "feed_file_offsets"))
    limit = HEADER_BROADCAST_BYTES if broadcast_limit is None else broadcast_limit
    offsets = broadcast_if_small(offsets, limit)
    numbered = rows.join(offsets, ["_path", "_split"], "inner")
    return numbered.select(
        "file_name",
        (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        F.lit(feed).alias("feed"),
        "line",
    )


def attach_headers(prepared: DataFrame, headers: DataFrame,
                   broadcast_limit: int | None = None) -> DataFrame:
    """Left join of lines (with ``text``) to (file_name, header) rows, then
    ``is_header``.  The header side is broadcast only when its measured
    size is under the limit; otherwise both sides shuffle on file_name."""
    limit = HEADER_BROADCAST_BYTES if broadcast_limit is None else broadcast_limit
    side = broadcast_if_small(headers.select(F.col("file_name").alias("_hfile"), "header"), limit)
    joined = prepared.join(side, prepared["file_name"] == side["_hfile"], "left").drop("_hfile")
    return joined.withColumn("is_header", F.coalesce(F.col("text") == F.col("header"), F.lit(False)))


def file_headers(prepared: DataFrame) -> DataFrame:
    """One row per file: (file_name, header = text of its line 1)."""
    return prepared.filter(F.col("line_no") == 1).select("file_name", F.col("text").alias("header"))


def with_headers(lines: DataFrame, broadcast_limit: int | None = None) -> DataFrame:
    """Add ``text`` (the line without one trailing carriage return),
    ``header`` (its file's line 1, same removal) and ``is_header``."""
    prepared = lines.withColumn("text", strip_trailing_cr("line"))
    return attach_headers(prepared, file_headers(prepared), broadcast_limit)


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-header lines with ``text`` added."""
    return with_headers(lines).filter(~F.col("is_header")).drop("header", "is_header")


def plain_fields(text: Column | str = "text") -> Column:
    """Fields between commas, quotes not special, trailing empty fields
    dropped; a line of only commas, or a blank line, gives an empty list."""
    t = F.col(text) if isinstance(text, str) else text
    trimmed = F.regexp_replace(t, r",+\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, ",", -1))


def quoted_fields(text: Column | str = "text") -> Column:
    """CSV fields honouring double quotes: commas inside a quoted field are
    data, a doubled quote stands for one quote, and the wrapping quotes are
    dropped; text after a closing quote belongs to the field.  Every field counts, trailing empty ones included.  Null when
    the line is not a well-formed record (an unclosed quote)."""
    t = F.col(text) if isinstance(text, str) else text
    # With a comma in front, every field follows one.
    raw = F.regexp_extract_all(F.concat(F.lit(","), t), F.lit(f",({_CSV_FIELD})"), F.lit(1))
    part = lambda f, group: F.regexp_extract(f, _QUOTED_FIELD, group)
    unwrapped = F.transform(
        raw, lambda f: F.when(f.startswith('"'), F.concat(F.replace(part(f, 1), F.lit('""'), F.lit('"')), part(f, 2))).otherwise(f)
    )
    return F.when(t.rlike(_CSV_RECORD), unwrapped)


def split_lines(lines: DataFrame) -> DataFrame:
    """Every non-header line as (file_name, line_no, feed, fields, n_fields)."""
    d = data_lines(lines).withColumn("fields", plain_fields("text"))
    return d.select("file_name", "line_no", "feed", "fields", F.size("fields").cast("int").alias("n_fields"))


def _field(i: int) -> Column:
    return F.get(F.col("fields"), i)


def _by_feed(positions: dict[str, int]) -> Column:
    """The field at the position each named feed keeps it in; null for
    other feeds and for lines too short to have it."""
    out = None
    for feed, i in positions.items():
        out = F.when(F.col("feed") == feed, _field(i)) if out is None else out.when(F.col("feed") == feed, _field(i))
    return out


def read_feed_lines(lines: DataFrame) -> DataFrame:
    """Every non-header line of the three feeds bound by its own feed's
    field positions, in one pass with one header lookup.

    Columns: file_name, line_no, feed, text, n_fields, zip, borough,
    call_type (dispatch lines), value_text (property lines), lead_level and
    copper_level (water lines), and ``reject``: 'short' for a water line
    with fewer than 7 fields or a dispatch line with fewer than 22,
    'bad_level' for a water line whose level does not read as a number,
    else null.  Property lines are never rejected here; short ones keep
    null in the positions they lack and are judged later by ``n_fields``.
    """
    d = data_lines(lines).withColumn("fields", plain_fields("text"))
    n = F.size("fields")
    is_water = F.col("feed") == "water"
    lead = F.when(is_water, finite_number(_field(WATER_FIELDS["lead"])))
    copper = F.when(is_water, finite_number(_field(WATER_FIELDS["copper"])))
    reject = (
        F.when(is_water & (n < WATER_MIN_FIELDS), "short")
        .when(is_water & (lead.isNull() | copper.isNull()), "bad_level")
        .when((F.col("feed") == "ems") & (n < EMS_MIN_FIELDS), "short")
    )
    return d.select(
        "file_name", "line_no", "feed", "text", n.cast("int").alias("n_fields"),
        _by_feed({"water": WATER_FIELDS["zip"], "ems": EMS_FIELDS["zip"], "property": PROPERTY_FIELDS["zip"]}).alias("zip"),
        _by_feed(
            {"water": WATER_FIELDS["borough"], "ems": EMS_FIELDS["borough"], "property": PROPERTY_FIELDS["borough"]}
        ).alias("borough"),
        _by_feed({"ems": EMS_FIELDS["call_type"]}).alias("call_type"),
        _by_feed({"property": PROPERTY_FIELDS["value_text"]}).alias("value_text"),
        lead.alias("lead_level"), copper.alias("copper_level"),
        reject.alias("reject"),
    )


def read_water_lines(lines: DataFrame) -> DataFrame:
    """Water lines bound by position, before any rejection: file_name,
    line_no, feed, text, n_fields, zip, borough, lead_level, copper_level
    and ``reject`` ('short', 'bad_level' or null when accepted)."""
    return read_feed_lines(lines.filter(F.col("feed") == "water")).select(
        "file_name", "line_no", "feed", "text", "n_fields", "zip", "borough", "lead_level", "copper_level", "reject"
    )


def read_ems_lines(lines: DataFrame) -> DataFrame:
    """Dispatch lines bound by position; ``reject`` is 'short' for lines
    without field 21, else null."""
    return read_feed_lines(lines.filter(F.col("feed") == "ems")).select(
        "file_name", "line_no", "feed", "text", "n_fields", "call_type", "borough", "zip", "reject"
    )


def read_property_lines(lines: DataFrame) -> DataFrame:
    """Property lines bound by position; short lines are kept (a missing
    position is null) and judged later by ``n_fields``."""
    return read_feed_lines(lines.filter(F.col("feed") == "property")).select(
        "file_name", "line_no", "feed", "text", "n_fields", "value_text", "borough", "zip", "reject"
    )


def read_property_lines_quoted(lines: DataFrame) -> DataFrame:
    """Property lines parsed as real CSV records; ``reject`` is
    'unclosed_quote' for lines that are not well-formed records."""
    d = data_lines(lines.filter(F.col("feed") == "property")).withColumn("fields", quoted_fields("text"))
    return d.select(
        "file_name", "line_no", "feed", "text", F.size("fields").cast("int").alias("n_fields"),
        _field(PROPERTY_FIELDS["value_text"]).alias("value_text"),
        _field(PROPERTY_FIELDS["borough"]).alias("borough"),
        _field(PROPERTY_FIELDS["zip"]).alias("zip"),
        F.when(F.col("fields").isNull(), "unclosed_quote").alias("reject"),
    )


def search_lines(lines: DataFrame, feed: str, needle: str) -> DataFrame:
    """Data lines of ``feed`` whose stored text contains ``needle`` anywhere
    (case-sensitive), so ids and other fields match too."""
    d = data_lines(lines.filter(F.col("feed") == feed))
    return d.filter(F.col("line").contains(needle)).select("feed", "file_name", "line_no", "line")
