"""Removing boilerplate lines that spread over many sites.

A line that many sites carry (a menu, a notice, a shared header) is
boilerplate; one that a single site repeats is that site's own matter.  The
number of distinct sites per line is estimated with one small HyperLogLog
sketch per line hash, which tasks merge by aggregation, so a line on every
page of every site costs as little to move as a rare one.  Only lines whose
estimate lies within the sketch's error of the threshold get an exact distinct
count.  Of each boilerplate line one occurrence stays, in the document with
the smallest id, so nothing that was written disappears from the corpus.

Everything is built from DataFrame expressions.

Cases: lines are compared after trimming and joining runs of white space;
lines of fewer than ``min_words`` words are never removed, as they coincide by
chance; a null site counts as one site of its own; a null or empty text stays
as it is; a document whose lines all go keeps its row with an empty text;
repeated rows (equal doc_id) keep or lose a line together; rows without a
doc_id keep no last occurrence; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicrank.llm.tables import saved, unused
from civicrank.sources.tables import read_table

MIN_SITES = 5
MIN_WORDS = 3

# 2^10 registers: relative standard error of about 3%, and 4% for the band
# that is counted exactly means every estimate beyond it is 4 errors away.
SKETCH_BITS = 10
ERROR_BAND = 0.13


def line_key(line: Column) -> Column:
    """Hash of a line without its outer and repeated white space."""
    return F.xxhash64(F.trim(F.regexp_replace(line, r"[\x20\x09-\x0D]+", " ")))


def _long_enough(line: Column, min_words: int) -> Column:
    return line.rlike(r"(?:[^\x20\x09-\x0D]+[\x20\x09-\x0D]+){" + str(min_words - 1) + r"}[^\x20\x09-\x0D]")


def spread_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES, min_words: int = MIN_WORDS) -> DataFrame:
    """The lines of ``docs`` (doc_id, text and the column named by ``site``)
    that at least ``min_sites`` distinct sites carry: their hash (``line``)
    and the smallest id of a document that has them (``first_doc``)."""
    line = F.explode(F.split("text", "\n", -1)).alias("line")
    lines = docs.select("doc_id", F.xxhash64(site).alias("site"), line)
    lines = lines.filter(_long_enough(F.col("line"), min_words)).select("doc_id", "site", line_key(F.col("line")).alias("line"))
    sketches = lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sites"), F.min("doc_id").alias("first_doc"))
    estimated = sketches.select("line", "first_doc", F.hll_sketch_estimate("sites").alias("sites"))
    likely = saved(estimated.filter(F.col("sites") >= min_sites * (1 - ERROR_BAND)), "line-spread")
    sure = F.col("sites") > min_sites * (1 + ERROR_BAND)
    unsure = likely.filter(~sure).select("line", "first_doc")
    exact = lines.join(unsure, "line").groupBy("line", "first_doc").agg(F.countDistinct("site").alias("sites"))
    return likely.filter(sure).select("line", "first_doc").unionByName(exact.filter(F.col("sites") >= min_sites).select("line", "first_doc"))


def drop_spread_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with boilerplate lines cut out of ``text``, all other columns
    as they are, and ``removed_lines``, the number of lines cut."""
    spread = saved(spread_lines(docs, site, min_sites, min_words), "spread-lines")
    line = F.explode(F.array_distinct(F.transform(F.split("text", "\n", -1), line_key))).alias("line")
    found = docs.select("doc_id", line).join(spread, "line").filter(~F.col("doc_id").eqNullSafe(F.col("first_doc")))
    doc, cut, left = (unused(docs, name) for name in ("_doc", "_cut", "_left"))
    found = found.groupBy(F.col("doc_id").alias(doc)).agg(F.collect_set("line").alias(cut))
    kept = F.filter(F.split("text", "\n", -1), lambda x: ~F.array_contains(cut, line_key(x)))
    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col(doc)), "left")
    hit = F.col(cut).isNotNull()
    lines_before = F.size(F.split("text", "\n", -1))
    joined = joined.withColumn(left, F.when(hit, kept))
    text = F.when(hit, F.array_join(left, "\n")).otherwise(F.col("text")).alias("text")
    removed = F.when(hit, lines_before - F.size(left)).otherwise(0).cast("long").alias("removed_lines")
    return joined.select(*[text if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != "removed_lines"], removed)


def documents_without_spread_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored documents without lines that five or more sources carry."""
    return drop_spread_lines(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
