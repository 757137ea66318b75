"""From raw documents to packed training sequences.

Each stage is a function ``stage(spark, docs, data_dir) -> DataFrame`` over
what the stage before it kept.  All stages but the last return the columns of
the documents table, with ``n_chars`` kept in step with the text; the last
returns the packed sequences' pieces with their token ids.

Cases, in every stage: an empty table gives an empty result; extra columns stay
as they are, whatever their names, up to packing.  Null and empty texts fail the
quality rules; very long texts are treated whole.  Of repeated rows and copies
one stays after near duplicates.  Rows without a doc_id pass all stages as
documents of their own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicrank.llm.dedup_lines import drop_spread_lines
from civicrank.llm.mixing import mixed_texts
from civicrank.llm.packing import pack_documents
from civicrank.llm.quality import clean_lines
from civicrank.llm.similar_sets import one_per_group
from civicrank.llm.tables import saved
from civicrank.sources.tables import read_table


def _as_documents(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the length of the changed text."""
    columns = [F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in docs.columns]
    return changed.select(*columns)


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut bad lines; drop documents that fail."""
    return _as_documents(clean_lines(docs).filter("kept"), docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that many sources carry."""
    return _as_documents(drop_spread_lines(docs), docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_per_group(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's share of the mix, repeating documents if needed."""
    return _as_documents(mixed_texts(docs), docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack into sequences of 4,096 tokens."""
    tokenizer = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    return pack_documents(docs, tokenizer, with_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("source mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents; each stage's result is written
    and read again, so a lost executor costs at most one stage's tasks."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
