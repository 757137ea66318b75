"""Preparing text for language-model training: cleaning, scanning, scoring,
deduplicating, mixing, formatting and packing documents.

Every operator takes a DataFrame and returns one.  Each module also has one
ready-made job ``job(spark, data_dir) -> DataFrame`` that applies its operator
with production parameters to a whole stored table.  Nothing else in the
library imports this subpackage.
"""
