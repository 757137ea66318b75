"""Readers and writers: stored tables, raw CSV feed lines, and safe sinks."""

from civicrank.sources.tables import read_table
from civicrank.sources.workspace import new_run_dir, work_root

__all__ = ["read_table", "new_run_dir", "work_root"]
