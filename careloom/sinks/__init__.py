"""Sinks for result tables: full overwrite, append and partition-level merge."""

from careloom.sinks.merge import merge
from careloom.sinks.table import Layout, Marks, Table, UnfinishedTableError

__all__ = ["Layout", "Marks", "Table", "UnfinishedTableError", "merge"]
