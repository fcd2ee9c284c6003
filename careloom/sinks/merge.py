"""Exactly-once upserts that rewrite only the affected partitions of a table."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from careloom.operators.copies import COPIES_COLUMN, count_copies
from careloom.operators.joins import skew_safe_join, union_by_name
from careloom.sinks.table import Marks, Table, get_partition_values
from careloom.storage import Scratch

MergeFunction = Callable[[DataFrame], DataFrame]


def merge(
    table: Table,
    changes: DataFrame,
    key_columns: Sequence[str],
    marks: Marks | None = None,
    combine: MergeFunction | None = None,
    since: date = date.min,
) -> list:
    """Upsert `changes` into the table, replacing the rows of existing keys and inserting new keys.

    By default, a key's rows are replaced by those in `changes`. If `combine` is given, it computes
    the replacement from the key's existing rows and its changes. It must accept its own output as
    input and keep each row in one of its input partitions. Partition values must not be null.

    Include the partition column in `key_columns` where possible. Otherwise it must be a date, and
    all partitions from `since` onward are scanned for matching keys; no change may predate `since`.

    The write is skipped if its commit metadata (`marks`) is already on the table. Returns the
    rewritten partition values, or an empty list if the table is new.
    """
    if table.holds(marks):
        return []
    if combine:
        changes = combine(changes)
    if table.status() is None:
        table.replace(changes, marks)
        return []

    with Scratch(table.spark) as scratch:
        changes = scratch.keep(changes)
        partitions = _affected_partitions(table, changes, key_columns, since)
        if not partitions:
            return []
        existing = table.read(partitions)
        if COPIES_COLUMN in changes.columns:
            existing = count_copies(existing)
        unchanged = _filter_keys(existing, changes, key_columns, "anti")
        if combine:
            changes = combine(
                union_by_name(
                    [_filter_keys(existing, changes, key_columns, "semi"), changes]
                )
            )
        table.replace_partitions(union_by_name([unchanged, changes]), partitions, marks)
    return partitions


def _affected_partitions(
    table: Table, changes: DataFrame, key_columns: Sequence[str], since: date
) -> list:
    """Return the partitions that contain or will receive the changed keys."""
    partition_column = table.layout.partition_by
    values = changes.select(partition_column)
    if partition_column not in key_columns:
        existing = table.read(day for day in table.dates() if day >= since)
        values = values.union(
            _filter_keys(existing, changes, key_columns, "semi").select(
                partition_column
            )
        )
    return get_partition_values(values, partition_column)


def _filter_keys(
    existing: DataFrame, changes: DataFrame, key_columns: Sequence[str], how: str
) -> DataFrame:
    # Wrap the key columns in a struct to make the join null-safe.
    join_key = struct(*key_columns).alias("_key")
    changed_keys = changes.select(join_key).distinct()
    return skew_safe_join(
        existing.select("*", join_key), changed_keys, "_key", how
    ).drop("_key")
