"""Append-only tables that store each row exactly once, even if it is redelivered or arrives late.

Each write adds a version to the partitions it touches. Once a partition has `VERSIONS_PER_TIER`
versions in one tier, they are compacted into a single version in the next. Directories per
partition and write amplification therefore grow only logarithmically with the number of writes.
"""

from collections.abc import Iterable, Sequence
from datetime import date
from itertools import count

from pyspark.sql import DataFrame

from careloom.operators.joins import null_safe_join
from careloom.sinks.table import (
    Marks,
    TableStatus,
    Table,
    get_partition_values,
    get_schema_json,
)

VERSIONS_PER_TIER = 8


def append(table: Table, df: DataFrame, marks: Marks) -> None:
    """Append `df` to the table, skipping the write if `marks` are already committed."""
    if table.holds(marks):
        return
    status = table.status() or TableStatus(get_schema_json(df))
    _compact(table, status)
    status.newest, partitions = table.stage(df, _tier_label(0))
    for partition, versions in partitions.items():
        status.parts.setdefault(partition, []).extend(versions)
    status.marks |= marks
    table.publish(status)


def filter_new_rows(table: Table, df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the distinct rows of `df` whose key is not yet in the table.

    Rows with the same key must be exact duplicates. They then fall in the same partition, so only
    the partitions present in `df` are read, regardless of how much history the table has.
    """
    deduplicated = df.distinct()
    if table.status() is None:
        return deduplicated
    existing_keys = table.read(
        get_partition_values(df, table.layout.partition_by)
    ).select(*key)
    # Semi-join the existing keys first, so that a small batch doesn't force them to be shuffled.
    duplicate_keys = null_safe_join(
        existing_keys, deduplicated.select(*key), key, "semi"
    )
    return null_safe_join(deduplicated, duplicate_keys, key, "anti")


def append_new_rows(table: Table, df: DataFrame, marks: Marks) -> DataFrame:
    """Append and return the distinct rows not yet in the table. A retry returns the same rows."""
    append(table, filter_new_rows(table, df, df.columns), marks)
    status = table.status()
    written_partitions = status.by_version().get(status.newest, [])
    return table.scan(status, dict.fromkeys(written_partitions, [status.newest]))


def read_before_last_append(table: Table, dates: Iterable[date]) -> DataFrame:
    """Read the given date partitions, excluding the rows added by the latest write."""
    status = table.status()
    previous_versions = {
        partition: [
            version for version in status.parts[partition] if version != status.newest
        ]
        for partition in map(str, dates)
    }
    return table.scan(status, previous_versions)


def _compact(table: Table, status: TableStatus) -> None:
    """Stage compacted versions for all full tiers and update `status` to reference them."""
    for tier in count():
        tier_versions = {
            partition: [
                version
                for version in versions
                if version.startswith(f"{_tier_label(tier)}-")
            ]
            for partition, versions in status.parts.items()
        }
        to_compact = {
            partition: versions
            for partition, versions in tier_versions.items()
            if len(versions) >= VERSIONS_PER_TIER
        }
        if not to_compact:
            return
        compacted, _ = table.stage(
            table.scan(status, to_compact), _tier_label(tier + 1)
        )
        for partition, replaced in to_compact.items():
            status.parts[partition] = [
                *(v for v in status.parts[partition] if v not in replaced),
                compacted,
            ]


def _tier_label(tier: int) -> str:
    return f"tier{tier}"
