"""Distinct counts, conditional sums and shares."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    shiftright,
    when,
    xxhash64,
)

from careloom.functions import ColumnOrName


def count_distinct_by_condition(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Count the distinct non-null `id_col` values that match each condition, per group.

    Multiple `count_distinct` calls in one aggregation make Spark expand each row once per count.
    Flagging each id first gives the same result without the expansion.
    """
    flags = [
        bool_or(condition).alias(f"_{name}") for name, condition in conditions.items()
    ]
    has_id = col(id_col).isNotNull()
    counts = [count_if(has_id & col(f"_{name}")).alias(name) for name in conditions]
    return df.groupBy(*group_cols, id_col).agg(*flags).groupBy(*group_cols).agg(*counts)


def count_integer_ids(
    df: DataFrame, id_col: str, *group_cols: ColumnOrName
) -> DataFrame:
    """Compute the exact distinct `count` of a non-null integer column per group.

    Ids are packed into 64-bit bitmaps. Consecutive ids share a bitmap and therefore a single
    shuffle row; sparse ids cost no more than a plain distinct.
    """
    ids = df.select(*group_cols, col(id_col).alias("_id"))
    group_names = ids.columns[:-1]
    mask = expr("shiftleft(1L, int(_id & 63))")
    return (
        ids.groupBy(*group_names, shiftright("_id", 6))
        .agg(bit_or(mask).alias("_word"))
        .groupBy(group_names)
        .agg(F.sum(bit_count("_word")).alias("count"))
    )


def content_digest(df: DataFrame) -> Column:
    """Return an aggregate checksum of `df`, sensitive to values and duplicates but not order."""
    # Hashing skips nulls, so add null flags to detect a value moving into an adjacent null column.
    row_hash = xxhash64(*df.columns, *(col(name).isNull() for name in df.columns))
    return F.sum(row_hash.cast("decimal(28, 0)")).cast("string")


def sum_where(value_col: str, condition: Column) -> Column:
    """Sum a column over the rows that match `condition`, returning 0 if none match."""
    return coalesce(F.sum(when(condition, col(value_col))), lit(0))


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column and keep its name, for rolling up counts."""
    return [F.sum(column).alias(column) for column in columns]


def group_total(count_col: str, *group_cols: ColumnOrName) -> Column:
    """Sum `count_col` over a window partitioned by `group_cols`.

    Each group is processed by a single task, so use this on aggregated data, never on raw events.
    """
    return F.sum(count_col).over(Window.partitionBy(*group_cols))


def share_of_group(count_col: str, *group_cols: ColumnOrName) -> Column:
    """Return `count_col` as a fraction of its `group_total`."""
    return col(count_col) / group_total(count_col, *group_cols)
