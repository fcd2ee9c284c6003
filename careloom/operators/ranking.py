"""Selection of the earliest, latest or top-N rows per key."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, spark_partition_id, struct

from careloom.functions import ColumnOrName
from careloom.storage import materialise


def latest_per_key(
    rows: DataFrame, key: str, by: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """Return the `keep` columns (default: all) of the row with the highest `by` for each key.

    Ties go to the greatest row, comparing columns in schema order with nulls lowest, so the
    result doesn't depend on file layout. Each task shuffles only one row per key.
    """
    return _extreme_per_key(F.max, rows, key, by, keep)


def earliest_per_key(
    rows: DataFrame, key: str, by: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """Like `latest_per_key`, but return the lowest row for each key. Nulls sort first."""
    return _extreme_per_key(F.min, rows, key, by, keep)


def top_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[ColumnOrName], top: int
) -> DataFrame:
    """Return the first `top` rows of each group, with a 1-based rank in `position`.

    Spark limits each task's output to `top` rows per group before the shuffle.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn("position", position).filter(col("position") <= top)


def top_overall(rows: DataFrame, order: Sequence[ColumnOrName], top: int) -> DataFrame:
    """Return the first `top` rows with a 1-based `position`. Only these go to a single task."""
    position = row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(top).withColumn("position", position)


def with_row_index(rows: DataFrame, *order: ColumnOrName) -> DataFrame:
    """Add `number`, a global 0-based row index in `order`. Each task sorts only its own range."""
    # Range boundaries come from sampling, so materialise the partitions before relying on them.
    partitioned = materialise(
        rows.repartitionByRange(*order).withColumn("_part", spark_partition_id())
    )
    sizes = dict(partitioned.groupBy("_part").count().collect())
    offsets = accumulate(
        (sizes.get(part, 0) for part in range(max(sizes, default=0))), initial=0
    )
    offset = lit(list(offsets))[col("_part")].cast("long")
    local_index = row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1
    return partitioned.withColumn("number", offset + local_index).drop("_part")


def _extreme_per_key(
    agg_fn: Callable[[Column], Column],
    rows: DataFrame,
    key: str,
    by: str,
    keep: Sequence[str] | None,
) -> DataFrame:
    value_cols = [column for column in rows.columns if column != key]
    keep = value_cols if keep is None else keep
    order = [by, *(column for column in value_cols if column != by)]
    # Columns after the last `keep` column can't affect the result, so prune them.
    comparison_cols = order[: max(order.index(column) for column in keep) + 1]
    return (
        rows.groupBy(key)
        .agg(agg_fn(struct(*comparison_cols)).alias("_row"))
        .select(key, *(f"_row.{column}" for column in keep))
    )
