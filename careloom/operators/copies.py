"""Helpers for dropping duplicate rows or carrying them through joins as a count.

Some reports keep duplicates and let them fan out in joins. Joining the duplicates directly would
send all copies of a row to one task. Instead, a `copies` column records how many identical rows
each row represents, joins multiply the counts, and the rows are expanded only on write.
"""

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
    when,
)

from careloom.functions import ColumnOrName

COPIES_COLUMN = "copies"
MAX_LOCAL_COPIES = 100
COPIES_PER_BATCH = 50_000


def deduplicate_by_key(df: DataFrame, key: str, *columns: ColumnOrName) -> DataFrame:
    """Select `key` and `columns` once per key. Rows sharing a key must be exact duplicates.

    Duplicates are combined before the shuffle, and a later join on `key` needs no extra shuffle.
    """
    return count_copies(df.select(key, *columns), key=key).drop(COPIES_COLUMN)


def count_copies(
    df: DataFrame, count_col: str = COPIES_COLUMN, key: str | None = None
) -> DataFrame:
    """Return the distinct rows, with the number of occurrences of each in `count_col`.

    Pass `key` if it identifies a distinct row, so that a later join on it needs no shuffle.
    """
    count = F.count("*").alias(count_col)
    if key is None:
        return df.groupBy(*df.columns).agg(count)
    # Duplicates have identical values, and `max` needs half the aggregation buffer of `first`.
    value_aggs = [F.max(column).alias(column) for column in df.columns if column != key]
    return df.groupBy(key).agg(*value_aggs, count)


def multiply_copy_counts(joined: DataFrame, *count_cols: str) -> DataFrame:
    """Multiply `copies` by the counts of left-joined DataFrames. An unmatched side counts as 1."""
    factors = [coalesce(count_col, lit(1)) for count_col in count_cols]
    return joined.withColumn(
        COPIES_COLUMN, reduce(mul, factors, get_copy_count(joined))
    ).drop(*count_cols)


def get_copy_count(df: DataFrame) -> Column:
    """Return the number of rows that each row represents, or 1 if there is no `copies` column."""
    return col(COPIES_COLUMN) if COPIES_COLUMN in df.columns else lit(1).cast("bigint")


def explode_copies(df: DataFrame) -> DataFrame:
    """Expand each row into `copies` identical rows. Reads `df` twice, so pass a shuffle's output.

    The first `MAX_LOCAL_COPIES` copies stay in the row's partition, and the rest are redistributed
    in batches. The partition count is fixed so that adaptive execution doesn't coalesce the
    batches, which look tiny before they are exploded.
    """
    if COPIES_COLUMN not in df.columns:
        return df
    copies = col(COPIES_COLUMN)
    offsets = sequence(
        lit(MAX_LOCAL_COPIES), copies - 1, lit(COPIES_PER_BATCH).cast("bigint")
    )
    batches = (
        df.withColumn("_offset", explode(when(copies > MAX_LOCAL_COPIES, offsets)))
        .withColumn(COPIES_COLUMN, copies - col("_offset"))
        .drop("_offset")
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
    )
    return _replicate_rows(df, MAX_LOCAL_COPIES).union(
        _replicate_rows(batches, COPIES_PER_BATCH)
    )


def _replicate_rows(df: DataFrame, max_copies: int) -> DataFrame:
    placeholders = array_repeat(
        lit(True), least(COPIES_COLUMN, lit(max_copies)).cast("int")
    )
    return df.withColumn("_copy", explode(placeholders)).drop(COPIES_COLUMN, "_copy")
