"""Separate unique ids from possible duplicates so unique rows can be aggregated map-side."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    lit,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType

from careloom.functions import ColumnOrName
from careloom.operators.bloom import KeyFilter
from careloom.operators.copies import COPIES_COLUMN, count_copies
from careloom.storage import materialise


def might_repeat(df: DataFrame, id_col: str) -> Column:
    """Return a predicate that matches every duplicated `id_col` value, with some false positives.

    Only the ids are shuffled: long ids as 64-bit bitmaps, other types as hashes.
    """
    if isinstance(df.schema[id_col].dataType, LongType):
        bucket = shiftright(id_col, 6)
        n_distinct = bit_count(bit_or(F.expr(f"shiftleft(1L, int(`{id_col}` & 63))")))
    else:
        bucket, n_distinct = xxhash64(id_col), lit(1)
    buckets = df.groupBy(bucket.alias("slot")).agg(
        count("*").eqNullSafe(n_distinct).alias("once")
    )
    return KeyFilter(buckets.filter("NOT once"), "slot").might_hold(bucket)


def count_sparse_duplicates(df: DataFrame, key: str, reused: bool = False) -> DataFrame:
    """Count duplicates by key, applying the two sorts in `count_copies` only to likely duplicates.

    Selecting those rows takes a full scan, so they are materialised if the result is `reused`.
    """
    is_candidate = might_repeat(df, key)
    unique_df = df.filter(~is_candidate).withColumn(
        COPIES_COLUMN, lit(1).cast("bigint")
    )
    counted_df = count_copies(df.filter(is_candidate), key=key)
    return unique_df.unionByName(materialise(counted_df) if reused else counted_df)


def count_distinct_ids(
    df: DataFrame,
    id_col: str,
    *group_cols: ColumnOrName,
    may_repeat: Column | None = None,
    **measures: Column,
) -> DataFrame:
    """Return the exact `count` of distinct non-null ids and the sum of each measure per group.

    Optimised for mostly unique ids: only possible duplicates are shuffled with the grouping columns.
    Detecting them takes an extra scan of the ids unless a `may_repeat` predicate is provided.
    """
    if may_repeat is None:
        may_repeat = might_repeat(df, id_col)
    candidate_id = when(may_repeat, col(id_col)).alias("_id")
    sums = [F.sum(expr).alias(name) for name, expr in measures.items()]
    partials = df.groupBy(*group_cols, candidate_id).agg(
        count(id_col).alias("count"), *sums
    )
    n_distinct = when(col("_id").isNull(), col("count")).otherwise(1)
    return partials.groupBy(partials.columns[: len(group_cols)]).agg(
        F.sum(n_distinct).alias("count"),
        *(F.sum(name).alias(name) for name in measures),
    )
