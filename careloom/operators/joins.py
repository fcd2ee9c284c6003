"""Joins for skewed keys and aggregated results.

None of these joins forces a broadcast. Spark broadcasts a side when its measured size is under the
session's threshold, and shuffles it otherwise.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    spread_by: str | None = None,
) -> DataFrame:
    """Join `left`, whose keys may be heavily skewed, to `right`, which has few rows per key.

    Adaptive execution splits a skewed join partition only if both sides come directly from a
    shuffle and no later step relies on the join's partitioning. This silently fails whenever
    `right` was just grouped by the join key. Also joining on a hash of the key forces a new
    shuffle on both sides, so a hot key is always split. Collapse exact duplicates first: they
    compress so well that their partition isn't detected as skewed.

    Rows with a null key never match. They are salted across all partitions by the `spread_by`
    column, which, unlike a random salt, is deterministic across task retries.
    """
    keys = [on] if isinstance(on, str) else list(on)
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if any(left_types[key] != right_types[key] for key in keys):
        raise TypeError(
            f"{keys} must have the same types on both sides, or their hashes differ."
        )
    key_hash = F.hash(*keys)
    left_hash = key_hash
    if spread_by is not None:
        has_key = reduce(and_, (col(key).isNotNull() for key in keys))
        left_hash = when(has_key, key_hash).otherwise(F.hash(spread_by))
    return (
        left.withColumn("_route", left_hash)
        .join(right.withColumn("_route", key_hash), [*keys, "_route"], how)
        .drop("_route")
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, group_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two aggregated DataFrames on their grouping columns using null-safe equality."""
    aliases = {name: f"_right_{name}" for name in group_cols}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimiser recognises as empty."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).limit(0).select(null_cols)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
