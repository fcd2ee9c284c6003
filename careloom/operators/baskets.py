"""Operations on item sets, stored one item per row so that no task has to hold a whole set."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from careloom.operators.joins import skew_safe_join

BLOCK_ITEMS = 64


def deduplicate_baskets(
    basket_items: DataFrame, basket_col: str, item_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Keep the rows of one basket for each distinct item set in each group.

    `basket_items` must be unique on the basket, group and item columns, and the basket and group
    columns must be non-null. Adds the item set's `size` and a `weight` counting the baskets that
    share it. Item sets are compared by a 128-bit digest.
    """
    digest = [
        bit_xor(xxhash64(lit(seed), item_col)).alias(f"_half{seed}") for seed in (0, 1)
    ]
    distinct_baskets = (
        basket_items.groupBy(basket_col, *group_cols)
        .agg(count("*").alias("size"), *digest)
        .groupBy(*group_cols, "size", "_half0", "_half1")
        .agg(F.min(basket_col).alias(basket_col), count("*").alias("weight"))
        .drop("_half0", "_half1")
    )
    return skew_safe_join(
        basket_items, distinct_baskets, [basket_col, *group_cols], "inner"
    )


def generate_item_pairs(
    baskets: DataFrame, key_cols: Sequence[str], item_col: str
) -> DataFrame:
    """Return each basket's item pairs (`a` < `b`) and `weight` from `deduplicate_baskets` output.

    Items are hashed into blocks of about `BLOCK_ITEMS`, and each pair of blocks has its own join
    key, so pair generation for a very large basket is distributed across the cluster.
    """
    num_blocks = ceil(col("size") / BLOCK_ITEMS)
    blocks = baskets.groupBy(
        *key_cols,
        "weight",
        num_blocks.alias("_blocks"),
        pmod(xxhash64(item_col), num_blocks).alias("_block"),
    ).agg(collect_list(item_col).alias("_items"))

    def build_join_side(side: str, other_side: str, other_blocks: Column) -> DataFrame:
        return blocks.select(
            *key_cols,
            "weight",
            col("_block").alias(f"_block_{side}"),
            explode(other_blocks).alias(f"_block_{other_side}"),
            col("_items").alias(side),
        )

    left = build_join_side("a", "b", sequence("_block", col("_blocks") - 1))
    right = build_join_side("b", "a", sequence(lit(0), "_block"))
    return (
        left.join(right, [*key_cols, "weight", "_block_a", "_block_b"])
        .withColumn("a", explode("a"))
        .withColumn("b", explode("b"))
        .filter("_block_a < _block_b OR a < b")
        .select(
            *key_cols,
            "weight",
            least("a", "b").alias("a"),
            greatest("a", "b").alias("b"),
        )
    )
