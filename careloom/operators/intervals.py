"""Point-in-interval range joins that avoid a Cartesian product within each key.

`points` has the column `at`, and `intervals` has the inclusive bounds `first` and `last`. All are
non-negative integers.

For a key with few intervals, points are compared with them directly. For a hot key, each interval
is tiled by aligned blocks with power-of-two widths, at most two per width (dyadic decomposition),
and a point probes the one block of each width that contains it. A point then matches only the
intervals that contain it, and the key's rows are spread over as many tasks as it has blocks.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    sequence,
    when,
)

from careloom.operators.joins import skew_safe_join

FEW_INTERVALS = 16

# At this level, every value falls into block 0.
_UNSPLIT_LEVEL = 63


def points_in_intervals(points: DataFrame, intervals: DataFrame, key: str) -> DataFrame:
    """Join each point to every interval with the same key that contains it."""
    probes, tiles = _explode_to_blocks(points, intervals, key)
    candidates = skew_safe_join(probes, tiles, [key, "_level", "_block"], "inner")
    return candidates.filter(_interval_contains_point()).drop("_level", "_block")


def aggregate_covering_intervals(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    aggregations: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """For each distinct point, aggregate the intervals with the same key that contain it.

    `aggregations` maps columns of `intervals` to `F.sum`, `F.min` or `F.max`. Results are null for
    uncovered points. Intervals are pre-aggregated per block, so overlaps add no work.
    """
    probes, tiles = _explode_to_blocks(points, intervals, key)
    join_keys = [key, "_level", "_block"]
    is_tile = col("_level") != _UNSPLIT_LEVEL
    bounds = [when(~is_tile, col(bound)).alias(bound) for bound in ("first", "last")]
    block_aggregates = tiles.groupBy(*join_keys, *bounds).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
    )
    is_covered = is_tile | _interval_contains_point()
    return (
        skew_safe_join(probes, block_aggregates, join_keys)
        .groupBy(*points.columns)
        .agg(
            *(
                agg_fn(when(is_covered, col(name))).alias(name)
                for name, agg_fn in aggregations.items()
            )
        )
    )


def _explode_to_blocks(
    points: DataFrame, intervals: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Explode points and intervals to one row per block (`_level`, `_block`) they may join on."""
    first = col("first")
    last = col("last")
    level = col("_level")
    valid_intervals = intervals.filter(first <= last)
    hot_keys = (
        valid_intervals.groupBy(key)
        .agg(count("*").alias("_n"), F.max(last - first + 1).alias("_longest"))
        .filter(col("_n") > FEW_INTERVALS)
        .select(key, (length(F.bin("_longest")) - 1).alias("_top"))
    )

    def explode_levels(df: DataFrame) -> DataFrame:
        levels = coalesce(sequence(lit(0), "_top"), array(lit(_UNSPLIT_LEVEL)))
        return (
            skew_safe_join(df, hot_keys, key)
            .withColumn("_level", explode(levels))
            .drop("_top")
        )

    # At each level, tiles are the blocks inside the interval that no wider block inside it covers.
    low = _block(first - 1) + 1
    high = _block(last + 1) - 1
    edge_blocks = array(when(low % 2 == 1, low), when(high % 2 == 0, high))
    blocks = when(level == _UNSPLIT_LEVEL, array(_block(first))).when(
        low <= high, edge_blocks
    )
    tiles = (
        explode_levels(valid_intervals)
        .withColumn("_block", explode(blocks))
        .dropna(subset="_block")
    )
    return explode_levels(points).withColumn("_block", _block(col("at"))), tiles


def _block(position: Column) -> Column:
    return call_function("shiftright", position, col("_level"))


def _interval_contains_point() -> Column:
    return col("at").between(col("first"), col("last"))
