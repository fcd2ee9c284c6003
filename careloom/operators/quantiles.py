"""Exact quantiles of durations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, try_divide, when

from careloom.operators.counting import sum_where


def duration_summary(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    thresholds: Mapping[str, int] | None = None,
) -> DataFrame:
    """Compute `row_count` and the `n`, `mean`, `max` and quantiles of an integer column per group.

    Quantiles are exact and linearly interpolated. Each entry in `thresholds` adds a count of the
    values at or below it. Null values are included in `row_count` only.

    Spark's `percentile` holds a whole group in one task's memory. This instead builds a histogram
    with a distributed aggregation and sorts only that. Its size depends on the range of the
    durations, not the number of rows.
    """
    has_value = col(value_col).isNotNull()
    histogram = (
        df.groupBy(*group_cols, value_col)
        .agg(count("*").alias("_rows"))
        .withColumn("_values", when(has_value, col("_rows")).otherwise(0))
    )
    window = Window.partitionBy(*group_cols).orderBy(value_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_counts = histogram.withColumns(
        {
            "_through": F.sum("_values").over(running_window),
            "_n": F.sum("_values").over(full_window),
        }
    )
    total = F.sum(col(value_col).cast("double") * col("_values"))
    return cumulative_counts.groupBy(*group_cols).agg(
        F.sum("_rows").alias("row_count"),
        F.sum("_values").alias("n"),
        try_divide(total, F.sum("_values")).alias("mean"),
        F.max(value_col).alias("max"),
        *(
            _quantile(value_col, fraction).alias(name)
            for name, fraction in quantiles.items()
        ),
        *(
            sum_where("_values", col(value_col) <= threshold).alias(name)
            for name, threshold in (thresholds or {}).items()
        ),
    )


def _quantile(value_col: str, fraction: float) -> Column:
    def value_at(index: Column) -> Column:
        return F.min(when(col("_through") > index, col(value_col))).cast("double")

    position = (col("_n") - 1) * fraction
    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))
