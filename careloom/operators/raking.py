"""Raking (iterative proportional fitting) of respondents to a population."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from careloom.operators.joins import skew_safe_join
from careloom.storage import Scratch, materialise


def rake(cells: DataFrame, dimensions: Sequence[str], sweeps: int) -> DataFrame:
    """Compute the per-respondent `weight` for each cell that has respondents.

    `cells` has one row per combination of `dimensions`, with its `population` and `respondents`;
    null is its own category. Cells in a category with no respondents are excluded from the
    population. Each sweep rescales the weights to match each dimension's population marginals.
    """

    def with_marginals(df: DataFrame, dimension: str) -> DataFrame:
        """Add the population and weighted respondent totals for each category of `dimension`."""
        keyed = df.withColumn("_value", struct(dimension))
        marginals = keyed.groupBy("_value").agg(
            F.sum("population").alias("_wanted"),
            F.sum(col("weight") * col("respondents")).alias("_reached"),
        )
        return skew_safe_join(keyed, marginals, "_value", "inner")

    weighted = materialise(cells).withColumn("weight", lit(1.0))
    columns = weighted.columns
    for dimension in dimensions:
        weighted = (
            with_marginals(weighted, dimension)
            .filter(col("_reached") > 0)
            .select(columns)
        )
    adjusted_weight = col("weight") * col("_wanted") / col("_reached")
    with Scratch(cells.sparkSession) as scratch:
        for dimension in list(dimensions) * sweeps:
            scaled = with_marginals(scratch.keep(weighted), dimension).withColumn(
                "weight", adjusted_weight
            )
            weighted = scaled.select(columns)
        return materialise(weighted.filter(col("respondents") > 0))
