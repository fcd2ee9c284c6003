"""Approximate queue-time quantiles using mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, grouping, percentile_approx, when

from careloom.contacts.service import TAIL_QUANTILES
from careloom.functions.dates import month
from careloom.sources import LEGS
from careloom.vocabulary import CUSTOMER


def approx_queue_quantiles(
    spark: SparkSession, source_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate monthly median and tail queue times of customer legs, by line of business and overall.

    Each estimate is an observed queue time with a relative rank error of at most `rank_error`.
    """
    legs = (
        LEGS.read(spark, source_dir)
        .filter((col("service") == CUSTOMER) & (col("queue_time") >= 0))
        .select(month("created_date_mvd").alias("month"), "lob", "queue_time")
    )
    probabilities = list(TAIL_QUANTILES.values())
    summaries = legs.groupingSets([["month", "lob"], ["month"]], "month", "lob").agg(
        when(grouping("lob") == 1, "all").otherwise("lob").alias("scope"),
        count("*").alias("n"),
        percentile_approx("queue_time", probabilities, round(1 / rank_error)).alias(
            "estimates"
        ),
    )
    quantile_columns = [
        col("estimates")[i].alias(name) for i, name in enumerate(TAIL_QUANTILES)
    ]
    return summaries.select("month", "scope", "lob", "n", *quantile_columns)
