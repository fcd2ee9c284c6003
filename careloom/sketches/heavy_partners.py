"""Heavy-hitter detection for partners with a significant share of all rejections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, explode

from careloom.functions.labels import is_rejected
from careloom.operators.counting import group_total
from careloom.sources import ORDERS


def approx_heavy_failing_partners(
    spark: SparkSession, source_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find partners with at least `min_share` of rejected order rows, without counting every partner.

    The first pass builds a frequent-items summary, which has no false negatives. The second counts
    only those candidates, which removes false positives and gives exact counts.
    """
    failures = (
        ORDERS.read(spark, source_dir)
        .filter(is_rejected())
        .select("restaurant_id")
        .dropna()
    )
    frequent_items = failures.freqItems(["restaurant_id"], min_share / 2)
    candidates = frequent_items.select(
        explode("restaurant_id_freqItems").alias("candidate")
    )
    # There are at most 2 / min_share candidates, which bounds the broadcast size and the number of
    # groups below. All other partners fall into the null group.
    counts = (
        failures.join(
            broadcast(candidates), col("restaurant_id") == col("candidate"), "left"
        )
        .groupBy(col("candidate").alias("restaurant_id"))
        .agg(count("*").alias("approx_failed"))
        .withColumn("total_failed", group_total("approx_failed"))
    )
    is_heavy_hitter = col("approx_failed") / col("total_failed") >= min_share
    return counts.filter(col("restaurant_id").isNotNull() & is_heavy_hitter)
