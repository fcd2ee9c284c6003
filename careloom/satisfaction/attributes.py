"""Analysis of the survey attributes that customers select to explain their score."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    desc,
    explode,
    lit,
    row_number,
    when,
)

from careloom.functions.dates import month
from careloom.functions.scores import is_positive
from careloom.functions.text import parse_selected_attributes
from careloom.operators.baskets import deduplicate_baskets, generate_item_pairs
from careloom.operators.counting import count_distinct_by_condition
from careloom.operators.joins import skew_safe_join
from careloom.sources import RESPONSES
from careloom.sources.views import scored_responses
from careloom.storage import materialise


def csat_attribute_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank selected attributes by negative response count, per month and survey type."""
    group_by = ["month", "survey_type"]
    # Append a null attribute to every response, so that its count gives the group total.
    attributes_with_total = array_append(
        parse_selected_attributes(), lit(None).cast("string")
    )
    mentions = scored_responses(RESPONSES.read(spark, source_dir)).withColumns(
        {"month": month("created_date"), "attribute": explode(attributes_with_total)}
    )
    conditions = {"responses": lit(True), "negative": ~is_positive()}
    counts = count_distinct_by_condition(
        mentions, [*group_by, "attribute"], "response_id", conditions
    )
    group_window = Window.partitionBy(group_by)
    rank_window = group_window.orderBy(desc("negative"), desc("responses"), "attribute")
    return (
        counts.withColumn(
            "mention_rate", col("responses") / F.max("responses").over(group_window)
        )
        .filter(col("attribute").isNotNull())
        .withColumn("position", row_number().over(rank_window))
    )


def csat_attribute_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute attribute co-occurrence and lift, separately for positive and negative responses.

    Responses with the same attribute set are aggregated first. Pairs are generated only from the
    distinct sets, so their number scales with the questionnaire rather than the response count.
    """
    selections = scored_responses(RESPONSES.read(spark, source_dir)).select(
        "response_id",
        when(is_positive(), "positive").otherwise("negative").alias("tone"),
        explode(parse_selected_attributes()).alias("attribute"),
    )
    baskets = materialise(
        deduplicate_baskets(selections.distinct(), "response_id", "attribute", ["tone"])
    )
    pairs = (
        generate_item_pairs(baskets, ["response_id", "tone"], "attribute")
        .groupBy("tone", col("a").alias("attribute_a"), col("b").alias("attribute_b"))
        .agg(F.sum("weight").alias("together"))
    )
    attribute_counts = baskets.groupBy("tone", "attribute").agg(F.sum("weight"))
    for side in "ab":
        side_counts = attribute_counts.toDF(
            "tone", f"attribute_{side}", f"baskets_{side}"
        )
        pairs = skew_safe_join(
            pairs, side_counts, ["tone", f"attribute_{side}"], "inner"
        )
    basket_weights = baskets.select("response_id", "tone", "weight").distinct()
    totals = basket_weights.groupBy("tone").agg(F.sum("weight").alias("all_baskets"))
    lift = (col("together") / col("baskets_a")) * (
        col("all_baskets") / col("baskets_b")
    )
    return skew_safe_join(pairs, totals, "tone", "inner").select(
        "tone",
        "attribute_a",
        "attribute_b",
        "together",
        "baskets_a",
        "baskets_b",
        lift.alias("lift"),
    )
