"""Terms in survey comments that are associated with negative scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    explode,
    lit,
    size,
    try_divide,
)

from careloom.functions.scores import is_positive
from careloom.functions.text import words
from careloom.operators.counting import count_distinct_by_condition
from careloom.sources import RESPONSES
from careloom.sources.views import scored_responses
from careloom.storage import materialise

# Sentinel for 'any term', used to compute the baseline in the same pass. Real terms are never empty.
_ANY_TERM = ""


def csat_comment_terms(
    spark: SparkSession, source_dir: str, min_responses: int = 5, min_letters: int = 3
) -> DataFrame:
    """Compute each frequent comment term's negative response rate and its lift over the baseline."""
    response_terms = (
        scored_responses(RESPONSES.read(spark, source_dir))
        .filter(col("qcomment").isNotNull())
        .withColumn("terms", array_distinct(words("qcomment", min_letters)))
        .filter(size("terms") > 0)
        .withColumn("term", explode(array_append("terms", _ANY_TERM)))
    )
    conditions = {"responses": lit(True), "negative": ~is_positive()}
    term_stats = materialise(
        count_distinct_by_condition(response_terms, ["term"], "response_id", conditions)
        .filter(col("responses") >= min_responses)
        .withColumn("negative_rate", col("negative") / col("responses"))
    )
    is_word = col("term") != _ANY_TERM
    baseline_rate = term_stats.filter(~is_word).select("negative_rate").scalar()
    return term_stats.filter(is_word).withColumn(
        "lift", try_divide("negative_rate", baseline_rate)
    )
