"""Predict customer satisfaction from comment text."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, concat, lit, when, xxhash64

from careloom.functions.scores import is_answered, is_positive
from careloom.functions.text import words
from careloom.models import DEFAULT_CUTOFF
from careloom.models.training import (
    positive_class_probability,
    repartition_deterministically,
    total_weight,
    with_prior,
)
from careloom.sources import RESPONSES
from careloom.sources.views import filter_customer_rows


def comment_sentiment(
    spark: SparkSession,
    source_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    penalty: float = 10.0,
    hashed_terms: int = 2**16,
) -> DataFrame:
    """Train on rated comments before `cutoff`, and score all on or after it, rated or not.

    The model is a logistic regression on unigrams and bigrams, which capture negations. `score` is
    the probability that the customer is satisfied; `positive` is the actual label, null if unrated.
    """
    comments = filter_customer_rows(RESPONSES.read(spark, source_dir)).filter(
        col("response_id").isNotNull() & col("qcomment").rlike(r"\p{L}")
    )
    is_before_cutoff = col("created_date") < cutoff
    train_comments = (
        comments.filter(is_before_cutoff & is_answered())
        .select("response_id", "qcomment", is_positive().cast("double").alias("label"))
        .distinct()
        .withColumn("weight", lit(1.0))
    )
    partition_key = xxhash64("response_id", "qcomment", "label").alias("place")
    featurised = _with_features(with_prior(train_comments), hashed_terms)
    examples = repartition_deterministically(
        featurised.select(partition_key, "features", "label", "weight"), "place"
    )
    model = LogisticRegression(
        family="binomial",
        weightCol="weight",
        standardization=False,
        regParam=penalty / total_weight(examples),
        maxIter=40,
    ).fit(examples)

    comments_to_score = (
        comments.filter(~is_before_cutoff)
        .groupBy("response_id", "qcomment")
        .agg(bool_or(when(is_answered(), is_positive())).alias("positive"))
    )
    return model.transform(_with_features(comments_to_score, hashed_terms)).select(
        *comments_to_score.columns, positive_class_probability().alias("score")
    )


def _with_features(comments: DataFrame, hashed_terms: int) -> DataFrame:
    tokenized = comments.withColumn("words", words("qcomment"))
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(tokenized)
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=hashed_terms, binary=True
    )
    return hasher.transform(with_bigrams.withColumn("terms", concat("words", "pairs")))
