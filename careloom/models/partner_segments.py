"""Segment partners by their order rejection reasons."""

from functools import partial

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
)

from careloom.functions.ids import parse_integer
from careloom.functions.labels import is_rejected
from careloom.models.training import (
    repartition_deterministically,
    build_kmeans,
    sparse_vector,
)
from careloom.operators.copies import deduplicate_by_key
from careloom.operators.counting import group_total
from careloom.operators.joins import skew_safe_join
from careloom.operators.ranking import with_row_index
from careloom.session import run_concurrently
from careloom.sources import ORDERS, REJECTIONS
from careloom.storage import materialise


def partner_failure_segments(
    spark: SparkSession,
    source_dir: str,
    segments: int = 4,
    min_failures: int = 5,
    attempts: int = 4,
) -> DataFrame:
    """Cluster partners by rejection reason distribution, so fixes can be targeted per segment.

    Each reason is a separate feature, regardless of cardinality. `distance` is the Euclidean
    distance from a partner's distribution to its segment's centroid.
    """
    rejected_orders = ORDERS.read(spark, source_dir).filter(is_rejected())
    reasons = REJECTIONS.read(spark, source_dir).select(
        parse_integer("order_id").alias("order_id"),
        col("reject_reason").alias("reason"),
    )
    shares = materialise(
        deduplicate_by_key(rejected_orders, "order_id", "restaurant_id")
        .join(reasons.distinct(), "order_id")
        .dropna()
        .groupBy("restaurant_id", "reason")
        .count()
        .withColumn("failures", group_total("count", "restaurant_id"))
        .filter(col("failures") >= min_failures)
        .withColumn("share", col("count") / col("failures"))
    )
    reason_index = with_row_index(shares.select("reason").distinct(), "reason")
    n_features = reason_index.count()
    if not n_features:
        return _with_distances(
            shares, shares.select("restaurant_id", lit(0).alias("segment"))
        )
    profiles = (
        skew_safe_join(shares, reason_index, "reason", "inner")
        .groupBy("restaurant_id")
        .agg(sort_array(collect_list(struct("number", "share"))).alias("profile"))
    )
    features = sparse_vector(n_features, col("profile.number"), col("profile.share"))
    model = _fit_best_clustering(profiles, features, segments, attempts)
    assignments = model.transform(profiles.withColumn("features", features))
    return _with_distances(shares, assignments.select("restaurant_id", "segment"))


def _fit_best_clustering(
    profiles: DataFrame, features: Column, segments: int, attempts: int
) -> KMeansModel:
    """Fit k-means with several seeds, and select by fewest empty clusters, then lowest cost."""
    weighted_profiles = profiles.groupBy("profile").agg(count("*").alias("weight"))
    points = materialise(
        repartition_deterministically(weighted_profiles, "profile").withColumn(
            "features", features
        )
    )
    estimators = [
        build_kmeans(segments, "segment", seed=seed, initSteps=3, tol=1e-9, maxIter=200)
        for seed in range(attempts)
    ]
    models = run_concurrently(
        points.sparkSession,
        *(partial(estimator.fit, points) for estimator in estimators),
    )

    def selection_key(model: KMeansModel) -> tuple[int, float]:
        return model.summary.clusterSizes.count(0), float(
            f"{model.summary.trainingCost:.9e}"
        )

    return min(models, key=selection_key)


def _with_distances(shares: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute distances to the centroid. A reason a partner lacks adds its squared segment mean."""
    segment_shares = shares.join(assignments, "restaurant_id")
    # Each partner's shares sum to 1, so a segment's shares sum to its partner count.
    centroids = (
        segment_shares.groupBy("segment", "reason")
        .agg(F.sum("share").alias("summed"))
        .withColumn("mean", col("summed") / F.round(group_total("summed", "segment")))
        .withColumn("squared", col("mean") ** 2)
        .withColumn("all_squared", group_total("squared", "segment"))
    )
    observed_reasons_term = F.sum((col("share") - col("mean")) ** 2 - col("squared"))
    squared_distance = greatest(observed_reasons_term + F.max("all_squared"), lit(0.0))
    return (
        skew_safe_join(segment_shares, centroids, ["segment", "reason"], "inner")
        .groupBy("restaurant_id", "failures", "segment")
        .agg(sqrt(squared_distance).alias("distance"))
    )
