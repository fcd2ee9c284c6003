"""Helpers for preparing training data for MLlib estimators."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, struct, to_json
from pyspark.sql.types import StructType

from careloom.operators.joins import union_by_name
from careloom.storage import materialise

EXAMPLES_PER_TASK = 50_000


def repartition_deterministically(examples: DataFrame, *key_cols: str) -> DataFrame:
    """Materialise the examples, then repartition and sort them by their unique key.

    Estimators draw seeds and sum gradients per partition. A deterministic layout makes the fit
    independent of how the source data is split into files.
    """
    examples = materialise(examples)
    num_partitions = 1 + examples.count() // EXAMPLES_PER_TASK
    return examples.repartition(num_partitions, *key_cols).sortWithinPartitions(
        *key_cols
    )


def with_prior(examples: DataFrame, prior_mean: float = 0.5) -> DataFrame:
    """Add two featureless, half-weight examples around `prior_mean` so empty data can be fitted."""
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        (col("id") + (prior_mean - 0.5)).alias("label"), lit(0.5).alias("weight")
    )
    return union_by_name([examples, prior])


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector from ascending `indices`. Only the JSON reader can do this natively."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    schema = StructType().add("vector", VectorUDT())
    return from_json(to_json(struct(vector)), schema)["vector"]


def build_kmeans(k: int, prediction_col: str, **options) -> KMeans:
    """Build a weighted k-means estimator. The block solver fails with fewer than `k` points."""
    return KMeans(
        k=k, weightCol="weight", predictionCol=prediction_col, solver="row", **options
    )


def total_weight(examples: DataFrame) -> float:
    """Sum the weights. MLlib averages the loss, so divide a penalty on the summed loss by this."""
    return examples.agg(F.sum("weight")).first()[0]


def positive_class_probability() -> Column:
    """Return a classifier's predicted probability of the positive class."""
    return vector_to_array(col("probability"))[1]
