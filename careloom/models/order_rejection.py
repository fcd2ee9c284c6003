"""Predict the rejection risk of new orders.

A logistic regression models the order-level features. Partner cardinality is too high for one
coefficient vector, so each partner gets an odds multiplier in a lookup table: its ratio of
observed to expected rejections, shrunk towards 1 for low-volume partners.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, hour, lit

from careloom.functions.dates import day
from careloom.functions.labels import dark_store_label, is_rejected
from careloom.models import DEFAULT_CUTOFF
from careloom.models.categorical import to_categorical_columns, fit_classifier
from careloom.models.store import get_current_version_path, new_version
from careloom.models.training import positive_class_probability
from careloom.operators.copies import deduplicate_by_key
from careloom.operators.joins import skew_safe_join
from careloom.sources import ORDERS, PARTNERS
from careloom.sources.views import dark_stores
from careloom.storage import Scratch, resolve_output_dir

MODEL_NAME = "order_rejection_model"

# At this many expected rejections, a partner's own history has the same weight as the prior.
PRIOR_REJECTIONS = 2.5


def order_rejection_risk(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    train: bool = True,
) -> DataFrame:
    """Train on orders placed before `cutoff`, save the model, and score those on or after it.

    If `train` is false, score with the model already saved in `output_dir`.
    """
    orders = ORDERS.read(spark, source_dir)
    partners = PARTNERS.read(spark, source_dir)
    model_dir = f"{resolve_output_dir(spark, output_dir)}/{MODEL_NAME}"
    is_before_cutoff = day("registered_at") < cutoff
    if train:
        train_rejection_model(orders.filter(is_before_cutoff), partners, model_dir)
    return score_orders(orders.filter(~is_before_cutoff), partners, model_dir)


def train_rejection_model(
    orders: DataFrame, partners: DataFrame, model_dir: str
) -> None:
    """Fit the model on orders whose outcome is known, and save it."""
    spark = orders.sparkSession
    observed = count_if("rejected")
    expected = F.sum("base_risk")
    partner_factor = (observed + PRIOR_REJECTIONS) / (expected + PRIOR_REJECTIONS)
    with Scratch(spark) as scratch, new_version(spark, model_dir) as version_dir:
        examples = scratch.keep(_build_examples(orders, partners).drop("order_id"))
        feature_cols = examples.drop("restaurant_id", "rejected").columns
        model = fit_classifier(examples, feature_cols, "rejected")
        model.save(f"{version_dir}/traits")
        base_risks = scratch.keep(
            _with_base_risk(examples.select(feature_cols).distinct(), model)
        )
        (
            skew_safe_join(
                examples.dropna(subset="restaurant_id"),
                base_risks,
                feature_cols,
                "inner",
            )
            .groupBy("restaurant_id")
            .agg(partner_factor.alias("factor"))
            .write.parquet(f"{version_dir}/partners")
        )


def score_orders(orders: DataFrame, partners: DataFrame, model_dir: str) -> DataFrame:
    """Return each order's `risk` from the saved model, with its actual `rejected` outcome."""
    spark = orders.sparkSession
    version_dir = get_current_version_path(spark, model_dir)
    scored = _with_base_risk(
        _build_examples(orders, partners), PipelineModel.load(f"{version_dir}/traits")
    )
    partner_factors = spark.read.schema("restaurant_id bigint, factor double").parquet(
        f"{version_dir}/partners"
    )
    scaled_risk = col("base_risk") * coalesce("factor", lit(1.0))
    return skew_safe_join(
        scored, partner_factors, "restaurant_id", spread_by="order_id"
    ).select(
        "order_id",
        "rejected",
        (scaled_risk / (scaled_risk + 1 - col("base_risk"))).alias("risk"),
    )


def _build_examples(orders: DataFrame, partners: DataFrame) -> DataFrame:
    """Build one labelled example per order, using the features available when it is placed."""
    features = {
        "country": col("country.country_code"),
        "business": col("business_type_id"),
        "delivery": col("delivery_type"),
        "online": col("is_online_payment"),
        "hour": hour("registered_at"),
    }
    unique_orders = deduplicate_by_key(
        orders,
        "order_id",
        "restaurant_id",
        is_rejected().alias("rejected"),
        *to_categorical_columns(features),
    )
    enriched = skew_safe_join(
        unique_orders, dark_stores(partners), "restaurant_id", spread_by="order_id"
    )
    return enriched.select(
        *unique_orders.columns, dark_store_label().alias("dark_store")
    )


def _with_base_risk(examples: DataFrame, model: PipelineModel) -> DataFrame:
    return model.transform(examples).select(
        *examples.columns, positive_class_probability().alias("base_risk")
    )
