"""Root cause analysis of changes in the fail rate."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    hour,
    lit,
    lpad,
    try_divide,
    unix_date,
    upper,
)

from careloom.failures.outcomes import COUNTS, count_outcomes
from careloom.functions.dates import month, week
from careloom.functions.labels import fill_null_label, vertical
from careloom.operators.counting import group_total, sum_where, sum_columns
from careloom.operators.ranking import top_per_group
from careloom.sources import ORDERS


def fail_rate_mix_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decompose each country's monthly fail rate change into mix and rate effects by vertical.

    Summed over a country's verticals, `mix_effect` and `rate_effect` add up to the total change.
    """
    orders = ORDERS.read(spark, source_dir).filter(
        col("country.country_code").isNotNull()
    )
    monthly_counts = count_outcomes(
        orders,
        "country.country_code",
        month("registered_at").alias("placed"),
        vertical().alias("vertical"),
    )
    # Explode each row into its own month and the next, so verticals missing from either are kept.
    is_current_month = col("month") == col("placed")
    counts_with_prev = (
        monthly_counts.withColumn(
            "month", explode(array("placed", add_months("placed", 1)))
        )
        .groupBy("country_code", "month", "vertical")
        .agg(
            *(sum_where(column, is_current_month).alias(column) for column in COUNTS),
            *(
                sum_where(column, ~is_current_month).alias(f"prev_{column}")
                for column in COUNTS
            ),
        )
    )

    def compute_share(prefix: str) -> Column:
        total = group_total(f"{prefix}orders", "country_code", "month")
        return try_divide(f"{prefix}orders", total).alias(f"{prefix}share")

    def compute_rate(prefix: str) -> Column:
        rate = try_divide(f"{prefix}failed_orders", f"{prefix}orders")
        return coalesce(rate, lit(0.0)).alias(f"{prefix}rate")

    effects = {
        "mix_effect": (col("share") - col("prev_share")) * col("prev_rate"),
        "rate_effect": col("share") * (col("rate") - col("prev_rate")),
    }
    return (
        counts_with_prev.select(
            "country_code",
            "month",
            "vertical",
            compute_share(""),
            compute_share("prev_"),
            compute_rate(""),
            compute_rate("prev_"),
        )
        .dropna(subset=["share", "prev_share"])
        .withColumns(effects)
    )


def fail_rate_root_causes(
    spark: SparkSession, source_dir: str, baseline_weeks: int = 4, top: int = 10
) -> DataFrame:
    """Return the slices of one or two order dimensions with the most excess failures per week.

    A slice's `excess` is its actual failures minus those expected from its rate over the preceding
    `baseline_weeks`. Orders are aggregated once by all dimensions, then rolled up into slices.
    """
    dimensions = {
        "country": col("country.country_code"),
        "delivery": col("delivery_type"),
        "hour": hour("registered_at"),
        "online": col("is_online_payment"),
        "vertical": col("business_type.business_type_name"),
    }
    weekly_counts = count_outcomes(
        ORDERS.read(spark, source_dir),
        week("registered_at").alias("week"),
        *(dimension.alias(name) for name, dimension in dimensions.items()),
    )
    labels = {name: col(name).cast("string") for name in dimensions}
    labels.update(hour=lpad(labels["hour"], 2, "0"), vertical=upper("vertical"))
    terms = [
        concat(lit(f"{name}="), fill_null_label(label))
        for name, label in labels.items()
    ]
    slices = [*terms, *(concat_ws("&", *pair) for pair in combinations(terms, 2))]

    baseline_window = (
        Window.partitionBy("slice")
        .orderBy(unix_date("week"))
        .rangeBetween(-7 * baseline_weeks, -1)
    )
    expected_failures = col("orders") * col("base_rate")
    scored_slices = (
        weekly_counts.select("week", explode(array(*slices)).alias("slice"), *COUNTS)
        .groupBy("week", "slice")
        .agg(*sum_columns(*COUNTS))
        .withColumn(
            "base_rate",
            F.sum("failed_orders").over(baseline_window)
            / F.sum("orders").over(baseline_window),
        )
        .withColumn("excess", F.round(col("failed_orders") - expected_failures, 6))
        .filter(col("excess") > 0)
    )
    top_slices = top_per_group(scored_slices, ["week"], [desc("excess"), "slice"], top)
    return top_slices.select(
        "week", "position", "slice", *COUNTS, "base_rate", "excess"
    )
