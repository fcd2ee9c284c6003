"""Daily contact volume forecasting."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    try_divide,
)

from careloom.contacts.population import read_care_contacts
from careloom.functions.ids import entity_country
from careloom.operators.counting import group_total, sum_where
from careloom.storage import materialise

DEFAULT_FIRST_DAY = date(2025, 1, 27)

# Number of contacts at which a country's weekday seasonality and the global prior get equal weight.
PRIOR_CONTACTS = 2_000


def contact_volume_forecast(
    spark: SparkSession,
    source_dir: str,
    first_day: date = DEFAULT_FIRST_DAY,
    days: int = 28,
    half_life_weeks: float = 26.0,
) -> DataFrame:
    """Forecast daily contacts per country from `first_day`, alongside the `actual` count.

    Fits a linear trend to all weekly totals before `first_day` and distributes it by weekday
    share. A week's weight halves every `half_life_weeks`. Contacts on or after `first_day` never
    affect the forecast.
    """
    country = entity_country().alias("country_name")
    daily_counts = materialise(
        read_care_contacts(spark, source_dir, country, "created_date")
        .filter(col("country_name").isNotNull())
        .groupBy("country_name", col("created_date").alias("forecast_date"))
        .agg(count("*").alias("actual"))
    )
    calendar_cols = {
        "week": floor(datediff("forecast_date", lit(first_day)) / 7),
        "weekday": F.weekday("forecast_date"),
    }
    history = daily_counts.withColumns(calendar_cols).filter(col("week") < 0)
    horizon = sequence(lit(first_day), lit(first_day + timedelta(days=days - 1)))
    weekly_forecast = col("level") + col("slope") * (col("week") - col("middle"))
    return (
        _fit_weekly_trends(history, half_life_weeks)
        .withColumn("forecast_date", explode(horizon))
        .withColumns(calendar_cols)
        .join(_compute_weekday_shares(history), ["country_name", "weekday"])
        .join(daily_counts, ["country_name", "forecast_date"], "left")
        .select(
            "country_name",
            "forecast_date",
            coalesce("actual", lit(0)).alias("actual"),
            greatest(weekly_forecast * col("share"), lit(0.0)).alias("forecast"),
        )
    )


def _fit_weekly_trends(history: DataFrame, half_life_weeks: float) -> DataFrame:
    """Fit a weighted least-squares trend per country, where `level` is its value at week `middle`.

    A country's first week is partial, so it is used only if there is no other. The `slope` is
    shrunk according to its uncertainty to avoid extrapolating noise in low-volume countries.
    """
    total = col("total")
    week = col("week")
    weight = col("weight")
    weekly_totals = history.groupBy("country_name", "week").agg(
        F.sum("actual").alias("total")
    )
    weighted_weeks = (
        weekly_totals.groupBy("country_name")
        .agg(explode(sequence(least(F.min(week) + 1, lit(-1)), lit(-1))).alias("week"))
        .join(weekly_totals, ["country_name", "week"], "left")
        .withColumn("total", coalesce(total.cast("double"), lit(0.0)))
        .withColumn("weight", F.pow(2.0, (week + 1) / half_life_weeks))
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    def covariance(a: Column, b: Column) -> Column:
        return weighted_mean(a * b) - weighted_mean(a) * weighted_mean(b)

    slope = try_divide(covariance(total, week), covariance(week, week))
    r_squared = try_divide(slope * covariance(total, week), covariance(total, total))
    effective_weeks = F.sum(weight) ** 2 / F.sum(weight**2)
    signal = greatest(effective_weeks - 2, lit(0.0)) * r_squared
    shrinkage_factor = try_divide(signal, signal + 1 - r_squared)
    return weighted_weeks.groupBy("country_name").agg(
        weighted_mean(total).alias("level"),
        weighted_mean(week).alias("middle"),
        coalesce(slope * shrinkage_factor, lit(0.0)).alias("slope"),
    )


def _compute_weekday_shares(history: DataFrame) -> DataFrame:
    """Compute each weekday's smoothed `share` of weekly contacts per country."""
    counts = array(
        *(sum_where("actual", col("weekday") == weekday) for weekday in range(7))
    )
    weekday_counts = (
        history.groupBy("country_name")
        .agg(F.sum("actual").alias("in_country"), counts.alias("counts"))
        .select(
            "country_name",
            "in_country",
            posexplode("counts").alias("weekday", "contacts"),
        )
    )
    prior = group_total("contacts", "weekday") / group_total("in_country", "weekday")
    share = (col("contacts") + PRIOR_CONTACTS * prior) / (
        col("in_country") + PRIOR_CONTACTS
    )
    return weekday_counts.select("country_name", "weekday", share.alias("share"))
