"""Agent staffing requirements for each hour of the week."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    count,
    exp,
    floor,
    greatest,
    hour,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    try_divide,
    weekday,
    when,
)

from careloom.functions.dates import day, valid_duration
from careloom.functions.ids import entity_country
from careloom.operators.copies import deduplicate_by_key
from careloom.operators.counting import group_total
from careloom.sources import CONTACTS, DateWindow
from careloom.sources.views import care_contacts

# Search range for agent counts around the offered load, in standard deviations of busy agents.
_SEARCH_RANGE_FACTOR = 10


def agent_staffing_plan(
    spark: SparkSession,
    source_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
    service_level: float = 0.8,
    answer_secs: int = 30,
) -> DataFrame:
    """Compute the minimum agents to meet the service level per country and hour of week (UTC).

    Arrivals are that hour's mean over the date window, and handling time is the country's mean.
    `load` is the offered load in erlangs. The queue follows the Erlang C model, which assumes no
    abandonment. `weekday` 0 is Monday. Countries without handling times are excluded.
    The window defaults to the dates of the first and last contacts.
    """
    if not 0 < service_level < 1:
        raise ValueError("The service level is a fraction above 0 and below 1.")
    contacts = care_contacts(CONTACTS.read(spark, source_dir))
    date_window = _resolve_date_window(contacts, first_day, last_day)
    first_day = date_window.first_day
    last_day = date_window.last_day
    contacts = deduplicate_by_key(
        contacts.filter(date_window.holds("creation_timestamp")),
        "contact_id",
        entity_country().alias("country_name"),
        weekday("creation_timestamp").alias("weekday"),
        hour("creation_timestamp").alias("hour"),
        valid_duration("handling_time_secs").cast("double").alias("secs"),
    )
    hourly_stats = contacts.groupBy("country_name", "weekday", "hour").agg(
        count("*").alias("contacts"),
        count("secs").alias("timed"),
        F.sum("secs").alias("secs"),
    )
    weekday_offset = pmod(col("weekday") - first_day.weekday(), lit(7))
    weekday_occurrences = floor(((last_day - first_day).days - weekday_offset) / 7) + 1
    mean_aht = try_divide(
        *(group_total(column, "country_name") for column in ("secs", "timed"))
    )
    return (
        hourly_stats.withColumns(
            {"arrivals": col("contacts") / weekday_occurrences, "mean_aht": mean_aht}
        )
        .filter(col("mean_aht") > 0)
        .withColumn("load", col("arrivals") * col("mean_aht") / 3600)
        .withColumn(
            "team",
            min_required_agents("load", answer_secs / col("mean_aht"), service_level),
        )
        .select(
            "country_name", "weekday", "hour", "arrivals", "mean_aht", "load", "team.*"
        )
    )


def min_required_agents(
    load_col: str, max_wait_ratio: Column, target_level: float
) -> Column:
    """Return a struct of the minimum `agents` that meet `target_level` and their `service_level`.

    `max_wait_ratio` is the allowed wait divided by the mean handling time. The blocking
    probability is computed one agent at a time with the Erlang B recurrence. The recurrence
    converges regardless of its initial value, so it starts a little below the offered load and
    takes O(sqrt(load)) steps.
    """
    offered_load = col(load_col)
    margin = _SEARCH_RANGE_FACTOR * (sqrt(offered_load) + 2)
    lower_bound = greatest(floor(offered_load - margin), lit(0))

    def build_state(
        agents: Column, blocking_prob: Column, service_level: Column
    ) -> Column:
        return struct(
            agents.alias("agents"),
            service_level.alias("service_level"),
            blocking_prob.alias("blocked"),
        )

    def add_agent(acc: Column, agents: Column) -> Column:
        blocking_prob = (
            offered_load * acc["blocked"] / (agents + offered_load * acc["blocked"])
        )
        wait_prob = (
            agents * blocking_prob / (agents - offered_load * (1 - blocking_prob))
        )
        service_level = 1 - wait_prob * exp((offered_load - agents) * max_wait_ratio)
        next_state = build_state(
            agents,
            blocking_prob,
            when(agents > offered_load, service_level).otherwise(0.0),
        )
        return when(acc["service_level"] >= target_level, acc).otherwise(next_state)

    agent_counts = sequence(lower_bound + 1, ceil(offered_load + margin))
    initial_state = build_state(lower_bound, 1 - lower_bound / offered_load, lit(0.0))
    return aggregate(
        agent_counts, initial_state, add_agent, lambda acc: acc.dropFields("blocked")
    )


def _resolve_date_window(
    contacts: DataFrame, first_day: date | None, last_day: date | None
) -> DateWindow:
    """Build the date window, filling missing bounds from the contacts' date range."""
    if first_day and last_day:
        return DateWindow(first_day, last_day)
    date_bounds = contacts.agg(
        *(agg_func(day("creation_timestamp")) for agg_func in (F.min, F.max))
    ).first()
    known_dates = [*filter(None, (first_day, last_day, *date_bounds))] or [date.max]
    return DateWindow(first_day or min(known_dates), last_day or max(known_dates))
