"""The daily follow-up table: orders, sessions, responses and contacts over shared dimensions.

The four metric groups are unioned rather than joined, so a dashboard can filter on any dimension
and divide the sum of one group's metric by the sum of another's.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from careloom.functions.dates import day
from careloom.functions.ids import entity_country
from careloom.functions.labels import (
    REASON_LEVELS,
    live_contact_label,
    fill_null_label,
    order_related,
)
from careloom.functions.scores import is_answered, is_positive, measures_by_type
from careloom.operators.bloom import KeyFilter
from careloom.operators.copies import (
    COPIES_COLUMN,
    get_copy_count,
    count_copies,
    deduplicate_by_key,
)
from careloom.operators.counting import count_distinct_by_condition, sum_columns
from careloom.operators.joins import skew_safe_join, union_by_name
from careloom.operators.repeats import count_distinct_ids
from careloom.reports import contact_performance, session_level
from careloom.reports.order_traits import (
    PARTNER_JOIN_KEY,
    is_condensed,
    build_order_traits,
    partner_join_key,
    with_dark_store_label,
    with_order_traits,
)
from careloom.session import run_concurrently
from careloom.sinks import Layout, Table
from careloom.sources import (
    CONTACTS,
    LEGS,
    ORDERS,
    PARTNERS,
    REASONS,
    REJECTIONS,
    RESPONSES,
    SESSION_FACTS,
    SESSIONS,
    VERDICTS,
    DateWindow,
    read_sources,
)
from careloom.sources.views import customer_reasons, filter_customer_rows
from careloom.storage import Scratch, materialise, resolve_output_dir
from careloom.vocabulary import NO_LABEL, NOT_ORDER_RELATED, ORDER_RELATED

WINDOW = DateWindow(date(2024, 7, 1), date(2025, 1, 27))
LAYOUT = Layout("overall_follow", "created_date", ("country_name", "ccr1", "ccr2"))
INPUTS = (ORDERS, PARTNERS, RESPONSES, REASONS)

DIMENSIONS = (
    "created_date",
    "country_name",
    "vertical",
    "delivery_type",
    "isdmart",
    "order_related",
    "live_contact",
    *REASON_LEVELS,
)
METRICS = (
    "orders",
    "sessions",
    "contacts",
    "csat_positive_response_all",
    "csat_response_all",
    "csat_response_ac",
    "csat_response_ssf",
    "csat_positive_response_ac",
    "csat_positive_response_ssf",
    "csat_triggered_ssf",
    "fcr_contacts",
    "fcr",
    "recontact",
)
# Session table columns required to compute the metrics.
SESSION_COLUMNS = (
    "session_id",
    "order_id",
    "csat_trigger",
    *(name for name in DIMENSIONS if name not in ("order_related", "live_contact")),
)


def overall_follow(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    first_day: date = WINDOW.first_day,
    last_day: date = WINDOW.last_day,
) -> DataFrame:
    """Overwrite the session and contact tables, then rebuild and return the follow-up table.

    Orders are read twice: once for the traits that all three tables share, and once to count them.
    """
    window = DateWindow(first_day, last_day)
    output_root = resolve_output_dir(spark, output_dir)
    source_dfs = read_sources(
        spark,
        source_dir,
        (*INPUTS, SESSIONS, SESSION_FACTS, CONTACTS, LEGS, VERDICTS, REJECTIONS),
    )
    (
        orders,
        partners,
        responses,
        reasons,
        sessions,
        facts,
        contacts,
        *contact_details,
    ) = source_dfs

    def overwrite_and_read(layout: Layout, df: DataFrame) -> DataFrame:
        return Table(spark, output_root, layout).replace(df, window.marks()).read()

    referencing_dfs = get_rows_referencing_orders(sessions, contacts, responses, window)
    with Scratch(spark) as scratch:
        traits = scratch.keep(
            build_order_traits(orders, partners, window, *referencing_dfs)
        )
        session_rows, contact_rows = run_concurrently(
            spark,
            lambda: overwrite_and_read(
                session_level.LAYOUT,
                session_level.build_session_rows(
                    sessions, reasons, facts, traits, window
                ),
            ),
            lambda: overwrite_and_read(
                contact_performance.LAYOUT,
                contact_performance.build_contact_rows(
                    contacts, *contact_details, traits, window
                ),
            ),
        )
        response_metrics = build_response_metrics(
            session_rows, traits, responses, reasons, window
        )
        metrics = _union_metrics(
            session_rows, contact_rows, orders, partners, response_metrics, window
        )
        return overwrite_and_read(LAYOUT, metrics)


def survey_daily_scores(
    spark: SparkSession,
    source_dir: str,
    first_day: date = WINDOW.first_day,
    last_day: date = WINDOW.last_day,
) -> DataFrame:
    """Count answered and positive responses by day, country, order traits and reason.

    These are the follow-up table's CSAT metrics, computed directly from the sources. Only the
    required part of the session table is built: the orders of sessions that have a response.
    """
    window = DateWindow(first_day, last_day)
    source_dfs = read_sources(spark, source_dir, (*INPUTS, SESSIONS))
    orders, partners, responses, reasons, sessions = source_dfs
    sessions = session_level.filter_report_sessions(sessions, window)
    report_responses = _filter_responses(responses, window)
    answered_sessions = materialise(
        deduplicate_by_key(sessions, "session_id", "created_date", "order_id").join(
            report_responses.select("session_id").distinct(), "session_id", "semi"
        )
    )
    traits = materialise(
        build_order_traits(
            orders, partners, window, answered_sessions, report_responses
        )
    )
    session_rows = with_order_traits(answered_sessions, traits, row_id="session_id")
    return build_response_metrics(session_rows, traits, responses, reasons, window)


def build_overall_follow(
    session_rows: DataFrame,
    contact_rows: DataFrame,
    orders: DataFrame,
    partners: DataFrame,
    responses: DataFrame,
    reasons: DataFrame,
    window: DateWindow,
    traits: DataFrame | None = None,
) -> DataFrame:
    """Build the follow-up table. Each metric group's rows are null in the other groups' metrics.

    Order traits for the responses are computed unless `traits` is provided.
    """
    if traits is None:
        traits = build_order_traits(
            orders, partners, window, _filter_responses(responses, window)
        )
    response_metrics = build_response_metrics(
        session_rows, traits, responses, reasons, window
    )
    return _union_metrics(
        session_rows, contact_rows, orders, partners, response_metrics, window
    )


def get_rows_referencing_orders(
    sessions: DataFrame, contacts: DataFrame, responses: DataFrame, window: DateWindow
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the rows that the session, contact and follow-up tables enrich with order traits."""
    return (
        session_level.filter_report_sessions(sessions, window),
        contact_performance.filter_report_contacts(contacts, window),
        _filter_responses(responses, window),
    )


def build_order_metrics(
    orders: DataFrame, partners: DataFrame, window: DateWindow
) -> DataFrame:
    """Count order rows per UTC day, including duplicate orders and partner join fan-out."""
    daily_orders = _orders_per_day(orders, partners, window)
    return (
        with_dark_store_label(daily_orders, partners, row_id="created_date")
        .withColumn("order_related", lit(ORDER_RELATED))
        .withColumns(dict.fromkeys(("live_contact", *REASON_LEVELS), lit(NO_LABEL)))
        .groupBy(*DIMENSIONS)
        .agg(F.sum(COPIES_COLUMN).alias("orders"))
    )


def build_session_metrics(session_rows: DataFrame, window: DateWindow) -> DataFrame:
    """Count distinct sessions and sum their CSAT survey triggers."""
    return _aggregate_events(
        session_rows,
        window,
        "session_id",
        "sessions",
        csat_triggered_ssf="csat_trigger",
    )


def build_contact_metrics(contact_rows: DataFrame, window: DateWindow) -> DataFrame:
    """Count distinct contacts and their verdicts: total, first-contact resolutions and recontacts."""
    return _aggregate_events(
        contact_rows,
        window,
        "contact_id",
        "contacts",
        fcr_contacts="frc_base",
        fcr="is_fcr",
        recontact="recontact",
    )


def build_response_metrics(
    session_rows: DataFrame,
    traits: DataFrame,
    responses: DataFrame,
    reasons: DataFrame,
    window: DateWindow,
) -> DataFrame:
    """Count distinct answered and positive responses. `traits` must cover their orders.

    The dark-store label comes from the response's own order. Vertical, delivery type and
    `order_related` come from its session, which may reference an order when the response doesn't.
    """
    distinct_responses = (
        _filter_responses(responses, window)
        .select(
            "created_date",
            entity_country().alias("country_name"),
            col("global_ccr_code").alias("reason_code"),
            "session_id",
            "order_id",
            "response_id",
            "csat",
            "survey_type",
        )
        .distinct()
    )
    may_have_response = KeyFilter(
        _filter_responses(responses, window), "session_id"
    ).might_hold("session_id")
    session_labels = (
        session_rows.filter(window.padded().holds("created_date") & may_have_response)
        .select(
            "session_id",
            "vertical",
            "delivery_type",
            order_related("order_id").alias("order_related"),
        )
        .distinct()
    )
    dark_store_labels = traits.filter(window.holds("placed_on")).select(
        "oorder", "isdmart", "order_copies"
    )

    df = with_order_traits(distinct_responses, dark_store_labels, row_id="response_id")
    df = skew_safe_join(df, session_labels, "session_id", spread_by="response_id")
    df = skew_safe_join(
        df, customer_reasons(reasons).distinct(), "reason_code"
    ).withColumns(
        {
            "order_related": coalesce("order_related", lit(NOT_ORDER_RELATED)),
            "live_contact": live_contact_label("ccr1"),
            **{level: fill_null_label(level) for level in REASON_LEVELS},
        }
    )
    measures = {
        "csat_positive_response_all": is_positive(),
        "csat_response_all": is_answered(),
        **measures_by_type(),
    }
    return count_distinct_by_condition(df, DIMENSIONS, "response_id", measures)


def _orders_per_day(
    orders: DataFrame, partners: DataFrame, window: DateWindow
) -> DataFrame:
    """Count order rows as `copies`, grouped by UTC day, labels and `partner_join_key`."""
    if is_condensed(orders):
        group_by = [
            col("placed_on").alias("created_date"),
            "country_name",
            "vertical",
            "delivery_type",
            col(PARTNER_JOIN_KEY).alias("restaurant_id"),
        ]
        return (
            orders.filter(window.holds("placed_on"))
            .groupBy(group_by)
            .agg(*sum_columns(COPIES_COLUMN))
        )
    in_padded_window = window.padded().holds("registered_date")
    report_orders = orders.filter(
        in_padded_window & window.holds("registered_at_utc")
    ).select(
        day("registered_at_utc").alias("created_date"),
        col("country.country_code").alias("country_name"),
        col("business_type.business_type_name").alias("vertical"),
        "delivery_type",
        partner_join_key(partners),
    )
    return count_copies(report_orders)


def _filter_responses(responses: DataFrame, window: DateWindow) -> DataFrame:
    return filter_customer_rows(responses).filter(window.holds("created_date"))


def _union_metrics(
    session_rows: DataFrame,
    contact_rows: DataFrame,
    orders: DataFrame,
    partners: DataFrame,
    response_metrics: DataFrame,
    window: DateWindow,
) -> DataFrame:
    order_metrics, session_metrics, contact_metrics = run_concurrently(
        orders.sparkSession,
        lambda: build_order_metrics(orders, partners, window),
        lambda: build_session_metrics(session_rows, window),
        lambda: build_contact_metrics(contact_rows, window),
    )
    return union_by_name(
        [order_metrics, session_metrics, response_metrics, contact_metrics]
    ).select(*DIMENSIONS, *METRICS)


def _aggregate_events(
    df: DataFrame, window: DateWindow, id_column: str, count: str, **columns_to_sum: str
) -> DataFrame:
    totals = {
        name: col(column) * get_copy_count(df)
        for name, column in columns_to_sum.items()
    }
    labels = {
        "order_related": order_related("order_id"),
        "live_contact": live_contact_label("ccr1"),
    }
    in_window = df.filter(window.holds("created_date")).withColumns(labels)
    return count_distinct_ids(
        in_window, id_column, *DIMENSIONS, **totals
    ).withColumnRenamed("count", count)
