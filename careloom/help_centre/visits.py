"""Page view preparation for the navigation analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, struct

from careloom.operators.joins import skew_safe_join
from careloom.sources.views import filter_customer_rows


def get_customer_page_views(steps: DataFrame) -> DataFrame:
    """Return customer steps that have a `page_id`, adding `opens_contact`. Duplicates are kept."""
    opens_contact = array_max("contacts_created.contact_id").isNotNull()
    return (
        filter_customer_rows(steps)
        .filter(col("page_id").isNotNull())
        .select(
            "session_id", "created_at", "page_id", opens_contact.alias("opens_contact")
        )
    )


def page_view_sort_key() -> Column:
    """Return the sort key for a session's page views: timestamp, then page id."""
    return struct("created_at", "page_id")


def truncate_at_first_contact(views: DataFrame, how: str) -> DataFrame:
    """Return each session's distinct views up to and including the first with `opens_contact`.

    Sessions without a contact are kept in full if `how` is 'left' and dropped if it is 'inner'.
    """
    first_contacts = (
        views.filter("opens_contact")
        .groupBy("session_id")
        .agg(F.min(page_view_sort_key()).alias("first_contact"))
    )
    first_contact = col("first_contact")
    return (
        skew_safe_join(
            views.drop("opens_contact").distinct(), first_contacts, "session_id", how
        )
        .filter(first_contact.isNull() | (page_view_sort_key() <= first_contact))
        .withColumn("opens_contact", page_view_sort_key().eqNullSafe(first_contact))
        .drop("first_contact")
    )
