"""Column expressions on rejection records for when, how and by whom an order was cancelled."""

from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from careloom import vocabulary as V


def is_cancelled_by_agent() -> Column:
    return col("accionador_level2") == V.CUSTOMER_SERVICE


def is_cancelled_by_customer() -> Column:
    """Return whether the customer cancelled, either directly or through an agent."""
    return col("accionador_level1") == V.BY_USER


def is_cancelled_by_partner() -> Column:
    return col("accionador_level1") == V.BY_STORE


def is_self_managed() -> Column:
    return col("accionador_level2") == V.SELF_MANAGED


def is_cancelled_in_help_centre() -> Column:
    return col("cancel_tool").isin(*V.HELP_CENTRE_CANCEL_TOOLS)


def is_cancelled_on_order_page() -> Column:
    return col("cancel_tool") == V.ORDER_PAGE_CANCEL_TOOL


def rider_stage() -> Column:
    """Prefix the rider status with a letter so charts sort in delivery order, e.g. 'c. queued'.

    Returns null if the status is unknown or `rejected_at` is null.
    """
    labels = [
        f"{letter}. {state}" for letter, state in zip(ascii_lowercase, V.RIDER_STATES)
    ]
    label_map = map_from_arrays(lit(list(V.RIDER_STATES)), lit(labels))
    return when(
        col("rejected_at").isNotNull(), try_element_at(label_map, "rider_status")
    )


def rejection_band() -> Column:
    """Bin the minutes from order to rejection, with a separate band for delivered orders."""
    minutes = col("minutes_to_cancel")
    band = when(_is_after_dropoff(), V.DELIVERED_BAND)
    for upper_bound, label in V.REJECTION_BANDS.items():
        band = band.when(minutes < upper_bound, label)
    return band.when(minutes.isNotNull(), V.LAST_REJECTION_BAND)


def mask_band_if_not_rejected(band_col: str) -> Column:
    """Set the rejection band to null if the order has a non-null status other than rejected."""
    status = col("order_status")
    return when(status.isNull() | (status == V.REJECTED), col(band_col))


def cancellation_type() -> Column:
    """Classify a customer-requested cancellation by channel and order stage.

    Returns a label such as 'self_cancel_delay', 'other' if either part is unknown, or null if the
    customer didn't request the cancellation.
    """
    channel = _nullable_if_else(is_self_managed(), "self_cancel", "cs_cancel")
    is_late = col("rejected_pdt_state").isin(*V.LATE_STATES)
    in_progress_stage = _nullable_if_else(is_late, "_delay", "_af_vendor_acceptance")
    accepted_stage = _nullable_if_else(
        _is_after_dropoff(), "_delivered", in_progress_stage
    )
    stage = _nullable_if_else(
        col("vendor_accepted_before_reject"), accepted_stage, "_bf_vendor_acceptance"
    )
    label = coalesce(concat(channel, stage), lit("other"))
    return when(col("customer_request_cancel"), label)


def _is_after_dropoff() -> Column:
    return col("cancel_moment_customer_facing") == V.AFTER_DROPOFF


def _nullable_if_else(
    condition: Column, if_true: Column | str, if_false: Column | str
) -> Column:
    """Build an if/else expression that returns null when the condition is null."""
    return when(condition, if_true).when(~condition, if_false)
