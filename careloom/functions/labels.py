"""Dashboard labels for reasons, contacts and orders."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, upper, when

from careloom.functions import ColumnOrName, as_column
from careloom.vocabulary import (
    COURIER_BUSINESS_TYPES,
    LIVE_ORDER_REASON,
    NO_LABEL,
    NO_REASON_SET,
    NOT_ORDER_RELATED,
    ORDER_RELATED,
    REJECTED,
)

REASON_LEVELS = ("ccr1", "ccr2", "ccr3")


def fill_null_label(label: ColumnOrName) -> Column:
    """Replace a null label with the string 'NULL'."""
    return coalesce(label, lit(NO_LABEL))


def normalise_unset_reason(label: ColumnOrName) -> Column:
    """Replace the agents' 'no reason' sentinel with the string 'NULL'. Nulls are preserved."""
    return when(as_column(label) == NO_REASON_SET, NO_LABEL).otherwise(as_column(label))


def agent_reason(level: int) -> Column:
    """Return the agent-assigned contact reason at `level`, from 1 (broadest) to 3 (finest)."""
    return normalise_unset_reason(f"contact_reason_l{level}")


def live_contact_label(reason_l1_col: str) -> Column:
    """Label a contact by whether it concerns an order that was still in progress."""
    is_live = col(reason_l1_col) == LIVE_ORDER_REASON
    return when(is_live, "Live Contact").otherwise("Non Live Contact")


def order_related(order_id_col: str) -> Column:
    return when(col(order_id_col).isNull(), NOT_ORDER_RELATED).otherwise(ORDER_RELATED)


def dark_store_label() -> Column:
    """'Yes' or 'No' from `is_darkstore`; an unlisted partner is 'No'."""
    return when(col("is_darkstore"), "Yes").otherwise("No")


def is_rejected(status_col: str = "order_status") -> Column:
    """Return whether the order was rejected. A null status gives false rather than null."""
    return col(status_col).eqNullSafe(REJECTED)


def vertical() -> Column:
    """Return the order's business type in upper case, since the source casing is inconsistent."""
    return upper("business_type.business_type_name")


def fulfilment_type() -> Column:
    """Derive the order's fulfilment type, or null if its flags don't determine one."""
    is_take_out = col("is_take_out")
    is_own_delivery = col("with_logistics")
    delivery_type = when(is_own_delivery, "OWN_DELIVERY").when(
        ~is_own_delivery, "VENDOR_DELIVERY"
    )
    return (
        when(col("business_type_id").isin(*COURIER_BUSINESS_TYPES), "COURIER")
        .when(is_take_out == 1, "PICK_UP")
        .when(is_take_out == 0, delivery_type)
    )
