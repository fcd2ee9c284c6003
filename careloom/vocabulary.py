"""Codes that the source systems write and labels that the dashboards expect."""

# The customer stakeholder type, and the agent queue that serves business clients instead of customers.
CUSTOMER = "Customer"
BUSINESS_QUEUE = "courier-business"

# Contact reasons. Dashboards filter on the string 'NULL', which is not an SQL null.
NO_LABEL = "NULL"
NO_REASON_SET = "Contact without CR"
LIVE_ORDER_REASON = "Live Order Process"

# Whether a session, contact or response is about an order.
ORDER_RELATED = "Order related"
NOT_ORDER_RELATED = "Non order related"

# Placeholder order ids that the apps send when there is no order.
PLACEHOLDER_ORDER_IDS = ("", "0")

# CSAT scores range from 1 to 5; 6 is the sentinel for a missing score.
NEUTRAL_SCORE = 3
NO_SCORE = 6
AFTER_CONTACT = "After Contact"
SELF_SERVICE = "Self Service"

# The status of a failed order, and the business types that are courier services.
REJECTED = "REJECTED"
COURIER_BUSINESS_TYPES = (9, 11)

# Cancellation initiator (level 1) and channel (level 2).
BY_USER = "USER"
BY_STORE = "STORE"
SELF_MANAGED = "USER SELF MANAGED"
CUSTOMER_SERVICE = "CUSTOMER SERVICE"

# Tools that cancel an order without an agent.
HELP_CENTRE_CANCEL_TOOLS = ("HC_AUTOCANCELLATION", "HC_DEEPLINK_AUTOCANCELLATION")
ORDER_PAGE_CANCEL_TOOL = "OM_AUTOCANCELLATION"

# Delivery status at the time of cancellation.
AFTER_DROPOFF = "6-After dropoff"
LATE_STATES = ("3.Late", "4.Late more than 10")

# Rider states, in delivery lifecycle order.
RIDER_STATES = (
    "pending",
    "scheduled",
    "queued",
    "dispatched",
    "courier_notified",
    "accepted",
    "near_pickup",
    "picked_up",
    "left_pickup",
    "near_dropoff",
    "completed",
    "cancelled",
)

# Dashboard bands for the minutes from order to rejection, keyed by exclusive upper bound.
REJECTION_BANDS = {
    5: "1. 00 to 05 min",
    10: "2. 05 to 10 min",
    20: "3. 10 to 20 min",
    30: "4. 20 to 30 min",
    40: "5. 30 to 40 min",
    50: "6. 40 to 50 min",
    60: "7. 50 to 60 min",
}
LAST_REJECTION_BAND = "8. over 60 min"
DELIVERED_BAND = "9. delivered"

# Help-centre pages.
ARTICLE_PREFIX = "article_"
CHAT_FORM = "chat_form"
