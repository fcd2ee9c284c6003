"""Definitions of the twelve source tables.

Timestamps have no time zone. Any table may contain exact duplicate rows. In orders, sessions and
contacts, a repeated key is always an exact duplicate; elsewhere, rows with the same key may differ.
Column order matters: it breaks ties when a job selects the latest row per key.
"""

from careloom.sources.reader import Source

# One row per order. `registered_at` is local time; `registered_date` is the local reporting date.
ORDERS = Source(
    "fact_orders",
    """order_id bigint, registered_at_utc timestamp_ntz, registered_at timestamp_ntz,
    registered_date date, country struct<country_code: string, country_name_en: string>,
    business_type struct<business_type_name: string>, business_type_id bigint,
    restaurant_id bigint, order_status string, delivery_type string, is_online_payment boolean,
    is_take_out int, with_logistics boolean""",
    key="order_id",
    dated_by="registered_date",
)

# One row per store. A dark store is delivery-only.
PARTNERS = Source(
    "dim_partner", "partner_id bigint, is_darkstore boolean", key="partner_id"
)

# One row per rejection record; an order may have several.
REJECTIONS = Source(
    "fail_rate_order_level",
    """order_id string, registered_date date, rejected_at timestamp_ntz, minutes_to_cancel bigint,
    reject_reason string, fr_owner string, accionador_level1 string, accionador_level2 string,
    cancel_tool string, autocancellation boolean, vendor_accepted_before_reject boolean,
    cancel_moment_customer_facing string, rejected_pdt_state string, rider_status string,
    customer_request_cancel boolean""",
    key="order_id",
    dated_by="registered_date",
)

# One row per rider notice about a problem with the customer.
NOTICES = Source(
    "delivery_notification_command",
    """event_timestamp timestamp_ntz,
    content struct<order_id: string, customer_notification_type: string>""",
    key="content.order_id",
    dated_by="event_timestamp",
)

# The contact reason hierarchy. Codes are not unique across customers, riders and partners.
REASONS = Source(
    "global_contact_reasons",
    """global_cr_code string, contact_category string, contact_reason_l1 string,
    contact_reason_l2 string, contact_reason_l3 string""",
    key="global_cr_code",
)

# One row per help centre visit. `created_at` is UTC; `created_date` is the local reporting date.
SESSIONS = Source(
    "hc_sessions",
    """session_id string, created_at timestamp_ntz, created_date date, global_entity_id string,
    last_leaf_ccr string, order_id string, stakeholder string, device_type string,
    first_order_status string, last_order_status string,
    time_between_order_and_session_sec bigint, session_type string,
    session_segmentation_l1 string, session_segmentation_l2 string, session_experience_l1 string,
    session_experience_l2 string, first_contact_id string""",
    key="session_id",
    dated_by="created_date",
)

# Each session's page template and whether it triggered a CSAT survey.
SESSION_FACTS = Source(
    "fact_helpcenter_sessions_level",
    "session_id string, created_date date, csat_trigger bigint, template string",
    key="session_id",
    dated_by="created_date",
)

# One row per page view in a session, with the contacts created from that page.
STEPS = Source(
    "hc_navigation_steps",
    """session_id string, created_at timestamp_ntz, created_date date, stakeholder string,
    page_id string, contact_reason_level_3 string,
    contacts_created array<struct<contact_id: string>>""",
    key="session_id",
    dated_by="created_date",
)

# One row per conversation with an agent. Timestamps are in UTC.
CONTACTS = Source(
    "all_contacts",
    """contact_id string, created_date date, global_entity_id string,
    creation_timestamp timestamp_ntz, resolution_timestamp timestamp_ntz, case_origin string,
    contact_reason_l1 string, contact_reason_l2 string, contact_reason_l3 string,
    local_contact_reason string, handling_time_secs bigint, first_reply_time_secs bigint,
    order_id string, is_preorder boolean, stakeholder_entry_point string,
    contact_resolution_skill string, stakeholder string""",
    key="contact_id",
    dated_by="created_date",
)

# One row per agent leg of a contact. Timestamps are in the head office's time zone.
LEGS = Source(
    "ops_contacts",
    """contact_id string, created_at_mvd timestamp_ntz, created_date_mvd date, service string,
    queue_time bigint, is_sla30_fa_ind bigint, avg_r_time bigint, is_fcr_ind bigint,
    is_transf_chat_ind bigint, ga_ind bigint, sat_comment string, payment_method string,
    lob string""",
    key="contact_id",
    dated_by="created_date_mvd",
)

# One row per first contact resolution (FCR) outcome; a contact may have several.
VERDICTS = Source(
    "first_contact_resolution",
    "ticket_id string, partition_date date, is_fcr int, ranking_recontact int",
    key="ticket_id",
    dated_by="partition_date",
)

# One row per CSAT response. A response may appear again with a different score or text.
RESPONSES = Source(
    "csat_responses",
    """response_id string, session_id string, created_date date, global_entity_id string,
    global_ccr_code string, csat int, survey_type string, qneutral string, qcomment string,
    stakeholder string, order_id string""",
    key="response_id",
    dated_by="created_date",
)

ALL_SOURCES = (
    ORDERS,
    PARTNERS,
    REJECTIONS,
    NOTICES,
    REASONS,
    SESSIONS,
    SESSION_FACTS,
    STEPS,
    CONTACTS,
    LEGS,
    VERDICTS,
    RESPONSES,
)
