"""Generate random source tables of edge-case values. All data is synthetic.

Values are drawn from small pools so that ties, duplicate keys and boundary values are common, and
nullable columns are often null. Only the constraints that `careloom.sources.tables` guarantees hold.
"""

import random
from datetime import datetime, timedelta

from careloom import sources, vocabulary
from careloom.sources import Source

# Boundaries of the default windows and cutoffs, a DST transition, and consecutive weeks.
BASE_DATES = [
    datetime.fromisoformat(day)
    for day in """2024-06-29 2024-06-30 2024-07-01 2024-07-08 2024-07-15 2024-07-29 2024-08-01
    2024-09-08 2024-10-27 2024-10-28 2024-11-10 2024-11-27 2024-12-31 2025-01-20 2025-01-21
    2025-01-27 2025-02-16""".split()
]
OFFSET_SECONDS = (
    0,
    0,
    0.4,
    0.9,
    1,
    900,
    1800,
    1800.4,
    3600,
    3600.9,
    5400,
    86399.5,
    86400,
    86400.4,
)
OFFSETS = [timedelta(seconds=seconds) for seconds in OFFSET_SECONDS]
ORDER_IDS = [-3, 0, *range(1, 25), 2**63 - 1]
ORDER_ID_FORMATS = ["{}"] * 8 + [
    "00{}",
    " {} ",
    "+{}",
    "ord-{}",
    "{}.0",
    "{}\n",
    "\t{}",
]
EDGE_CASE_IDS = ["", "0", "0", "999", "9223372036854775808", "-0", " "]
ENTITIES = ["MK_XA", "MK_XA", "MKX_XA", "MK_XB", "mk_xa", "X", ""]
REASON_CODES = ["cr-1", "cr-2", "cr-3", "cr-4", "CR-1 ", "cr-9"]
REASON_LABELS = ["Live Order Process", "Money", "Ñandú", "Contact without CR", "NULL"]
CANCEL_ROUTES = ["USER SELF MANAGED", *["CUSTOMER SERVICE"] * 3, "TIMER"]
CANCEL_TOOLS = [*vocabulary.HELP_CENTRE_CANCEL_TOOLS, "OM_AUTOCANCELLATION", ""]
PAGES = [
    "home",
    "home",
    "search",
    "article_1",
    "article_2",
    "articles",
    "chat_form",
    "chat_form",
]
ATTRIBUTES = [
    "speed",
    "Speed, tone",
    "speed,,speed",
    "",
    " , ",
    "wait time ,TONE,speed",
    "é",
]
COMMENTS = [
    "¡Rápido, rápido!",
    "rápido y MAL",
    "muy mal\ntodo",
    "👍",
    "",
    "ok 10/10",
    "mal_todo",
]


def generate_edge_case_tables(seed: int, size: int = 160) -> dict[Source, list[dict]]:
    return _EdgeCaseGenerator(seed, size).tables()


class _EdgeCaseGenerator:
    def __init__(self, seed: int, size: int):
        self.random = random.Random(seed)
        self.size = size

    def tables(self) -> dict[Source, list[dict]]:
        size = self.size
        tables = {
            sources.ORDERS: map(self.order, [*ORDER_IDS, *range(100, 100 + size)]),
            sources.PARTNERS: map(self.partner, range(16)),
            sources.REJECTIONS: map(self.rejection, range(size)),
            sources.NOTICES: map(self.notice, range(size)),
            sources.REASONS: map(self.reason, range(12)),
            sources.SESSIONS: map(self.session, range(size)),
            sources.SESSION_FACTS: map(self.session_fact, range(size)),
            sources.STEPS: map(self.step, range(3 * size)),
            sources.CONTACTS: map(self.contact, range(2 * size)),
            sources.LEGS: map(self.leg, range(2 * size)),
            sources.VERDICTS: map(self.verdict, range(size)),
            sources.RESPONSES: map(self.response, range(2 * size)),
        }
        return {source: self.with_copies(list(rows)) for source, rows in tables.items()}

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows += self.random.choices(rows, k=len(rows) // 4)
        self.random.shuffle(rows)
        return rows

    def one_of(self, *values):
        """Return a random choice from `values`, or occasionally None."""
        return None if self.random.random() < 0.12 else self.random.choice(values)

    def moment(self, date_key: int | None = None) -> datetime:
        """Return a random timestamp, usually on the same day per `date_key` so related rows cluster."""
        base_date = self.random.choice(BASE_DATES)
        if date_key is not None and self.random.random() < 0.85:
            base_date = BASE_DATES[date_key % len(BASE_DATES)]
        return base_date + self.random.choice(OFFSETS)

    def filed(self, timestamp: datetime):
        return timestamp.date() + timedelta(
            days=self.random.choice([0, 0, 0, 0, -1, 1, 2])
        )

    def order_mention(self) -> tuple[str | None, datetime]:
        order_id = self.random.choice(ORDER_IDS)
        formatted_id = self.random.choice(ORDER_ID_FORMATS).format(order_id)
        return self.one_of(
            *[formatted_id] * 7, self.random.choice(EDGE_CASE_IDS)
        ), self.moment(order_id)

    def stakeholder(self) -> str | None:
        return self.one_of(*["Customer"] * 12, "Rider", "customer")

    def some_id(self, prefix: str, cardinality: int) -> str | None:
        return self.one_of(f"{prefix}{self.random.randrange(cardinality)}")

    def flags(self, *columns: str, values=(0, 1, 1, 2)) -> dict:
        return {column: self.one_of(*values) for column in columns}

    def order(self, number: int) -> dict:
        utc_time = self.moment(number)
        local_time = utc_time - timedelta(hours=self.random.choice([0, 3]))
        country = {
            "country_code": self.one_of("XA", "XA", "XB"),
            "country_name_en": self.one_of("Alba", "Bora"),
        }
        business_type = {"business_type_name": self.one_of("Café", "CAFÉ", "null")}
        return {
            "order_id": number,
            "registered_at_utc": utc_time,
            "registered_at": local_time,
            "registered_date": self.filed(local_time),
            "country": self.one_of(country),
            "business_type": self.one_of(business_type),
            "business_type_id": self.one_of(1, 2, 3, 9, 11),
            "restaurant_id": self.one_of(*range(14)),
            "order_status": self.one_of(
                "REJECTED", "REJECTED", "CONFIRMED", "rejected"
            ),
            "delivery_type": self.one_of("Logistics", "Pickup"),
            "is_take_out": self.one_of(0, 0, 1, 2),
            **self.flags("is_online_payment", "with_logistics", values=(True, False)),
        }

    def partner(self, _: int) -> dict:
        return {
            "partner_id": self.random.randrange(12),
            "is_darkstore": self.one_of(True, False),
        }

    def rejection(self, _: int) -> dict:
        order_id, timestamp = self.order_mention()
        return {
            "order_id": order_id,
            "registered_date": self.filed(timestamp),
            "rejected_at": self.one_of(timestamp),
            "minutes_to_cancel": self.one_of(-1, 4, 5, 19, 20, 35, 45, 59, 60),
            "reject_reason": self.one_of("CLOSED", "NO_STOCK", "LATE"),
            "fr_owner": self.one_of("STORE", "FLEET"),
            "accionador_level1": self.one_of("USER", "STORE"),
            "accionador_level2": self.one_of(*CANCEL_ROUTES),
            "cancel_tool": self.one_of(*CANCEL_TOOLS),
            "cancel_moment_customer_facing": self.one_of(
                "6-After dropoff", "4-On the way", ""
            ),
            "rejected_pdt_state": self.one_of(*vocabulary.LATE_STATES, "1.Ahead"),
            "rider_status": self.one_of(*vocabulary.RIDER_STATES, "Pending", "lost"),
            **self.flags(
                "autocancellation",
                "vendor_accepted_before_reject",
                "customer_request_cancel",
                values=(True, True, False),
            ),
        }

    def notice(self, _: int) -> dict:
        order_id, timestamp = self.order_mention()
        issue = self.one_of("GATE", "ABSENT")
        content = {"order_id": order_id, "customer_notification_type": issue}
        return {"event_timestamp": timestamp, "content": self.one_of(content)}

    def reason(self, _: int) -> dict:
        return {
            "global_cr_code": self.one_of(*REASON_CODES[:4]),
            "contact_category": self.one_of(*["Customer"] * 3, "Rider", "customer"),
            **self.reason_labels(),
        }

    def reason_labels(self) -> dict:
        return self.flags(
            *(f"contact_reason_l{level}" for level in (1, 2, 3)), values=REASON_LABELS
        )

    def session(self, number: int) -> dict:
        order_id, timestamp = self.order_mention()
        return {
            "session_id": f"s{number}",
            "created_at": timestamp,
            "created_date": self.filed(timestamp),
            "global_entity_id": self.one_of(*ENTITIES),
            "last_leaf_ccr": self.one_of(*REASON_CODES),
            "order_id": order_id,
            "stakeholder": self.stakeholder(),
            "time_between_order_and_session_sec": self.one_of(-5, 0, 700),
            "first_contact_id": self.one_of(None, self.some_id("c", 3 * self.size)),
            **self.flags(
                "device_type",
                "first_order_status",
                "last_order_status",
                "session_type",
                "session_segmentation_l1",
                "session_segmentation_l2",
                "session_experience_l1",
                "session_experience_l2",
                values="ab",
            ),
        }

    def session_fact(self, _: int) -> dict:
        return {
            "session_id": self.some_id("s", self.size // 2),
            "created_date": self.moment().date(),
            "csat_trigger": self.one_of(0, 1, 1, 2),
            "template": self.one_of("plain", "tracker"),
        }

    def step(self, _: int) -> dict:
        session_number = self.random.randrange(self.size // 3) * 4
        timestamp = self.moment(session_number)
        created_contacts = [
            {"contact_id": self.some_id("c", self.size // 2)} for _ in range(2)
        ]
        return {
            "session_id": f"s{session_number}",
            "created_at": timestamp,
            "created_date": self.filed(timestamp),
            "stakeholder": self.stakeholder(),
            "page_id": self.one_of(*PAGES),
            "contact_reason_level_3": self.one_of(*REASON_CODES),
            "contacts_created": self.one_of(
                *[[]] * 9, [None], created_contacts[:1], created_contacts
            ),
        }

    def contact(self, number: int) -> dict:
        order_id, timestamp = self.order_mention()
        duration = self.random.choice(
            [*OFFSETS, timedelta(seconds=-0.3), timedelta(days=70)]
        )
        return {
            "contact_id": f"c{number}",
            "created_date": self.filed(timestamp),
            "global_entity_id": self.one_of(*ENTITIES),
            "creation_timestamp": timestamp,
            "resolution_timestamp": self.one_of(timestamp + duration),
            "order_id": order_id,
            "is_preorder": self.one_of(True, False),
            "contact_resolution_skill": self.one_of(
                *["general"] * 8, "courier-business"
            ),
            "stakeholder": self.stakeholder(),
            **self.reason_labels(),
            **self.flags(
                "case_origin",
                "local_contact_reason",
                "stakeholder_entry_point",
                values="ab",
            ),
            **self.flags(
                "handling_time_secs",
                "first_reply_time_secs",
                values=(-1, 0, 30, 31, 120, 600, 601),
            ),
        }

    def leg(self, _: int) -> dict:
        contact_number = self.random.randrange(self.size // 2)
        timestamp = self.moment(contact_number)
        return {
            "contact_id": self.one_of(f"c{contact_number}"),
            "created_at_mvd": self.one_of(timestamp),
            "created_date_mvd": self.filed(timestamp),
            "service": self.one_of("Customer", "Customer", "Rider"),
            "sat_comment": self.one_of(*COMMENTS),
            **self.flags("queue_time", "avg_r_time", values=(-1, 0, 7, 90)),
            **self.flags(
                "is_sla30_fa_ind", "is_fcr_ind", "is_transf_chat_ind", "ga_ind"
            ),
            **self.flags("payment_method", "lob", values="abc"),
        }

    def verdict(self, _: int) -> dict:
        return {
            "ticket_id": self.some_id("c", self.size),
            "partition_date": self.moment().date(),
            **self.flags("is_fcr", "ranking_recontact"),
        }

    def response(self, _: int) -> dict:
        order_id, timestamp = self.order_mention()
        return {
            "response_id": self.some_id("r", self.size),
            "session_id": self.some_id("s", self.size + 9),
            "created_date": self.filed(timestamp),
            "global_entity_id": self.one_of(*ENTITIES),
            "global_ccr_code": self.one_of(*REASON_CODES),
            "csat": self.one_of(0, 1, 3, 4, 5, 6),
            "survey_type": self.one_of("After Contact", "Self Service", "App Rating"),
            "qneutral": self.one_of(*ATTRIBUTES),
            "qcomment": self.one_of(*COMMENTS),
            "stakeholder": self.stakeholder(),
            "order_id": order_id,
        }
