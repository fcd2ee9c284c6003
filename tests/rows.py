"""Source row factories for hand-computed test cases. Times are relative to Monday, 1 July 2024."""

from datetime import date, datetime, timedelta

JULY, AUGUST = date(2024, 7, 1), date(2024, 8, 1)
MONDAY = JULY
HOUR = 3600


def date_at(days: int) -> date:
    return MONDAY + timedelta(days)


def timestamp_at(seconds: float = 0, days: int = 0) -> datetime:
    """Return the timestamp at the given offset from noon on Monday, 1 July 2024."""
    return datetime(2024, 7, 1, 12) + timedelta(days, seconds)


def order(number: int, days: int = 0, code: str | None = "XA", **changes) -> dict:
    return {
        "order_id": number,
        "registered_at": timestamp_at(days=days),
        "registered_at_utc": timestamp_at(days=days),
        "registered_date": date_at(days),
        "country": {"country_code": code, "country_name_en": changes.pop("name", code)},
        "business_type": {"business_type_name": changes.pop("vertical", "Food")},
        "restaurant_id": 1,
        "order_status": "CONFIRMED",
    } | changes


def failed(number: int, days: int = 0, code: str | None = "XA", **changes) -> dict:
    return order(number, days, code, order_status="REJECTED", **changes)


def rejection(order_id: str | None, seconds: float = 0, **changes) -> dict:
    return {
        "order_id": order_id,
        "registered_date": MONDAY,
        "rejected_at": timestamp_at(seconds),
    } | changes


def notice(order_id: str | None, seconds: float, notification_type: str | None) -> dict:
    content = {"order_id": order_id, "customer_notification_type": notification_type}
    return {"event_timestamp": timestamp_at(seconds), "content": content}


def reason(code: str, *labels: str | None, category: str | None = "Customer") -> dict:
    levels = {
        f"contact_reason_l{level}": label for level, label in enumerate(labels, 1)
    }
    return {"global_cr_code": code, "contact_category": category, **levels}


def session(name: str, seconds: float = 0, **changes) -> dict:
    return {
        "session_id": name,
        "created_at": timestamp_at(seconds),
        **_customer_event_fields(seconds),
    } | changes


def session_fact(
    session_id: str, template: str | None = None, trigger: int | None = 1
) -> dict:
    survey_fields = {"csat_trigger": trigger, "template": template}
    return {"session_id": session_id, "created_date": MONDAY, **survey_fields}


def step(
    session_id: str,
    seconds: float,
    page_id: str | None,
    *contact_ids: str | None,
    **changes,
) -> dict:
    contacts = [{"contact_id": contact_id} for contact_id in contact_ids]
    return session(
        session_id, seconds, page_id=page_id, contacts_created=contacts, **changes
    )


def contact(name: str, start: float = 0, end: float | None = None, **changes) -> dict:
    return {
        "contact_id": name,
        "creation_timestamp": timestamp_at(start),
        "resolution_timestamp": None if end is None else timestamp_at(end),
        "contact_resolution_skill": "general",
        **_customer_event_fields(start),
    } | changes


def leg(
    contact_id: str | None, seconds: float | None, lob: str | None = None, **changes
) -> dict:
    time_fields = {
        "created_at_mvd": None if seconds is None else timestamp_at(seconds),
        "created_date_mvd": MONDAY,
    }
    return {
        "contact_id": contact_id,
        **time_fields,
        "service": "Customer",
        "lob": lob,
    } | changes


def verdict(
    contact_id: str, is_fcr: int | None, rank: int | None = 0, days: int = 0
) -> dict:
    fcr_fields = {"is_fcr": is_fcr, "ranking_recontact": rank}
    return {"ticket_id": contact_id, "partition_date": date_at(days), **fcr_fields}


def response(name: str | None, score: int | None, **changes) -> dict:
    survey_fields = {"survey_type": "After Contact", **_customer_event_fields(0)}
    return {"response_id": name, "csat": score, **survey_fields} | changes


def _customer_event_fields(seconds: float) -> dict:
    event_fields = {
        "created_date": timestamp_at(seconds).date(),
        "global_entity_id": "MK_XA",
    }
    return {"stakeholder": "Customer", **event_fields}
