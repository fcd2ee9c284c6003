"""Source table schemas, readers and shared row filters."""

from careloom.sources.reader import (
    SchemaError,
    Source,
    check_frames,
    check_sources,
    read_sources,
)
from careloom.sources.tables import (
    ALL_SOURCES,
    CONTACTS,
    LEGS,
    NOTICES,
    ORDERS,
    PARTNERS,
    REASONS,
    REJECTIONS,
    RESPONSES,
    SESSION_FACTS,
    SESSIONS,
    STEPS,
    VERDICTS,
)
from careloom.sources.window import DateWindow

__all__ = [
    "ALL_SOURCES",
    "CONTACTS",
    "LEGS",
    "NOTICES",
    "ORDERS",
    "PARTNERS",
    "REASONS",
    "REJECTIONS",
    "RESPONSES",
    "SESSION_FACTS",
    "SESSIONS",
    "STEPS",
    "VERDICTS",
    "DateWindow",
    "SchemaError",
    "Source",
    "check_frames",
    "check_sources",
    "read_sources",
]
