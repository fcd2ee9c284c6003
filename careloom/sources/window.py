"""The date range covered by a report."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column

from careloom.functions.dates import day


@dataclass(frozen=True)
class DateWindow:
    """An inclusive date range from `first_day` to `last_day`."""

    first_day: date
    last_day: date

    def __post_init__(self):
        if self.first_day > self.last_day:
            raise ValueError(f"The window ends ({self.last_day}) before it starts.")

    @classmethod
    def from_marks(cls, marks: Mapping[str, str]) -> "DateWindow | None":
        date_range = marks.get("window")
        return (
            cls(*map(date.fromisoformat, date_range.split("/"))) if date_range else None
        )

    @classmethod
    def spanning(cls, windows: Collection["DateWindow"]) -> "DateWindow":
        """Return the smallest window that covers all of `windows`."""
        return cls(min(w.first_day for w in windows), max(w.last_day for w in windows))

    def marks(self) -> dict[str, str]:
        """Return the commit metadata recording that a table was built for this window."""
        return {"window": f"{self.first_day}/{self.last_day}"}

    def padded(self) -> "DateWindow":
        """Return the window extended by a day on each side, for tables dated in another time zone."""
        return DateWindow(
            self.first_day - timedelta(days=1), self.last_day + timedelta(days=1)
        )

    def holds(self, column: str) -> Column:
        """Test whether a date or timestamp column is in the window. Supports predicate pushdown."""
        return day(column).between(self.first_day, self.last_day)
