"""Date and time helpers for TIMESTAMP_NTZ columns.

`date_trunc` and `timestampdiff` convert these timestamps through the session time zone, which
shifts values in a daylight-saving gap. These helpers are independent of the session time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    expr,
    hour,
    inline,
    lit,
    make_dt_interval,
    struct,
    trunc,
    when,
)

from careloom.functions import ColumnOrName, as_column


def day(moment: ColumnOrName) -> Column:
    return as_column(moment).cast("date")


def week(moment: ColumnOrName) -> Column:
    """Return the first day (Monday) of the week."""
    return trunc(day(moment), "week")


def month(moment: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return trunc(day(moment), "month")


def truncate_to_hour(moment: ColumnOrName) -> Column:
    return day(moment).cast("timestamp_ntz") + make_dt_interval(hours=hour(moment))


def to_epoch_seconds(moment: ColumnOrName) -> Column:
    """Return whole seconds since 0001-01-01. Differences measure wall-clock time."""
    return (as_column(moment) - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast(
        "bigint"
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end` minus `start`, with both truncated to whole seconds."""
    return to_epoch_seconds(end) - to_epoch_seconds(start)


def valid_duration(seconds_col: str) -> Column:
    """Return the duration, or null if it is negative (the source's sentinel for unmeasured)."""
    return when(col(seconds_col) >= 0, col(seconds_col))


def time_slot(moment: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the tumbling window of size `width` that contains the timestamp."""
    return call_function(
        "div", to_epoch_seconds(moment), lit(width // timedelta(seconds=1))
    )


def explode_calendar_periods(moment: ColumnOrName) -> Column:
    """Explode a timestamp into three (`grain`, `period_start`) rows: day, week and month."""
    grains = {"day": day, "week": week, "month": month}
    periods = [
        struct(lit(grain).alias("grain"), truncate(moment).alias("period_start"))
        for grain, truncate in grains.items()
    ]
    return inline(array(*periods))
