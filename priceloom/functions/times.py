"""Calendar keys and time arithmetic. Timestamps without a time zone are treated as UTC."""

from calendar import monthrange
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    pmod,
    quarter,
    substring,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

from priceloom.functions.text import matches

ISO_INSTANT = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"


def moment(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Comparing it to stored timestamps needs no cast, allowing predicate pushdown."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def in_time_range(time: Column, start: date | datetime, end: date | datetime) -> Column:
    """Check whether ``time`` is between ``start`` (inclusive) and ``end`` (exclusive)."""
    return (time >= moment(start)) & (time < moment(end))


def on_days(time: Column, days: Sequence[date]) -> Column:
    """Check whether a timestamp or date falls on one of ``days``. The extra range predicate enables file skipping."""
    if not days:
        return lit(False)
    boundaries = [*sorted(days), max(days) + timedelta(days=1)]
    first_day, *other_days, end = (
        lit(day.isoformat()).cast("date") for day in boundaries
    )
    return (
        (time >= first_day)
        & (time < end)
        & time.cast("date").isin(first_day, *other_days)
    )


def parse_iso_instant(text: Column) -> Column:
    """Parse a ``YYYY-MM-DDTHH:MM:SSZ`` timestamp. Return null for other formats and for invalid dates or times."""
    return when(matches(text, f"(?!0000){ISO_INSTANT}"), text.try_cast("timestamp"))


def month_start(time: Column) -> Column:
    return trunc(time.cast("date"), "month")


def week_start(time: Column) -> Column:
    """Return the Monday of the ISO week."""
    return trunc(time.cast("date"), "week")


def month_key(time: Column) -> Column:
    """Return the year and month as a string, e.g. ``2025-07``."""
    return substring(time.cast("date").cast("string"), 1, 7)


def quarter_key(time: Column) -> Column:
    """Return the year and quarter as a string, e.g. ``2025-Q3``."""
    return concat(F.year(time).cast("string"), lit("-Q"), quarter(time).cast("string"))


def epoch_micros(time: Column) -> Column:
    return unix_micros(time.cast("timestamp"))


def timedelta_to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def window_start(time: Column, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window of ``duration`` that contains ``time``."""
    micros = epoch_micros(time)
    return timestamp_micros(
        micros - pmod(micros, lit(timedelta_to_micros(duration)))
    ).cast("timestamp_ntz")


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(days=n) for n in range((end_date - start_date).days + 1)
    ]


def subtract_months(time: datetime, months: int) -> datetime:
    """Subtract ``months`` from ``time``, clamping the day to the end of the resulting month."""
    year, month_index = divmod(time.year * 12 + time.month - 1 - months, 12)
    return time.replace(
        year, month_index + 1, min(time.day, monthrange(year, month_index + 1)[1])
    )
