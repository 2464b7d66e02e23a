"""Date, month and date range helpers. None of them depends on the session time zone."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import count, takewhile

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    date_sub,
    dayofmonth,
    floor,
    from_utc_timestamp,
    last_day,
    lit,
    next_day,
    substring,
    timestamp_seconds,
    trunc,
    try_to_date,
    unix_date,
    unix_seconds,
    when,
)

from spendspark.functions.columns import ColumnLike, as_column

UTC = "UTC"
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# UTC hour at which the daily update starts.
DAILY_RUN_HOUR = 6

_DATE_FIELD_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "MM": r"\d\d",
    "dd": r"\d\d",
    "M": r"\d\d?",
    "d": r"\d\d?",
}


def shift_month(day: date, months: int) -> date:
    """Return the first day of the month that is ``months`` months after ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def validate_period(period: str | None) -> str:
    """Return ``period`` if it is a valid YYYY-MM month, otherwise raise ``ValueError``."""
    if not re.fullmatch(r"(?!0000)[0-9]{4}-(0[1-9]|1[0-2])", period or ""):
        raise ValueError(f"a period must be a month written as YYYY-MM, not {period!r}")
    return period


def snapshot_dates(as_of: date) -> list[date]:
    """Return the last day of each earlier month in the same year, followed by ``as_of``."""
    return [
        date(as_of.year, month, 1) - timedelta(days=1)
        for month in range(2, as_of.month + 1)
    ] + [as_of]


@dataclass(frozen=True)
class DayRange:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the window ends on {self.end}, before it starts on {self.start}"
            )

    @classmethod
    def month(cls, period: str | None) -> "DayRange":
        """Return the range covering a YYYY-MM month."""
        start = date.fromisoformat(f"{validate_period(period)}-01")
        return cls(start, shift_month(start, 1))

    @classmethod
    def resolve(
        cls,
        period: str | None = None,
        start: date | None = None,
        end: date | None = None,
    ) -> "DayRange":
        """Build a range from the month ``period`` if given. Otherwise ``start`` and ``end`` are both required."""
        if period:
            return cls.month(period)
        if start is None or end is None:
            raise ValueError("a window is needed: give a period, or both start and end")
        return cls(start, end)

    @classmethod
    def year_to_date(cls, as_of: date) -> "DayRange":
        """Return the range from 1 January through ``as_of``."""
        return cls(date(as_of.year, 1, 1), as_of + timedelta(days=1))

    @classmethod
    def rest_of_year(cls, as_of: date) -> "DayRange":
        """Return the range from the day after ``as_of`` through 31 December."""
        return cls(as_of + timedelta(days=1), date(as_of.year + 1, 1, 1))

    @classmethod
    def restated_on(cls, run_date: date) -> "DayRange":
        """Return the range that a daily run recomputes: the start of the previous month through ``run_date``."""
        return cls(shift_month(run_date, -1), run_date + timedelta(days=1))

    @property
    def days(self) -> int:
        """The number of days in the range."""
        return (self.end - self.start).days

    def months(self) -> list[date]:
        """Return the first day of each month that overlaps the range."""
        month_starts = (shift_month(self.start, offset) for offset in count())
        return list(
            takewhile(
                lambda month_start: max(month_start, self.start) < self.end,
                month_starts,
            )
        )

    def holds_day(self, day: ColumnLike) -> Column:
        """Check whether a date falls within the range."""
        return (as_column(day) >= self.start) & (as_column(day) < self.end)

    def holds_instant(self, timestamp: ColumnLike, tz: str = UTC) -> Column:
        """Check whether a timestamp's date in ``tz`` falls within the range. Supports predicate pushdown."""
        timestamp = as_column(timestamp)
        return (timestamp >= start_of_day(self.start, tz)) & (
            timestamp < start_of_day(self.end, tz)
        )


def start_of_day(day: date, tz: str = UTC) -> Column:
    """Return the timestamp at which ``day`` starts in time zone ``tz``."""
    return lit(f"{day.isoformat()} 00:00:00 {tz}").cast("timestamp")


def daily_run_start(day: Column) -> Column:
    """Return the timestamp at which the daily update starts on ``day``."""
    midnight_seconds = unix_date(day).cast("bigint") * SECONDS_PER_DAY
    return timestamp_seconds(midnight_seconds + DAILY_RUN_HOUR * SECONDS_PER_HOUR)


def epoch_seconds_to_date(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a UTC date."""
    return date_from_unix_date(floor(seconds / SECONDS_PER_DAY).try_cast("int"))


def to_local_date(timestamp: ColumnLike, tz: str = UTC) -> Column:
    """Convert a timestamp to its date in time zone ``tz``."""
    return epoch_seconds_to_date(
        unix_seconds(timestamp if tz == UTC else from_utc_timestamp(timestamp, tz))
    )


def valid_date_or_null(day: Column) -> Column:
    """Return ``day`` if its year is between 1 and 9999, otherwise null."""
    return when(day.between(date.min.isoformat(), date.max.isoformat()), day)


def hours_since_epoch(timestamp: ColumnLike) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)


def truncate_to_hour(timestamp: ColumnLike) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(hours_since_epoch(timestamp) * SECONDS_PER_HOUR)


def truncate_to_month(day: ColumnLike) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def format_month(day: ColumnLike) -> Column:
    """Format a date as YYYY-MM."""
    return substring(as_column(day).cast("string"), 1, 7)


def days_in_month(day: ColumnLike) -> Column:
    """Return the number of days in a date's month."""
    return dayofmonth(last_day(day))


def week_end(day: ColumnLike) -> Column:
    """Return the Friday on or after a date. Weeks run from Saturday to Friday."""
    return next_day(date_sub(day, 1), "Friday")


def parse_iso_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD string as a date, or return null if it is invalid."""
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_iso_month(text: ColumnLike) -> Column:
    """Parse a strict YYYY-MM string as the first day of that month, or return null if it is invalid."""
    return parse_iso_date(concat(text, lit("-01")))


def parse_date_with_formats(text: Column, formats: Sequence[str]) -> Column:
    """Parse ``text`` with the first matching Spark datetime pattern, or return null if none matches."""
    return coalesce(
        *(_parse_date_with_format(text, fmt) for fmt in formats), lit(None).cast("date")
    )


def _parse_date_with_format(text: Column, fmt: str) -> Column:
    parsed = try_to_date(text, fmt)
    tokens = re.findall(r"[A-Za-z']+|.", fmt)
    if any(
        re.match(r"[A-Za-z'\[]", token) and token not in _DATE_FIELD_PATTERNS
        for token in tokens
    ):
        return parsed
    # Each failed parse throws an expensive JVM exception, so guard numeric formats with a regex check.
    regex = "".join(
        _DATE_FIELD_PATTERNS.get(token, re.escape(token)) for token in tokens
    )
    return when(text.rlike(rf"\A{regex}\z"), parsed)
