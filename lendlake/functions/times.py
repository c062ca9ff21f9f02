"""Date and timestamp helpers that are independent of the session time zone."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from lendlake.functions.sql import literal

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
_ZONE = r"(Z|[+-][0-9]{2}(:[0-9]{2})?)"


def day_of(timestamp: str, utc_offset_hours: int = 0) -> str:
    """Convert a timestamp to a date, in UTC unless an offset is given."""
    seconds = f"unix_seconds({timestamp}) + {utc_offset_hours * 3600}"
    return f"date_from_unix_date(int(floor(({seconds}) / 86400)))"


def month_of(day: str) -> str:
    """Format a date as ``yyyy-MM``."""
    return f"left(string({day}), 7)"


def month_index(day: str) -> str:
    """Return the number of months since year zero, for computing calendar month differences."""
    return f"(year({day}) * 12 + month({day}))"


def elapsed(start: str, end: str, unit: timedelta) -> str:
    """Return the duration from ``start`` to ``end`` as a fractional number of ``unit``."""
    unit_micros = unit // timedelta(microseconds=1)
    return f"((unix_micros({end}) - unix_micros({start})) / {unit_micros})"


def start_of_day(day: date, utc_offset_hours: int = 0) -> datetime:
    """Return the UTC datetime at which a day starts at the given offset."""
    return datetime.combine(day, time(), UTC) - timedelta(hours=utc_offset_hours)


def calendar_day(timestamp: datetime, utc_offset_hours: int = 0) -> date:
    """Convert a Python datetime to a date at the given UTC offset."""
    return (timestamp.astimezone(UTC) + timedelta(hours=utc_offset_hours)).date()


def in_date_range(
    timestamp: str, start_date: date, end_date: date, utc_offset_hours: int = 0
) -> str:
    """Build a timestamp filter for an inclusive date range. Supports predicate pushdown."""
    start = start_of_day(start_date, utc_offset_hours)
    end = start_of_day(end_date + timedelta(days=1), utc_offset_hours)
    return f"({timestamp} >= {literal(start)} AND {timestamp} < {literal(end)})"


@dataclass(frozen=True)
class DateRange:
    """An inclusive UTC date range from ``since`` to ``until``. None leaves that side unbounded."""

    since: date | None = None
    until: date | None = None

    @property
    def bounded(self) -> bool:
        return bool(self.since or self.until)

    def hold(self, timestamp: str) -> str:
        """Build a timestamp filter for this range. Supports predicate pushdown."""
        filters = (
            [f"{timestamp} >= {literal(start_of_day(self.since))}"]
            if self.since
            else []
        )
        if self.until:
            filters.append(
                f"{timestamp} < {literal(start_of_day(self.until + timedelta(days=1)))}"
            )
        return f"({' AND '.join(filters) or 'true'})"

    def include(self, day: str) -> str:
        """Build a date filter for this range."""
        bounds = {">=": self.since, "<=": self.until}
        filters = (
            f"{day} {op} {literal(bound)}" for op, bound in bounds.items() if bound
        )
        return f"({' AND '.join(filters) or 'true'})"


def parse_date(text: str) -> str:
    """Parse a valid ``YYYY-MM-DD`` date; null for any other input."""
    return f"IF({text} RLIKE {literal(rf'^{_DATE}\z')}, try_cast({text} AS date), NULL)"


def parse_timestamp(text: str) -> str:
    """Parse an ISO 8601 timestamp with seconds, defaulting to UTC; null for any other input."""
    aware_pattern = literal(rf"^{_DATE}[T ]{_TIME}{_ZONE}\z")
    naive_pattern = literal(rf"^{_DATE}[T ]{_TIME}\z")
    return f"""try_cast(CASE WHEN {text} RLIKE {aware_pattern} THEN {text}
                             WHEN {text} RLIKE {naive_pattern} THEN concat({text}, 'Z')
                        END AS timestamp_ltz)"""
