"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date

_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def date_literal(day: date) -> str:
    return f"DATE'{day.isoformat()}'"


def local_date(timestamp: str, utc_offset_minutes: str) -> str:
    """Return the local date of a timestamp at the given UTC offset."""
    seconds = f"unix_seconds({timestamp}) + {utc_offset_minutes} * 60L"
    return f"date_from_unix_date(int(floor(({seconds}) / 86400)))"


def parse_date(text: str) -> str:
    """Parse a strict yyyy-MM-dd date. Return null for invalid dates or other formats."""
    return f"IF({text} RLIKE r'{_ISO_DATE_PATTERN}', try_cast({text} AS date), NULL)"


def month_number(day: str) -> str:
    """Return a sequential month index for computing month differences across years."""
    return f"(year({day}) * 12 + month({day}))"


def is_weekday(day: str) -> str:
    return f"weekday({day}) < 5"


def weekdays_between(start_date: str, end_date: str) -> str:
    """Count the weekdays (Monday to Friday) between two dates, excluding both endpoints."""
    return f"int({_weekdays_before(end_date)} - {_weekdays_before(f'date_add({start_date}, 1)')})"


def _weekdays_before(day: str) -> str:
    # Counted from Monday 1969-12-29, three days before the epoch.
    return f"(floor((unix_date({day}) + 3) / 7) * 5 + least(weekday({day}), 5))"
