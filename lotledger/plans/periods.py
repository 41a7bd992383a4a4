"""Parse and validate the date ranges passed to jobs."""

import calendar
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col

ISO_FORMAT = "YYYY-MM-DD"
DAY_FIRST_FORMAT = "DD-MM-YYYY"
_STRPTIME_PATTERNS = {ISO_FORMAT: "%Y-%m-%d", DAY_FIRST_FORMAT: "%d-%m-%Y"}


def parse_day(text: str, layout: str = ISO_FORMAT) -> date:
    """Parse a zero-padded date; raise ``ValueError`` if it is malformed or does not exist."""
    try:
        day = datetime.strptime(text, _STRPTIME_PATTERNS[layout]).date()
    except ValueError:
        day = None
    if day is None or len(text) != len(layout) or " " in text:
        raise ValueError(f"{text!r} is not a date written {layout}")
    return day


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"the start, {self.first}, is after the end, {self.last}")

    @classmethod
    def parse(cls, start: str, end: str, layout: str = ISO_FORMAT) -> "Period":
        """Parse a period from start and end date strings."""
        return cls(parse_day(start, layout), parse_day(end, layout))

    @property
    def days(self) -> int:
        """The number of days in the period."""
        return (self.last - self.first).days + 1

    @property
    def month_range(self) -> tuple[str, str]:
        """The first and last month of the period, formatted as ``YYYY-MM``."""
        return self.first.isoformat()[:7], self.last.isoformat()[:7]

    def whole_months(self) -> "Period":
        """Return the period expanded to calendar month boundaries."""
        _, days_in_month = calendar.monthrange(self.last.year, self.last.month)
        return Period(self.first.replace(day=1), self.last.replace(day=days_in_month))

    def holds(self, column: str) -> Column:
        """Return a predicate that is true when the date in ``column`` is within the period."""
        return col(column).between(self.first, self.last)
