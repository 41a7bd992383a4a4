"""Spanish long-form date parsing and calendar period helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    substring,
    trunc,
    when,
    year,
)

# Month names used by the portal, in calendar order.
SPANISH_MONTHS = (
    "enero",
    "febrero",
    "marzo",
    "abril",
    "mayo",
    "junio",
    "julio",
    "agosto",
    "septiembre",
    "octubre",
    "noviembre",
    "diciembre",
)

GRAINS = ("year", "quarter", "month", "day")

# Starts with a digit, contains "D de WORD del YYYY", and ends with a year other than 0000.
_LONG_DATE_PATTERN = (
    r"(?s)^(?=\d)(?=.*?\d de [A-Za-z]+ del \d{4}).*+(?<=\d{4})(?<!0000)"
)


def parse_spanish_date(text: Column) -> Column:
    """Read ``5 de marzo del 2023``; null for other shapes and for days that do not exist.

    A text with several dates gives the day it starts with, its first month and its final year.
    """
    month_name = lower(regexp_extract(text, "de ([A-Za-z]+) del", 1))
    iso_date = concat_ws(
        "-",
        substring(text, -4, 4),
        array_position(lit(list(SPANISH_MONTHS)), month_name),
        regexp_extract(text, r"^\d\d?", 0),
    )
    return when(text.rlike(_LONG_DATE_PATTERN), iso_date.try_cast("date"))


def year_of(date: Column | str) -> Column:
    """Extract the calendar year as a long, matching the type stored in the marts."""
    return year(date).cast("long")


def period_start(date: Column, grain: str) -> Column:
    """Truncate ``date`` to the start of its year, quarter, month or day."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {', '.join(GRAINS)}, not {grain!r}")
    return date if grain == "day" else trunc(date, grain)
