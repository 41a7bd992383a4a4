"""Build and parse calendar slices and their export names.

A slice is a month (``contracts_2023-01``), a Monday-to-Sunday week clipped to its month
(``contracts_2023-01-part1``) or a day (``contracts_2023-01-part1-day05``).
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_add,
    date_format,
    dayofmonth,
    floor,
    greatest,
    last_day,
    least,
    lit,
    nullif,
    regexp_extract,
    struct,
    substring_index,
    trunc,
    weekday,
    when,
)

from lotledger import columns as C

SLICE_GRAINS = ("month", "week", "day")
NAME_PREFIX = "contracts_"

_MONTH_NAME_PATTERN = rf"^{NAME_PREFIX}(\d{{4}}-(?:0[1-9]|1[0-2]))"
_SLICE_NAME_PATTERN = rf"{_MONTH_NAME_PATTERN}(?:-part(\d)(?:-day(\d\d))?)?"
_SLICE_FILE_PATTERN = rf"{_SLICE_NAME_PATTERN}\.csv\z"


def week_of_month(date: Column) -> Column:
    """Return the zero-based week of the month, counting partial weeks."""
    return floor((dayofmonth(date) - 1 + weekday(trunc(date, "month"))) / 7)


def slice_name(date: Column, grain: str) -> Column:
    """Return the name of the month, week or day slice containing ``date``."""
    parts = [date_format(date, f"'{NAME_PREFIX}'yyyy-MM")]
    if grain != "month":
        parts += [lit("-part"), week_of_month(date)]
    if grain == "day":
        parts.append(date_format(date, "'-day'dd"))
    return concat(*parts)


def build_slice(date: Column, grain: str) -> Column:
    """Build a struct with the name, grain and date range of the slice containing ``date``."""
    if grain == "month":
        first_date = trunc(date, "month")
        last_date = last_day(date)
    elif grain == "week":
        monday = trunc(date, "week")
        first_date, last_date = _clamp_to_month(
            monday, date_add(monday, 6), trunc(date, "month")
        )
    elif grain == "day":
        first_date, last_date = date, date
    else:
        raise ValueError(
            f"grain must be one of {', '.join(SLICE_GRAINS)}, not {grain!r}"
        )
    return struct(
        slice_name(date, grain).alias(C.SLICE),
        lit(grain).alias("grain"),
        first_date.alias("first_date"),
        last_date.alias("last_date"),
    )


def choose_slice_grain(
    month_rows: Column, week_rows: Column, row_limit: Column | int
) -> Column:
    """Choose the coarsest grain that keeps an export below ``row_limit``, defaulting to ``day``."""
    return (
        when(month_rows < row_limit, "month")
        .when(week_rows < row_limit, "week")
        .otherwise("day")
    )


def parse_slice_month(name: str) -> str:
    """Extract ``YYYY-MM`` from a slice name, or return an empty string if the name is invalid."""
    match = re.fullmatch(_SLICE_NAME_PATTERN, name)
    return match[1] if match else ""


def folder_of(filename: Column | str) -> Column:
    """Return the path before the last slash, or an empty string if there is no slash."""
    return regexp_extract(filename, "(?s)^(.*)/", 1)


def month_of(filename: Column | str) -> Column:
    """Extract ``YYYY-MM`` from a filename's prefix, or return null for manually named files."""
    return nullif(regexp_extract(_base_name(filename), _MONTH_NAME_PATTERN, 1), lit(""))


def parse_slice_filename(filename: Column | str) -> Column:
    """Parse a slice filename into a struct of ``month``, ``week`` number and ``day`` number.

    Missing components are null. All fields are null if the name is not a slice filename.
    """
    month, week, day = (
        regexp_extract(_base_name(filename), _SLICE_FILE_PATTERN, n) for n in (1, 2, 3)
    )
    return struct(
        when(month >= "0001", month.try_cast("date")).alias("month"),
        when(week != "", week.cast("int")).alias("week"),
        when(day != "", day.cast("int")).alias("day"),
    )


def slice_date_range(month: Column, week: Column, day: Column) -> Column:
    """Return a slice's ``first_date`` and ``last_date``, inverted if the slice does not exist."""
    monday = date_add(trunc(month, "week"), 7 * week)
    slice_date = date_add(month, day - 1)
    first_date, last_date = _clamp_to_month(
        coalesce(slice_date, monday), coalesce(slice_date, date_add(monday, 6)), month
    )
    return struct(first_date.alias("first_date"), last_date.alias("last_date"))


def _base_name(filename: Column | str) -> Column:
    return substring_index(filename, "/", -1)


def _clamp_to_month(
    first_date: Column, last_date: Column, month: Column
) -> tuple[Column, Column]:
    """Clamp a date range to the month. Null bounds default to the month's first and last day."""
    return greatest(first_date, month), least(last_date, last_day(month))
