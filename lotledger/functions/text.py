"""Normalization of tax IDs, company names and contract types."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    map_from_arrays,
    regexp_replace,
    substr,
    substring,
    try_element_at,
    upper,
    when,
)

_PADDING_CHARS = " \N{NO-BREAK SPACE}"
_WHITESPACE_PATTERN = r"[ \t\n\f\r]+"
_NON_ALPHANUMERIC_PATTERN = "[^A-Z0-9]"


def trim_padding(text: Column) -> Column:
    """Trim leading and trailing spaces and non-breaking spaces."""
    return btrim(text, lit(_PADDING_CHARS))


def replace_first(text: Column, pattern: str, replacement: str) -> Column:
    """Replace the first match of ``pattern``, which must not contain capturing groups."""
    return regexp_replace(text, f"(?s)(?:{pattern})(.*)", f"{replacement}$1")


def clean_tax_id(text: Column) -> Column:
    """Uppercase a tax ID and drop its first separator: ``b-12.345`` becomes ``B12.345``."""
    return trim_padding(replace_first(upper(text), _NON_ALPHANUMERIC_PATTERN, ""))


def bare_tax_id(text: Column) -> Column:
    """Uppercase a tax ID and keep only letters and digits: ``b-12.345`` becomes ``B12345``."""
    return regexp_replace(upper(text), _NON_ALPHANUMERIC_PATTERN, "")


def clean_name(text: Column) -> Column:
    """Uppercase and trim a name, collapsing its first whitespace run and first space-tab pair."""
    collapsed = replace_first(
        replace_first(text, _WHITESPACE_PATTERN, " "), r" \t", " "
    )
    has_irregular_whitespace = text.rlike(r"[\t\n\f\r]|  ")
    return trim_padding(
        upper(when(has_irregular_whitespace, collapsed).otherwise(text))
    )


def single_spaced_name(text: Column) -> Column:
    """Uppercase and trim a name, collapsing every whitespace run to a single space."""
    return trim_padding(regexp_replace(upper(text), _WHITESPACE_PATTERN, " "))


def clean_category(text: Column) -> Column:
    """Convert a category to sentence case, then trim it. Return null if it is blank.

    Capitalization happens before trimming, so a padded `` Obras`` becomes ``obras``.
    """
    sentence_case = concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))
    return when(text.rlike(f"[^{_PADDING_CHARS}]"), trim_padding(sentence_case))


def recode(value: Column, synonyms: Mapping[str, str]) -> Column:
    """Map values through ``synonyms``, leaving unmapped values unchanged."""
    lookup_map = map_from_arrays(lit(list(synonyms)), lit(list(synonyms.values())))
    return coalesce(try_element_at(lookup_map, value), value)
