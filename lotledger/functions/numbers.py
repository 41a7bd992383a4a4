"""Parsing and arithmetic for amounts and counts in the portal's number format."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, replace, try_divide, when

from lotledger.schema import MONEY

# The casts validate syntax. These patterns reject input that casts would accept, such as non-ASCII
# digits and control characters, and avoid the cost of a cast exception for every "n/d".
_PLAIN_AMOUNT_PATTERN = r"^[-+.,\s]*\d[\d.,\s]*\z"
_SCIENTIFIC_AMOUNT_PATTERN = r"^[-+\d.,\s]+[eE][-+\d.\s]+\z"
_INTEGER_PATTERN = r"^\s*[-+]?\d+\s*\z"


def parse_amount(text: Column) -> Column:
    """Parse an amount like ``1.234,50``, rounded to cents. Return null if invalid or on overflow.

    Every period is treated as a thousands separator, so ``12.5`` parses as 125.
    """
    normalized = replace(replace(text, lit(".")), lit(","), lit("."))
    amount = normalized.try_cast(MONEY)
    # Rescaling 1e-999999999 as a decimal would stall the task, so detect tiny values as doubles.
    is_near_zero = F.abs(normalized.try_cast("double")) < 0.001
    return when(text.rlike(_PLAIN_AMOUNT_PATTERN), amount).when(
        text.rlike(_SCIENTIFIC_AMOUNT_PATTERN), when(is_near_zero, 0).otherwise(amount)
    )


def parse_count(text: Column) -> Column:
    """Parse an integer string as a long. Return null if invalid or on overflow."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def or_zero(value: Column | str) -> Column:
    """Replace null with 0 of the same type."""
    return coalesce(value, lit(0))


def total_amount(*amounts: Column | str) -> Column:
    """Sum the amounts, treating nulls as 0."""
    return reduce(add, map(or_zero, amounts))


def percentage(numerator: Column, denominator: Column) -> Column:
    """Compute a percentage using doubles, because decimal division loses precision."""
    return try_divide(100 * numerator.cast("double"), denominator.cast("double"))
