"""Fuzz tests comparing the cleaning expressions with pure-Python reference implementations."""

import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from lotledger.functions import text
from lotledger.functions.authorities import hierarchy_leaf, hierarchy_root
from lotledger.functions.dates import SPANISH_MONTHS, parse_spanish_date
from lotledger.functions.numbers import parse_amount, parse_count
from tests.builders import make_df

PADDING = " \xa0"
SPACES = [" ", " ", "\t", "\n", "\r", "\f", "\v", "\xa0", "\N{EM SPACE}"]
NUMBER_FRAGMENTS = [*"0159.,.,-+eE", "00", "5", "99999999", "d", "٣", *SPACES[1:]]
WORD_FRAGMENTS = [*"aB1ñÉß.-$\\😀", *SPACES]
FULL_DATES = ["9 de febrero del 2023", "9 de FEBRERO del 2024"] * 2
DATE_PARTS = [" de ", " del ", " de Mayo del ", " de x del 1999"]
DATE_FRAGMENTS = ["5", "30", "0", " ", "\n", "2024", *DATE_PARTS, *FULL_DATES]
PATH_FRAGMENTS = ["··>", "··>", "··>", "·", ">", "A", "ñ", " "]


def amount(value):
    normalized = value.replace(".", "").replace(",", ".")
    match = re.fullmatch(
        r"\s*([-+]?(?:\d+\.?\d*|\.\d+))(?:[eE]([-+]?\d+))?\s*", normalized, re.ASCII
    )
    if not match:
        return None
    unrounded = Decimal(f"{match[1]}e{max(-999, min(999, int(match[2] or 0)))}")
    if unrounded.copy_abs() >= Decimal("9999999999999999.995"):
        return None
    return unrounded.quantize(Decimal("0.01"), ROUND_HALF_UP)


def count(value):
    integer_match = re.fullmatch(r"\s*[-+]?\d+\s*", value, re.ASCII)
    return int(value) if integer_match and -(2**63) <= int(value) < 2**63 else None


def day(value):
    day_match = re.match(r"\d\d?", value)
    year_match = re.search(r"\d{4}\Z", value)
    if not (
        day_match and year_match and re.search(r"\d de [A-Za-z]+ del \d{4}", value)
    ):
        return None
    month = re.search("de ([A-Za-z]+) del", value)[1].lower()
    try:
        return date(
            int(year_match[0]), SPANISH_MONTHS.index(month) + 1, int(day_match[0])
        )
    except ValueError:
        return None


def tax_id(value):
    return re.sub("[^A-Z0-9]", "", value.upper(), count=1).strip(PADDING)


def name(value):
    collapsed = re.sub("[ \t\n\f\r]+", " ", value.upper(), count=1)
    return collapsed.replace(" \t", " ", 1).strip(PADDING)


def category(value):
    return (value[:1].upper() + value[1:].lower()).strip(PADDING) or None


def root(value):
    return value.split("··>")[0]


def leaf(value):
    return next((level for level in reversed(value.split("··>")[:5]) if level), None)


@pytest.mark.parametrize(
    ("function", "in_python", "pieces"),
    [
        (parse_amount, amount, NUMBER_FRAGMENTS),
        (parse_count, count, NUMBER_FRAGMENTS),
        (parse_spanish_date, day, DATE_FRAGMENTS),
        (text.clean_tax_id, tax_id, WORD_FRAGMENTS),
        (text.clean_name, name, WORD_FRAGMENTS),
        (text.clean_category, category, WORD_FRAGMENTS),
        (hierarchy_root, root, PATH_FRAGMENTS),
        (hierarchy_leaf, leaf, PATH_FRAGMENTS),
    ],
)
def test_spark_matches_python_reference(spark, function, in_python, pieces):
    rng = random.Random(4)
    sizes = rng.choices([0, 1, 2, 3, 3, 4, 4, 5, 6, 8, 14], k=30_000)
    texts = {"".join(rng.choices(pieces, k=size)) for size in sizes}
    input_df = make_df(spark, ([value] for value in texts), "value string").repartition(
        2
    )
    cleaned_rows = input_df.select("value", function(col("value"))).collect()
    assert sum(result is not None for _, result in cleaned_rows) > 100
    assert not [
        (value, result) for value, result in cleaned_rows if result != in_python(value)
    ]
