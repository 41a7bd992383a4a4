"""Edge-case tests for the cleaning expressions. The malformed inputs are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from lotledger.functions import text
from lotledger.functions.authorities import hierarchy_leaf, hierarchy_root
from lotledger.functions.dates import parse_spanish_date
from lotledger.functions.numbers import parse_amount, parse_count
from lotledger.functions.slices import folder_of, month_of
from tests.builders import make_df

EXPECTED = {
    parse_amount: {
        "1.234.567,89": Decimal("1234567.89"),
        "-60,00": -60,
        "12.5": 125,
        " \t7,005\n": Decimal("7.01"),
        "-0,005": Decimal("-0.01"),
        "0,00499999999999999999999999999999999999999999": 0,
        ",5": Decimal("0.5"),
        "+5,": 5,
        "1,5E2": 150,
        "1e-999999999": 0,
        "0" * 50 + "1": 1,
        "9999999999999999,99": Decimal("9999999999999999.99"),
        **dict.fromkeys(
            ["9999999999999999,995", "1e16", "1e999999999", "NaN", "Infinity", "1d"]
        ),
        **dict.fromkeys(["", " ", "n/d", "12,50 €", "1,2,3", "1 000", "--1"]),
        **dict.fromkeys(["\xa01", "١٢", "1\x00"]),
    },
    parse_count: {
        "3": 3,
        " +03\t": 3,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(["9223372036854775808", "2.5", "2.0", "1e1", "n/d", "", "3L"]),
    },
    parse_spanish_date: {
        "29 de FEBRERO del 2024": date(2024, 2, 29),
        "05 de marzo del 0001": date(1, 3, 5),
        "123 de abril del 2022 o 1 de mayo del 2024": date(2024, 4, 12),
        **dict.fromkeys(
            ["29 de febrero del 2023", "0 de marzo del 2023", "5 de marzo del 0000"]
        ),
        **dict.fromkeys(
            ["5 de marzo de 2023", "5 de setiembre del 2023", "5 DE marzo del 2023"]
        ),
        **dict.fromkeys(
            [" 5 de marzo del 2023", "5 de marzo del 2023\n", "2023-03-05", ""]
        ),
    },
    text.clean_tax_id: {
        "b123": "B123",
        "b-123": "B123",
        "B-12.345": "B12.345",
        " B-123\xa0": "B-123",
        "B1\n": "B1",
        "ñ$1": "$1",
        "-": "",
    },
    text.bare_tax_id: {" b-12.345ñ": "B12345", "": ""},
    text.clean_name: {
        "a b  c": "A B  C",
        "a  b  c": "A B  C",
        " a  b": "A  B",
        "a\tb \tc \td": "A B C \tD",
        "a\nb": "A B",
        "a b\t": "A B\t",
        "\xa0cía\xa0 ": "CÍA",
        " ": "",
    },
    text.single_spaced_name: {" a \t b\r\nc\xa0": "A B C"},
    text.clean_category: {
        "OBRAS MENORES": "Obras menores",
        " Obras": "obras",
        "\xa0 ": None,
    },
    hierarchy_root: {"A": "A", "··>B": "", "A ··>B": "A "},
    hierarchy_leaf: {
        "A··>B··>": "B",
        "A··>B··>C··>D··>E··>F": "E",
        "A··> ": " ",
        "··>": None,
    },
    folder_of: {"a/b/c.csv": "a/b", "c.csv": ""},
    month_of: {
        "a/contracts_2023-12 (1).csv": "2023-12",
        **dict.fromkeys(["contracts_2023-13.csv", "contracts_2023-12/a.csv"]),
    },
}


@pytest.mark.parametrize("function", EXPECTED, ids=lambda function: function.__name__)
def test_edge_cases(spark, function):
    expected = {**EXPECTED[function], None: None}
    # The shuffle prevents constant folding, so Spark runs generated code as it does on real tables.
    input_df = make_df(
        spark, ([value] for value in expected), "value string"
    ).repartition(1)
    assert dict(input_df.select("value", function(col("value"))).collect()) == expected
