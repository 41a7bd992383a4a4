"""Tests for contract version history across reloads, using hand-computed expected results."""

from datetime import date

from lotledger import columns as C
from lotledger.plans import history
from lotledger.schema import RAW_ROWS, RELOADED_ROWS
from tests.builders import make_contract, make_file_rows, make_df
from tests.comparison import rows_of

MARCH = "p/contracts_2023-03.csv"
APRIL = "p/contracts_2023-04.csv"
FIFTH, NINTH = date(2023, 3, 5), date(2023, 3, 9)
HISTORY_COLUMNS = (
    C.CASE_NUMBER,
    "version",
    "valid_from",
    "valid_to",
    "ended_by",
    *history.TRACKED_COLUMNS,
)


def make_case(case_number, amount="10,00", tax_id="B1", day=5) -> dict:
    overrides = {
        C.CASE_NUMBER: case_number,
        C.TAX_ID: tax_id,
        C.DATE: f"{day} de marzo del 2023",
    }
    return make_contract(amount=amount, **overrides)


def collect_versions(spark, store, initial_load: dict, *reloads: tuple) -> list[tuple]:
    raw_rows = [
        row
        for name, records in initial_load.items()
        for row in make_file_rows(name, records)
    ]
    reloaded_rows = [
        row
        for n, name, records in reloads
        for row in make_file_rows(name, records, reload_id=n)
    ]
    input_dfs = make_df(spark, raw_rows, RAW_ROWS), make_df(
        spark, reloaded_rows, RELOADED_ROWS
    )
    return rows_of(history.write_contract_history(*input_dfs, store), *HISTORY_COLUMNS)


def test_tracks_added_amended_withdrawn_and_restored_contracts(spark, store):
    initial_load = {
        MARCH: [
            make_case("same"),
            make_case("amended"),
            make_case("back"),
            make_case(None),
        ]
    }
    reloads = [
        (-3, MARCH, [make_case("same"), make_case("amended", "12,00")]),
        (
            4,
            "p/contracts_2023-03-part0.csv",
            [make_case("same"), make_case("amended"), make_case("back")],
        ),
        (4, "p/contracts_2023-03-part1.csv", [make_case("new", tax_id=None)]),
        (6, "p/by_hand.csv", [make_case("ignored")]),
    ]
    expected = [
        ("amended", 1, None, -3, "amended", 1, 1, FIFTH, 10),
        ("amended", 2, -3, 4, "amended", 1, 1, FIFTH, 12),
        ("amended", 3, 4, None, None, 1, 1, FIFTH, 10),
        ("back", 1, None, -3, "withdrawn", 1, 1, FIFTH, 10),
        ("back", 2, 4, None, None, 1, 1, FIFTH, 10),
        ("new", 1, 4, None, None, 1, 0, FIFTH, 10),
        ("same", 1, None, None, None, 1, 1, FIFTH, 10),
    ]
    assert collect_versions(spark, store, initial_load, *reloads) == expected
    assert collect_versions(spark, store, initial_load, *reloads) == expected


def test_tracked_columns_are_aggregated_across_all_months_of_a_snapshot(
    spark, store, many_partitions
):
    initial_load = {
        MARCH: [
            make_case("split"),
            make_case("split", tax_id="B2"),
            make_case("moved"),
        ],
        APRIL: [make_case("split", day=9)],
    }
    reloads = [
        (1, MARCH, [make_case("no lot", "0,00")]),
        (1, "q/contracts_2023-04.csv", [make_case("moved")]),
        (2, APRIL, [make_case("split", tax_id="B3", day=9)]),
    ]
    assert collect_versions(spark, store, initial_load, *reloads) == [
        ("moved", 1, None, None, None, 1, 1, FIFTH, 10),
        ("split", 1, None, 1, "amended", 3, 2, FIFTH, 30),
        ("split", 2, 1, None, None, 1, 1, NINTH, 10),
    ]


def test_empty_input_produces_empty_history(spark, store):
    assert collect_versions(spark, store, {}) == []
