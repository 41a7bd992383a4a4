"""Tests for refining raw rows into lots, against a hand-computed example and SQL (with tiny blocks)."""

import hashlib
from datetime import date

import pytest

from lotledger import columns as C
from lotledger.plans import copies, marts, quality, refine
from lotledger.plans.cleaning import Corrections
from lotledger.queries.common import published
from lotledger.reports import company, filters, rankings
from lotledger.schema import RAW_ROWS
from lotledger.scratch import materialize
from lotledger.sources.tables import read_table
from tests.builders import make_contract, make_file_rows, make_df
from tests.comparison import assert_matches_sql, rows_of
from tests.plans import get_plan_text, count_shuffles


def header(case_number, reference, title, contract_type, authority_path, date_text):
    columns = (
        *C.CONTRACT_KEY,
        C.CONTRACT_TYPE,
        C.AUTHORITY_PATH,
        C.DATE,
        C.PUBLICATION_TYPE,
    )
    return dict(
        zip(
            columns,
            (
                case_number,
                reference,
                title,
                contract_type,
                authority_path,
                date_text,
                "Convocatoria",
            ),
            strict=True,
        )
    )


def make_award(tax_id, awardee, amount, modifications=None):
    return {
        C.TAX_ID: tax_id,
        C.AWARDEE: awardee,
        C.AWARD: amount,
        C.MODIFICATIONS: modifications,
    }


CLEANING_HEADER = header(
    "E1", "007", "Limpieza", "SERVICIO", "G··>S··>Hospital", "5 de Enero del 2023"
)
PAPER_HEADER = header("E2", "008", "Papel", "suministro", "G", "31 de febrero del 2023")
BRIDGE_HEADER = header(
    "E3", None, "Puente", "Concesión de obras", "A··>B", "31 de diciembre del 2022"
)
OLD_HEADER = header("E4", "009", "Viejo", "Obras", "G", "31 de diciembre del 2020")
TABLE_HEADER = header("E5", "010", "Mesa", " Obras", "G", "1 de enero del 2021")
EXAMPLE_ROWS = make_file_rows(
    "contracts_2023-01.csv",
    [
        make_award("Z1", "Suelta", "5,00"),
        CLEANING_HEADER | make_award("b-111", "Alfa  sl", "1.234,50", "100,00"),
        make_award("B222", "Beta SA", "0,00"),
        make_award("B-33.3", "Gamma  y  Cía", "200,00"),
        PAPER_HEADER | make_award("B222", "Beta SA", "40,00"),
        BRIDGE_HEADER | make_award("B111", "Alfa S.L.", "10,00", "-60,00"),
        OLD_HEADER | make_award("B222", "Beta SA", "70,00"),
    ],
) + make_file_rows(
    "contracts_2023-02.csv",
    [
        CLEANING_HEADER | make_award("b-111", "Alfa  sl", "1.234,50", "100,00"),
        TABLE_HEADER | make_award(None, "Sin nif", "12.5"),
    ],
)


@pytest.fixture(scope="module")
def raw(spark):
    return make_df(spark, reversed(EXAMPLE_ROWS), RAW_ROWS)


@pytest.fixture(scope="module")
def lots(raw):
    return materialize(refine.refine(raw))


def test_lots_inherit_contract_fields_and_are_numbered_before_filtering(lots):
    columns = (
        C.TITLE,
        C.LOT,
        C.AUTHORITY,
        C.DATE,
        C.TAX_ID,
        C.AWARDEE,
        C.TOTAL,
        C.CONTRACT_TYPE,
    )
    assert rows_of(lots, *columns) == [
        (
            "Limpieza",
            1,
            "Hospital",
            date(2023, 1, 5),
            "B111",
            "ALFA SL",
            1334.5,
            "Servicios",
        ),
        (
            "Limpieza",
            3,
            "Hospital",
            date(2023, 1, 5),
            "B33.3",
            "GAMMA Y  CÍA",
            200,
            "Desconocido",
        ),
        (
            "Limpieza",
            4,
            "Hospital",
            date(2023, 1, 5),
            "B111",
            "ALFA SL",
            1334.5,
            "Servicios",
        ),
        ("Mesa", 1, "G", date(2021, 1, 1), None, "SIN NIF", 125, "obras"),
        ("Puente", 1, "B", date(2022, 12, 31), "B111", "ALFA S.L.", -50, "Obras"),
    ]


def test_contract_id_hashes_null_as_empty_string(lots):
    id_by_title = dict(rows_of(lots, C.TITLE, C.CONTRACT_ID))
    assert id_by_title["Puente"] == hashlib.md5(b"E3||Puente|B111|1").hexdigest()
    assert id_by_title["Mesa"] == hashlib.md5(b"E5|010|Mesa||1").hexdigest()


def test_rejected_rows_are_quarantined_with_raw_text(raw):
    assert rows_of(
        quality.find_rejected_rows(raw), C.ROW_NUMBER, "reason", f"raw_text.{C.DATE}"
    ) == [
        (1, "no_date", None),
        (3, "zero_total", None),
        (5, "no_date", "31 de febrero del 2023"),
        (7, "before_2021", "31 de diciembre del 2020"),
    ]


def test_company_directory_counts_name_variants_unless_count_lots_is_set(lots):
    assert rows_of(marts.all_companies(lots))[0] == ("B111", "ALFA SL", 2619, 2)
    assert rows_of(marts.all_companies(lots, count_lots=True))[0] == (
        "B111",
        "ALFA SL",
        2619,
        3,
    )


def test_one_day_shift_moves_31_december_into_next_year(lots):
    assert filters.get_available_years(marts.contracts_by_date(lots)) == [2021, 2023]
    assert filters.get_available_years(marts.contracts_by_date(lots, shift_days=0)) == [
        2021,
        2022,
        2023,
    ]


def test_null_tax_id_is_ranked_with_null_name(lots):
    yearly_df = marts.amount_per_company_and_year(lots)
    companies_df = marts.all_companies(lots)
    ranking_df = rankings.company_ranking(yearly_df, companies_df, [2021, 2023])
    assert rows_of(ranking_df) == [
        (1, "ALFA SL", 2669),
        (2, "GAMMA Y  CÍA", 200),
        (3, None, 125),
    ]


def test_company_charts_count_mart_rows_unless_count_lots_is_set(lots):
    company_df = company.filter_by_tax_id(marts.dims_per_company(lots), "B111")
    row_counts_df = company.count_chart(company_df, "contract_type")
    lot_counts_df = company.count_chart(company_df, "contract_type", count_lots=True)
    assert [row[1:] for row in row_counts_df.collect()] == [
        ("Obras", 1),
        ("Servicios", 1),
    ]
    assert [row[1:] for row in lot_counts_df.collect()] == [
        ("Servicios", 2),
        ("Obras", 1),
    ]


@pytest.mark.parametrize(
    ("correction", "expected"),
    [
        ("tax_ids", ("B333", "GAMMA Y  CÍA", "Desconocido")),
        ("names", ("B33.3", "GAMMA Y CÍA", "Desconocido")),
        ("inherit_type", ("B33.3", "GAMMA Y  CÍA", "Servicios")),
    ],
)
def test_each_correction_applies_independently(raw, correction, expected):
    filled_df = refine.clean_and_forward_fill(raw, Corrections(**{correction: True}))
    continuation_df = filled_df.filter("row_number = 4")
    assert rows_of(continuation_df, C.TAX_ID, C.AWARDEE, C.CONTRACT_TYPE) == [expected]


def test_maximum_amounts_sum_without_overflow(spark):
    max_amount_row = make_contract() | dict.fromkeys(C.AMOUNTS, "9999999999999999")
    lots_df = refine.build_unnumbered_lots(
        make_df(spark, make_file_rows("a.csv", [max_amount_row]), RAW_ROWS)
    )
    assert rows_of(lots_df, C.TOTAL) == [(4 * 9999999999999999,)]


def test_error_lists_missing_columns(raw):
    with pytest.raises(ValueError, match="row_number, estado"):
        refine.refine(raw.drop(C.STATE, C.ROW_NUMBER))


@pytest.mark.parametrize(
    ("job", "statement", "block_rows"),
    [
        (refine.refine, "refined_contracts", 3),
        (refine.refine, "refined_contracts", 40),
        (refine.record_groups, "record_groups", 3),
        (copies.repeated_contracts, "repeated_contracts", 2),
    ],
)
def test_results_are_independent_of_block_size(
    spark, awkward_dir, many_partitions, job, statement, block_rows
):
    result_df = job(
        read_table(spark, awkward_dir, "raw_contracts"), block_rows=block_rows
    )
    assert assert_matches_sql(published(result_df), statement, awkward_dir) > 0


@pytest.mark.parametrize(("block_rows", "shuffles"), [(1000, 1), (7, 0), (2, 0)])
def test_deduplicates_contracts_without_extra_shuffles(
    spark, settings, block_rows, shuffles
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    continuation = make_contract(None)
    files = [
        make_file_rows(
            f"{n}.csv",
            [
                continuation,
                make_contract(),
                continuation,
                continuation,
                make_contract(f"T{n}"),
                continuation,
            ],
        )
        for n in range(5)
    ]
    raw = make_df(spark, [row for rows in files for row in reversed(rows)], RAW_ROWS)
    deduplicated_df = copies.deduplicate_contracts(raw, block_rows)
    assert count_shuffles(C.AWARDEE, get_plan_text(deduplicated_df)) == shuffles
    assert rows_of(deduplicated_df) == rows_of(
        raw.filter("filename = '0.csv' OR row_number IN (1, 5, 6)")
    )
