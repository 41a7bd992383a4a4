"""Tests for the analyses on small synthetic inputs, with boundary cases and hand-computed results."""

from datetime import date, timedelta

import pytest

from lotledger import columns as C
from lotledger.analytics import audit, competition, contracts, entities, spending
from lotledger.plans import coverage, quality
from lotledger.plans.periods import Period
from lotledger.schema import DOWNLOADS, MINOR_CONTRACTS, PORTAL_RECORDS, RAW_ROWS
from tests.builders import (
    make_contract,
    make_download,
    euros,
    make_file_rows,
    make_df,
    lot,
    make_lots_df,
)
from tests.comparison import rows_of

DAY = date(2023, 3, 5)


@pytest.fixture
def result(spark):
    return lambda analysis, *lots: rows_of(analysis(make_lots_df(spark, lots)))


def date_field(day):
    return {C.DATE: day}


def budget_field(amount):
    return {C.BUDGET: euros(amount)}


def files(spark, *names):
    paths = (name.replace("/", "/contracts_") + ".csv" for name in names)
    return make_df(
        spark, (make_download(n, path, "") for n, path in enumerate(paths)), DOWNLOADS
    )


def test_contracts_count_first_budget_once_and_require_an_identifier(result):
    case_field = {C.CASE_NUMBER: "1"}
    later_date = date(2023, 4, 1)
    assert result(
        contracts.contracts_from_lots,
        lot("B1", 10) | case_field,
        lot("B1", 20, adjudicador="Z")
        | case_field
        | budget_field(100)
        | date_field(later_date),
        lot(None, 5, adjudicador="A") | case_field | budget_field(70) | {C.AWARD: None},
        lot(None, 1, referencia="r") | {C.AWARD: None},
        lot(titulo_del_contrato="only a title"),
    ) == [
        ("1", None, None, 3, 1, DAY, later_date, "Z", 100, 30, 35),
        (None, "r", None, 1, 0, DAY, DAY, None, None, None, 1),
    ]


def test_savings_use_first_lot_budget_and_equal_award_is_not_over_budget(result):
    assert result(
        contracts.budget_savings,
        lot(amount=60, no_expediente="equal") | budget_field(100),
        lot(amount=40, no_expediente="equal")
        | budget_field(100)
        | date_field(date(2024, 1, 1)),
        lot(amount=101, no_expediente="over") | budget_field(100),
        lot(amount=99, no_expediente="under") | budget_field(200),
        lot(no_expediente="first has none"),
        lot(no_expediente="first has none") | budget_field(100),
        lot(amount=0, no_expediente="no award") | budget_field(100),
    ) == [(2023, None, 3, 400, 300, 25, 1)]


def test_spend_cube_counts_distinct_companies_at_each_grouping_level(result):
    lots = lot("B1", 1), lot("B1", 2) | date_field(date(2024, 1, 1)), lot(None, 4)
    cube = result(spending.spend_cube, *lots)
    assert len(cube) == 8 * 2 + 8
    assert cube[:2] == [
        (0, 2023, None, MINOR_CONTRACTS, "Obras", 2, 5, 1),
        (0, 2024, None, MINOR_CONTRACTS, "Obras", 1, 2, 1),
    ]
    assert cube[-1] == (15, None, None, None, None, 3, 7, 1)


def test_daily_trend_fills_gaps_and_computes_thirty_day_and_year_to_date_totals(result):
    period = Period(date(2022, 12, 30), date(2023, 1, 31))
    trend = result(
        lambda lots_df: spending.daily_spend_trend(lots_df, period),
        lot(amount=100) | date_field(date(2022, 12, 29)),
        lot(amount=5) | date_field(date(2022, 12, 31)),
        lot(amount=-2) | date_field(date(2023, 1, 1)),
    )
    by_day = {row[1]: row[2:] for row in trend}
    assert len(by_day) == 33 and by_day[date(2022, 12, 30)] == (0, 0, 0, 0)
    assert [by_day[date(2023, 1, day)] for day in (1, 29, 30, 31)] == [
        (1, -2, 3, -2),
        (0, 0, 3, -2),
        (0, 0, -2, -2),
        (0, 0, 0, -2),
    ]


def test_turnover_classifies_suppliers_as_new_retained_or_returning(result):
    awards = [
        ("B1", 1, 2021),
        ("B2", 2, 2021),
        ("B1", 4, 2022),
        ("B2", 8, 2023),
        ("B3", 16, 2023),
    ]
    lots = (
        lot(tax_id, amount, adjudicador="A") | date_field(date(year, 12, 31))
        for tax_id, amount, year in awards
    )
    assert result(
        competition.supplier_turnover, *lots, lot(None, adjudicador="A"), lot("B9")
    ) == [
        ("A", 2021, 2, 2, 0, 0, 3),
        ("A", 2022, 1, 0, 1, 0, 0),
        ("A", 2023, 2, 1, 0, 1, 16),
    ]


def test_concentration_uses_only_positive_supplier_totals(result):
    awards = [("B1", 100), ("B1", -25), ("B2", 25), ("B3", 5), ("B3", -5), (None, 99)]
    lots = (lot(tax_id, amount, adjudicador="A") for tax_id, amount in awards)
    assert result(competition.supplier_concentration, *lots, lot(adjudicador="S")) == [
        ("A", 2023, 2, 100, 75, 6250),
        ("S", 2023, 1, 10, 100, 10_000),
    ]


def test_single_bid_rates_exclude_unknown_bid_counts(result):
    bids = [("A", 1), ("A", 2), ("A", 0), ("A", None), (None, 3), (None, 2)]
    lots = (
        lot(adjudicador=authority, no_de_ofertas=count) for authority, count in bids
    )
    assert result(competition.single_bid_rates, *lots) == [
        ("A", None, 2, 1, 10, 50, 25),
        (None, None, 2, 0, 0, 0, 25),
    ]


def test_cost_overrun_requires_total_above_award(result):
    assert result(
        audit.cost_overruns,
        lot(amount=100) | {C.MODIFICATIONS: euros(30), C.TOTAL: euros(130)},
        lot(amount=100) | {C.EXTENSIONS: euros(7), C.SETTLEMENT: euros(-7)},
        lot(amount=0) | {C.MODIFICATIONS: euros(9), C.TOTAL: euros(9)},
        lot(None),
    ) == [("B1", 2, 1, 200, 30, 7, -7, 15)]


def test_flags_split_contracts_reaching_limit_within_thirty_days(result):
    def make_minor_lot(tax_id, amount, days):
        return lot(tax_id, amount, adjudicador="A") | date_field(DAY + timedelta(days))

    assert result(
        audit.split_minor_contracts,
        *(make_minor_lot("in time", 7500, days) for days in (0, 29)),
        *(make_minor_lot("a day late", 7500, days) for days in (0, 30)),
        *(make_minor_lot("a cent short", amount, 0) for amount in (7500, 7499.99)),
        make_minor_lot("not minor", 15_000, 0),
    ) == [("A", "in time", DAY + timedelta(29), 2, 15_000, DAY)]


def test_bunching_compares_top_band_with_six_lower_bands(result):
    amounts = (11_499.99, 11_500, 12_000, 14_499.99, 14_500, 14_900, 14_999.99, 15_000)
    bunching = result(audit.limit_bunching, *(lot(amount=amount) for amount in amounts))
    assert bunching == [(None, 6, 3, 50, pytest.approx(2.5))]


def test_tax_id_variants_resolve_to_most_frequent_then_smallest(result):
    tax_ids = ["B1", "B1", "b-1", "C2", "C.2", "D3", "-", ".", None]
    assert result(entities.split_tax_ids, *map(lot, tax_ids)) == [
        ("B1", "B1", "B1", 2, 20, 30),
        ("C.2", "C2", "C.2", 1, 10, 20),
        ("C2", "C2", "C.2", 1, 10, 20),
        ("b-1", "B1", "B1", 1, 10, 30),
    ]


def test_missing_tax_id_is_proposed_only_on_exact_name_match(result):
    missing = [(None, "ALFA"), ("", "BETA"), (None, "Alfa"), (None, ""), (None, None)]
    known = [
        ("B2", "ALFA"),
        ("B2", "ALFA"),
        ("B1", "ALFA"),
        ("B4", "BETA"),
        ("B3", "BETA"),
    ]
    known += [("B5", ""), ("B6", None)]
    lots = (lot(tax_id, adjudicatario=name) for tax_id, name in missing + known)
    proposals = [row[5:] for row in result(entities.fill_missing_tax_ids, *lots)]
    assert proposals == [(2, "B2", 2), (2, "B3", 1), *[(0, None, 0)] * 3]


def test_company_master_links_names_and_tax_id_variants_transitively(result):
    old_name = "CONSTRUCCIONES ALFA SL"
    new_name = "GRUPO ALFA INGENIERÍA SA"
    awardees = [
        ("B-1", old_name),
        ("B1", new_name),
        ("C7", new_name),
        ("C7", new_name),
        ("D9", "OTRA"),
        ("000", new_name),
    ]
    lots = (lot(tax_id, adjudicatario=name) for tax_id, name in awardees)
    assert result(entities.company_master, *lots) == [
        ("B-1", 1, 10, "C7", new_name),
        ("B1", 1, 10, "C7", new_name),
        ("C7", 2, 20, "C7", new_name),
        ("D9", 1, 10, "D9", "OTRA"),
    ]


def test_spend_rolls_up_through_first_five_hierarchy_levels(spark):
    records = [
        make_contract(amount="1", entidad_adjudicadora="A"),
        make_contract(amount="2", entidad_adjudicadora="A··>··>··>··>B··>sixth"),
        make_contract(None, amount="4"),
        make_contract(amount="8"),
    ]
    rollup_df = spending.authority_hierarchy_spend(
        make_df(spark, make_file_rows("a.csv", records), RAW_ROWS)
    )
    assert rows_of(rollup_df) == [("A", 1, 3, 7, 1), ("A··>B", 2, 2, 6, 6)]


def test_file_audit_counts_blank_values_but_not_nulls(spark):
    malformed_record = {
        C.DATE: "31 de febrero del 2023",
        C.BIDS: "n/d",
        C.AWARD: " ",
        C.BUDGET: "€",
    }
    rows = make_file_rows(
        "a.csv", [{}, make_contract(""), malformed_record]
    ) + make_file_rows("b.csv", [{}, {}])
    assert rows_of(
        quality.audit_raw_files(make_df(spark, rows, RAW_ROWS), row_cap=3)
    ) == [
        ("a.csv", 3, True, 1, 1, 1, 1, 2),
        ("b.csv", 2, False, 0, 2, 0, 0, 0),
    ]


def test_publication_delay_uses_discrete_percentiles_and_ninety_days_is_not_late(spark):
    def make_record(record_id, delay_days, title="Papel"):
        return {
            C.RECORD_ID: record_id,
            C.PUBLISHED: DAY + timedelta(delay_days),
            **make_contract(title),
        }

    june_records = [make_record(n, 88 + n) for n in range(11)]
    rows = [
        *june_records,
        june_records[-1],
        make_record(20, 99, None),
        make_record(21, -2),
    ]
    records_df = make_df(spark, rows, PORTAL_RECORDS)
    assert rows_of(coverage.publication_delay(records_df)) == [
        (date(2023, 3, 1), 1, -2, -2, -2, 0),
        (date(2023, 6, 1), 11, 93, 97, 98, 8),
    ]


def test_exports_overlap_only_within_same_directory_and_on_valid_dates(spark):
    names = ["p/2023-01"] * 2 + [
        "p/2023-01-part5",
        "p/2023-01-part6",
        "p/2023-02",
        "q/2023-01",
    ]
    overlap_range = date(2023, 1, 30), date(2023, 1, 31)
    assert rows_of(coverage.find_overlapping_exports(files(spark, *names))) == [
        ("p/contracts_2023-01-part5.csv", "p/contracts_2023-01.csv", *overlap_range)
    ]


def test_coverage_gaps_span_months_and_extend_to_month_boundaries(spark):
    names = (
        "p/2023-01-part1",
        "p/2023-03-part0-day30",
        "p/2023-04-part0-day31",
        "q/2023-05",
    )
    assert rows_of(coverage.find_coverage_gaps(files(spark, *names))) == [
        ("p", date(2023, 1, 1), date(2023, 1, 1), 1),
        ("p", date(2023, 1, 9), date(2023, 3, 29), 80),
        ("p", date(2023, 3, 31), date(2023, 3, 31), 1),
    ]
