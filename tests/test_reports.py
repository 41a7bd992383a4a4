"""Report behavior not covered by the SQL comparisons: ordering, sampling, parameters and lookups."""

from datetime import date

import pytest

from lotledger import columns as C
from lotledger.plans import marts
from lotledger.queries import analyses, charts, pages
from lotledger.queries.common import company_directory_mart, published
from lotledger.queries.sql import statement
from lotledger.reports import rankings, search, statistics
from lotledger.reports.filters import Selection
from lotledger.schema import AWARDED_LOTS
from lotledger.sources.tables import read_table
from tests.builders import make_df, lot, make_lots_df, write_parquet
from tests.comparison import assert_matches_sql, sort_rows, rows_of, run_sql


@pytest.mark.parametrize(
    ("query", "order"),
    [
        (pages.amounts_by_period, lambda row: row[:2]),
        (pages.contract_type_series, lambda row: row[:3]),
        (charts.pub_type_amount_monthly, lambda row: row[:2]),
        (pages.company_page_for_selections, lambda row: (*row[:2], -row.mart_rows)),
        (charts.amount_by_type, lambda row: (row[0], -row.value)),
    ],
)
def test_rows_are_sorted_in_chart_order(
    spark, awkward_dir, many_partitions, query, order
):
    sort_keys = [order(row) for row in query(spark, awkward_dir).collect()]
    assert sort_keys and sort_keys == sorted(sort_keys)


def test_random_companies_returns_ten_eligible_by_descending_count(spark, data_dir):
    eligible = run_sql(
        data_dir,
        f"SELECT {C.TAX_ID}, {C.AWARDEE}, '/empresa/' || {C.TAX_ID}, {C.COUNT}"
        f" FROM ({statement('all_companies')}) WHERE {C.COUNT} > 5",
    )
    sample = [tuple(row) for row in pages.random_companies(spark, data_dir).collect()]
    assert len(set(sample)) == 10 and set(sample) < set(eligible)
    assert sample == sorted(sample, key=lambda row: -row[3])


def test_audit_sample_draws_up_to_five_distinct_lots_per_stratum(spark, awkward_dir):
    population = run_sql(
        awkward_dir,
        f"SELECT {', '.join(C.LOT_KEY)}, {C.AUTHORITY}, year({C.DATE}) AS year, {C.TOTAL}::DOUBLE,"
        f" count(*) OVER (PARTITION BY {C.AUTHORITY}, year) FROM awarded_lots",
    )
    sample = rows_of(analyses.audit_sample(spark, awkward_dir))
    assert len(set(sample)) == len(sample) and set(sample) < set(population)
    stratum_sizes = {row[4:6]: row[7] for row in population}
    expected = (
        stratum for stratum, size in stratum_sizes.items() for _ in range(min(size, 5))
    )
    assert sort_rows(row[4:6] for row in sample) == sort_rows(expected)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_batched_company_search_matches_sql(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    searches_df = read_table(spark, input_dir, "company_searches")
    matches_df = search.search_companies(
        company_directory_mart(spark, input_dir), searches_df, batch_bytes=1000
    )
    assert_matches_sql(published(matches_df), "search_companies", input_dir)


@pytest.mark.parametrize(
    ("term", "expected"),
    [
        ("alfa", 1),
        ("b111", 1),
        ("111", 0),
        ("cia", 0),
        ("c_a", 1),
        ("\\", 1),
        (" ", 0),
        (None, 0),
    ],
)
def test_filter_companies_by_term(spark, term, expected):
    rows = [("B111", "ALFA SL"), ("B2", "A\\B Y CÍA"), (None, None)]
    companies_df = make_df(spark, rows, f"{C.TAX_ID} string, {C.AWARDEE} string")
    assert search.filter_companies_by_term(companies_df, term).count() == expected


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        (Selection(), [(3,)]),
        (Selection(years=[2023], contract_types=["Obras", "Otro"]), [(1,)]),
        (Selection(years=[2022]), []),
        (Selection(publication_types=[]), []),
    ],
)
def test_select_all_excludes_nulls_and_empty_list_matches_nothing(
    spark, selection, expected
):
    lots = [
        lot("B1", 1),
        lot("B1", 2, tipo_de_contrato="obras"),
        lot(tipo_de_publicacion=None),
    ]
    by_date_df = marts.contracts_by_date(make_lots_df(spark, lots))
    assert (
        rows_of(statistics.build_totals_chart(by_date_df, "year", selection), C.TOTAL)
        == expected
    )


def test_charts_apply_selection_filters(spark, tmp_path):
    def make_lot(amount, year, contract_type, publication_type, tax_id="B1"):
        type_fields = {
            C.CONTRACT_TYPE: contract_type,
            C.PUBLICATION_TYPE: publication_type,
        }
        return lot(tax_id, amount, fecha_del_contrato=date(year, 6, 1), **type_fields)

    lots = [
        make_lot(1, 2023, "Obras", "A"),
        make_lot(2, 2023, "Servicios", "A"),
        make_lot(4, 2023, "Obras", "B", tax_id="B2"),
        make_lot(8, 2022, "Obras", "A"),
        make_lot(16, 2023, "Suministros", "A"),
        make_lot(32, 2023, "Obras", "C"),
    ]
    write_parquet(tmp_path / "awarded_lots.parquet", lots, AWARDED_LOTS)
    selection = Selection([2023], ["Obras", "Servicios"], ["A", "B"])
    year_start = date(2023, 1, 1)
    amounts_df = charts.pub_type_amount_annual(spark, str(tmp_path), selection)
    assert rows_of(amounts_df) == [(year_start, "A", 3), (year_start, "B", 4)]
    counts_df = charts.contract_type_contracts_annual(spark, str(tmp_path), selection)
    assert rows_of(counts_df) == [
        (year_start, "Obras", 2),
        (year_start, "Servicios", 1),
    ]
    company_df = charts.amount_by_type(spark, str(tmp_path), "B1", selection)
    assert rows_of(company_df) == [("B1", "Obras", 9), ("B1", "Servicios", 2)]


def test_ranking_merges_long_names_unless_truncation_is_disabled(spark):
    lots_df = make_lots_df(
        spark, (lot(adjudicador="x" * 30 + suffix) for suffix in "ab")
    )
    yearly_df = marts.amount_per_authority_and_year(lots_df)
    assert rows_of(rankings.rank_authorities(yearly_df, [2023])) == [(1, "x" * 30, 20)]
    assert rankings.rank_authorities(yearly_df, [2023], label_length=None).count() == 2


@pytest.mark.parametrize("measure", ["mart_rows", C.TOTAL])
def test_saved_company_page_charts_are_sorted_by_descending_measure(
    spark, data_dir, measure
):
    rows = pages.company_page_for_selections(spark, data_dir, measure).collect()
    sort_keys = [(row.selection_id, row.breakdown, -row[measure]) for row in rows]
    assert len(set(sort_keys)) > 10 and sort_keys == sorted(sort_keys)


def test_type_charts_apply_all_filters_to_both_breakdowns_and_sort_by_date_then_type(
    spark,
):
    def make_lot(
        day: date,
        amount: int,
        contract_type: str = "Obras",
        publication_type: str = "A",
    ) -> dict:
        type_fields = {
            C.CONTRACT_TYPE: contract_type,
            C.PUBLICATION_TYPE: publication_type,
        }
        return lot(amount=amount, fecha_del_contrato=day, **type_fields)

    lots = [
        make_lot(date(2023, 2, 1), 1),
        make_lot(date(2022, 12, 31), 2, "Servicios", "B"),
        make_lot(date(2023, 1, 9), 4),
        make_lot(date(2023, 12, 31), 8),
        make_lot(date(2023, 1, 9), 16, "Otros"),
        make_lot(date(2023, 1, 9), 32, publication_type="C"),
    ]
    by_date_df = marts.contracts_by_date(make_lots_df(spark, lots), date(2026, 1, 1))
    charts_df = statistics.build_type_charts(
        by_date_df, Selection([2023], ["Obras", "Servicios"], ["A", "B"])
    )
    monthly_rows = (row for row in charts_df.collect() if row.grain == "month")
    assert [
        (row.period_start.month, row.name, row.total_importe) for row in monthly_rows
    ] == [
        *[(1, "Obras", 4), (1, "Servicios", 2), (2, "Obras", 1)],
        *[(1, "A", 4), (1, "B", 2), (2, "A", 1)],
    ]
