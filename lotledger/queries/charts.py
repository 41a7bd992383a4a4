"""Queries that each feed a single metric, filter or chart on a report page.

Chart queries take the page's ``selection`` of years and types; the company page has no year filter.
Company queries return results for one ``tax_id``, or for all companies if it is omitted.
"""

from pyspark.sql import DataFrame, SparkSession

from lotledger import columns as C
from lotledger.functions.dates import year_of
from lotledger.queries.common import (
    company_dims,
    daily_mart,
    company_directory_mart,
    published,
)
from lotledger.reports import company, home
from lotledger.reports.filters import DEFAULT_SELECTION, Selection, get_facet_values
from lotledger.reports.statistics import (
    AXIS_COLUMNS,
    SERIES_AMOUNT,
    SERIES_COUNT,
    build_totals_chart,
    build_type_chart,
)


def count_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lots, excluding future-dated ones."""
    return home.count_contracts(daily_mart(spark, data_dir)).select(C.COUNT)


def count_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the companies in the directory."""
    return home.count_companies(company_directory_mart(spark, data_dir))


def years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year filter options for the ranking and statistics pages."""
    return get_facet_values(
        daily_mart(spark, data_dir), year_of(C.DATE).alias(AXIS_COLUMNS["year"])
    )


def contract_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contract type filter options for the statistics page."""
    return get_facet_values(daily_mart(spark, data_dir), C.CONTRACT_TYPE)


def publication_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publication type filter options for the statistics page."""
    return get_facet_values(daily_mart(spark, data_dir), C.PUBLICATION_TYPE)


def amounts_by_year(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return total amounts and lot counts by year."""
    return published(build_totals_chart(daily_mart(spark, data_dir), "year", selection))


def amounts_by_quarter(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return total amounts and lot counts by quarter."""
    return published(
        build_totals_chart(daily_mart(spark, data_dir), "quarter", selection)
    )


def amounts_by_month(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return total amounts and lot counts by month."""
    return published(
        build_totals_chart(daily_mart(spark, data_dir), "month", selection)
    )


def amounts_by_day(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return total amounts and lot counts by day."""
    return published(build_totals_chart(daily_mart(spark, data_dir), "day", selection))


def pub_type_contracts_annual(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return lot counts by year and publication type."""
    return _build_type_chart(
        spark, data_dir, "year", C.PUBLICATION_TYPE, SERIES_COUNT, selection
    )


def contract_type_contracts_annual(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return lot counts by year and contract type."""
    return _build_type_chart(
        spark, data_dir, "year", C.CONTRACT_TYPE, SERIES_COUNT, selection
    )


def pub_type_amount_annual(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return total amounts by year and publication type."""
    return _build_type_chart(
        spark, data_dir, "year", C.PUBLICATION_TYPE, SERIES_AMOUNT, selection
    )


def contract_type_amount_annual(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return total amounts by year and contract type."""
    return _build_type_chart(
        spark, data_dir, "year", C.CONTRACT_TYPE, SERIES_AMOUNT, selection
    )


def pub_type_contracts_quarterly(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return lot counts by quarter and publication type."""
    return _build_type_chart(
        spark, data_dir, "quarter", C.PUBLICATION_TYPE, SERIES_COUNT, selection
    )


def contract_type_contracts_quarterly(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return lot counts by quarter and contract type."""
    return _build_type_chart(
        spark, data_dir, "quarter", C.CONTRACT_TYPE, SERIES_COUNT, selection
    )


def pub_type_amount_quarterly(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return total amounts by quarter and publication type."""
    return _build_type_chart(
        spark, data_dir, "quarter", C.PUBLICATION_TYPE, SERIES_AMOUNT, selection
    )


def contract_type_amount_quarterly(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return total amounts by quarter and contract type."""
    return _build_type_chart(
        spark, data_dir, "quarter", C.CONTRACT_TYPE, SERIES_AMOUNT, selection
    )


def pub_type_contracts_monthly(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return lot counts by month and publication type."""
    return _build_type_chart(
        spark, data_dir, "month", C.PUBLICATION_TYPE, SERIES_COUNT, selection
    )


def contract_type_contracts_monthly(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return lot counts by month and contract type."""
    return _build_type_chart(
        spark, data_dir, "month", C.CONTRACT_TYPE, SERIES_COUNT, selection
    )


def pub_type_amount_monthly(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return total amounts by month and publication type."""
    return _build_type_chart(
        spark, data_dir, "month", C.PUBLICATION_TYPE, SERIES_AMOUNT, selection
    )


def contract_type_amount_monthly(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return total amounts by month and contract type."""
    return _build_type_chart(
        spark, data_dir, "month", C.CONTRACT_TYPE, SERIES_AMOUNT, selection
    )


def pub_type_contracts_daily(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return lot counts by day and publication type."""
    return _build_type_chart(
        spark, data_dir, "day", C.PUBLICATION_TYPE, SERIES_COUNT, selection
    )


def contract_type_contracts_daily(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return lot counts by day and contract type."""
    return _build_type_chart(
        spark, data_dir, "day", C.CONTRACT_TYPE, SERIES_COUNT, selection
    )


def pub_type_amount_daily(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return total amounts by day and publication type."""
    return _build_type_chart(
        spark, data_dir, "day", C.PUBLICATION_TYPE, SERIES_AMOUNT, selection
    )


def contract_type_amount_daily(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return total amounts by day and contract type."""
    return _build_type_chart(
        spark, data_dir, "day", C.CONTRACT_TYPE, SERIES_AMOUNT, selection
    )


def company_names(
    spark: SparkSession, data_dir: str, tax_id: str | None = None
) -> DataFrame:
    """Return the names shown in a company page's heading."""
    return get_facet_values(
        _lookup_company_dims(spark, data_dir, tax_id), C.TAX_ID, C.AWARDEE
    )


def company_publication_types(
    spark: SparkSession, data_dir: str, tax_id: str | None = None
) -> DataFrame:
    """Return the publication type filter options for a company page."""
    return get_facet_values(
        _lookup_company_dims(spark, data_dir, tax_id), C.TAX_ID, C.PUBLICATION_TYPE
    )


def company_contract_types(
    spark: SparkSession, data_dir: str, tax_id: str | None = None
) -> DataFrame:
    """Return the contract type filter options for a company page."""
    return get_facet_values(
        _lookup_company_dims(spark, data_dir, tax_id), C.TAX_ID, C.CONTRACT_TYPE
    )


def contracts_by_contracting_authority(
    spark: SparkSession,
    data_dir: str,
    tax_id: str | None = None,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Return a company's count chart by authority."""
    dims = _lookup_company_dims(spark, data_dir, tax_id)
    return company.count_chart(dims, "authority", selection)


def amount_by_contracting_authority(
    spark: SparkSession,
    data_dir: str,
    tax_id: str | None = None,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Return a company's amount chart by authority."""
    dims = _lookup_company_dims(spark, data_dir, tax_id)
    return published(company.amount_chart(dims, "authority", selection))


def contracts_by_type(
    spark: SparkSession,
    data_dir: str,
    tax_id: str | None = None,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Return a company's count chart by contract type."""
    dims = _lookup_company_dims(spark, data_dir, tax_id)
    return company.count_chart(dims, "contract_type", selection)


def amount_by_type(
    spark: SparkSession,
    data_dir: str,
    tax_id: str | None = None,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Return a company's amount chart by contract type."""
    dims = _lookup_company_dims(spark, data_dir, tax_id)
    return published(company.amount_chart(dims, "contract_type", selection))


def contracts_by_publication_type(
    spark: SparkSession,
    data_dir: str,
    tax_id: str | None = None,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Return a company's count chart by publication type."""
    dims = _lookup_company_dims(spark, data_dir, tax_id)
    return company.count_chart(dims, "publication_type", selection)


def amount_by_publication_type(
    spark: SparkSession,
    data_dir: str,
    tax_id: str | None = None,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Return a company's amount chart by publication type."""
    dims = _lookup_company_dims(spark, data_dir, tax_id)
    return published(company.amount_chart(dims, "publication_type", selection))


def _build_type_chart(
    spark: SparkSession,
    data_dir: str,
    grain: str,
    by: str,
    measure: str,
    selection: Selection,
) -> DataFrame:
    return published(
        build_type_chart(daily_mart(spark, data_dir), grain, by, measure, selection)
    )


def _lookup_company_dims(
    spark: SparkSession, data_dir: str, tax_id: str | None
) -> DataFrame:
    return company.filter_by_tax_id(company_dims(spark, data_dir), tax_id)
