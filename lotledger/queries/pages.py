"""Queries that return the datasets for the report pages."""

from pyspark.sql import DataFrame, SparkSession

from lotledger import columns as C
from lotledger.plans import marts
from lotledger.queries.common import (
    RANKING_YEARS,
    SEED,
    company_dims,
    daily_mart,
    company_directory_mart,
    published,
    read_lots,
)
from lotledger.reports import company, filters, home, rankings, search, statistics
from lotledger.reports.filters import DEFAULT_SELECTION, Selection
from lotledger.sources.tables import read_table


def home_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home page metrics: lot count, company count and total amount."""
    return published(
        home.get_home_metrics(
            daily_mart(spark, data_dir), company_directory_mart(spark, data_dir)
        )
    )


def search_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matching companies for each search term."""
    searches_df = read_table(spark, data_dir, "company_searches")
    return published(
        search.search_companies(company_directory_mart(spark, data_dir), searches_df)
    )


def random_companies(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Sample 10 companies to suggest on the home page."""
    return home.sample_frequent_companies(company_directory_mart(spark, data_dir), seed)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years and types available as filter options."""
    return filters.get_filter_options(daily_mart(spark, data_dir))


def company_ranking(
    spark: SparkSession, data_dir: str, years: tuple[int, ...] = RANKING_YEARS
) -> DataFrame:
    """Return the top 50 companies by awarded amount in the given years."""
    yearly_df = marts.amount_per_company_and_year(read_lots(spark, data_dir))
    return published(
        rankings.company_ranking(
            yearly_df, company_directory_mart(spark, data_dir), years
        )
    )


def contracting_authority_ranking(
    spark: SparkSession, data_dir: str, years: tuple[int, ...] = RANKING_YEARS
) -> DataFrame:
    """Return the top 50 authorities by awarded amount in the given years."""
    yearly_df = marts.amount_per_authority_and_year(read_lots(spark, data_dir))
    return published(rankings.rank_authorities(yearly_df, years))


def rankings_for_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company and authority rankings for the years of each saved selection."""
    lots_df = read_lots(spark, data_dir)
    rankings_df = rankings.build_rankings_for_selections(
        marts.amount_per_company_and_year(lots_df),
        company_directory_mart(spark, data_dir),
        marts.amount_per_authority_and_year(lots_df),
        daily_mart(spark, data_dir),
        _read_saved_selections(spark, data_dir),
    )
    return published(rankings_df)


def amounts_by_period(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Aggregate lot counts and amounts by year, quarter, month and day."""
    return published(
        statistics.build_time_series(daily_mart(spark, data_dir), selection)
    )


def publication_type_series(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Aggregate lot counts and amounts per publication type by year, quarter, month and day."""
    daily_df = daily_mart(spark, data_dir)
    return published(
        statistics.build_time_series_by_type(daily_df, C.PUBLICATION_TYPE, selection)
    )


def contract_type_series(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Aggregate lot counts and amounts per contract type by year, quarter, month and day."""
    daily_df = daily_mart(spark, data_dir)
    return published(
        statistics.build_time_series_by_type(daily_df, C.CONTRACT_TYPE, selection)
    )


def statistics_for_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time series for each saved selection of years and types."""
    daily_df = daily_mart(spark, data_dir)
    selections_df = _read_saved_selections(spark, data_dir)
    return published(
        statistics.build_statistics_for_selections(daily_df, selections_df)
    )


def type_charts_for_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 16 type breakdown charts for each saved selection of years and types."""
    daily_df = daily_mart(spark, data_dir)
    selections_df = _read_saved_selections(spark, data_dir)
    return published(
        statistics.build_type_charts_for_selections(daily_df, selections_df)
    )


def company_profile_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heading names and type filter options for each company page."""
    return company.profile_options(company_dims(spark, data_dir))


def company_profiles(
    spark: SparkSession,
    data_dir: str,
    tax_id: str | None = None,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Return company counts, shares and amounts by authority, contract type and publication type."""
    dims_df = company.filter_by_tax_id(company_dims(spark, data_dir), tax_id)
    return published(company.company_profiles(dims_df, selection))


def company_page_for_selections(
    spark: SparkSession, data_dir: str, measure: str = company.MART_ROWS
) -> DataFrame:
    """Return the company page for each saved tax ID and type selection, by descending measure."""
    dims_df = company_dims(spark, data_dir)
    selections_df = _read_saved_selections(spark, data_dir)
    return published(company.profiles_for_selections(dims_df, selections_df)[measure])


def _read_saved_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_selections")
