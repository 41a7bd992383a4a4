"""Precompute and store the data sets for every report page, using the default filters."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lotledger import columns as C
from lotledger.functions.aggregates import row_count
from lotledger.operators.joins import union_all
from lotledger.plans import marts
from lotledger.reports import company, filters, home, rankings, statistics
from lotledger.sources.store import Store, Table

PROFILE_OPTIONS = Table("company_profile_options", shard_by=C.TAX_ID)
PROFILES = Table("company_profiles", shard_by=C.TAX_ID)


def publish_dashboard(
    lots: DataFrame, as_of: date | None, store: Store, seed: int = 42
) -> dict[Table, DataFrame]:
    """Refresh the marts, overwrite the ten page data sets, and return the stored data sets."""
    return store.write_all(
        build_page_data_sets(marts.refresh_marts(lots, as_of, store), seed)
    )


def build_page_data_sets(
    stored_marts: Mapping[Table, DataFrame], seed: int
) -> dict[Table, DataFrame]:
    """Build the ten report page data sets from the stored marts."""
    by_date = stored_marts[marts.BY_DATE]
    companies = stored_marts[marts.COMPANIES]
    company_dims = stored_marts[marts.COMPANY_DIMS]
    years = filters.get_available_years(by_date)
    top_companies = rankings.company_ranking(
        stored_marts[marts.COMPANY_YEARS], companies, years
    )
    top_authorities = rankings.rank_authorities(
        stored_marts[marts.AUTHORITY_YEARS], years
    )
    return {
        PROFILES: company.company_profiles(company_dims),
        PROFILE_OPTIONS: company.profile_options(company_dims),
        Table("home_counts"): home.get_home_metrics(by_date, companies),
        Table("random_companies"): home.sample_frequent_companies(companies, seed),
        Table("filter_options"): filters.get_filter_options(by_date),
        Table("company_ranking"): top_companies,
        Table("contracting_authority_ranking"): top_authorities,
        Table("amounts_by_period"): statistics.build_time_series(by_date),
        Table("publication_type_series"): statistics.build_time_series_by_type(
            by_date, C.PUBLICATION_TYPE
        ),
        Table("contract_type_series"): statistics.build_time_series_by_type(
            by_date, C.CONTRACT_TYPE
        ),
    }


def read_company_profile(store: Store, tax_id: str) -> DataFrame:
    """Look up a company's published profile, reading only the shard that contains it."""
    return store.look_up(PROFILES, tax_id)


def describe_data_sets(data_sets: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each data set's row count and, if it has an amount column, its total amount."""

    def describe(name: str, df: DataFrame) -> DataFrame:
        amount_columns = {C.TOTAL, statistics.SERIES_AMOUNT} & set(df.columns)
        total = (F.sum(*amount_columns) if amount_columns else lit(None)).alias(C.TOTAL)
        return df.select(lit(name).alias("data_set"), row_count("row_count"), total)

    return union_all(describe(table.name, df) for table, df in data_sets.items())
