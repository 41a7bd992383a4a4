"""The six data marts, aggregated from the fact table, that all report pages read.

In each, null keys form their own group, and ``numero_contratos`` counts lots unless noted.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_date, date_add, lit

from lotledger import columns as C
from lotledger.functions.aggregates import max_by_weight, row_count, sum_columns
from lotledger.functions.dates import year_of
from lotledger.operators.joins import union_all
from lotledger.parallel import estimate_input_bytes, num_partitions_for_input
from lotledger.scratch import repartition_via_buckets, scratch_scope
from lotledger.sources.store import Store, Table

BY_DATE = Table("contracts_by_date")
COMPANIES = Table("all_companies")
COMPANY_YEARS = Table("amount_per_company_and_year")
AUTHORITY_YEARS = Table("amount_per_contracting_authority_and_year")
COMPANY_DIMS = Table("dims_per_company")
YEAR_DIMS = Table("dims_per_year")
MARTS = (BY_DATE, COMPANIES, COMPANY_YEARS, AUTHORITY_YEARS, COMPANY_DIMS, YEAR_DIMS)

TYPES = (C.PUBLICATION_TYPE, C.CONTRACT_TYPE)
COMPANY_DIMENSIONS = (C.TAX_ID, C.PUBLICATION_TYPE, C.AUTHORITY, C.CONTRACT_TYPE)
# Up to this on-disk size of the lots, a shuffle is cheaper than a separate bucketing job.
SHUFFLED_BYTES = 16 * 2**20


def with_year(lots: DataFrame) -> DataFrame:
    """Add the calendar year of the contract date."""
    return lots.withColumn(C.YEAR, year_of(C.DATE))


def filter_before_as_of(lots: DataFrame, as_of: date | None = None) -> DataFrame:
    """Keep lots dated strictly before ``as_of`` or, by default, up to and including today."""
    return lots.filter(col(C.DATE) < (as_of or date_add(current_date(), 1)))


def aggregate_spend(lots: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum the amount and count the lots, grouped by ``keys`` or overall if none are given."""
    return lots.groupBy(*keys).agg(*sum_columns(C.TOTAL), row_count(C.COUNT))


def contracts_by_date(
    lots: DataFrame, as_of: date | None = None, shift_days: int = 1
) -> DataFrame:
    """Aggregate lots before ``as_of`` by date, publication type and contract type.

    The charts show each day ``shift_days`` later, so by default 31 December is in the next year.
    """
    shifted_date = date_add(C.DATE, shift_days).alias(C.DATE)
    daily_spend = aggregate_spend(
        filter_before_as_of(lots, as_of), shifted_date, *TYPES
    )
    return daily_spend.select(C.DATE, *TYPES, C.COUNT, C.TOTAL)


def spend_by_company_name(lots: DataFrame) -> DataFrame:
    """Aggregate spend by tax id and company name variant."""
    return aggregate_spend(lots, C.TAX_ID, C.AWARDEE)


def build_company_directory(
    spend_by_name: DataFrame, count_lots: bool = False
) -> DataFrame:
    """Return each tax id's most frequent name and total, from ``spend_by_company_name`` output.

    ``numero_contratos`` is the number of name variants, which is what the home page ranks by.
    Set ``count_lots`` to count lots instead.
    """
    count = F.sum(C.COUNT).alias(C.COUNT) if count_lots else row_count(C.COUNT)
    name = max_by_weight(C.AWARDEE, C.COUNT).alias(C.AWARDEE)
    return spend_by_name.groupBy(C.TAX_ID).agg(name, *sum_columns(C.TOTAL), count)


def all_companies(lots: DataFrame, count_lots: bool = False) -> DataFrame:
    """Build the company directory from the lots."""
    return build_company_directory(spend_by_company_name(lots), count_lots)


def amount_per_company_and_year(lots: DataFrame) -> DataFrame:
    """Aggregate spend by year and tax id."""
    return aggregate_spend(with_year(lots), C.YEAR, C.TAX_ID)


def amount_per_authority_and_year(lots: DataFrame) -> DataFrame:
    """Aggregate spend by year and authority, merging equal names under different hierarchy roots."""
    return aggregate_spend(with_year(lots), C.YEAR, C.AUTHORITY)


def dims_per_company(lots: DataFrame) -> DataFrame:
    """Aggregate spend by ``COMPANY_DIMENSIONS``, taking the company name from the largest lot."""
    name = max_by_weight(C.AWARDEE, C.TOTAL).alias(C.AWARDEE)
    return lots.groupBy(*COMPANY_DIMENSIONS).agg(
        name, *sum_columns(C.TOTAL), row_count(C.COUNT)
    )


def dims_per_year(lots: DataFrame) -> DataFrame:
    """Aggregate spend by year, publication type and contract type."""
    return aggregate_spend(with_year(lots), C.YEAR, *TYPES)


def build_marts(lots: DataFrame, as_of: date | None = None) -> dict[Table, DataFrame]:
    """Build all six marts. Each scans only a few columns, so ``lots`` should be a stored table."""
    company_lots = lots.select(*COMPANY_DIMENSIONS, C.AWARDEE, C.TOTAL)
    if estimate_input_bytes(lots) > SHUFFLED_BYTES:
        # Partial aggregation barely reduces this mart, so nearly all names would be shuffled.
        company_lots = repartition_via_buckets(
            company_lots, num_partitions_for_input(lots), COMPANY_DIMENSIONS
        )
    return {
        BY_DATE: contracts_by_date(lots, as_of),
        COMPANIES: all_companies(lots),
        COMPANY_YEARS: amount_per_company_and_year(lots),
        AUTHORITY_YEARS: amount_per_authority_and_year(lots),
        COMPANY_DIMS: dims_per_company(company_lots),
        YEAR_DIMS: dims_per_year(lots),
    }


def refresh_marts(
    lots: DataFrame, as_of: date | None, store: Store
) -> dict[Table, DataFrame]:
    """Rebuild and overwrite the six marts, and return the stored results."""
    with scratch_scope(store.spark):
        return store.write_all(build_marts(lots, as_of))


def describe_marts(marts: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each mart's row count and totals, for reconciliation with the fact table."""
    aggregations = [row_count("mart_rows"), *sum_columns(C.TOTAL, C.COUNT)]
    return union_all(
        df.select(lit(table.name).alias("mart"), *aggregations)
        for table, df in marts.items()
    )
