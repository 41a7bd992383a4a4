"""Home page datasets: summary metrics and suggested companies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, count, lit

from lotledger import columns as C
from lotledger.functions.aggregates import sum_columns
from lotledger.operators.ranking import desc_with_tiebreakers, sample_rows

COMPANY_URL_PREFIX = "/empresa/"
COMPANY_COUNT = "numero_adjudicatarios"


def company_url() -> Column:
    """Return the company page URL, or null if the tax ID is null."""
    return concat(lit(COMPANY_URL_PREFIX), C.TAX_ID).alias("company_link")


def count_contracts(daily_df: DataFrame) -> DataFrame:
    """Return the count and total amount of all past lots. Both are null for empty input."""
    return daily_df.agg(*sum_columns(C.COUNT, C.TOTAL))


def count_companies(companies_df: DataFrame) -> DataFrame:
    """Count companies, treating the null tax ID as one company."""
    return companies_df.agg(count("*").cast("int").alias(COMPANY_COUNT))


def get_home_metrics(daily_df: DataFrame, companies_df: DataFrame) -> DataFrame:
    """Return all summary metrics in a single row."""
    return count_contracts(daily_df).withColumn(
        COMPANY_COUNT, count_companies(companies_df).scalar()
    )


def filter_frequent_companies(companies_df: DataFrame, threshold: int = 5) -> DataFrame:
    """Filter to companies whose ``numero_contratos`` is strictly greater than ``threshold``."""
    return companies_df.filter(col(C.COUNT) > threshold)


def sample_frequent_companies(
    companies_df: DataFrame, seed: int, sample_size: int = 10
) -> DataFrame:
    """Return a deterministic sample of frequent companies, ordered by count descending."""
    return (
        sample_rows(
            filter_frequent_companies(companies_df), sample_size, [C.TAX_ID], seed
        )
        .select(C.TAX_ID, C.AWARDEE, company_url(), C.COUNT)
        .orderBy(*desc_with_tiebreakers(C.COUNT, C.TAX_ID))
    )
