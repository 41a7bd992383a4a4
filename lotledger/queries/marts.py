"""Queries that build or persist the data marts and the dashboard datasets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotledger.plans import dashboard, marts, transform
from lotledger.queries.common import AS_OF, SEED, published, read_lots
from lotledger.sources.store import Store


def contracts_by_date(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate lot counts and amounts by day, publication type and contract type."""
    return published(marts.contracts_by_date(read_lots(spark, data_dir), as_of))


def all_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent name, total amount and number of name variants per tax ID."""
    return published(marts.all_companies(read_lots(spark, data_dir)))


def amount_per_company_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lot counts and amounts by year and company."""
    return published(marts.amount_per_company_and_year(read_lots(spark, data_dir)))


def amount_per_contracting_authority_and_year(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Aggregate lot counts and amounts by year and authority."""
    return published(marts.amount_per_authority_and_year(read_lots(spark, data_dir)))


def dims_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lot counts and amounts by company, publication type, authority and contract type."""
    return published(marts.dims_per_company(read_lots(spark, data_dir)))


def dims_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lot counts and amounts by year, publication type and contract type."""
    return published(marts.dims_per_year(read_lots(spark, data_dir)))


def table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table partitioned by year and return the persisted table."""
    lots_df = read_lots(spark, data_dir)
    return published(transform.write_facts(lots_df, Store.scratch(spark), by_year=True))


def refresh_marts(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Write the six marts and return the row count and totals of each."""
    written_marts = marts.refresh_marts(
        read_lots(spark, data_dir), as_of, Store.scratch(spark)
    )
    return published(marts.describe_marts(written_marts))


def publish_dashboard(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Write the datasets for every dashboard page and return the row count and total of each."""
    lots_df = read_lots(spark, data_dir)
    store = Store.scratch(spark)
    datasets = dashboard.publish_dashboard(lots_df, as_of, store, SEED)
    return published(dashboard.describe_data_sets(datasets))
