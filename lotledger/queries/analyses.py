"""Analytical queries on the fact table that are not part of the report pages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotledger.analytics import (
    audit,
    competition,
    contracts,
    entities,
    estimates,
    networks,
    spending,
)
from lotledger.plans import quality
from lotledger.plans.periods import Period
from lotledger.queries.common import SEED, published, read_lots

REPORT_PERIOD = Period(date(2021, 1, 1), date(2025, 12, 31))


def contracts_from_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lots to contract level, counting each budget once."""
    return published(contracts.contracts_from_lots(read_lots(spark, data_dir)))


def budget_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare budgets with awarded amounts by year and procedure."""
    return published(contracts.budget_savings(read_lots(spark, data_dir)))


def spend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lot counts, amounts and company counts, with subtotals.

    The dimensions are year, root authority, contract type and publication type.
    """
    return published(spending.spend_cube(read_lots(spark, data_dir)))


def daily_spend_trend(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return gap-filled daily spend per contract type, with rolling 30-day and YTD totals."""
    return published(spending.daily_spend_trend(read_lots(spark, data_dir), period))


def top_companies_per_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five companies by amount for each authority and year."""
    return published(spending.top_companies_per_authority(read_lots(spark, data_dir)))


def company_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's annual rank and year-over-year rank change."""
    return published(spending.company_rank_changes(read_lots(spark, data_dir)))


def company_spend_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all companies by amount, with their individual and cumulative shares of total spend."""
    return published(spending.company_spend_shares(read_lots(spark, data_dir)))


def supplier_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each authority's new, retained and returning suppliers by year."""
    return published(competition.supplier_turnover(read_lots(spark, data_dir)))


def supplier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the supplier concentration of each authority's annual spend."""
    return published(competition.supplier_concentration(read_lots(spark, data_dir)))


def single_bid_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each authority's single-bid rate with the overall rate for the procedure."""
    return published(competition.single_bid_rates(read_lots(spark, data_dir)))


def cost_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each company's amounts deviate from the originally awarded amounts."""
    return published(audit.cost_overruns(read_lots(spark, data_dir)))


def split_minor_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequences of minor contracts to one company that reach 15,000 euros within 30 days."""
    return published(audit.split_minor_contracts(read_lots(spark, data_dir)))


def limit_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure bunching of each authority's minor awards just below the 15,000 euro threshold."""
    return audit.limit_bunching(read_lots(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lots whose amount exceeds 20 times the median of comparable lots."""
    return published(audit.find_amount_outliers(read_lots(spark, data_dir)))


def audit_sample(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Draw a stratified sample of five lots per authority and year, deterministic for a seed."""
    return published(audit.draw_audit_sample(read_lots(spark, data_dir), seed))


def contract_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contract IDs shared by multiple lots."""
    return published(quality.find_contract_id_collisions(read_lots(spark, data_dir)))


def split_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spelling variants of each tax ID to its canonical form."""
    return published(entities.split_tax_ids(read_lots(spark, data_dir)))


def fill_missing_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a tax ID for every lot that is missing one."""
    return entities.fill_missing_tax_ids(read_lots(spark, data_dir))


def similar_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of tax IDs with near-duplicate company names, as merge candidates."""
    return entities.find_similar_company_names(read_lots(spark, data_dir))


def company_entity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of tax IDs linked by shared company names, with their totals."""
    return published(entities.company_entity_groups(read_lots(spark, data_dir)))


def company_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every stored tax ID to its company's canonical ID and name."""
    return published(entities.company_master(read_lots(spark, data_dir)))


def co_awarded_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of companies that repeatedly win lots of the same contracts."""
    return networks.co_awarded_companies(read_lots(spark, data_dir))


def co_award_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's co-award graph distance from the company with the most lots."""
    return networks.co_award_distance(read_lots(spark, data_dir))


def co_award_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of companies that tend to share contracts."""
    return published(networks.co_award_communities(read_lots(spark, data_dir)))


def award_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centrality of each authority and company in the award graph."""
    return networks.award_network_rank(read_lots(spark, data_dir))


def approx_distinct_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct company counts per root authority and year, with subtotals."""
    return estimates.distinct_companies(read_lots(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of lot amounts per year and contract type."""
    return estimates.amount_quantiles(read_lots(spark, data_dir))


def approx_frequent_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent companies in each contract type, with approximate lot counts."""
    return estimates.frequent_companies(read_lots(spark, data_dir))
