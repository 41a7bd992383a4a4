"""Queries on raw export rows: cleaning steps, fact table builds, quality checks and reloads."""

from pyspark.sql import DataFrame, SparkSession

from lotledger import columns as C
from lotledger.analytics import spending
from lotledger.plans import (
    chains,
    cleaning,
    copies,
    history,
    incremental,
    quality,
    raw_store,
    refine,
    transform,
)
from lotledger.queries.common import RANKING_YEARS, published
from lotledger.scratch import materialize
from lotledger.sources.store import Store
from lotledger.sources.tables import read_validated_table, read_table

RELOAD_RANGE = ("2023-01-15", "2025-02-02")


def clean_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's budget, bid count and amounts as numbers and compute its total."""
    cleaned_df = cleaning.clean_amounts(
        cleaning.clean_tenders(_read_raw_contracts(spark, data_dir))
    )
    return published(
        cleaned_df.select(*C.ROW_KEY, C.BUDGET, C.BIDS, *C.AMOUNTS, C.TOTAL)
    )


def clean_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's contract date from Spanish text."""
    return cleaning.clean_dates(_read_raw_contracts(spark, data_dir)).select(
        *C.ROW_KEY, C.DATE
    )


def clean_awardees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each row's tax ID and company name."""
    return cleaning.clean_awardees(_read_raw_contracts(spark, data_dir)).select(
        *C.ROW_KEY, C.TAX_ID, C.AWARDEE
    )


def split_authority_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the root and leaf authority from each row's authority path."""
    split_df = cleaning.split_authority_paths(_read_raw_contracts(spark, data_dir))
    return split_df.select(*C.ROW_KEY, C.ROOT_AUTHORITY, C.AUTHORITY)


def clean_contract_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each row's contract type and map it to a standard category."""
    recoded_df = cleaning.recode_contract_types(
        cleaning.clean_contract_types(_read_raw_contracts(spark, data_dir))
    )
    return recoded_df.select(*C.ROW_KEY, cleaning.CLEANED_TYPE, C.CONTRACT_TYPE)


def record_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row range of each contract within its file."""
    return refine.record_groups(_read_raw_contracts(spark, data_dir))


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row with its contract-level values forward-filled."""
    fill_columns = (
        name for name in refine.FORWARD_FILL_COLUMNS if name != C.AUTHORITY_PATH
    )
    return published(
        refine.clean_and_forward_fill(_read_raw_contracts(spark, data_dir)).select(
            *C.ROW_KEY, *fill_columns
        )
    )


def lot_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's lot number and contract ID."""
    return refine.build_numbered_rows(_read_raw_contracts(spark, data_dir)).select(
        *C.ROW_KEY, C.LOT, C.CONTRACT_ID
    )


def refined_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fact table of awarded lots."""
    return published(
        transform.build_facts(
            _read_validated_raw_contracts(spark, data_dir), Store.scratch(spark)
        )
    )


def refined_contracts_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fact table with all optional corrections applied."""
    raw_df = _read_validated_raw_contracts(spark, data_dir)
    store = Store.scratch(spark)
    return published(transform.build_facts(raw_df, store, cleaning.ALL_CORRECTIONS))


def raw_to_company_ranking(
    spark: SparkSession, data_dir: str, years: tuple[int, ...] = RANKING_YEARS
) -> DataFrame:
    """Write the fact table and marts from raw rows and return the top 50 companies by amount."""
    raw_df = _read_validated_raw_contracts(spark, data_dir)
    return published(chains.raw_to_company_ranking(raw_df, years, Store.scratch(spark)))


def authority_hierarchy_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spend to every level of the authority hierarchy."""
    return published(
        spending.authority_hierarchy_spend(_read_raw_contracts(spark, data_dir))
    )


def raw_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's rows, contracts and values that cleaning would discard."""
    return quality.audit_raw_files(_read_raw_contracts(spark, data_dir))


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected rows and their raw text to a quarantine table; return the rejection reasons."""
    rejected_df = quality.find_rejected_rows(_read_raw_contracts(spark, data_dir))
    return published(
        Store.scratch(spark).write(quality.QUARANTINE, rejected_df).drop("raw_text")
    )


def repeated_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contracts exported more than once and what each duplicate adds to the totals."""
    return published(copies.repeated_contracts(_read_raw_contracts(spark, data_dir)))


def deduplicated_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate contracts, keeping the first occurrence, then write and return the fact table."""
    deduplicated_df = materialize(
        copies.deduplicate_contracts(_read_raw_contracts(spark, data_dir))
    )
    return published(transform.build_facts(deduplicated_df, Store.scratch(spark)))


def period_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw table, overwrite the reloaded months and return the result."""
    store = _create_store_with_raw(spark, data_dir)
    raw_store.backfill_months(store, _reloads(spark, data_dir), *RELOAD_RANGE)
    return raw_store.read_raw(store)


def upsert_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw table, upsert the reloaded files and return the result."""
    store = _create_store_with_raw(spark, data_dir)
    raw_store.upsert_files(store, _reloads(spark, data_dir))
    return raw_store.read_raw(store)


def rebuild_after_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, rebuild it after a backfill and return the changed lots."""
    store = _create_store_with_raw(spark, data_dir)
    transform.build_facts(_read_raw_contracts(spark, data_dir), store)
    raw_store.backfill_months(store, _reloads(spark, data_dir), *RELOAD_RANGE)
    return published(transform.rebuild_facts(store))


def merge_company_year_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the company-year mart, merge in the reloaded files and return the result."""
    store = Store.scratch(spark)
    incremental.COMPANY_YEARS.load(store, _read_raw_contracts(spark, data_dir))
    return published(
        incremental.COMPANY_YEARS.merge_reloads(store, _reloads(spark, data_dir))
    )


def contract_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of each contract across all reloads."""
    raw_df = _read_raw_contracts(spark, data_dir)
    reloads_df = _reloads(spark, data_dir)
    return published(
        history.write_contract_history(raw_df, reloads_df, Store.scratch(spark))
    )


def _create_store_with_raw(spark: SparkSession, data_dir: str) -> Store:
    store = Store.scratch(spark)
    raw_store.write_raw(store, _read_raw_contracts(spark, data_dir))
    return store


def _read_raw_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_contracts")


def _read_validated_raw_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_validated_table(
        spark, f"{data_dir}/raw_contracts.parquet", "raw_contracts"
    )


def _reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_reloads")
