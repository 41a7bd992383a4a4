"""Streaming queries that process all available input and return the resulting sink table."""

from pyspark.sql import DataFrame, SparkSession

from lotledger import columns as C
from lotledger.plans import incremental, raw_store
from lotledger.queries.common import AS_OF, published
from lotledger.sources.store import Store
from lotledger.sources.tables import stream_table
from lotledger.streaming import downloads, lots, records
from lotledger.streaming.runner import run_available_now


def stream_ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the raw table from the downloads stream."""
    store = Store.scratch(spark)
    run_available_now(
        downloads.maintain_raw_table(
            stream_table(spark, data_dir, "export_files"), store
        )
    )
    return raw_store.read_raw(store).drop(C.RELOAD_ID)


def stream_export_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update yearly spend by publication and contract type from the downloads stream."""
    store = Store.scratch(spark)
    mart = incremental.YEAR_DIMS
    run_available_now(
        downloads.maintain_spend_mart(
            stream_table(spark, data_dir, "export_files"), mart, store
        )
    )
    return published(store.read(mart.totals))


def stream_contracts_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily mart from the lots stream."""
    store = Store.scratch(spark)
    lots_stream = stream_table(spark, data_dir, "awarded_lots")
    run_available_now(lots.maintain_contracts_by_date(lots_stream, AS_OF, store))
    return published(store.read(lots.CONTRACTS_BY_DATE))


def stream_all_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the company directory from the lots stream."""
    store = Store.scratch(spark)
    run_available_now(
        lots.maintain_companies(stream_table(spark, data_dir, "awarded_lots"), store)
    )
    return published(lots.read_companies(store))


def stream_slice_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the size and required grain of each weekly slice from the portal records stream."""
    store = Store.scratch(spark)
    run_available_now(
        records.maintain_slice_monitor(
            stream_table(spark, data_dir, "portal_records"), store
        )
    )
    return store.read(records.SLICE_MONITOR)
