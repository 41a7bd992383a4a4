"""Tables maintained from a stream of downloads, keeping the latest download of each filename.

A ledger table tracks the current download of each filename. It is committed atomically with the
target table, so duplicate, replayed and stale downloads are skipped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamWriter

from lotledger import columns as C
from lotledger.plans.incremental import IncrementalMart
from lotledger.plans.landing import STATUS
from lotledger.plans.raw_store import build_file_replacement
from lotledger.plans.transform import (
    LOADED_FILES,
    materialize_validated_chunks,
    build_file_report,
)
from lotledger.scratch import materialize
from lotledger.sources.downloads import newest_downloads, extract_raw_rows_from_chunks
from lotledger.sources.store import Replacement, Store, Table
from lotledger.streaming.runner import build_store_writer

QUARANTINED_DOWNLOADS = Table("set_aside_downloads", shard_by=C.FILENAME)


def maintain_raw_table(downloads: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain the raw table.

    Current downloads with an invalid header are quarantined in ``set_aside_downloads``.
    """

    def build_replacements(
        new_downloads: DataFrame, chunks: DataFrame
    ) -> list[Replacement]:
        bad_header_df = build_file_report(chunks).filter(col(STATUS) == "bad_header")
        quarantined_df = new_downloads.join(bad_header_df, C.FILENAME, "semi")
        return [
            build_file_replacement(new_downloads, extract_raw_rows_from_chunks(chunks)),
            Replacement(
                QUARANTINED_DOWNLOADS, new_downloads.select(C.FILENAME), quarantined_df
            ),
        ]

    return _build_download_writer(downloads, store, LOADED_FILES, build_replacements)


def maintain_spend_mart(
    downloads: DataFrame, mart: IncrementalMart, store: Store
) -> DataStreamWriter:
    """Maintain a mart incrementally, retracting the contributions of replaced files."""
    ledger = Table(f"{mart.totals.name}_files", shard_by=C.FILENAME)

    def build_replacements(
        new_downloads: DataFrame, chunks: DataFrame
    ) -> list[Replacement]:
        return mart.replacements(
            store, new_downloads, extract_raw_rows_from_chunks(chunks)
        )

    return _build_download_writer(downloads, store, ledger, build_replacements)


def _build_download_writer(
    downloads: DataFrame,
    store: Store,
    ledger: Table,
    build_replacements: Callable[[DataFrame, DataFrame], list[Replacement]],
) -> DataStreamWriter:
    def process_batch(batch_df: DataFrame) -> None:
        store.recover()
        if store.has(ledger):
            batch_df = batch_df.join(
                _find_stale_filenames(batch_df, store, ledger), C.FILENAME, "anti"
            )
            if batch_df.isEmpty():
                return
        chunks = materialize_validated_chunks(batch_df)
        ledger_update = Replacement(
            ledger, batch_df.select(C.FILENAME), build_file_report(chunks)
        )
        store.replace(*build_replacements(batch_df, chunks), ledger_update)

    return build_store_writer(
        downloads, store, ledger.name, process_batch, condense=newest_downloads
    )


def _find_stale_filenames(
    batch_df: DataFrame, store: Store, ledger: Table
) -> DataFrame:
    """Return the filenames whose incoming download is no newer than the one in the ledger."""
    version = struct(C.FETCHED_AT, C.DOWNLOAD_ID)
    ledger_df = store.matching(ledger, batch_df.select(C.FILENAME))
    joined_df = batch_df.join(
        ledger_df.select(C.FILENAME, version.alias("known")), C.FILENAME
    )
    return materialize(joined_df.filter(version <= col("known")).select(C.FILENAME))
