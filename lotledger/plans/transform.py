"""Jobs that write the raw table and the fact table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, struct, when, xxhash64

from lotledger import columns as C
from lotledger.functions.dates import year_of
from lotledger.functions.keys import fingerprint
from lotledger.parallel import run_concurrently
from lotledger.plans import raw_store
from lotledger.plans.cleaning import NO_CORRECTIONS, Corrections
from lotledger.plans.landing import STATUS, download_status, classify_file_size
from lotledger.plans.refine import refine
from lotledger.schema import LOTS, RAW_ROWS
from lotledger.scratch import materialize, scratch_scope
from lotledger.sources.downloads import (
    DATA_ROWS,
    FIRST_ROW,
    MISSING_HEADERS,
    ROWS_BEFORE,
    newest_downloads,
    parse_downloads,
    extract_raw_rows_from_chunks,
    materialize_chunks,
)
from lotledger.sources.exports import (
    PARTITION_PREFIX,
    exports_to_raw_rows,
    list_export_names,
    read_exports,
)
from lotledger.sources.named_files import read_csv_folder
from lotledger.sources.store import Store, Table

log = logging.getLogger(__name__)

# When reading a folder, larger files are streamed record by record, never fully loaded in memory.
PIECE_BYTES = 16 * 2**20

LOADED_FILES = Table("loaded_files", shard_by=C.FILENAME)
FACTS = Table("refined_contracts")
FACTS_BY_YEAR = Table(FACTS.name, partition_by=C.YEAR)
LOT_CHANGES = Table("lot_changes")


def materialize_validated_chunks(downloads: DataFrame) -> DataFrame:
    """Parse downloads once and materialize them as chunks tagged with their file's ``status``."""
    return materialize_chunks(
        parse_downloads(downloads).withColumn(STATUS, download_status())
    )


def build_file_report(chunks: DataFrame) -> DataFrame:
    """Report each file's download metadata, status, row count and missing headers."""
    first_chunks = chunks.filter(col(FIRST_ROW) == 1)
    return first_chunks.select(
        C.FILENAME, C.FETCHED_AT, C.DOWNLOAD_ID, STATUS, DATA_ROWS, MISSING_HEADERS
    )


def load_raw(source: DataFrame | str, store: Store) -> DataFrame:
    """Create or overwrite the raw table, log its row count and return it.

    ``source`` is a DataFrame of downloads, or a folder containing downloaded CSV files, exports
    written by the extract jobs, or both. Every downloaded file is recorded in the ``loaded_files``
    table. Hidden files are skipped and recorded with the status ``hidden``.
    """
    with scratch_scope(store.spark):
        if isinstance(source, DataFrame):
            chunks = materialize_validated_chunks(newest_downloads(source))
            raw, report = extract_raw_rows_from_chunks(chunks), build_file_report(
                chunks
            )
        else:
            raw, report = _read_folder(store.spark, source)
        stored = store.write_all(
            {raw_store.RAW: raw_store.to_stored_schema(raw), LOADED_FILES: report}
        )
    bad_files = stored[LOADED_FILES].filter(col(STATUS) == "bad_header")
    dfs_to_count = [stored[raw_store.RAW], bad_files]
    raw_row_count, bad_file_count = run_concurrently(
        store.spark, lambda df: df.count(), dfs_to_count
    )
    if bad_file_count:
        log.warning(
            "%d files lack a column; see %s",
            bad_file_count,
            store.path(LOADED_FILES.name),
        )
    log.info("the raw table holds %d rows", raw_row_count)
    return stored[raw_store.RAW].select(*RAW_ROWS.names)


def write_facts(lots: DataFrame, store: Store, by_year: bool = False) -> DataFrame:
    """Overwrite the fact table and return the stored result.

    ``by_year`` adds a year column and partitions by it. This costs a shuffle but enables partition
    pruning for readers that filter on the year; the marts read all years.
    """
    if by_year:
        return store.write(FACTS_BY_YEAR, lots.withColumn(C.YEAR, year_of(C.DATE)))
    return store.write(FACTS, lots)


def build_facts(
    raw: DataFrame, store: Store, corrections: Corrections = NO_CORRECTIONS
) -> DataFrame:
    """Build the fact table from raw rows, write it and return it."""
    with scratch_scope(store.spark):
        return write_facts(refine(raw, corrections), store)


def transform(
    source: DataFrame | str, store: Store, corrections: Corrections = NO_CORRECTIONS
) -> DataFrame:
    """Load CSV files into the raw table, then build, write and return the fact table."""
    return build_facts(load_raw(source, store), store, corrections)


def lot_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two fact tables, returning the lots that were added, removed or changed in any column.

    The join key is the contract key plus lot number, because ``contract_id`` can collide. The other
    columns are compared by hash, which halves the join's shuffle size.
    """
    join_keys = [
        xxhash64(*C.LOT_KEY).alias("key_hash"),
        struct(*C.LOT_KEY).alias("key"),
    ]
    values = struct(C.CONTRACT_ID, C.TOTAL, fingerprint(*LOTS.names).alias("digest"))
    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    return (
        old.select(*join_keys, values.alias("old"))
        .join(new.select(*join_keys, values.alias("new")), ["key_hash", "key"], "full")
        .filter("old IS DISTINCT FROM new")
        .select(
            "key.*",
            change_type.alias("change_type"),
            *(
                col(f"{side}.{name}").alias(f"{side}_{name}")
                for name in (C.CONTRACT_ID, C.TOTAL)
                for side in ("old", "new")
            ),
        )
    )


def rebuild_facts(store: Store, corrections: Corrections = NO_CORRECTIONS) -> DataFrame:
    """Rebuild the stored fact table from the stored raw table, and return the changes.

    A full rebuild is needed because lot numbers continue across files: reloading one month can
    renumber lots in any other. The changes are also written to the ``lot_changes`` table.
    """
    store.recover()
    with scratch_scope(store.spark):
        rebuilt = materialize(refine(raw_store.read_raw(store), corrections))
        changes = lot_changes(store.read(FACTS), rebuilt)
        return store.write_all({FACTS: rebuilt, LOT_CHANGES: changes})[LOT_CHANGES]


def _read_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read a folder's CSV files and exports, returning the raw rows and the file report."""
    exclude_prefix = PARTITION_PREFIX if list_export_names(spark, folder) else None
    files = read_csv_folder(spark, folder, exclude_prefix, PIECE_BYTES)
    chunks = materialize_validated_chunks(files.downloads)
    raw = extract_raw_rows_from_chunks(chunks).unionByName(
        exports_to_raw_rows(read_exports(spark, folder))
    )
    row_counts = chunks.groupBy(C.FILENAME).agg(
        expr(f"max({ROWS_BEFORE} + {DATA_ROWS}) {DATA_ROWS}")
    )
    status = when(col(STATUS) == "bad_header", col(STATUS)).otherwise(
        classify_file_size()
    )
    report = (
        build_file_report(chunks)
        .drop(DATA_ROWS)
        .join(row_counts, C.FILENAME)
        .withColumn(STATUS, status)
    )
    hidden_files = files.hidden.withColumn(STATUS, lit("hidden"))
    return raw, report.unionByName(hidden_files, allowMissingColumns=True)
