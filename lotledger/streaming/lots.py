"""Marts maintained from a stream of lots.

Spark's state store holds the running sums, and each micro-batch emits the updated groups. These
contain totals rather than deltas, so writing them is idempotent.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit
from pyspark.sql.streaming import DataStreamWriter

from lotledger import columns as C
from lotledger.filesystem import list_matching_names, get_size_bytes
from lotledger.operators.joins import null_safe_join
from lotledger.operators.ranking import RANK, top_k
from lotledger.plans import marts
from lotledger.sources.store import Replacement, Store, Table
from lotledger.streaming.runner import build_store_writer

CONTRACTS_BY_DATE = Table("live_contracts_by_date", shard_by=C.DATE)

BATCH = "batch"
SPELLING_CHANGES = Table("live_spelling_changes", partition_by=BATCH)
COMPANY_CHANGES = Table("live_company_changes", partition_by=BATCH)
COMPANIES_VIEW = "live_companies"
# Compacted rows get a sentinel batch id so that a replayed batch cannot overwrite them.
_BASE_BATCH_ID = -1
_MAX_BATCHES_BEFORE_COMPACTION = 100


def maintain_contracts_by_date(
    lots: DataFrame, as_of: date | None, store: Store
) -> DataStreamWriter:
    """Maintain the daily mart of lots dated before ``as_of``.

    If ``as_of`` is None, all lots are included. A stream processes each lot only once, so a lot
    filtered out for being future-dated would never be counted.
    """

    def upsert(updates_df: DataFrame) -> None:
        store.recover()
        store.replace(
            Replacement(
                CONTRACTS_BY_DATE, updates_df.select(C.DATE, *marts.TYPES), updates_df
            )
        )

    return build_store_writer(
        marts.contracts_by_date(lots, as_of or date.max),
        store,
        CONTRACTS_BY_DATE.name,
        upsert,
    )


def maintain_companies(lots: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain the company directory, renaming a company when its top-ranked spelling changes.

    State is keyed by spelling, so no state entry grows with the number of a company's names. A
    batch updates companies across the whole directory, so their new rows are appended to a
    changelog instead of being rewritten in place.
    """

    def upsert(updates_df: DataFrame, batch_id: int) -> None:
        append_changes(
            store, SPELLING_CHANGES, updates_df, batch_id, C.TAX_ID, C.AWARDEE
        )
        tax_ids = updates_df.select(C.TAX_ID).distinct()
        affected_spellings = null_safe_join(
            store.read(SPELLING_CHANGES), tax_ids, [C.TAX_ID], "semi"
        )
        companies = marts.build_company_directory(
            get_latest_records(affected_spellings, C.TAX_ID, C.AWARDEE)
        )
        append_changes(store, COMPANY_CHANGES, companies, batch_id, C.TAX_ID)

    spellings = marts.spend_by_company_name(lots)
    return build_store_writer(
        spellings, store, COMPANY_CHANGES.name, upsert, numbered=True
    )


def read_companies(store: Store) -> DataFrame:
    """Read the company directory written by ``maintain_companies``, as of its latest batch."""
    return get_latest_records(store.read(COMPANY_CHANGES), C.TAX_ID)


def append_changes(
    store: Store, table: Table, df: DataFrame, batch_id: int, *key_cols: str
) -> None:
    """Write a batch with one row per key to its own partition. Batch 0 overwrites the table.

    When the appended batches exceed a count limit or reach the size of the base partition, the
    table is compacted to the latest row per key.
    """
    store.recover()
    if batch_id:
        batch_df = df.withColumn(BATCH, lit(batch_id).cast("long"))
        if not _needs_compaction(store, table):
            partition_key_df = store.spark.range(
                batch_id, batch_id + 1, numPartitions=1
            ).toDF(BATCH)
            store.replace(Replacement(table, partition_key_df, batch_df))
            return
        df = get_latest_records(store.read(table).unionByName(batch_df), *key_cols)
    store.save(table, df.withColumn(BATCH, lit(_BASE_BATCH_ID).cast("long")))


def get_latest_records(changelog_df: DataFrame, *key_cols: str) -> DataFrame:
    """Return the row with the highest batch id for each key."""
    return top_k(changelog_df, [desc(BATCH)], 1, key_cols).drop(RANK, BATCH)


def _needs_compaction(store: Store, table: Table) -> bool:
    spark = store.spark
    table_path = store.path(table.name)
    too_many_batches = (
        len(list_matching_names(spark, table_path, f"{BATCH}=*"))
        > _MAX_BATCHES_BEFORE_COMPACTION
    )
    return too_many_batches or get_size_bytes(spark, table_path) >= 2 * get_size_bytes(
        spark, f"{table_path}/{BATCH}={_BASE_BATCH_ID}"
    )
