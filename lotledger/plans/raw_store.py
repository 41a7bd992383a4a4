"""Raw table storage, with incremental updates by monthly backfill or file-level upsert.

The table is partitioned by month and sharded by portal, so a reload rewrites only the shards for
the affected portals and months. Reloads older than the stored version are ignored.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit

from lotledger import columns as C
from lotledger.functions.slices import folder_of, month_of
from lotledger.operators.joins import null_safe_join
from lotledger.plans.periods import Period
from lotledger.schema import RAW_ROWS, RELOADED_ROWS, require_columns
from lotledger.scratch import materialize, scratch_scope
from lotledger.sources.store import Replacement, Store, Table

FOLDER = "folder"
MONTH = "month"
NO_MONTH = "none"
RAW = Table("raw_contracts", partition_by=MONTH, shard_by=FOLDER)


def with_partition_columns(df: DataFrame) -> DataFrame:
    """Add the folder (shard key) and month (partition key), derived from each row's file name."""
    month = coalesce(month_of(C.FILENAME), lit(NO_MONTH))
    return df.withColumns({FOLDER: folder_of(C.FILENAME), MONTH: month})


def to_stored_schema(raw: DataFrame) -> DataFrame:
    """Conform raw rows to the stored table's schema, with a null ``reload_id``."""
    unversioned = raw.withColumn(C.RELOAD_ID, lit(None).cast("long"))
    return with_partition_columns(unversioned.select(*RELOADED_ROWS.names))


def write_raw(store: Store, raw: DataFrame) -> None:
    """Create or overwrite the raw table."""
    require_columns(raw, RAW_ROWS.names)
    store.save(RAW, to_stored_schema(raw), probe=True)


def read_raw(store: Store) -> DataFrame:
    """Read the raw table. ``reload_id`` is null on rows that did not come from a reload."""
    return store.read(RAW).select(*RELOADED_ROWS.names)


def build_file_replacement(files: DataFrame, raw: DataFrame) -> Replacement:
    """Build a ``Replacement`` that overwrites all stored rows of the given files with ``raw``."""
    return Replacement(
        RAW, with_partition_columns(files.select(C.FILENAME)), to_stored_schema(raw)
    )


def get_latest_reloads(
    reloads: DataFrame,
    key_columns: list[str],
    read_stored: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return the highest ``reload_id`` per key, and the rows of those reloads.

    ``read_stored`` returns the stored rows for given keys. Keys with a newer stored reload are
    excluded.
    """
    require_columns(reloads, RELOADED_ROWS.names)
    incoming = materialize(
        reloads.groupBy(*key_columns).agg(F.max(C.RELOAD_ID).alias(C.RELOAD_ID))
    )
    existing = (
        read_stored(incoming.select(*key_columns))
        .groupBy(*key_columns)
        .agg(F.max(C.RELOAD_ID).alias("held"))
    )
    not_stale = isnull("held") | (col(C.RELOAD_ID) >= col("held"))
    latest = materialize(
        null_safe_join(incoming, existing, key_columns, "left")
        .filter(not_stale)
        .drop("held")
    )
    return latest, null_safe_join(reloads, latest, latest.columns, "semi")


def backfill_months(store: Store, reloads: DataFrame, start: str, end: str) -> None:
    """Overwrite each portal's reloaded months in full, from ``start`` to ``end`` (YYYY-MM-DD).

    The two versions may be split into files differently. Files without a month are unaffected.
    """
    first_month, last_month = Period.parse(start, end).month_range
    reloads_in_range = with_partition_columns(reloads).filter(
        col(MONTH).between(first_month, last_month)
    )
    _apply_reloads(store, reloads_in_range, [FOLDER, MONTH])


def upsert_files(store: Store, reloads: DataFrame) -> None:
    """Upsert reloaded files by file name, leaving all other files unchanged."""
    _apply_reloads(store, with_partition_columns(reloads), [C.FILENAME, FOLDER, MONTH])


def _apply_reloads(store: Store, reloads: DataFrame, key_columns: list[str]) -> None:
    store.recover()
    store.require(RAW)
    with scratch_scope(store.spark):
        latest, rows = get_latest_reloads(
            reloads, key_columns, lambda keys: store.matching(RAW, keys)
        )
        rows = rows.select(*RELOADED_ROWS.names, FOLDER, MONTH)
        store.replace(Replacement(RAW, latest.select(*key_columns), rows))
