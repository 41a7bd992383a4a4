"""A directory of Parquet tables with recoverable full and partial overwrites.

New data is written once, to a staging directory in its final layout. Only after staging completes
are the directories recorded in a journal and renamed into place. A failed write therefore changes
nothing, and the next job completes any renames that a crash interrupted.
"""

import math
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping
from contextlib import nullcontext
from dataclasses import dataclass
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from lotledger import filesystem
from lotledger.filesystem import list_child_names, read_json_file, write_note
from lotledger.operators.joins import null_safe_join
from lotledger.parallel import estimate_input_bytes, run_concurrently, sortable_scans
from lotledger.scratch import (
    COMPRESSION,
    freeing_shuffles,
    materialize,
    new_scratch_path,
)

SHARD = "shard"
SHARD_BYTES = 32 * 2**20
# A partitioned table already has dozens of partitions, so each one needs fewer shards.
_TYPICAL_PARTITION_COUNT = 64
_RESHARD_GROWTH_FACTOR = 4
_SMALL_FILE_ROWS = 2_000
_METADATA_FILE = "_table.json"

Item = TypeVar("Item")


@dataclass(frozen=True)
class Table:
    """A table's name and partition layout.

    ``partition_by`` is a non-null, low-cardinality column with path-safe values, such as a month.
    ``shard_by`` is a high-cardinality column, such as a tax id, that is hash-partitioned.
    """

    name: str
    partition_by: str | None = None
    shard_by: str | None = None

    @property
    def folder_columns(self) -> list[str]:
        """The columns that the table is partitioned by on disk."""
        names = (self.partition_by, self.shard_by and SHARD)
        return [name for name in names if name]


@dataclass(frozen=True)
class Replacement:
    """An upsert that deletes all stored rows matching a row of ``keys`` and inserts ``rows``.

    ``keys`` must include the table's partition and shard key columns, and must cover ``rows``.
    """

    table: Table
    keys: DataFrame
    rows: DataFrame


class Store:
    """A single-writer store of tables under ``location``, with one directory per table.

    Tables are split into shards of about ``shard_bytes`` and resharded as they grow, unless
    ``shards`` fixes the count. A store overwrites only its own tables, never an unrelated directory
    of the same name. It deletes only data written by this instance: replaced data from earlier runs
    is archived in ``_replaced``, which is never read.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        shards: int | None = None,
        shard_bytes: int = SHARD_BYTES,
    ):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._shards = shards
        self._shard_bytes = shard_bytes
        self._written_here: set[str] = set()
        self._renaming = threading.RLock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty temporary store that lives as long as the application."""
        return cls(spark, new_scratch_path(spark))

    def path(self, name: str) -> str:
        """Return the full path of ``name`` within the store."""
        return f"{self.location}/{name}"

    def has(self, table: Table) -> bool:
        """Return whether the table exists and was fully written."""
        return (
            read_json_file(self.spark, self.path(f"{table.name}/{_METADATA_FILE}"))
            is not None
        )

    def require(self, table: Table) -> None:
        """Raise ``FileNotFoundError`` if the table is missing or incomplete."""
        self._note(table)

    def read(self, table: Table) -> DataFrame:
        """Read all rows of the table."""
        return self._scan(table).drop(SHARD)

    def look_up(self, table: Table, value: str) -> DataFrame:
        """Return the rows whose ``shard_by`` column equals ``value``, scanning only their shard."""
        shard = _shard_id(lit(value), self._note(table)["shards"])
        predicate = (col(SHARD) == shard) & (col(table.shard_by) == value)
        return self._scan(table).filter(predicate).drop(SHARD)

    def matching(self, table: Table, keys: DataFrame) -> DataFrame:
        """Return the rows that match a row of ``keys``, using partition pruning."""
        pruned_df = _filter_by_partitions(
            table, self._scan(table), self._folders_of(table, keys)
        )
        return null_safe_join(pruned_df, keys, keys.columns, "semi")

    def create_views(self, prefix: str = "") -> None:
        """Register each table as a Spark SQL temporary view, named ``prefix`` plus its name."""
        for name in list_child_names(self.spark, self.location):
            if not name.startswith(("_", ".")) and self.has(Table(name)):
                self.read(Table(name)).createOrReplaceTempView(prefix + name)

    def save(self, table: Table, rows: DataFrame, probe: bool = False) -> None:
        """Create or overwrite the table. The previous version remains until the write succeeds.

        Set ``probe`` when ``rows`` is cheap to read twice. The rows are then shuffled by partition
        only if a first pass shows that the write would otherwise produce small files.
        """
        self._change(
            [table], lambda _, staging: self._stage_whole(table, rows, staging, probe)
        )

    def write(self, table: Table, rows: DataFrame) -> DataFrame:
        """Save the table and read it back."""
        self.save(table, rows)
        return self.read(table)

    def write_all(self, tables: Mapping[Table, DataFrame]) -> dict[Table, DataFrame]:
        """Save the tables atomically and read them back."""
        self._change(
            tables,
            lambda table, staging: self._stage_whole(table, tables[table], staging),
        )
        return {table: self.read(table) for table in tables}

    def replace(self, *replacements: Replacement) -> None:
        """Apply the replacements atomically, rewriting only the affected partitions.

        Missing tables are created, and tables that have outgrown their shards are resharded.
        """
        self._change(replacements, self._stage_replacement)

    def recover(self) -> None:
        """Complete any pending renames in the journal. Jobs that update tables call this first."""
        with self._renaming:
            journal = read_json_file(self.spark, self._journal_path)
            if journal:
                for directories in journal["tables"]:
                    self._publish(journal["staging"], directories)
                write_note(self.spark, self._journal_path, None)

    def _change(
        self, items: Iterable[Item], stage_fn: Callable[[Item, str], list[str]]
    ) -> None:
        """Stage all items concurrently, then commit the directories that ``stage_fn`` returns."""
        self.recover()
        staging = f"_staged/{uuid.uuid4().hex}"
        fs, staging_path = filesystem.resolve_hadoop_path(
            self.spark, self.path(staging)
        )
        try:
            with freeing_shuffles(self.spark):
                table_dirs = run_concurrently(
                    self.spark, lambda item: stage_fn(item, staging), items
                )
        except Exception:
            fs.delete(staging_path, True)
            raise
        with self._renaming:
            write_note(
                self.spark,
                self._journal_path,
                {"staging": staging, "tables": table_dirs},
            )
            self.recover()
            self._written_here.update(*table_dirs)
        fs.delete(staging_path, True)

    def _stage_whole(
        self, table: Table, rows: DataFrame, staging: str, probe: bool = False
    ) -> list[str]:
        if not self.has(table) and list_child_names(self.spark, self.path(table.name)):
            raise FileExistsError(
                f"{self.path(table.name)} is not a table of this store"
            )
        if (
            not table.partition_by
            and not self._shards
            and self._shards_for(table, rows) > 1
        ):
            # Unpartitioned tables are aggregates, so the shard count must come from the output size.
            rows = materialize(rows)
        shards = self._shards or self._shards_for(table, rows)
        staged_path = self.path(f"{staging}/{table.name}")
        _write(table, rows, shards, staged_path, probe)
        metadata = {"schema": rows.schema.jsonValue(), "shards": shards}
        write_note(self.spark, f"{staged_path}/{_METADATA_FILE}", metadata)
        return [table.name]

    def _stage_replacement(self, replacement: Replacement, staging: str) -> list[str]:
        table = replacement.table
        keys = replacement.keys
        rows = replacement.rows
        if not self.has(table):
            return self._stage_whole(table, rows, staging)

        def upsert(existing_df: DataFrame) -> DataFrame:
            return (
                null_safe_join(existing_df, keys, keys.columns, "anti")
                .unionByName(rows)
                .to(existing_df.schema)
            )

        existing_df = self._scan(table)
        shards = self._note(table)["shards"]
        needs_reshard = (
            self._shards_for(table, existing_df) > _RESHARD_GROWTH_FACTOR * shards
        )
        if needs_reshard and not self._shards:
            return self._stage_whole(table, upsert(existing_df.drop(SHARD)), staging)
        affected_partitions = self._folders_of(table, keys)
        staged_path = self.path(f"{staging}/{table.name}")
        _write(
            table,
            upsert(_filter_by_partitions(table, existing_df, affected_partitions)),
            shards,
            staged_path,
        )
        for partition in affected_partitions:
            filesystem.make_folder(self.spark, f"{staged_path}/{partition}")
        return [
            f"{table.name}/{partition}" for partition in sorted(affected_partitions)
        ]

    def _publish(self, staging: str, directories: list[str]) -> None:
        """Rename one table's staged directories into place. Missing ones were already published."""
        for directory in directories:
            staged_path = self.path(f"{staging}/{directory}")
            target_path = self.path(directory)
            if not filesystem.exists(self.spark, staged_path):
                continue
            if filesystem.exists(self.spark, target_path):
                written_here = {
                    directory,
                    directory.partition("/")[0],
                } & self._written_here
                backup_dir = (
                    f"{staging}/_own"
                    if written_here
                    else staging.replace("_staged", "_replaced")
                )
                filesystem.move(
                    self.spark, target_path, self.path(f"{backup_dir}/{directory}")
                )
            filesystem.move(self.spark, staged_path, target_path)

    def _shards_for(self, table: Table, rows: DataFrame) -> int:
        num_partitions = _TYPICAL_PARTITION_COUNT if table.partition_by else 1
        size_bytes = estimate_input_bytes(rows) if table.shard_by else 0
        return max(math.ceil(size_bytes / self._shard_bytes / num_partitions), 1)

    def _scan(self, table: Table) -> DataFrame:
        with self._renaming:
            if read_json_file(self.spark, self._journal_path):
                raise RuntimeError(
                    f"an update of {self.location} is unfinished; run it again"
                )
        metadata = self._note(table)
        schema = StructType.fromJson(metadata["schema"])
        if table.shard_by:
            schema.add(SHARD, "integer")
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(table.name))
            .select(*schema.names)
        )

    def _folders_of(self, table: Table, rows: DataFrame) -> set[str]:
        """Collect the partition paths of ``rows``. The table layout bounds the result size."""
        sharded_df = _with_shard(table, rows, self._note(table)["shards"])
        partitions_df = (
            sharded_df.select(*table.folder_columns)
            .distinct()
            .select(_partition_path(table))
        )
        return {partition for (partition,) in partitions_df.collect()}

    def _note(self, table: Table) -> dict[str, Any]:
        metadata = read_json_file(
            self.spark, self.path(f"{table.name}/{_METADATA_FILE}")
        )
        if metadata is None:
            raise FileNotFoundError(
                f"{self.location} holds no complete table {table.name}"
            )
        return metadata

    @property
    def _journal_path(self) -> str:
        return self.path("_journal.json")


def _write(
    table: Table, rows: DataFrame, shards: int, path: str, probe: bool = False
) -> None:
    partition_cols = table.folder_columns
    rows = _with_shard(table, rows, shards)
    skip_shuffle = probe and _has_enough_rows_per_file(rows, partition_cols)
    if partition_cols and not skip_shuffle:
        # Rebalancing writes one file per small partition and splits skewed ones across tasks.
        rows = rows.hint("rebalance", *partition_cols)
    if table.shard_by:
        rows = rows.sortWithinPartitions(*partition_cols, table.shard_by)
    with sortable_scans(rows) if skip_shuffle else nullcontext():
        rows.write.parquet(
            path, partitionBy=partition_cols or None, compression=COMPRESSION
        )


def _has_enough_rows_per_file(rows: DataFrame, partition_cols: list[str]) -> bool:
    """Return whether writing without a shuffle would produce large enough files on average."""
    with sortable_scans(rows):
        file_ids_df = rows.select(
            xxhash64(spark_partition_id(), *partition_cols).alias("file")
        )
        num_rows, num_files = file_ids_df.agg(
            count("*"), count_distinct("file")
        ).first()
    return num_rows > _SMALL_FILE_ROWS * num_files


def _shard_id(value: Column | str, shards: int) -> Column:
    return pmod(xxhash64(value), lit(shards)).cast("integer")


def _with_shard(table: Table, rows: DataFrame, shards: int) -> DataFrame:
    return (
        rows.withColumn(SHARD, _shard_id(table.shard_by, shards))
        if table.shard_by
        else rows
    )


def _filter_by_partitions(
    table: Table, rows: DataFrame, partitions: set[str]
) -> DataFrame:
    return rows.filter(_partition_path(table).isin(sorted(partitions))).drop(SHARD)


def _partition_path(table: Table) -> Column:
    return concat_ws(
        "/", *(concat(lit(f"{name}="), name) for name in table.folder_columns)
    )
