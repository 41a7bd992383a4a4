"""Intermediate results, stored in the cluster's shared directory so they survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lotledger.filesystem import resolve_hadoop_path, qualify_path
from lotledger.parallel import sortable_scans

COMPRESSION = "zstd"
SHARED_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in scratch space."""
    return f"{_scope_dir.get() or get_application_dir(spark)}/{uuid.uuid4().hex}"


def get_application_dir(spark: SparkSession) -> str:
    """Return the scratch directory that exists for the lifetime of the application."""
    return _create_application_dir(spark, spark.sparkContext.applicationId)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to scratch space and read them back, using ``spark`` if given.

    This truncates the lineage and frees the upstream shuffle files. It also gives Spark accurate
    size statistics for choosing between broadcast and shuffle joins downstream.
    """
    spark = spark or rows.sparkSession
    return _write_and_read_back(rows, new_scratch_path(spark), spark)


def repartition_via_buckets(
    rows: DataFrame, num_buckets: int, keys: Sequence[str]
) -> DataFrame:
    """Like ``rows.repartition(num_buckets, *keys)``, but via a bucketed table in scratch space.

    Text data takes a fraction of the space it would in shuffle files, and any number of later
    scans can read only the columns they need, already partitioned.
    """
    spark = rows.sparkSession
    table_name = f"lotledger_{uuid.uuid4().hex}"
    path = qualify_path(spark, new_scratch_path(spark))
    # Renaming strips the table qualifier from the keys, which would make a union shuffle again.
    bucket_cols = {key: f"_bucket_{key}" for key in keys}
    with freeing_shuffles(spark), sortable_scans(rows):
        writer = rows.withColumnsRenamed(bucket_cols).write.bucketBy(
            num_buckets, *bucket_cols.values()
        )
        writer.saveAsTable(table_name, "parquet", path=path, compression=COMPRESSION)
    try:
        return spark.table(table_name).toDF(*rows.columns)
    finally:
        # The table is external, so its files remain. The DataFrame no longer needs the catalog entry.
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Use a dedicated scratch directory within the context, and delete it on exit.

    Yields a function that materializes results outside that directory, so they outlive the scope.
    """
    results_dir = new_scratch_path(spark)
    scope_dir = new_scratch_path(spark)
    filesystem, hadoop_path = resolve_hadoop_path(spark, scope_dir)
    filesystem.mkdirs(hadoop_path)
    token = _scope_dir.set(scope_dir)
    try:
        yield lambda rows: _write_and_read_back(
            rows, f"{results_dir}/{uuid.uuid4().hex}", spark
        )
    finally:
        _scope_dir.reset(token)
        filesystem.delete(hadoop_path, True)


class ScratchTable:
    """A table that is replaced on each iteration of a loop. Only the latest version is retained."""

    def __init__(self, rows: DataFrame) -> None:
        self._spark = rows.sparkSession
        self._path = new_scratch_path(self._spark)
        self.rows = _write_and_read_back(rows, self._path, self._spark)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write the next version, which may be derived from the current one."""
        new_path = new_scratch_path(self._spark)
        self.rows = _write_and_read_back(rows, new_path, self._spark)
        self.free()
        self._path = new_path
        return self.rows

    def free(self) -> None:
        """Delete the table's files. The rows cannot be read afterwards."""
        filesystem, hadoop_path = resolve_hadoop_path(self._spark, self._path)
        filesystem.delete(hadoop_path, True)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make each write in the context clean up its shuffle files as soon as it finishes."""
    was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING, "false") == "true"
    if not was_enabled:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, False)


def _write_and_read_back(
    rows: DataFrame, path: str, read_session: SparkSession
) -> DataFrame:
    with freeing_shuffles(rows.sparkSession):
        rows.write.parquet(path)
    return read_session.read.schema(rows.schema).parquet(path)


@functools.cache
def _create_application_dir(spark: SparkSession, application_id: str) -> str:
    """Create a directory for this run that is deleted when the application exits."""
    application_dir = (
        f"{_get_shared_dir(spark)}/lotledger-{application_id}-{uuid.uuid4().hex}"
    )
    filesystem, hadoop_path = resolve_hadoop_path(spark, application_dir)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return application_dir


def _get_shared_dir(spark: SparkSession) -> str:
    shared_dir = (
        spark.conf.get(SHARED_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()
