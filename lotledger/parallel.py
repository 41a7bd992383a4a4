"""Parallelism helpers: partition sizing and concurrent job submission."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# At a few hundred bytes per row, these bounds give each task tens of megabytes to about a gigabyte.
_MIN_PARTITION_ROWS = 100_000
_MAX_PARTITION_ROWS = 4_000_000
_STORED_PARTITION_BYTES = 64 * 2**20
_UNKNOWN_SIZE = 2**63 - 1
# Text takes about 12 times its on-disk size when sorted in memory.
_SORTABLE_BYTES = 32 * 2**20
_MIN_SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


def num_partitions_for_rows(spark: SparkSession, rows: int) -> int:
    """Return the session's shuffle partition count, adjusted to avoid tiny or oversized partitions."""
    max_partitions = max(
        spark.sparkContext.defaultParallelism, rows // _MIN_PARTITION_ROWS
    )
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(min(configured_partitions, max_partitions), rows // _MAX_PARTITION_ROWS)


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the stored size of the DataFrame's inputs from plan statistics, skipping unknown sizes."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def num_partitions_for_input(rows: DataFrame) -> int:
    """Return a partition count of one per core, or more for large inputs."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, estimate_input_bytes(rows) // _STORED_PARTITION_BYTES)


def over_all_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data across all cores, with more partitions for large inputs."""
    return rows.repartition(num_partitions_for_input(rows), *keys)


@contextmanager
def sortable_scans(rows: DataFrame) -> Iterator[None]:
    """Temporarily split file scans into partitions small enough to sort without spilling."""
    spark = rows.sparkSession
    required_partitions = estimate_input_bytes(rows) // _SORTABLE_BYTES
    previous_value = spark.conf.get(_MIN_SCAN_PARTITIONS_KEY, None)
    needs_override = (
        int(previous_value or spark.sparkContext.defaultParallelism)
        < required_partitions
    )
    if needs_override:
        spark.conf.set(_MIN_SCAN_PARTITIONS_KEY, required_partitions)
    try:
        yield
    finally:
        if needs_override and previous_value:
            spark.conf.set(_MIN_SCAN_PARTITIONS_KEY, previous_value)
        elif needs_override:
            spark.conf.unset(_MIN_SCAN_PARTITIONS_KEY)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently, so that straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]
