"""Executor-side stream I/O for text files of any size, preserving their exact filenames.

Spark's built-in sources generate their own output filenames and skip files that start with ``_`` or
``.``, so tasks list, read and write these files through Arrow's filesystem API instead.
"""

import posixpath
import shutil
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, sort_array, struct

from lotledger import columns as C
from lotledger.filesystem import to_arrow_uri, exists, resolve_hadoop_path
from lotledger.parallel import over_all_cores, num_partitions_for_input
from lotledger.scratch import materialize
from lotledger.shipping import ship_package
from lotledger.sources.downloads import DATA_ROWS

_COPY_BUFFER_BYTES = 8 * 2**20


def write_lines(lines: DataFrame, header: str, folder: str) -> DataFrame:
    """Write one file per ``filename``: the header, then its ``line`` values in ``row_number`` order.

    Lines are range-partitioned, so many tasks sort and write segments of a large file, and a single
    task then only concatenates their bytes. The finished file is renamed over any existing file, and
    all tasks are safe to retry. Filenames must be valid relative paths. Returns each file's
    ``data_rows``.
    """
    spark = lines.sparkSession
    staging = f"_staging-{uuid.uuid4().hex}"
    ship_package(spark)
    uri = to_arrow_uri(spark, folder)
    filesystem, staging_path = resolve_hadoop_path(spark, f"{folder}/{staging}")
    filesystem.mkdirs(staging_path)
    try:
        segments = materialize(_write_segments(lines, header.encode(), uri, staging))
        return materialize(
            _publish_segments(segments, len(header.encode()), uri, staging)
        )
    finally:
        filesystem.delete(staging_path, True)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List every file's ``filename`` and ``size`` recursively, scanning subdirectories in parallel."""
    if not exists(spark, folder):
        raise FileNotFoundError(f"there is no folder {folder}")
    uri = to_arrow_uri(spark, folder)

    def list_entries(directories: DataFrame, recursive: bool) -> DataFrame:
        def list_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, root = fs.FileSystem.from_uri(uri)
            for row in _rows(batches):
                selector = fs.FileSelector(
                    f"{root}/{row[C.FILENAME]}", recursive=recursive
                )
                if entries := filesystem.get_file_info(selector):
                    names = [posixpath.relpath(entry.path, root) for entry in entries]
                    sizes = pa.array([entry.size for entry in entries], pa.int64())
                    yield pa.record_batch({C.FILENAME: names, "size": sizes})

        return materialize(
            directories.mapInArrow(list_partition, f"{C.FILENAME} string, size long")
        )

    ship_package(spark)
    root_entries = list_entries(
        spark.range(1, numPartitions=1).select(lit("").alias(C.FILENAME)), False
    )
    nested_entries = list_entries(
        over_all_cores(root_entries.filter("size IS NULL"), C.FILENAME), True
    )
    return root_entries.union(nested_entries).filter("size IS NOT NULL")


def _write_segments(
    lines: DataFrame, header: bytes, uri: str, staging: str
) -> DataFrame:
    """Stage each task's segment of each file, with the header, at a path unique to the attempt."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for filename, file_batches in groupby(
            _split_batches_by_filename(batches), itemgetter(0)
        ):
            segment = {
                C.FILENAME: filename,
                "last": 0,
                "path": f"{staging}/{uuid.uuid4().hex}",
                "n": 0,
            }
            with filesystem.open_output_stream(
                f"{root}/{segment['path']}", None
            ) as stream:
                stream.write(header)
                for _, batch in file_batches:
                    stream.write(b"".join(batch["line"].to_pylist()))
                    segment["last"] = batch[C.ROW_NUMBER][-1].as_py()
                    segment["n"] += len(batch)
            yield pa.RecordBatch.from_pylist([segment])

    return (
        lines.select(*C.ROW_KEY, col("line").cast("binary"))
        .repartitionByRange(num_partitions_for_input(lines), *C.ROW_KEY)
        .sortWithinPartitions(*C.ROW_KEY)
        .mapInArrow(
            write_partition, f"{C.FILENAME} string, last long, path string, n long"
        )
    )


def _publish_segments(
    segments: DataFrame, header_bytes: int, uri: str, staging: str
) -> DataFrame:
    """Merge each file's segments (at most one per task) and move the result to its final path."""

    def publish_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for row in batch.to_pylist():
                segment_paths = [
                    f"{root}/{segment['path']}" for segment in row["segments"]
                ]
                staging_path = segment_paths[0]
                target_path = f"{root}/{row[C.FILENAME]}"
                if len(segment_paths) > 1:
                    staging_path = f"{root}/{staging}/{uuid.uuid4().hex}"
                    _concatenate_files(
                        filesystem, segment_paths, header_bytes, staging_path
                    )
                move_idempotent(filesystem, staging_path, target_path)
            yield batch.select([C.FILENAME, DATA_ROWS])

    sorted_segments = sort_array(collect_list(struct("last", "path")))
    return (
        over_all_cores(segments, C.FILENAME)
        .groupBy(C.FILENAME)
        .agg(sorted_segments.alias("segments"), F.sum("n").alias(DATA_ROWS))
        .mapInArrow(publish_partition, f"{C.FILENAME} string, {DATA_ROWS} long")
    )


def move_idempotent(
    filesystem: fs.FileSystem, source_path: str, target_path: str
) -> None:
    """Rename a file over its target, unless a previous task attempt has already done so."""
    filesystem.create_dir(posixpath.dirname(target_path))
    try:
        filesystem.move(source_path, target_path)
    except OSError:
        source_info, target_info = filesystem.get_file_info([source_path, target_path])
        if source_info.is_file or not target_info.is_file:
            raise


def _concatenate_files(
    filesystem: fs.FileSystem, paths: list[str], skip_bytes: int, target_path: str
) -> None:
    """Concatenate files, skipping the leading ``skip_bytes`` of every file but the first."""
    with filesystem.open_output_stream(target_path, None) as output:
        for index, path in enumerate(paths):
            with filesystem.open_input_file(path) as segment:
                segment.seek(skip_bytes if index else 0)
                shutil.copyfileobj(segment, output, _COPY_BUFFER_BYTES)


def _split_batches_by_filename(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        runs = pc.run_end_encode(batch[C.FILENAME])
        start = 0
        for filename, end in zip(
            runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True
        ):
            yield filename, batch.slice(start, end - start)
            start = end


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())
