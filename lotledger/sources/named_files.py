"""Read and write folders of whole text files with explicit filenames, such as portal downloads.

Spark's writers generate their own filenames, so each task writes one file per row through the
Arrow filesystem API instead. Files are staged and then renamed, so an interrupted job leaves no
partially written output files and task retries are idempotent.
"""

import logging
import posixpath
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    replace,
    substr,
    timestamp_seconds,
    try_url_decode,
    xxhash64,
)

from lotledger import columns as C
from lotledger.filesystem import (
    to_arrow_uri,
    exists,
    write_file_listing,
    make_folder,
    qualify_path,
)
from lotledger.scratch import materialize, new_scratch_path
from lotledger.shipping import ship_package
from lotledger.sources.downloads import ROWS_BEFORE
from lotledger.sources.pieces import read_csv_splits

log = logging.getLogger(__name__)

AREA = "area"
REPLACE_ONLY = "replace_only"
_STAGING_DIR = "_staging"
_MODIFICATION_TIME = "modificationTime"
# Empty marker directory indicating that filenames under its parent folder are percent-encoded.
_ENCODED_NAMES_MARKER = "_encoded_names"

# Matches filesystem and glob special characters, leading, trailing or repeated slashes, and a
# leading "." or "_" in a path segment, which could hide the file or allow path traversal.
_UNSAFE_CHARS_PATTERN = re.compile(
    r'[\x00-\x1f\x7f%:*?"<>|\\\[\]{}]|(?<![^/])[/._]|/(?![^/])'
)
# Splits a path segment that exceeds the filesystem's length limit into nested directories.
_SEGMENT_SEPARATOR = "%/%"
_MAX_SEGMENT_BYTES = 255
_SEGMENT_CHARS = 60


@dataclass(frozen=True)
class CsvFolder:
    """All CSV files under a folder, with each file in exactly one of two DataFrames.

    ``downloads`` contains the files Spark reads, plus zero-byte files, which audits need.
    ``hidden`` contains the ``filename`` of files with a path segment starting with ``_`` or ``.``.
    """

    downloads: DataFrame
    hidden: DataFrame


def create_encoded_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder for ``write_named_files`` with a marker telling readers to decode names."""
    make_folder(spark, f"{folder}/{_ENCODED_NAMES_MARKER}")


def read_named_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read files recursively as downloads named by relative path, skipping empty files."""
    return _to_downloads(_scan(spark, folder, "*"), folder)


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    exclude_prefix: str | None = None,
    piece_bytes: int | None = None,
) -> CsvFolder:
    """Read CSV files recursively, except those directly in subfolders with ``exclude_prefix``.

    If ``piece_bytes`` is set, tasks split larger files into rows of roughly that size. Each split
    contains the header, complete records and the count of preceding records in ``rows_before``.
    """
    pattern = "*.[cC][sS][vV]"
    listing_path = f"{new_scratch_path(spark)}/paths"
    files_df = _scan(spark, folder, pattern)
    write_file_listing(spark, folder, pattern, listing_path)
    paths_df = spark.read.text(listing_path, lineSep="\0").toDF("path")
    filename = _relative_path(spark, folder)
    if exclude_prefix:
        is_included = ~filename.rlike(f"^{re.escape(exclude_prefix)}[^/]*/[^/._][^/]*$")
        paths_df = paths_df.filter(is_included)
        files_df = (
            files_df.limit(0) if paths_df.isEmpty() else files_df.filter(is_included)
        )
    is_hidden = filename.rlike("(^|/)[._]")
    skipped_df = paths_df.join(files_df, "path", "anti")
    hidden_df = skipped_df.filter(is_hidden).select(filename.alias(C.FILENAME))
    if hidden_count := hidden_df.count():
        log.warning(
            "%d CSV files in %s have hidden names and are not read",
            hidden_count,
            folder,
        )
    empty_files_df = skipped_df.filter(~is_hidden).withColumns(
        {
            _MODIFICATION_TIME: timestamp_seconds(lit(0)),
            "length": lit(0),
            "content": lit(b""),
        }
    )
    visible_files_df = files_df.unionByName(empty_files_df)
    if piece_bytes is None:
        return CsvFolder(_to_downloads(visible_files_df, folder), hidden_df)
    small_files_df = visible_files_df.filter(col("length") <= piece_bytes).withColumn(
        ROWS_BEFORE, lit(0)
    )
    splits_df = _read_file_splits(
        files_df.filter(col("length") > piece_bytes), folder, piece_bytes
    )
    combined_df = small_files_df.drop("length").unionByName(splits_df)
    return CsvFolder(_to_downloads(combined_df, folder, ROWS_BEFORE), hidden_df)


def write_named_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``content`` to ``folder/area/filename``, overwriting any existing file.

    Rows with ``replace_only`` set are written only if the target file already exists. Returns the
    input rows without the content column after all writes complete.
    """
    make_folder(files_df.sparkSession, f"{folder}/{_STAGING_DIR}")
    uri = to_arrow_uri(files_df.sparkSession, folder)
    output_schema = files_df.drop(C.CONTENT).schema
    required_columns = [AREA, C.FILENAME, C.CONTENT, REPLACE_ONLY]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        staging_path = f"{root}/{_STAGING_DIR}/{uuid.uuid4().hex}"
        for batch in batches:
            columns = batch.select(required_columns).columns
            for area, filename, content, replace_only in zip(*columns, strict=True):
                target_path = (
                    f"{root}/{area.as_py()}/{_encode_filename(filename.as_py())}"
                )
                if (
                    replace_only.as_py()
                    and not filesystem.get_file_info(target_path).is_file
                ):
                    continue
                with filesystem.open_output_stream(
                    staging_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                filesystem.create_dir(posixpath.dirname(target_path))
                filesystem.move(staging_path, target_path)
            yield batch.select(output_schema.names)

    ship_package(files_df.sparkSession)
    return materialize(files_df.mapInArrow(write_partition, output_schema))


def _scan(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    return spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )


def _read_file_splits(files_df: DataFrame, folder: str, piece_bytes: int) -> DataFrame:
    filename = _relative_path(files_df.sparkSession, folder).alias(C.FILENAME)
    metadata_df = files_df.select(
        "path", _MODIFICATION_TIME, filename, col("length").alias("size")
    )
    return read_csv_splits(metadata_df, folder, piece_bytes).select(
        "path",
        _MODIFICATION_TIME,
        ROWS_BEFORE,
        col(C.CONTENT).cast("binary").alias("content"),
    )


def _to_downloads(files_df: DataFrame, folder: str, *extra_columns: str) -> DataFrame:
    filename = _relative_path(files_df.sparkSession, folder)
    if exists(files_df.sparkSession, f"{folder}/{_ENCODED_NAMES_MARKER}"):
        filename = _decode_filename(filename)
    return files_df.select(
        xxhash64(filename).alias(C.DOWNLOAD_ID),
        filename.alias(C.FILENAME),
        col(_MODIFICATION_TIME).alias(C.FETCHED_AT),
        col("content").cast("string").alias(C.CONTENT),
        *extra_columns,
    )


def _relative_path(spark: SparkSession, folder: str) -> Column:
    return substr("path", lit(len(qualify_path(spark, folder)) + 2))


def _encode_filename(filename: str) -> str:
    """Encode a filename as a relative path that cannot escape its folder or be ignored by Spark."""
    segments = _UNSAFE_CHARS_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", filename
    ).split("/")
    return "/".join(
        (
            segment
            if len(segment.encode()) <= _MAX_SEGMENT_BYTES
            else _SEGMENT_SEPARATOR.join(
                re.findall(f"(?:%..|.){{1,{_SEGMENT_CHARS}}}", segment)
            )
        )
        for segment in segments
    )


def _decode_filename(path: Column) -> Column:
    encoded_filename = replace(
        replace(path, lit(_SEGMENT_SEPARATOR)), lit("+"), lit("%2B")
    )
    return coalesce(try_url_decode(encoded_filename), path)
