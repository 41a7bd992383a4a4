"""Export the raw table as plain, row-numbered CSV files for other tools, and read them back.

Files are UTF-8 with a byte order mark, ``;`` delimiters, CRLF line endings and minimal quoting.
The header is ``row_number`` followed by the portal's 18 headers.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    exists,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    octet_length,
    size,
    split,
    transform,
    when,
)

from lotledger import columns as C
from lotledger.functions.aggregates import row_count
from lotledger.functions.delimited import (
    BYTE_ORDER_MARK,
    LINE_END,
    SEPARATOR,
    format_record,
)
from lotledger.plans.landing import STATUS
from lotledger.plans.transform import PIECE_BYTES
from lotledger.schema import PORTAL_HEADERS, RAW_ROWS, TEXT_COLUMNS, require_columns
from lotledger.scratch import materialize
from lotledger.sources import pieces, plain_files
from lotledger.sources.downloads import (
    DATA_ROWS,
    HEADER,
    MISSING_HEADERS,
    ROWS_BEFORE,
    parse_downloads,
    extract_raw_rows_from_chunks,
    materialize_chunks,
)

log = logging.getLogger(__name__)

_HEADER_LINE = (
    BYTE_ORDER_MARK
    + SEPARATOR.join([C.ROW_NUMBER, *PORTAL_HEADERS.values()])
    + LINE_END
)
# The longest path segment that common file systems accept.
_MAX_PATH_SEGMENT_BYTES = 255


@dataclass(frozen=True)
class ScannedFolder:
    """The raw ``rows`` of a folder, and all its CSV ``files`` with ``status`` and ``data_rows``."""

    rows: DataFrame
    files: DataFrame


def write_mirror(raw: DataFrame, folder: str) -> DataFrame:
    """Write one file per ``filename`` at exactly that path, overwriting any existing file.

    Returns each filename with its ``data_rows`` and ``status``: ``written``, or the reason it was
    skipped. The reasons are ``not_csv``, ``unsafe_path`` (an empty, ``.`` or ``..`` segment),
    ``illegal_name`` (rejected by file systems) and ``below_a_file`` (a parent directory collides
    with another filename).
    """
    require_columns(raw, RAW_ROWS.names)
    invalid_files = materialize(_find_invalid_filenames(raw))
    if count := invalid_files.count():
        log.warning(
            "%d names are no paths of CSV files in %s, and are left out", count, folder
        )
        raw = raw.join(invalid_files, C.FILENAME, "anti")
    lines = raw.select(
        *C.ROW_KEY, format_record(C.ROW_NUMBER, *TEXT_COLUMNS).alias("line")
    )
    written = plain_files.write_lines(lines, _HEADER_LINE, folder)
    return written.withColumn(STATUS, lit("written")).unionByName(invalid_files)


def scan_mirror(
    spark: SparkSession, folder: str, piece_bytes: int = PIECE_BYTES
) -> ScannedFolder:
    """Recursively read every CSV file in a folder of row-numbered exports, including hidden files.

    Columns are resolved by each file's header, and empty fields become null. ``row_number`` is read
    from the file, and is null if not numeric. A file's status is ``loaded``, ``empty``, or, if it
    is skipped for a missing column, ``bad_header`` or ``unnumbered``.
    """
    csv_files = plain_files.list_files(spark, folder).filter(
        lower(C.FILENAME).endswith(".csv")
    )
    chunks = materialize_chunks(
        parse_downloads(pieces.read_csv_splits(csv_files, folder, piece_bytes))
    )
    status = (
        when(col(DATA_ROWS) == 0, "empty")
        .when(size(MISSING_HEADERS) > 0, "bad_header")
        .when(~array_contains(HEADER, C.ROW_NUMBER), "unnumbered")
        .otherwise("loaded")
    )
    num_rows = F.max(col(ROWS_BEFORE) + col(DATA_ROWS)).alias(DATA_ROWS)
    files = chunks.groupBy(C.FILENAME, status.alias(STATUS)).agg(num_rows)
    if count := files.filter(~col(STATUS).isin("loaded", "empty")).count():
        log.warning(
            "%d CSV files in %s lack a column and are not loaded", count, folder
        )
    return ScannedFolder(extract_raw_rows_from_chunks(chunks, numbered=True), files)


def _find_invalid_filenames(raw: DataFrame) -> DataFrame:
    files = (
        raw.groupBy(C.FILENAME)
        .agg(row_count(DATA_ROWS))
        .withColumn(STATUS, _filename_error())
    )
    valid_files = files.filter(isnull(STATUS))
    segments = split(C.FILENAME, "/")
    parent_paths = transform(
        segments, lambda _, depth: array_join(F.slice(segments, 1, depth), "/")
    )
    path_conflicts = (
        valid_files.withColumn("above", explode(parent_paths))
        .filter(col("above").endswith(".csv"))
        .join(valid_files.select(col(C.FILENAME).alias("above")), "above", "semi")
        .select(C.FILENAME, DATA_ROWS, lit("below_a_file").alias(STATUS))
        .distinct()
    )
    return files.filter(isnotnull(STATUS)).unionByName(path_conflicts)


def _filename_error() -> Column:
    filename = col(C.FILENAME)
    segments = split(C.FILENAME, "/")
    too_long = exists(
        segments, lambda segment: octet_length(segment) > _MAX_PATH_SEGMENT_BYTES
    )
    return (
        when(~filename.endswith(".csv"), "not_csv")
        .when(
            exists(segments, lambda segment: segment.isin("", ".", "..")), "unsafe_path"
        )
        .when(too_long | filename.contains("\0"), "illegal_name")
    )
