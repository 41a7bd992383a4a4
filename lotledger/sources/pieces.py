"""Split CSV files of any size at record boundaries, in parallel.

A large file is divided into byte ranges, each owning the lines that start in it. A task cannot know
whether its first line continues a quoted field, so it summarizes its range for both quote states.
A window over these summaries resolves the actual state, and from it each split's start and end.
"""

import io
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    last,
    lead,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import StructType

from lotledger import columns as C
from lotledger.filesystem import to_arrow_uri
from lotledger.functions.delimited import BYTE_ORDER_MARK, find_record_starts
from lotledger.scratch import materialize
from lotledger.shipping import ship_package
from lotledger.sources.downloads import ROWS_BEFORE

_BYTES_PER_TASK = 128 * 2**20
# Regardless of header length, a range is at least the split size divided by this value.
_MIN_SPLIT_DIVISOR = 8
_BOM_BYTES = BYTE_ORDER_MARK.encode()
_QUOTE_STATES = ("if_plain", "if_quoted")
_RANGE_SUMMARY_TYPE = pa.struct(
    {"first": pa.int64(), "records": pa.int64(), "ends_quoted": pa.bool_()}
)


def read_csv_splits(files: DataFrame, folder: str, split_bytes: int) -> DataFrame:
    """Read CSV files, listed by ``filename`` and ``size``, as splits of about ``split_bytes``.

    Each split is a row whose ``content`` is the header plus complete records; ``rows_before`` counts
    the preceding data rows. Every file has at least one split, and extra columns are passed through.
    """
    spark = files.sparkSession
    uri = to_arrow_uri(spark, folder)
    passthrough_cols = [*files.drop("size").columns, ROWS_BEFORE]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, split, file in _iter_rows_with_files(batches, uri):
            header = file.read(split["header_bytes"]) if split["start"] else b""
            file.seek(split["start"])
            content = pa.array([header + file.read(split["end"] - split["start"])])
            yield row.select(passthrough_cols).append_column(C.CONTENT, content)

    ship_package(spark)
    total_bytes, max_file_bytes = (
        value or 0 for value in files.agg(F.sum("size"), F.max("size")).first()
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_TASK
    )
    splits = files.filter(col("size") <= split_bytes).selectExpr(
        "*", "0L AS header_bytes", "0L AS start", "size AS end", f"0L AS {ROWS_BEFORE}"
    )
    if max_file_bytes > split_bytes:
        large_files = files.filter(col("size") > split_bytes).repartition(
            num_partitions
        )
        ranges = _ranges(large_files, uri, split_bytes).repartition(num_partitions)
        summaries = materialize(_summarize_ranges(ranges, uri))
        splits = splits.unionByName(_align_to_record_boundaries(summaries))
    output_schema = StructType([*splits.select(*passthrough_cols).schema]).add(
        C.CONTENT, "binary"
    )
    contents = splits.repartition(num_partitions).mapInArrow(
        read_partition, output_schema
    )
    return contents.withColumn(C.CONTENT, col(C.CONTENT).cast("string"))


def _ranges(files: DataFrame, uri: str, split_bytes: int) -> DataFrame:
    """Compute each byte range's ``start`` and ``end``, reserving ``header_bytes`` in every split."""

    def add_header_length(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row, _, file in _iter_rows_with_files(batches, uri):
            yield row.append_column(
                "header_bytes", pa.array([_get_header_length(file)], pa.int64())
            )

    range_bytes = greatest(
        split_bytes - col("header_bytes"), lit(split_bytes // _MIN_SPLIT_DIVISOR + 1)
    )
    return (
        files.mapInArrow(
            add_header_length, StructType([*files.schema]).add("header_bytes", "long")
        )
        .withColumn("start", explode(sequence(lit(0), col("size") - 1, range_bytes)))
        .withColumn("end", col("start") + range_bytes)
    )


def _summarize_ranges(ranges: DataFrame, uri: str) -> DataFrame:
    """Compute each range's record count, first record offset and end state, for both quote states."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row, byte_range, file in _iter_rows_with_files(batches, uri):
            offset, lines = _read_lines_in_range(
                file, byte_range["start"], byte_range["end"]
            )
            for state, starts_quoted in zip(_QUOTE_STATES, (False, True), strict=True):
                record_starts, ends_quoted = find_record_starts(lines, starts_quoted)
                summary = (
                    offset + record_starts[0] if record_starts else None,
                    len(record_starts),
                    ends_quoted,
                )
                row = row.append_column(state, pa.array([summary], _RANGE_SUMMARY_TYPE))
            yield row

    output_schema = StructType([*ranges.schema])
    for state in _QUOTE_STATES:
        output_schema.add(
            state, StructType.fromDDL("first long, records long, ends_quoted boolean")
        )
    return ranges.mapInArrow(summarize_partition, output_schema)


def _align_to_record_boundaries(summaries: DataFrame) -> DataFrame:
    """Compute each split's ``start``, ``end`` and ``rows_before``. Only a whole file may lack data rows."""
    file_window = Window.partitionBy(
        *summaries.drop("start", "end", *_QUOTE_STATES).columns
    ).orderBy("start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    ranges = _with_quote_state(summaries, preceding_window)
    ranges = ranges.withColumn("actual", expr("if(quoted, if_quoted, if_plain)"))
    rows_before = greatest(F.sum("actual.records").over(preceding_window) - 1, lit(0))
    return (
        ranges.withColumn(ROWS_BEFORE, rows_before)
        .filter(f"start = 0 OR actual.records > 0 AND {ROWS_BEFORE} > 0")
        .withColumn("start", expr("if(start = 0, 0, actual.first)"))
        .withColumn("end", coalesce(lead("start").over(file_window), "size"))
        .drop("quoted", "actual", *_QUOTE_STATES)
    )


def _with_quote_state(summaries: DataFrame, preceding_window: WindowSpec) -> DataFrame:
    """Add a ``quoted`` column indicating whether each range starts inside a quoted field.

    A range preserves the quote state, toggles it or resets it to a fixed value, so the state
    follows from the last reset and the number of toggles since then.
    """
    ends_quoted_if_plain, ends_quoted_if_quoted = (
        col(f"{state}.ends_quoted") for state in _QUOTE_STATES
    )
    reset_offset = when(
        ends_quoted_if_plain == ends_quoted_if_quoted,
        ends_quoted_if_plain.cast("int") - col("flips"),
    )
    last_reset_offset = coalesce(
        last(reset_offset, ignorenulls=True).over(preceding_window), lit(0)
    )
    return (
        summaries.withColumn(
            "flips",
            count_if(ends_quoted_if_plain & ~ends_quoted_if_quoted).over(
                preceding_window
            ),
        )
        .withColumn("quoted", (last_reset_offset + col("flips")) % 2 == 1)
        .drop("flips")
    )


def _read_lines_in_range(
    file: io.BufferedReader, start: int, end: int
) -> tuple[int, bytes]:
    """Return the offset and bytes of the complete lines that start in a byte range."""
    if start:
        file.seek(start - 1)
        file.readline(end - start + 1)
        if file.tell() >= end:
            return end, b""
    elif file.read(len(_BOM_BYTES)) != _BOM_BYTES:
        file.seek(0)
    offset = file.tell()
    lines = file.read(max(end - offset, 0))
    return offset, lines if lines.endswith(b"\n") else lines + file.readline()


def _get_header_length(file: io.BufferedReader) -> int:
    """Return the byte length through the end of the first record. The file must be at offset 0."""
    length = 0
    in_quotes = False
    header_started = False
    for line in file:
        record_starts, in_quotes = find_record_starts(
            line if length else line.removeprefix(_BOM_BYTES), in_quotes
        )
        length += len(line)
        header_started = header_started or bool(record_starts)
        if header_started and not in_quotes:
            break
    return length


def _iter_rows_with_files(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[tuple[pa.RecordBatch, dict, io.BufferedReader]]:
    """Yield each row as a single-row batch and as a dict, along with its open file."""
    filesystem, root = fs.FileSystem.from_uri(uri)
    for batch in batches:
        for index, values in enumerate(batch.to_pylist()):
            with filesystem.open_input_file(f"{root}/{values[C.FILENAME]}") as file:
                yield batch.slice(index, 1), values, io.BufferedReader(file)
