"""Parse downloaded CSV files, stored one file per row, into raw rows.

Each file is mapped to the portal's columns by its own header, so files may have a different column
order or extra columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    desc,
    element_at,
    explode,
    expr,
    get,
    lit,
    split,
    transform,
    try_element_at,
)

from lotledger import columns as C
from lotledger.functions.delimited import SEPARATOR, split_fields, split_records
from lotledger.operators.joins import null_safe_join
from lotledger.operators.ranking import RANK, top_k
from lotledger.parallel import estimate_input_bytes, over_all_cores
from lotledger.schema import PORTAL_HEADERS, RAW_ROWS, TEXT_COLUMNS
from lotledger.scratch import materialize

RECORDS = "records"
HEADER = "header"
DATA_ROWS = "data_rows"
MISSING_HEADERS = "missing_headers"
FIRST_ROW = "first_row"
# For files read as splits, each with the header: the number of data rows in the preceding splits.
ROWS_BEFORE = "rows_before"

_RECORDS_PER_CHUNK = 2000
_SMALL_INPUT_BYTES = 16 * 2**20


def newest_downloads(
    downloads: DataFrame, few_bytes: int = _SMALL_INPUT_BYTES
) -> DataFrame:
    """Return the latest download for each filename, breaking ties by highest id.

    Duplicates are detected from the filenames alone. Only their contents are shuffled, unless there
    are too many duplicate names to broadcast. An input smaller than ``few_bytes`` would be read by
    only one or two tasks, so in that case all files are repartitioned across the cores.
    """

    def keep_latest(df: DataFrame) -> DataFrame:
        newest_first = [desc(C.FETCHED_AT), desc(C.DOWNLOAD_ID)]
        return top_k(df, newest_first, 1, by=[C.FILENAME]).drop(RANK)

    if 0 < estimate_input_bytes(downloads) < few_bytes:
        return keep_latest(over_all_cores(downloads, C.FILENAME))
    counts = downloads.groupBy(C.FILENAME).count()
    duplicate_names = materialize(counts.filter("count > 1").select(C.FILENAME))
    unique, duplicates = (
        null_safe_join(downloads, duplicate_names, [C.FILENAME], how)
        for how in ("anti", "semi")
    )
    return unique.unionByName(keep_latest(duplicates))


def parse_downloads(downloads: DataFrame) -> DataFrame:
    """Replace ``content`` with the columns parsed from it.

    Adds ``records`` (header first), the ``header`` fields, the required portal headers that are
    absent (``missing_headers``) and the number of ``data_rows``.
    """
    # The generator keeps downstream filters from each re-evaluating the split after pushdown.
    records = explode(array(split_records(col(C.CONTENT))))
    header = coalesce(split_fields(get(RECORDS, 0)), array())
    return (
        downloads.withColumn(RECORDS, records)
        .drop(C.CONTENT)
        .withColumns(
            {HEADER: header, DATA_ROWS: expr(f"greatest(size({RECORDS}) - 1, 0L)")}
        )
        .withColumn(MISSING_HEADERS, array_except(required_headers(), HEADER))
    )


def required_headers() -> Column:
    """Return the 18 headers that every export must have, as an array column."""
    return split(lit(SEPARATOR.join(PORTAL_HEADERS.values())), SEPARATOR)


def materialize_chunks(parsed_downloads: DataFrame) -> DataFrame:
    """Materialize parsed downloads as chunks of data records, so each file is split only once.

    Every file has a ``chunk`` whose ``first_row`` is 1. It is empty if the file has no data rows.
    """
    chunks_expr = f"""transform(
        sequence(1, greatest(size({RECORDS}) - 1, 1), {_RECORDS_PER_CHUNK}),
        first_row -> struct(first_row, slice({RECORDS}, first_row + 1, {_RECORDS_PER_CHUNK}))
    )"""
    chunks = parsed_downloads.selectExpr(
        "*", f"inline({chunks_expr}) AS ({FIRST_ROW}, chunk)"
    )
    if ROWS_BEFORE in chunks.columns:
        chunks = chunks.withColumn(FIRST_ROW, col(FIRST_ROW) + col(ROWS_BEFORE))
    return materialize(chunks.drop(RECORDS))


def explode_records(chunks: DataFrame) -> DataFrame:
    """Return one row per data record, with its ``row_number``, ``fields`` and file-level columns.

    A file without data records produces one row with null fields. Chunks after a file's first are
    repartitioned across all cores before parsing.
    """
    is_first_chunk = col(FIRST_ROW) == 1
    return (
        chunks.filter(is_first_chunk)
        .union(over_all_cores(chunks.filter(~is_first_chunk), C.FILENAME, FIRST_ROW))
        .selectExpr("*", "posexplode_outer(chunk) AS (index, record)")
        .withColumn(C.ROW_NUMBER, expr(f"bigint({FIRST_ROW} + index)"))
        .withColumn("fields", split_fields(col("record")))
        .drop(FIRST_ROW, "chunk", "index", "record")
    )


def extract_raw_rows(downloads: DataFrame) -> DataFrame:
    """Return one row per data record from the downloads that have all required headers."""
    return extract_raw_rows_from_chunks(materialize_chunks(parse_downloads(downloads)))


def extract_raw_rows_from_chunks(
    chunks: DataFrame, numbered: bool = False
) -> DataFrame:
    """Extract raw rows from the output of ``materialize_chunks``.

    All 18 columns are typed as strings. Empty fields and missing trailing fields become null.
    With ``numbered``, files must have a ``row_number`` column, whose values are preserved.
    """
    expected_headers = (
        array_append(required_headers(), C.ROW_NUMBER)
        if numbered
        else required_headers()
    )
    positions = transform(
        expected_headers, lambda name: array_position(HEADER, name).cast("int")
    )
    valid_chunks = chunks.filter(~array_contains(positions, 0) & (col(DATA_ROWS) > 0))
    records = explode_records(
        valid_chunks.select(C.FILENAME, FIRST_ROW, "chunk", positions.alias("places"))
    )
    if numbered:
        row_number = try_element_at("fields", element_at("places", -1))
        records = records.withColumn(C.ROW_NUMBER, row_number.try_cast("long"))
    text_exprs = (
        f"nullif(try_element_at(fields, places[{index}]), '') AS {name}"
        for index, name in enumerate(TEXT_COLUMNS)
    )
    return records.selectExpr(*C.ROW_KEY, *text_exprs).to(RAW_ROWS)
