"""Validate downloaded CSV files and write the valid ones, with row numbers, to a landing folder."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    col,
    concat,
    concat_ws,
    expr,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from lotledger import columns as C
from lotledger.functions.delimited import BYTE_ORDER_MARK, LINE_END, SEPARATOR
from lotledger.schema import PORTAL_HEADERS, ROW_CAP
from lotledger.sources.downloads import (
    DATA_ROWS,
    HEADER,
    MISSING_HEADERS,
    RECORDS,
    explode_records,
    newest_downloads,
    parse_downloads,
    required_headers,
    materialize_chunks,
)
from lotledger.sources.named_files import (
    AREA,
    REPLACE_ONLY,
    create_encoded_folder,
    read_named_files,
    write_named_files,
)

LANDED = "landed"
QUARANTINE_DIR = "set_aside"
STATUS = "status"


def download_status(row_cap: int = ROW_CAP) -> Column:
    """Return a parsed download's status: ``bad_header``, or otherwise its size class."""
    has_bad_header = (size(RECORDS) > 0) & (size(MISSING_HEADERS) > 0)
    return when(has_bad_header, "bad_header").otherwise(classify_file_size(row_cap))


def classify_file_size(row_cap: int = ROW_CAP) -> Column:
    """Classify a file as ``empty``, ``ok`` or ``over_cap`` (possibly truncated by the portal)."""
    num_rows = col(DATA_ROWS)
    return (
        when(num_rows == 0, "empty")
        .when(num_rows >= row_cap, "over_cap")
        .otherwise("ok")
    )


def audit_downloads(downloads: DataFrame, row_cap: int = ROW_CAP) -> DataFrame:
    """Report size, header drift and ragged rows for every download, including superseded ones."""
    extra_headers = F.filter(
        HEADER, lambda field: ~array_contains(required_headers(), field)
    )
    metrics = {
        DATA_ROWS: col(DATA_ROWS),
        "size_class": classify_file_size(row_cap),
        MISSING_HEADERS: size(MISSING_HEADERS).cast("long"),
        "extra_headers": size(extra_headers).cast("long"),
    }
    file_columns = [C.DOWNLOAD_ID, C.FILENAME, *metrics]
    parsed = parse_downloads(downloads.dropDuplicates([C.DOWNLOAD_ID, C.FILENAME]))
    header_width = size(HEADER).alias("width")
    with_metrics = parsed.withColumns(metrics).select(
        *file_columns, RECORDS, header_width
    )
    return (
        explode_records(materialize_chunks(with_metrics))
        .groupBy(*file_columns)
        .agg(
            expr("count_if(array_size(fields) < width) AS short_rows"),
            expr("count_if(array_size(fields) > width) AS long_rows"),
        )
    )


def land_downloads(
    downloads: DataFrame, output_dir: str, row_cap: int = ROW_CAP
) -> DataFrame:
    """Write each file's latest download to ``output_dir/landed``, with a leading ``row_number``.

    Files with a bad header are quarantined unchanged in ``output_dir/set_aside``. If a quarantined
    or empty file was landed before, the landed version is truncated to its header. Returns each
    file's status and its ``landed_rows``, counted from the landing folder after the write.
    """
    spark = downloads.sparkSession
    landing_dir = f"{output_dir}/{LANDED}"
    report_columns = [C.FILENAME, C.DOWNLOAD_ID, DATA_ROWS, STATUS]
    files = (
        parse_downloads(
            newest_downloads(downloads).withColumn("original", col(C.CONTENT))
        )
        .withColumn(STATUS, download_status(row_cap))
        .select(*report_columns, inline(_files_to_write()))
    )
    create_encoded_folder(spark, landing_dir)
    processed = write_named_files(files, output_dir).filter(col(AREA) == LANDED)

    landed = parse_downloads(read_named_files(spark, landing_dir))
    landed_counts = landed.select(C.FILENAME, col(DATA_ROWS).alias("landed_rows"))
    return (
        processed.select(*report_columns)
        .join(landed_counts, C.FILENAME, "left")
        .fillna({"landed_rows": 0})
    )


def _files_to_write() -> Column:
    """Build a parsed download's outputs: the landed file, plus the original if its header is bad."""

    def file_struct(area: str, content: Column, replace_only: Column) -> Column:
        return struct(
            lit(area).alias(AREA),
            content.alias(C.CONTENT),
            replace_only.alias(REPLACE_ONLY),
        )

    is_accepted = col(STATUS).isin("ok", "over_cap")
    header_only = lit([SEPARATOR.join(PORTAL_HEADERS.values())])
    records = when(is_accepted, col(RECORDS)).otherwise(header_only)
    is_numbered = is_accepted & array_contains(HEADER, C.ROW_NUMBER)
    landed = file_struct(
        LANDED, _prepend_row_numbers(records, is_numbered), ~is_accepted
    )
    landed_and_quarantined = array(
        landed, file_struct(QUARANTINE_DIR, col("original"), lit(False))
    )
    return when(col(STATUS) == "bad_header", landed_and_quarantined).otherwise(
        array(landed)
    )


def _prepend_row_numbers(records: Column, is_numbered: Column) -> Column:
    """Join the records verbatim into file content, prepending row numbers unless already present."""

    def format_line(record: Column, index: Column) -> Column:
        row_number = when(index == 0, C.ROW_NUMBER).otherwise(index.cast("string"))
        numbered = concat_ws(SEPARATOR, when(~is_numbered, row_number), record)
        return concat(numbered, lit(LINE_END))

    return concat(lit(BYTE_ORDER_MARK), array_join(transform(records, format_line), ""))
