"""Row-numbered CSV exports: one directory per export, written and read by Spark's CSV source.

Each export is a ``slice_name=NAME/`` partition. It holds one file or, if too large for one task,
several whose names sort in row order. Every file starts with ``row_number`` and the portal's headers.
"""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from lotledger import columns as C
from lotledger.filesystem import list_matching_names, move
from lotledger.functions.delimited import SEPARATOR
from lotledger.schema import LONG, PORTAL_HEADERS, TEXT, TEXT_COLUMNS, build_schema

_CSV_OPTIONS = {
    "sep": SEPARATOR,
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_FILE_COLUMNS = {C.ROW_NUMBER: LONG, **dict.fromkeys(PORTAL_HEADERS.values(), TEXT)}
PARTITION_PREFIX = f"{C.SLICE}="
_SUPERSEDED_DIR = "_superseded"


def write_exports(numbered_rows: DataFrame, folder: str) -> None:
    """Write one export per ``slice_name``, overwriting only the matching partitions."""
    (
        numbered_rows.select(C.ROW_NUMBER, *TEXT_COLUMNS, C.SLICE)
        .toDF(*_FILE_COLUMNS, C.SLICE)
        .sortWithinPartitions(C.SLICE, C.ROW_NUMBER)
        .write.mode("overwrite")
        .partitionBy(C.SLICE)
        .options(**_CSV_OPTIONS, emptyValue="", partitionOverwriteMode="dynamic")
        .csv(folder)
    )


def write_empty_export(spark: SparkSession, folder: str, name: str) -> None:
    """Write a header-only export, overwriting any existing export with that name."""
    empty_df = spark.createDataFrame([], build_schema(_FILE_COLUMNS)).limit(0)
    empty_df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(
        f"{folder}/{PARTITION_PREFIX}{name}"
    )


def archive_superseded_exports(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> None:
    """Move obsolete exports to ``_superseded``, which readers ignore."""
    archive_dir = f"{folder}/{_SUPERSEDED_DIR}/{uuid.uuid4().hex}"
    for name in names:
        move(spark, f"{folder}/{PARTITION_PREFIX}{name}", f"{archive_dir}/{name}")


def list_export_names(spark: SparkSession, folder: str) -> set[str]:
    """Return the names of the exports in a directory."""
    partition_dirs = list_matching_names(spark, folder, f"{PARTITION_PREFIX}*")
    return {name.removeprefix(PARTITION_PREFIX) for name in partition_dirs}


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory's exports as ``slice_name``, ``row_number`` and the 18 text columns."""
    schema = build_schema({**_FILE_COLUMNS, C.SLICE: TEXT})
    if list_export_names(spark, folder):
        reader = spark.read.schema(schema).options(
            **_CSV_OPTIONS, multiLine=True, enforceSchema=False
        )
        df = reader.option("basePath", folder).csv(f"{folder}/{PARTITION_PREFIX}*")
    else:
        df = spark.createDataFrame([], schema).limit(0)
    return df.toDF(C.ROW_NUMBER, *TEXT_COLUMNS, C.SLICE).select(
        C.SLICE, C.ROW_NUMBER, *TEXT_COLUMNS
    )


def exports_to_raw_rows(exports: DataFrame) -> DataFrame:
    """Convert exports to raw rows, using ``NAME.csv`` as each export's filename."""
    filename = concat(C.SLICE, lit(".csv")).alias(C.FILENAME)
    return exports.select(filename, C.ROW_NUMBER, *TEXT_COLUMNS)
