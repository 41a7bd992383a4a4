"""Builders for small test tables. All names, ids and amounts are synthetic."""

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotledger import columns as C
from lotledger import schema

HEADERS = list(schema.PORTAL_HEADERS.values())


def make_arrow_table(
    rows: Iterable[Mapping | Sequence], table_schema: StructType
) -> pa.Table:
    records = [
        r if isinstance(r, Mapping) else dict(zip(table_schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table_schema))


def make_df(
    spark: SparkSession,
    rows: Iterable[Mapping | Sequence],
    table_schema: StructType | str,
) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries. Columns missing from a dictionary are null."""
    table_schema = (
        StructType.fromDDL(table_schema)
        if isinstance(table_schema, str)
        else table_schema
    )
    return spark.createDataFrame(make_arrow_table(rows, table_schema), table_schema)


def write_parquet(
    path: Path, rows: Iterable[Mapping], table_schema: StructType
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, table_schema), path)


def make_contract(
    title: str | None = "Papel", amount: str | None = "10,00", **more: str | None
) -> dict:
    """Build the text fields of a raw row that produces a lot."""
    return {
        C.TITLE: title,
        C.DATE: "5 de marzo del 2023",
        C.AWARD: amount,
        C.TAX_ID: "B1",
        **more,
    }


def make_file_rows(
    filename: str, records: Iterable[Mapping], **more: object
) -> list[dict]:
    """Build the raw rows of one file, numbered from 1."""
    numbered_records = enumerate(records, start=1)
    return [
        {C.FILENAME: filename, C.ROW_NUMBER: n, **record, **more}
        for n, record in numbered_records
    ]


def lot(tax_id: str | None = "B1", amount: float = 10, **more: object) -> dict:
    return {
        C.CONTRACT_ID: "id",
        C.CONTRACT_TYPE: "Obras",
        C.PUBLICATION_TYPE: schema.MINOR_CONTRACTS,
        C.DATE: date(2023, 3, 5),
        C.TAX_ID: tax_id,
        C.TOTAL: euros(amount),
        C.AWARD: euros(amount),
        **more,
    }


def make_lots_df(spark: SparkSession, lots: Iterable[Mapping]) -> DataFrame:
    """Create a fact table of lots with sequential lot numbers."""
    numbered_lots = ({C.LOT: n, **row} for n, row in enumerate(lots, start=1))
    return make_df(spark, numbered_lots, schema.AWARDED_LOTS)


def euros(amount: float) -> Decimal:
    return Decimal(f"{amount:.2f}")


def make_csv_text(
    records: Iterable[Mapping], headers: Sequence[str] = HEADERS, **dialect: object
) -> str:
    """Serialize records in the portal's CSV export format, without the byte order mark."""
    header_to_column = {header: name for name, header in schema.PORTAL_HEADERS.items()}
    buffer = io.StringIO()
    writer = csv.writer(buffer, delimiter=";", **dialect)
    writer.writerow(headers)
    writer.writerows(
        [record.get(header_to_column.get(header)) for header in headers]
        for record in records
    )
    return buffer.getvalue()


def parse_csv_records(text: str) -> list[list[str]]:
    lines = io.StringIO(text.removeprefix("\ufeff"), newline="")
    return [record for record in csv.reader(lines, delimiter=";") if record]


def make_download(download_id: int, filename: str, content: str, hour: int = 0) -> dict:
    fetched_at = datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hour)
    return {
        C.DOWNLOAD_ID: download_id,
        C.FILENAME: filename,
        C.FETCHED_AT: fetched_at,
        C.CONTENT: content,
    }
