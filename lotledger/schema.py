"""Portal export format and table schemas."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lotledger import columns as C

# The portal truncates exports at this many rows, so a file that reaches the cap may be incomplete.
ROW_CAP = 50_000

# Maps the 18 text columns of an export to their portal headers.
PORTAL_HEADERS = {
    C.PUBLICATION_TYPE: "Tipo de Publicación",
    C.STATE: "Estado",
    C.AUTHORITY_PATH: "Entidad Adjudicadora",
    C.CASE_NUMBER: "Nº Expediente",
    C.REF_NUMBER: "Referencia",
    C.TITLE: "Título del contrato",
    C.CONTRACT_TYPE: "Tipo de contrato",
    C.PROCEDURE: "Procedimiento de adjudicación",
    C.BUDGET: "Presupuesto de licitación",
    C.BIDS: "Nº de ofertas",
    C.OUTCOME: "Resultado",
    C.TAX_ID: "NIF del adjudicatario",
    C.AWARDEE: "Adjudicatario",
    C.DATE: "Fecha del contrato",
    C.AWARD: "Importe de adjudicación",
    C.MODIFICATIONS: "Importe de las modificaciones",
    C.EXTENSIONS: "Importe de las prórrogas",
    C.SETTLEMENT: "Importe de la liquidación",
}
TEXT_COLUMNS = tuple(PORTAL_HEADERS)

# Category values that jobs handle as special cases.
UNKNOWN_TYPE = "Desconocido"
MINOR_CONTRACTS = "Contratos menores"

# Use decimals for money so that sums are exact to the cent regardless of partition order.
MONEY = DecimalType(18, 2)

TEXT = StringType()
LONG = LongType()


def build_schema(column_types: dict[str, DataType]) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_TEXT_FIELDS = dict.fromkeys(TEXT_COLUMNS, TEXT)

PORTAL_RECORDS = build_schema(
    {C.RECORD_ID: LONG, C.PUBLISHED: DateType(), **_TEXT_FIELDS}
)
DOWNLOADS = build_schema(
    {
        C.DOWNLOAD_ID: LONG,
        C.FILENAME: TEXT,
        C.FETCHED_AT: TimestampType(),
        C.CONTENT: TEXT,
    }
)
RAW_ROWS = build_schema({C.FILENAME: TEXT, C.ROW_NUMBER: LONG, **_TEXT_FIELDS})
RELOADED_ROWS = build_schema(
    {C.FILENAME: TEXT, C.ROW_NUMBER: LONG, C.RELOAD_ID: LONG, **_TEXT_FIELDS}
)
LOTS = build_schema(
    {
        C.PUBLICATION_TYPE: TEXT,
        C.STATE: TEXT,
        C.ROOT_AUTHORITY: TEXT,
        C.AUTHORITY: TEXT,
        C.CASE_NUMBER: TEXT,
        C.REF_NUMBER: TEXT,
        C.TITLE: TEXT,
        C.PROCEDURE: TEXT,
        C.BUDGET: MONEY,
        C.BIDS: LONG,
        C.OUTCOME: TEXT,
        C.DATE: DateType(),
        C.TAX_ID: TEXT,
        C.AWARDEE: TEXT,
        C.AWARD: MONEY,
        C.MODIFICATIONS: MONEY,
        C.EXTENSIONS: MONEY,
        C.SETTLEMENT: MONEY,
        C.TOTAL: MONEY,
        C.LOT: LONG,
        C.NORMALIZED_TYPE: TEXT,
        C.CONTRACT_TYPE: TEXT,
        C.CONTRACT_ID: TEXT,
    }
)
# Fact table columns required by marts and reports: all except the duplicate contract type column.
AWARDED_LOTS = StructType([field for field in LOTS if field.name != C.NORMALIZED_TYPE])
SEARCHES = build_schema({"search_id": LONG, "term": TEXT})
SELECTIONS = build_schema(
    {
        "selection_id": LONG,
        "nif": TEXT,
        "contract_years": ArrayType(LONG),
        "contract_types": ArrayType(TEXT),
        "publication_types": ArrayType(TEXT),
    }
)


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing from ``df``."""
    actual_columns = set(df.columns)
    missing = [name for name in required_columns if name not in actual_columns]
    if missing:
        raise ValueError(f"the input lacks these columns: {', '.join(missing)}")
