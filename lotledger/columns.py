"""Column name constants shared across jobs. Stored names are in Spanish to match the portal."""

FILENAME = "filename"
ROW_NUMBER = "row_number"
RELOAD_ID = "reload_id"

RECORD_ID = "record_id"
PUBLISHED = "createddate"
SLICE = "slice_name"

DOWNLOAD_ID = "download_id"
FETCHED_AT = "fetched_at"
CONTENT = "content"

PUBLICATION_TYPE = "tipo_de_publicacion"
STATE = "estado"
AUTHORITY_PATH = "entidad_adjudicadora"
CASE_NUMBER = "no_expediente"
REF_NUMBER = "referencia"
TITLE = "titulo_del_contrato"
CONTRACT_TYPE = "tipo_de_contrato"
PROCEDURE = "procedimiento_de_adjudicacion"
BUDGET = "presupuesto_de_licitacion"
BIDS = "no_de_ofertas"
OUTCOME = "resultado"
TAX_ID = "nif_del_adjudicatario"
AWARDEE = "adjudicatario"
DATE = "fecha_del_contrato"
AWARD = "importe_de_adjudicacion"
MODIFICATIONS = "importe_de_las_modificaciones"
EXTENSIONS = "importe_de_las_prorrogas"
SETTLEMENT = "importe_de_la_liquidacion"

ROOT_AUTHORITY = "adjudicador_raiz"
AUTHORITY = "adjudicador"
TOTAL = "importe_total"
LOT = "lote"
NORMALIZED_TYPE = "tipo_de_contrato_normalized"
CONTRACT_ID = "contract_id"

YEAR = "anio_del_contrato"
COUNT = "numero_contratos"

# Source file and position of a raw row.
ROW_KEY = (FILENAME, ROW_NUMBER)
# Natural keys for contracts and lots. All three string columns are nullable.
CONTRACT_KEY = (CASE_NUMBER, REF_NUMBER, TITLE)
LOT_KEY = (*CONTRACT_KEY, LOT)
# Amount columns that sum to a lot's total.
AMOUNTS = (AWARD, MODIFICATIONS, EXTENSIONS, SETTLEMENT)
