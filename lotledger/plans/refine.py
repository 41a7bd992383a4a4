"""Transform raw export rows into the fact table of awarded lots.

In an export, a row with a title starts a contract and the untitled rows after it are additional
lots. Rows are cleaned, forward-filled and assigned a lot number before invalid rows are filtered
out, so a rejected row still contributes to the forward fill and consumes a lot number.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from lotledger import columns as C
from lotledger.functions.aggregates import row_count
from lotledger.functions.keys import surrogate_key
from lotledger.operators.ordered import BLOCK_ROWS, RowOrder
from lotledger.plans import cleaning
from lotledger.plans.cleaning import NO_CORRECTIONS, Corrections
from lotledger.schema import LOTS, RAW_ROWS, require_columns

# Earliest date retained in the fact table.
HISTORY_START = date(2021, 1, 1)

# Contract-level columns that are forward-filled to the contract's additional lots.
FORWARD_FILL_COLUMNS = (
    C.PUBLICATION_TYPE,
    C.STATE,
    C.AUTHORITY_PATH,
    C.ROOT_AUTHORITY,
    C.AUTHORITY,
    C.CASE_NUMBER,
    C.REF_NUMBER,
    C.TITLE,
    C.PROCEDURE,
    C.BUDGET,
    C.BIDS,
    C.OUTCOME,
    C.DATE,
)


def compute_row_order(
    raw: DataFrame, block_rows: int = BLOCK_ROWS, wide: bool = False
) -> RowOrder:
    """Check for the required raw columns and compute the ordering by file name, then row number."""
    require_columns(raw, RAW_ROWS.names)
    return RowOrder.measure(raw, C.FILENAME, C.ROW_NUMBER, block_rows, wide)


def record_groups(raw: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Return each contract's row range in its file. Rows before the first title are group 0."""
    order = compute_row_order(raw, block_rows)
    return (
        order.number_groups(order.spread(raw), C.TITLE, "contract_group_id")
        .groupBy(C.FILENAME, "contract_group_id")
        .agg(
            F.min(C.ROW_NUMBER).alias("first_row"),
            F.max(C.ROW_NUMBER).alias("last_row"),
            row_count("group_rows"),
            F.max(C.TITLE).alias(C.TITLE),
        )
    )


def clean_and_forward_fill(
    raw: DataFrame,
    corrections: Corrections = NO_CORRECTIONS,
    order: RowOrder | None = None,
) -> DataFrame:
    """Clean every raw row and forward-fill contract-level columns within each contract."""
    order = order or compute_row_order(raw)
    fill_columns = (
        (*FORWARD_FILL_COLUMNS, cleaning.CLEANED_TYPE)
        if corrections.inherit_type
        else FORWARD_FILL_COLUMNS
    )
    # Cleaning is split across three stages because a single stage would generate code too large
    # for the JVM to compile. Amounts are cleaned first so a filter on the total won't reparse them.
    return (
        cleaning.clean_amounts(raw)
        .transform(order.spread)
        .transform(cleaning.clean_tenders)
        .transform(cleaning.clean_dates)
        .transform(cleaning.split_authority_paths)
        .transform(cleaning.clean_contract_types)
        .transform(order.forward_fill, fill_columns, C.TITLE)
        .transform(cleaning.recode_contract_types)
        .transform(cleaning.clean_awardees, corrections)
    )


def rejection_reason(since: date = HISTORY_START) -> Column:
    """Return a forward-filled row's rejection reason, or null if it is a valid lot.

    Negative totals and future dates are valid.
    """
    too_early_reason = f"before_{since.isoformat().removesuffix('-01-01')}"
    return (
        when(isnull(C.DATE), "no_date")
        .when(col(C.DATE) < since, too_early_reason)
        .when(col(C.TOTAL) == 0, "zero_total")
    )


def filter_valid_lots(filled_rows: DataFrame, since: date = HISTORY_START) -> DataFrame:
    """Filter cleaned, forward-filled rows to valid lots."""
    return filled_rows.filter(rejection_reason(since).isNull())


def build_unnumbered_lots(raw: DataFrame) -> DataFrame:
    """Build valid lots with their file name and row number, but no lot number or ID.

    Each lot depends only on its source file, and the result is sufficient for spend aggregations.
    """
    return filter_valid_lots(clean_and_forward_fill(raw))


def build_numbered_rows(
    raw: DataFrame,
    corrections: Corrections = NO_CORRECTIONS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Clean and forward-fill all rows, then add lot numbers (continuous across files) and IDs."""
    order = compute_row_order(raw, block_rows, wide=True)
    numbered = order.number_within(
        clean_and_forward_fill(raw, corrections, order), C.CONTRACT_KEY, C.LOT
    )
    return numbered.withColumn(
        C.CONTRACT_ID, surrogate_key(*C.CONTRACT_KEY, C.TAX_ID, C.LOT)
    )


def refine(
    raw: DataFrame,
    corrections: Corrections = NO_CORRECTIONS,
    *,
    since: date = HISTORY_START,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Build the fact table without deduplicating: a contract exported twice gets extra lots."""
    lots = filter_valid_lots(build_numbered_rows(raw, corrections, block_rows), since)
    return lots.withColumn(C.NORMALIZED_TYPE, col(C.CONTRACT_TYPE)).select(*LOTS.names)
