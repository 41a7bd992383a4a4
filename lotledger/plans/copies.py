"""Detect and remove contracts that were exported more than once and would be double-counted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    isnotnull,
    isnull,
    struct,
    when,
    xxhash64,
)

from lotledger import columns as C
from lotledger.functions.aggregates import row_count, sum_columns
from lotledger.functions.keys import row_hash
from lotledger.operators.joins import null_safe_join
from lotledger.operators.ordered import BLOCK_ROWS, RowOrder
from lotledger.plans.cleaning import clean_amounts
from lotledger.plans.refine import compute_row_order
from lotledger.schema import TEXT_COLUMNS
from lotledger.scratch import materialize

# Column name and hash seed for each 64-bit half of the digest.
_DIGEST_SEEDS = {"digest_a": 1, "digest_b": 2}


def repeated_contracts(raw: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Return contracts whose rows duplicate an earlier contract's, in order and in all columns."""
    contracts = materialize(_hash_contracts(raw, compute_row_order(raw, block_rows)))
    dedup_keys = [*_DIGEST_SEEDS, "group_rows"]
    row_key = struct(*C.ROW_KEY)
    originals = contracts.groupBy(*dedup_keys).agg(
        F.min(row_key).alias("first"), row_count("copies")
    )
    return (
        null_safe_join(contracts, originals.filter("copies > 1"), dedup_keys)
        .filter(row_key != col("first"))
        .select(
            *C.ROW_KEY,
            *(col(f"first.{name}").alias(f"original_{name}") for name in C.ROW_KEY),
            "group_rows",
            C.TOTAL,
        )
    )


def deduplicate_contracts(raw: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Drop the raw rows of duplicate contracts, keeping the first occurrence of each."""
    row_order = compute_row_order(raw, block_rows, wide=True)
    return (
        row_order.flag(
            row_order.spread(raw), repeated_contracts(raw, block_rows), "_copy"
        )
        .withColumn("_copy", when(col("_copy"), True))
        .transform(row_order.forward_fill, ["_copy"], C.TITLE)
        .filter(isnull("_copy"))
        .select(*raw.columns)
    )


def _hash_contracts(raw: DataFrame, row_order: RowOrder) -> DataFrame:
    """Compute a 128-bit digest per contract from each row's hash and position.

    The digest supports partial aggregation, so even a very large contract is never collected
    into a single task.
    """
    hashes = {
        name: row_hash(*TEXT_COLUMNS, seed=seed) for name, seed in _DIGEST_SEEDS.items()
    }
    hashed = _with_contract_start(raw.withColumns(hashes), row_order).filter(
        "start IS NOT NULL"
    )
    return (
        clean_amounts(row_order.number_within(hashed, [C.FILENAME, "start"], "place"))
        .groupBy(C.FILENAME, col("start").alias(C.ROW_NUMBER))
        .agg(
            *(bit_xor(xxhash64(name, "place")).alias(name) for name in _DIGEST_SEEDS),
            row_count("group_rows"),
            *sum_columns(C.TOTAL),
        )
    )


def _with_contract_start(raw: DataFrame, row_order: RowOrder) -> DataFrame:
    """Add ``start``, the row number of the contract's title row, or null if there is none."""
    marked = raw.withColumn("start", when(isnotnull(C.TITLE), col(C.ROW_NUMBER)))
    return row_order.forward_fill(row_order.spread(marked), ["start"], marker="start")
