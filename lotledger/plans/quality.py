"""Data quality checks on raw rows and lots: parse failures, rejected rows and ID collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, struct

from lotledger import columns as C
from lotledger.functions.aggregates import row_count, sum_columns
from lotledger.functions.dates import parse_spanish_date
from lotledger.functions.numbers import or_zero, parse_amount, parse_count
from lotledger.operators.joins import null_safe_join
from lotledger.plans import refine
from lotledger.schema import ROW_CAP, TEXT_COLUMNS
from lotledger.sources.store import Table

QUARANTINE = Table("rejected_rows")


def audit_raw_files(raw: DataFrame, row_cap: int = ROW_CAP) -> DataFrame:
    """Count rows, contracts, orphan rows (before the first title) and parse failures per file."""

    def count_parse_failures(name: str, parsed: Column) -> Column:
        return count(name) - count(parsed)

    bad_amounts = [
        count_parse_failures(name, parse_amount(col(name)))
        for name in (C.BUDGET, *C.AMOUNTS)
    ]
    counts = raw.groupBy(C.FILENAME).agg(
        row_count("data_rows"),
        count(C.TITLE).alias("contracts"),
        count_parse_failures(C.DATE, parse_spanish_date(col(C.DATE))).alias(
            "bad_dates"
        ),
        count_parse_failures(C.BIDS, parse_count(col(C.BIDS))).alias("bad_bids"),
        sum(bad_amounts).alias("bad_amounts"),
    )
    first_title_rows = (
        raw.filter(isnotnull(C.TITLE))
        .groupBy(C.FILENAME)
        .agg(F.min(C.ROW_NUMBER).alias("first"))
    )
    orphan_counts = (
        null_safe_join(
            raw.filter(isnull(C.TITLE)), first_title_rows, [C.FILENAME], "left"
        )
        .filter(f"first IS NULL OR {C.ROW_NUMBER} < first")
        .groupBy(C.FILENAME)
        .agg(row_count("headless_rows"))
    )
    return counts.join(orphan_counts, C.FILENAME, "left").select(
        C.FILENAME,
        "data_rows",
        (col("data_rows") >= row_cap).alias("over_cap"),
        "contracts",
        or_zero("headless_rows").alias("headless_rows"),
        "bad_dates",
        "bad_bids",
        "bad_amounts",
    )


def find_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return rows that fail validation, with their rejection reason, date, total and raw text."""
    return (
        refine.clean_and_forward_fill(raw.withColumn("raw_text", struct(*TEXT_COLUMNS)))
        .withColumn("reason", refine.rejection_reason())
        .filter("reason IS NOT NULL")
        .select(*C.ROW_KEY, "reason", C.DATE, C.TOTAL, "raw_text")
    )


def find_contract_id_collisions(lots: DataFrame) -> DataFrame:
    """Return IDs shared by multiple lots. An empty result means ``contract_id`` is a unique key."""
    duplicate_ids = (
        lots.groupBy(C.CONTRACT_ID).agg(row_count("lots")).filter("lots > 1")
    )
    return (
        null_safe_join(lots, duplicate_ids, [C.CONTRACT_ID])
        .groupBy(C.CONTRACT_ID, "lots", *C.CONTRACT_KEY)
        .agg(*sum_columns(C.TOTAL))
        .groupBy(C.CONTRACT_ID, "lots")
        .agg(row_count("contracts"), *sum_columns(C.TOTAL))
    )
