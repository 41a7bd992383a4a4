"""Contract-level aggregates. A contract's budget is repeated on each lot and must not be summed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, isnotnull, struct, when

from lotledger import columns as C
from lotledger.functions.aggregates import row_count, sum_columns
from lotledger.functions.numbers import percentage
from lotledger.plans.marts import with_year


def filter_identified_contracts(lots: DataFrame) -> DataFrame:
    """Keep lots with a case number or ``referencia``; a title alone cannot identify a contract."""
    return lots.filter(isnotnull(C.CASE_NUMBER) | isnotnull(C.REF_NUMBER))


def contracts_from_lots(lots: DataFrame) -> DataFrame:
    """Aggregate to one row per contract, taking the first non-null authority and budget by lot."""

    def first_non_null(column: str) -> Column:
        return F.min(when(isnotnull(column), struct(C.LOT, column)))[column].alias(
            column
        )

    return (
        filter_identified_contracts(lots)
        .groupBy(*C.CONTRACT_KEY)
        .agg(
            row_count("lots"),
            count_distinct(C.TAX_ID).alias("companies"),
            F.min(C.DATE).alias("first_date"),
            F.max(C.DATE).alias("last_date"),
            first_non_null(C.AUTHORITY),
            first_non_null(C.BUDGET),
            *sum_columns(C.AWARD, C.TOTAL),
        )
    )


def budget_savings(lots: DataFrame) -> DataFrame:
    """Compare budgets with awards per year and procedure.

    Each contract's year, procedure and budget come from its first lot.
    """
    first_lot = F.min(struct(C.LOT, C.YEAR, C.PROCEDURE, C.BUDGET)).alias("first_lot")
    budget_total = F.sum(C.BUDGET)
    award_total = F.sum(C.AWARD)
    return (
        with_year(filter_identified_contracts(lots))
        .groupBy(*C.CONTRACT_KEY)
        .agg(first_lot, *sum_columns(C.AWARD))
        .select("first_lot.*", C.AWARD)
        .filter((col(C.BUDGET) > 0) & (col(C.AWARD) > 0))
        .groupBy(C.YEAR, C.PROCEDURE)
        .agg(
            row_count("contracts"),
            budget_total.alias("budget_total"),
            award_total.alias("award_total"),
            percentage(F.sum(col(C.BUDGET) - col(C.AWARD)), budget_total).alias(
                "saving_pct"
            ),
            count_if(col(C.AWARD) > col(C.BUDGET)).alias("over_budget"),
        )
    )
