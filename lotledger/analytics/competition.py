"""Competition metrics per authority: supplier turnover, concentration and single-bid rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag

from lotledger import columns as C
from lotledger.analytics.spending import company_spend_per_authority
from lotledger.functions.aggregates import row_count, sum_where, sum_columns
from lotledger.functions.numbers import percentage
from lotledger.operators.joins import null_safe_join


def supplier_turnover(lots: DataFrame) -> DataFrame:
    """Count new, retained (from the previous year) and returning suppliers per authority and year."""
    supplier_window = Window.partitionBy(C.AUTHORITY, C.TAX_ID).orderBy(C.YEAR)
    years_since = col("years_since")
    return (
        company_spend_per_authority(lots)
        .withColumn("years_since", col(C.YEAR) - lag(C.YEAR).over(supplier_window))
        .groupBy(C.AUTHORITY, C.YEAR)
        .agg(
            row_count("companies"),
            count_if(years_since.isNull()).alias("new_companies"),
            count_if(years_since == 1).alias("retained_companies"),
            count_if(years_since > 1).alias("returning_companies"),
            sum_where(years_since.isNull(), C.TOTAL).alias("new_total"),
        )
    )


def supplier_concentration(lots: DataFrame) -> DataFrame:
    """Compute the top supplier's share and Herfindahl-Hirschman index per authority and year."""
    return (
        company_spend_per_authority(lots)
        .filter(col(C.TOTAL) > 0)
        .groupBy(C.AUTHORITY, C.YEAR)
        .agg(
            row_count("companies"),
            *sum_columns(C.TOTAL),
            percentage(F.max(C.TOTAL), F.sum(C.TOTAL)).alias("top_share_pct"),
            (F.sum(F.pow(C.TOTAL, 2)) / F.pow(F.sum(C.TOTAL), 2) * 10_000).alias(
                "concentration"
            ),
        )
    )


def single_bid_rates(lots: DataFrame) -> DataFrame:
    """Compute the single-bid rate per authority and procedure, and the procedure's overall rate."""
    is_single_bid = col(C.BIDS) == 1
    rate = percentage(count_if(is_single_bid), count("*"))
    lots_with_bids = lots.filter(col(C.BIDS) >= 1)
    authority_rates = lots_with_bids.groupBy(C.AUTHORITY, C.PROCEDURE).agg(
        row_count("lots"),
        count_if(is_single_bid).alias("single_bid_lots"),
        sum_where(is_single_bid, C.TOTAL).alias("single_bid_total"),
        rate.alias("single_bid_pct"),
    )
    return null_safe_join(
        authority_rates,
        lots_with_bids.groupBy(C.PROCEDURE).agg(rate.alias("procedure_pct")),
        [C.PROCEDURE],
    )
