"""Single-pass approximate aggregates using mergeable sketches, which bound the shuffle size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    percentile_approx,
    xxhash64,
)

from lotledger import columns as C
from lotledger.functions.aggregates import row_count, sum_columns
from lotledger.plans.marts import with_year

PERCENTILES = (25, 50, 75, 90, 99)


def distinct_companies(lots: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate the distinct company count per root authority and year using HyperLogLog.

    The default precision has a standard error of 0.8%. Subtotal rows have null grouping keys and
    are computed by merging the finest-grained sketches.
    """
    # Hash the ids first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64(C.TAX_ID), precision_bits)
    return (
        with_year(lots.filter(isnotnull(C.ROOT_AUTHORITY) & isnotnull(C.TAX_ID)))
        .groupBy(C.ROOT_AUTHORITY, C.YEAR)
        .agg(row_count("lots"), sketch.alias("sketch"))
        .cube(C.ROOT_AUTHORITY, C.YEAR)
        .agg(
            *sum_columns("lots"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("companies"),
        )
    )


def amount_quantiles(lots: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate lot amount percentiles per year and contract type (rank error ``1 / accuracy``)."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    estimates = percentile_approx(col(C.TOTAL).cast("double"), probabilities, accuracy)
    return (
        with_year(lots)
        .groupBy(C.YEAR, C.CONTRACT_TYPE)
        .agg(
            row_count("lots"),
            *(
                estimates[index].alias(f"p{percentile}")
                for index, percentile in enumerate(PERCENTILES)
            ),
        )
    )


def frequent_companies(lots: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Estimate lot counts for companies with roughly ``min_share`` or more of a contract type's lots.

    The sketch tracks enough ids to keep the count error below one fifth of that share.
    """
    k = int(2 / min_share)
    max_items_tracked = int(20 / min_share)
    top_k = expr(f"approx_top_k({C.TAX_ID}, {k}, {max_items_tracked})")
    return (
        lots.filter(isnotnull(C.TAX_ID))
        .groupBy(C.CONTRACT_TYPE)
        .agg(row_count("type_lots"), top_k.alias("top"))
        .select(C.CONTRACT_TYPE, "type_lots", inline("top").alias(C.TAX_ID, "lots"))
        .filter(col("lots") >= min_share * col("type_lots"))
        .select(C.CONTRACT_TYPE, C.TAX_ID, "type_lots", "lots")
    )
