"""Audit checks: cost overruns, contract splitting, amount outliers and random sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, sqrt, unix_date

from lotledger import columns as C
from lotledger.functions.aggregates import row_count, sum_columns
from lotledger.functions.numbers import or_zero, percentage
from lotledger.operators.joins import null_safe_join
from lotledger.operators.quantiles import lower_median
from lotledger.operators.ranking import sample_rows
from lotledger.plans.marts import with_year
from lotledger.schema import MINOR_CONTRACTS
from lotledger.scratch import materialize

PEER_GROUP = (C.CONTRACT_TYPE, C.PROCEDURE)
# Exclusive upper limit in euros for minor contracts, which require no tender.
MINOR_LIMIT = 15_000


def cost_overruns(lots: DataFrame) -> DataFrame:
    """Aggregate cost overruns from modifications, extensions and settlements per company."""
    amount_columns = {
        "award_total": C.AWARD,
        "modifications_total": C.MODIFICATIONS,
        "extensions_total": C.EXTENSIONS,
        "settlement_total": C.SETTLEMENT,
    }
    overrun = col(C.TOTAL) - col(C.AWARD)
    return (
        lots.filter(isnotnull(C.TAX_ID) & (col(C.AWARD) > 0))
        .groupBy(C.TAX_ID)
        .agg(
            row_count("lots"),
            count_if(overrun > 0).alias("overrun_lots"),
            *(
                or_zero(F.sum(column)).alias(name)
                for name, column in amount_columns.items()
            ),
            percentage(F.sum(overrun), F.sum(C.AWARD)).alias("overrun_pct"),
        )
    )


def split_minor_contracts(
    lots: DataFrame, limit: int = MINOR_LIMIT, window_days: int = 30
) -> DataFrame:
    """Find days when an authority's rolling total of minor awards to a company reaches the limit.

    Lots are pre-aggregated by day, so each window partition has at most one row per date.
    """
    keys = [C.AUTHORITY, C.TAX_ID]
    window = (
        Window.partitionBy(*keys)
        .orderBy(unix_date(C.DATE))
        .rangeBetween(1 - window_days, 0)
    )
    return (
        lots.filter(col(C.PUBLICATION_TYPE) == MINOR_CONTRACTS)
        .filter(isnotnull(C.AUTHORITY) & isnotnull(C.TAX_ID))
        .filter((col(C.AWARD) > 0) & (col(C.AWARD) < limit))
        .groupBy(*keys, C.DATE)
        .agg(row_count("lots"), *sum_columns(C.AWARD))
        .select(
            *keys,
            C.DATE,
            F.sum("lots").over(window).alias("window_lots"),
            F.sum(C.AWARD).over(window).alias("window_total"),
            F.min(C.DATE).over(window).alias("first_date"),
        )
        .filter(col("window_total") >= limit)
    )


def limit_bunching(
    lots: DataFrame, limit: int = MINOR_LIMIT, band: int = 500, lower_bands: int = 6
) -> DataFrame:
    """Compare each authority's count of minor awards just under the limit with the lower bands.

    Awards normally become rarer near the limit, so bunching just under it suggests pricing to
    avoid a tender. ``excess_z`` is the z-score of the excess, assuming equally likely bands.
    """
    award, num_bands = col(C.AWARD), lower_bands + 1
    scaled_excess = num_bands * col("lots_just_under") - col("lots")
    return (
        lots.filter(col(C.PUBLICATION_TYPE) == MINOR_CONTRACTS)
        .filter((award >= limit - num_bands * band) & (award < limit))
        .groupBy(C.AUTHORITY)
        .agg(
            row_count("lots"), count_if(award >= limit - band).alias("lots_just_under")
        )
        .withColumn("just_under_pct", percentage(col("lots_just_under"), col("lots")))
        .withColumn("excess_z", scaled_excess / sqrt(lower_bands * col("lots")))
    )


def find_amount_outliers(
    lots: DataFrame, factor: int = 20, min_peers: int = 20
) -> DataFrame:
    """Find lots far above the median for their type and procedure, e.g. a missing decimal point."""
    paid_lots = lots.filter(col(C.TOTAL) > 0)
    peer_medians = materialize(
        lower_median(paid_lots, PEER_GROUP, C.TOTAL).filter(col("size") >= min_peers)
    )
    return (
        null_safe_join(paid_lots, peer_medians, PEER_GROUP)
        .filter(col(C.TOTAL) > factor * col("median"))
        .selectExpr(*C.LOT_KEY, C.TOTAL, "size AS peer_lots", "median AS peer_median")
    )


def draw_audit_sample(lots: DataFrame, seed: int, size: int = 5) -> DataFrame:
    """Draw a reproducible random sample of lots, stratified by authority and year."""
    strata_keys = [C.AUTHORITY, C.YEAR]
    candidates = with_year(lots).select(*C.LOT_KEY, *strata_keys, C.TOTAL)
    strata_sizes = candidates.groupBy(*strata_keys).agg(row_count("stratum_lots"))
    return null_safe_join(
        sample_rows(candidates, size, C.LOT_KEY, seed, strata_keys),
        strata_sizes,
        strata_keys,
    )
