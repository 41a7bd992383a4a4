"""Anomaly scores for lots, each with its main reason, to help auditors prioritise reviews.

Each score component is a surprisal in nats: approximately the negative log-probability that a
comparable lot is at least as extreme. The components can therefore be summed and compared.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    percentile_approx,
    struct,
)

from lotledger import columns as C
from lotledger.analytics.audit import PEER_GROUP
from lotledger.functions.aggregates import row_count
from lotledger.functions.numbers import or_zero
from lotledger.operators.joins import null_safe_join
from lotledger.scratch import materialize

ANOMALY_REASONS = ("amount", "budget", "bids", "procedure", "relationship")

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
# Lower bound on the standard deviation of log amounts. Without it, a peer group of identical
# amounts would give any other amount an infinite score.
_MIN_DEVIATION = 0.1


def score_award_anomalies(lots: DataFrame) -> DataFrame:
    """Return each lot's five component scores, their sum (``score``) and the ``main_reason``.

    ``main_reason`` names the largest component:

    * ``amount``: the total is an outlier among lots of the same type and procedure.
    * ``budget``: the total exceeds the whole contract's budget.
    * ``bids``: the number of bids is rare for the procedure.
    * ``procedure``: the authority rarely uses that procedure.
    * ``relationship``: the company wins a disproportionate share of this authority's lots.
    """
    log_amounts = lots.withColumn("log_amount", log1p(F.abs(C.TOTAL)))
    scored = null_safe_join(log_amounts, _peer_amount_stats(log_amounts), PEER_GROUP)
    for group_col, value_col, score_col in (
        (C.PROCEDURE, C.BIDS, "bids_score"),
        (C.AUTHORITY, C.PROCEDURE, "procedure_score"),
    ):
        scored = null_safe_join(
            scored,
            _score_rarity(lots, group_col, value_col, score_col),
            [group_col, value_col],
            "left",
        )
    scored = null_safe_join(
        scored, _find_overrepresented_pairs(lots), [C.AUTHORITY, C.TAX_ID], "left"
    )

    z_score = F.abs(col("log_amount") - col("peer_median")) / col("peer_deviation")
    log_overrun = log(col(C.TOTAL).cast("double")) - log(col(C.BUDGET).cast("double"))
    components = {
        "amount_score": _student_t_surprisal(z_score),
        "budget_score": _student_t_surprisal(
            greatest(log_overrun, lit(0.0)) / _MIN_DEVIATION
        ),
        **{
            f"{reason}_score": or_zero(f"{reason}_score")
            for reason in ANOMALY_REASONS[2:]
        },
    }
    reason_scores = (
        struct(col(f"{reason}_score").alias("score"), lit(reason).alias("reason"))
        for reason in ANOMALY_REASONS
    )
    return scored.withColumns(components).select(
        *C.LOT_KEY,
        C.AUTHORITY,
        C.TAX_ID,
        C.TOTAL,
        *components,
        sum(col(name) for name in components).alias("score"),
        greatest(*reason_scores)["reason"].alias("main_reason"),
    )


def _student_t_surprisal(z_score: Column) -> Column:
    """Return the surprisal under Student's t, whose heavy tails stop one component dominating."""
    return 2.5 * log1p(F.pow(z_score, 2) / 4)


def _peer_amount_stats(log_amounts: DataFrame) -> DataFrame:
    q1, median, q3 = (
        percentile_approx("log_amount", [0.25, 0.5, 0.75])[i] for i in range(3)
    )
    stddev = greatest((q3 - q1) / _IQR_PER_STDDEV, lit(_MIN_DEVIATION))
    peers = log_amounts.groupBy(*PEER_GROUP)
    return materialize(
        peers.agg(median.alias("peer_median"), stddev.alias("peer_deviation"))
    )


def _score_rarity(
    lots: DataFrame, group_col: str, value_col: str, score_col: str
) -> DataFrame:
    """Score each non-null value by the log ratio of its group's mode count to its own count."""
    counts = (
        lots.filter(isnotnull(value_col))
        .groupBy(group_col, value_col)
        .agg(row_count("lots"))
    )
    max_counts = counts.groupBy(group_col).agg(F.max("lots").alias("most_lots"))
    surprisal = log(col("most_lots") / col("lots")).alias(score_col)
    return materialize(
        null_safe_join(counts, max_counts, [group_col]).select(
            group_col, value_col, surprisal
        )
    )


def _find_overrepresented_pairs(lots: DataFrame) -> DataFrame:
    """Return authority-company pairs with more award days than expected under independence.

    Counting distinct days ensures that the lots of one contract count only once.
    """
    valid_lots = lots.filter(isnotnull(C.AUTHORITY) & isnotnull(C.TAX_ID))
    days = count_distinct(C.DATE).alias("days")
    pairs = with_totals = materialize(
        valid_lots.groupBy(C.AUTHORITY, C.TAX_ID).agg(days)
    )
    for party_col, total_col in (
        (C.AUTHORITY, "authority_days"),
        (C.TAX_ID, "company_days"),
    ):
        with_totals = null_safe_join(
            with_totals,
            pairs.groupBy(party_col).agg(F.sum("days").alias(total_col)),
            [party_col],
        )
    expected = (
        col("authority_days") / pairs.agg(F.sum("days")).scalar() * col("company_days")
    )
    surprisal = log(col("days") / (1 + expected)).alias("relationship_score")
    scored_pairs = with_totals.filter("days > 1").select(
        C.AUTHORITY, C.TAX_ID, surprisal
    )
    return materialize(scored_pairs.filter("relationship_score > 0"))
