"""Sorting, top-k, sampling and share-of-total helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last

from lotledger.functions.aggregates import row_count
from lotledger.functions.keys import row_hash
from lotledger.functions.numbers import percentage
from lotledger.operators.joins import null_safe_join
from lotledger.operators.running import running_totals

RANK = "rank_no"
SHARE = "share_pct"


def asc_nulls_last(*names: str) -> list[Column]:
    """Return ascending sort keys with nulls last, the ordering used by all reports."""
    return [F.asc_nulls_last(name) for name in names]


def desc_with_tiebreakers(measure: str, *tiebreakers: str) -> list[Column]:
    """Return sort keys for ``measure`` descending, then ``tiebreakers`` ascending."""
    return [desc_nulls_last(measure), *asc_nulls_last(*tiebreakers)]


def top_k(
    df: DataFrame, order: Sequence[Column], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows per group, or overall, with their rank in ``rank_no``.

    Spark applies the limit in each partition before the shuffle, so skewed groups are safe.
    """
    if not by:
        df = df.orderBy(*order).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    top_df = df.withColumn(RANK, row_number).filter(col(RANK) <= k)
    return top_df.withColumn(RANK, col(RANK).cast("long"))


def sample_rows(
    df: DataFrame, size: int, key: Sequence[str], seed: int, by: Sequence[str] = ()
) -> DataFrame:
    """Uniformly sample exactly ``size`` rows per group, or all rows if the group is smaller.

    The sample depends only on ``seed`` and ``key``, which must uniquely identify a row.
    """
    random_order = [row_hash(*key, seed=seed), *asc_nulls_last(*key)]
    if not by:
        return df.orderBy(*random_order).limit(size)
    return top_k(df, random_order, size, by).drop(RANK)


def rank_by(df: DataFrame, measure: str, by: Sequence[str]) -> DataFrame:
    """Add ``rank_no``: one plus the number of rows in the group with a larger ``measure``."""
    tie_counts = df.groupBy(*by, measure).agg(row_count("_ties"))
    running_counts = running_totals(
        tie_counts, {"_so_far": col("_ties")}, by=by, order=[desc(measure)]
    )
    ranks = running_counts.selectExpr(*by, measure, f"_so_far - _ties + 1 AS {RANK}")
    return null_safe_join(df, ranks, [*by, measure])


def with_share_of_total(df: DataFrame, value_col: str) -> DataFrame:
    """Add ``share_pct``: each row's percentage of the ``value_col`` total."""
    return df.withColumn(
        SHARE, percentage(col(value_col), df.agg(F.sum(value_col)).scalar())
    )
