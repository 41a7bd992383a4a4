"""Exact order statistics computed from histograms, without sorting any group's rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, isnotnull, log1p, signum, when

from lotledger.functions.aggregates import row_count
from lotledger.operators.joins import null_safe_join
from lotledger.operators.running import cumulative_window

# Each bucket is about 0.1% wide, so roughly 40,000 buckets cover all amounts from a cent to 10^16.
_BUCKETS_PER_LOG_UNIT = 1000


def cumulative_counts(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Build a cumulative histogram per group, with ``rows``, ``rows_so_far`` and ``group_rows``.

    One task processes all distinct values of a group, so ``value_col`` must have low cardinality
    (e.g. days or buckets).
    """
    return (
        df.groupBy(*by, value_col)
        .agg(row_count("rows"))
        .withColumns(
            {
                "rows_so_far": F.sum("rows").over(cumulative_window(by, [value_col])),
                "group_rows": F.sum("rows").over(Window.partitionBy(*by)),
            }
        )
    )


def value_at_percentile(value_col: str, percent: int) -> Column:
    """Aggregate ``cumulative_counts`` output to the value at rank ceil(n * percent / 100)."""
    return F.min(
        when(expr(f"100 * rows_so_far >= {percent} * group_rows"), col(value_col))
    )


def lower_median(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's non-null count n as ``size`` and the value at rank ceil(n / 2) as ``median``.

    The first pass finds the narrow log-scale bucket that contains the median. The second pass
    counts exact values in that bucket only.
    """
    bucket = floor(signum(value_col) * log1p(F.abs(value_col)) * _BUCKETS_PER_LOG_UNIT)
    bucketed_df = df.select(*by, value_col, bucket.alias("band")).filter(
        isnotnull(value_col)
    )
    median_buckets = (
        cumulative_counts(bucketed_df, by, "band")
        .withColumn("place", expr("(group_rows + 1) div 2 - (rows_so_far - rows)"))
        .filter("place BETWEEN 1 AND rows")
        .selectExpr(*by, "band", "place", "group_rows AS size")
    )
    group_cols = [*by, "size", "place"]
    return (
        cumulative_counts(
            null_safe_join(bucketed_df, median_buckets, [*by, "band"]),
            group_cols,
            value_col,
        )
        .filter("place BETWEEN rows_so_far - rows + 1 AND rows_so_far")
        .select(*by, "size", col(value_col).alias("median"))
    )
