"""Running totals over groups of any size, without sorting a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from lotledger.functions.numbers import or_zero
from lotledger.operators.joins import null_safe_join
from lotledger.scratch import materialize

_RANGE_ID = "_range"


def cumulative_window(
    by: Sequence[Column | str], order: Sequence[Column | str]
) -> WindowSpec:
    """Return a window over a group's rows up to and including the current row."""
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def before(by: Sequence[Column | str], order: Sequence[Column | str]) -> WindowSpec:
    """Return a window over a group's rows preceding the current row."""
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def running_totals(
    df: DataFrame,
    totals: Mapping[str, Column],
    *,
    by: Sequence[str] = (),
    order: Sequence[Column | str],
) -> DataFrame:
    """Add a per-group cumulative sum column for each name and expression in ``totals``.

    ``order`` must be unique within a group. The rows are range-partitioned evenly and
    materialized, so that every later read sees the same partition boundaries.
    """
    partitioned_df = df.repartitionByRange(*by, *order).withColumn(
        _RANGE_ID, spark_partition_id()
    )
    totals_df = running_totals_in_blocks(
        materialize(partitioned_df), totals, by=by, block=_RANGE_ID, order=order
    )
    return totals_df.drop(_RANGE_ID)


def running_totals_in_blocks(
    df: DataFrame,
    totals: Mapping[str, Column],
    *,
    by: Sequence[str],
    block: str,
    order: Sequence[Column | str],
) -> DataFrame:
    """Like ``running_totals``, for rows already split into ordered blocks by the ``block`` column.

    Each block is summed independently. Only one row per block enters the group-wide window.
    """
    block_keys = [*by, block]
    offset_cols = {name: f"_before_{name}" for name in totals}
    preceding_blocks_window = before(by, [block])
    block_window = cumulative_window(block_keys, order)
    offsets_df = (
        df.groupBy(*block_keys)
        .agg(*(F.sum(value).alias(offset_cols[name]) for name, value in totals.items()))
        .withColumns(
            {
                name: F.sum(name).over(preceding_blocks_window)
                for name in offset_cols.values()
            }
        )
        .dropna(how="all", subset=list(offset_cols.values()))
    )
    within_block_sums = {
        name: F.sum(value).over(block_window) for name, value in totals.items()
    }
    return (
        null_safe_join(
            df.withColumns(within_block_sums), offsets_df, block_keys, "left"
        )
        .withColumns({name: col(name) + or_zero(offset_cols[name]) for name in totals})
        .drop(*offset_cols.values())
    )
