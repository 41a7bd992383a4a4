"""Null-safe join and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from lotledger.functions.aggregates import row_count


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, treating nulls as equal. ``how`` is inner, left, semi or anti.

    Also use this to join a group's aggregate back to its rows. Adaptive query execution splits a
    skewed key only if both sides come directly from a shuffle, which an aggregate on the join key
    would skip. Null-safe keys are hashed differently, so both sides are shuffled.
    """
    right_key_names = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{right_key}`" for key, right_key in right_key_names.items()
    )
    return left.join(
        right.withColumnsRenamed(right_key_names), expr(condition), how
    ).drop(*right_key_names.values())


def with_key_count(
    df: DataFrame, key: str, count_col: str, at_least: int = 1
) -> DataFrame:
    """Add each key's row count as ``count_col``, keeping keys with ``at_least`` rows or more."""
    counts = (
        df.groupBy(key).agg(row_count(count_col)).filter(col(count_col) >= at_least)
    )
    return null_safe_join(df, counts, [key])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
