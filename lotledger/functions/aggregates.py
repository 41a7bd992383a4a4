"""Aggregate expressions shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, negative, struct, when


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its original name."""
    return [expr(f"sum(`{name}`) AS `{name}`") for name in columns]


def row_count(alias: str) -> Column:
    """Count rows and name the result ``alias``."""
    return expr(f"count(*) AS `{alias}`")


def sum_where(condition: Column, value_col: str) -> Column:
    """Sum a column over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(when(condition, col(value_col)).otherwise(0))


def max_by_weight(value_col: str, weight_col: str) -> Column:
    """Return the non-null value with the highest weight, breaking ties by smallest value."""
    sort_key = struct(negative(weight_col).alias("lightness"), value_col)
    return F.min(when(isnotnull(value_col), sort_key))[value_col]
