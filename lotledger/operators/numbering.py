"""Assign per-group row numbers before writing the groups as ordered files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr

from lotledger.functions.aggregates import row_count
from lotledger.operators.joins import null_safe_join
from lotledger.operators.running import running_totals, cumulative_window
from lotledger.parallel import over_all_cores
from lotledger.scratch import materialize

ROWS_PER_PART = 50_000

# ``_group`` is the group key read back from the materialized part plan. The original may be a
# constant, which Spark drops from a window but not from a range partitioning, causing an extra shuffle.
_PART_KEYS = ("_group", "_part")


def assign_partitioned_row_numbers(
    df: DataFrame,
    *,
    by: str,
    position: str,
    name: str,
    largest_group: int,
    part_rows: int = ROWS_PER_PART,
) -> DataFrame:
    """Number each group's rows from 1 by the integer ``position``, and partition them for writing.

    Rows with the same position must be exact duplicates; each gets its own number. A group of up
    to ``part_rows`` rows goes into one partition, and a larger one into consecutive partitions.
    ``largest_group`` is the actual row count of the largest group.
    """
    if largest_group <= part_rows:
        row_number = (
            F.row_number().over(cumulative_window([by], [position])).cast("long")
        )
        return over_all_cores(df, by).withColumn(name, row_number)

    blocked_df = df.withColumn("_block", expr(f"`{position}` div {part_rows}"))
    part_plan = materialize(_plan_parts(blocked_df, by, part_rows))
    assigned_df = null_safe_join(blocked_df, part_plan.drop("_rows"), [by, "_block"])
    # A block can only have more rows than positions if it contains duplicates.
    if part_plan.filter(col("_rows") > 2 * part_rows).isEmpty():
        row_number = col("_offset") + F.row_number().over(
            cumulative_window(_PART_KEYS, [position])
        )
        numbered_df = assigned_df.repartitionByRange(*_PART_KEYS).withColumn(
            name, row_number
        )
    else:
        numbered_df = _number_duplicate_rows(assigned_df, by, position, name, part_rows)
    return numbered_df.select(*df.columns, name)


def _plan_parts(blocked_df: DataFrame, by: str, part_rows: int) -> DataFrame:
    """Pack consecutive blocks into parts and compute each part's row offset."""
    block_sizes = blocked_df.groupBy(by, "_block").agg(row_count("_rows"))
    return (
        running_totals(
            block_sizes, {"_so_far": col("_rows")}, by=[by], order=["_block"]
        )
        .withColumn("_part", expr(f"(_so_far - _rows) div {part_rows}"))
        .withColumn(
            "_offset",
            expr("min(_so_far - _rows)").over(Window.partitionBy(by, "_part")),
        )
        .withColumn("_group", col(by))
        .drop("_so_far")
    )


def _number_duplicate_rows(
    assigned_df: DataFrame, by: str, position: str, name: str, part_rows: int
) -> DataFrame:
    """Collapse duplicates into one row with a row number range, then explode the range per part."""
    last_row_number = col("_offset") + F.sum("_copies").over(
        cumulative_window(_PART_KEYS, [position])
    )
    part_ids_sql = (
        f"sequence((_last - _copies) div {part_rows}, (_last - 1) div {part_rows})"
    )
    row_numbers_sql = (
        f"sequence(greatest(_last - _copies, _part * {part_rows}) + 1,"
        f" least(_last, (_part + 1) * {part_rows}))"
    )
    return (
        assigned_df.groupBy(*assigned_df.columns)
        .agg(row_count("_copies"))
        .withColumn("_last", last_row_number)
        .withColumn("_part", explode(expr(part_ids_sql)))
        .transform(over_all_cores, *_PART_KEYS)
        .withColumn(name, explode(expr(row_numbers_sql)))
        .repartitionByRange(*_PART_KEYS)
    )
