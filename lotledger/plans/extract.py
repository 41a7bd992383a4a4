"""Split a portal's records by date into row-numbered CSV exports that stay under the row cap."""

import logging
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    expr,
    isnotnull,
    lit,
    trunc,
    when,
)

from lotledger import columns as C
from lotledger.functions import slices
from lotledger.functions.aggregates import row_count, sum_columns
from lotledger.operators.numbering import ROWS_PER_PART, assign_partitioned_row_numbers
from lotledger.plans.periods import DAY_FIRST_FORMAT, Period
from lotledger.schema import PORTAL_RECORDS, ROW_CAP, TEXT_COLUMNS, require_columns
from lotledger.sources import exports

log = logging.getLogger(__name__)

RECORD_COUNT = "record_count"
OVER_CAP = "over_cap"


def with_slices(df: DataFrame, date_column: str, grain: str) -> DataFrame:
    """Add the name, grain and date range of each row's slice, dropping rows with a null date."""
    sliced = df.filter(isnotnull(date_column)).withColumn(
        "slice", slices.build_slice(col(date_column), grain)
    )
    return sliced.select(*df.columns, "slice.*")


def calendar_slices(records: DataFrame, period: Period) -> DataFrame:
    """Count the records in every month, week and day slice of the period's whole months."""
    months = period.whole_months()
    date_spine = records.sparkSession.range(months.days, numPartitions=1).select(
        date_add(lit(months.first), col("id").cast("int")).alias(C.PUBLISHED),
        lit(0).alias(RECORD_COUNT),
    )
    daily_counts = _daily_record_counts(
        records.filter(months.holds(C.PUBLISHED))
    ).unionByName(date_spine)
    return _sum_counts_by_slice(daily_counts.withColumn("slice", _explode_slices()))


def adaptive_slices(
    records: DataFrame, row_caps: Sequence[int] = (ROW_CAP,)
) -> DataFrame:
    """For each row cap, choose the coarsest slices (month, week or day) that stay under it.

    A day cannot be split further, so one that reaches the cap is kept and flagged ``over_cap``.
    Records are only counted by day; all later steps operate on those daily counts.
    """
    month = trunc(C.PUBLISHED, "month")
    week = trunc(C.PUBLISHED, "week")
    target_grain = slices.choose_slice_grain(
        col("month_rows"), col("week_rows"), col("row_cap")
    )
    daily_counts = (
        _daily_record_counts(records)
        .withColumn("month_rows", F.sum(RECORD_COUNT).over(Window.partitionBy(month)))
        .withColumn(
            "week_rows", F.sum(RECORD_COUNT).over(Window.partitionBy(month, week))
        )
        .withColumn("row_cap", explode(lit(sorted(set(row_caps))).cast("array<long>")))
        .withColumn("slice", _explode_slices())
        .filter(col("slice.grain") == target_grain)
    )
    return _sum_counts_by_slice(daily_counts, "row_cap").withColumn(
        OVER_CAP, expr(f"{RECORD_COUNT} >= row_cap")
    )


def extract_backfill(
    records: DataFrame,
    start: str,
    end: str,
    folder: str,
    *,
    row_cap: int = ROW_CAP,
    part_rows: int = ROWS_PER_PART,
) -> DataFrame:
    """Export every whole month from ``start`` to ``end`` (YYYY-MM-DD), and return those exports.

    If a month's slicing has changed, its superseded exports are archived so that no record is read
    twice. Days at or over the cap are written in full and logged.
    """
    require_columns(records, PORTAL_RECORDS.names)
    spark = records.sparkSession
    months = Period.parse(start, end).whole_months()
    period_records = records.filter(months.holds(C.PUBLISHED))
    # Safe to collect: the plan has at most one slice per day of the period.
    plan = adaptive_slices(period_records, [row_cap]).collect()
    max_slice_rows = max((slice_row[RECORD_COUNT] for slice_row in plan), default=0)
    _write(
        period_records.withColumn(C.SLICE, _planned_slice_name(plan)),
        folder,
        max_slice_rows,
        part_rows,
    )

    slice_names = {slice_row[C.SLICE] for slice_row in plan}
    _archive_superseded_exports(spark, folder, months, slice_names)
    for slice_row in plan:
        if slice_row[OVER_CAP]:
            _warn_over_cap(slice_row[C.SLICE], slice_row[RECORD_COUNT], row_cap)
    return exports.read_exports(spark, folder).filter(col(C.SLICE).isin(slice_names))


def export_date_range(
    records: DataFrame,
    start: str,
    end: str,
    name: str,
    folder: str,
    *,
    row_cap: int = ROW_CAP,
    part_rows: int = ROWS_PER_PART,
) -> DataFrame:
    """Write the exact date range from ``start`` to ``end`` (DD-MM-YYYY) as one named export.

    The export is never truncated. It is read back and returned with ``over_cap`` on every row.
    """
    require_columns(records, PORTAL_RECORDS.names)
    spark = records.sparkSession
    period = Period.parse(start, end, DAY_FIRST_FORMAT)
    if period.days == 1:
        raise ValueError("the start and the end must be different days")
    name = re.sub(r"(?i)\.csv\Z", "", name)
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", name):
        raise ValueError(
            f"an export's name is letters, digits, '.', '_' and '-', not {name!r}"
        )

    period_records = records.filter(period.holds(C.PUBLISHED))
    num_rows = period_records.count()
    if num_rows:
        _write(
            period_records.withColumn(C.SLICE, lit(name)), folder, num_rows, part_rows
        )
    else:
        exports.write_empty_export(spark, folder, name)
    if num_rows >= row_cap:
        _warn_over_cap(name, num_rows, row_cap)
    written = exports.read_exports(spark, folder).filter(col(C.SLICE) == name)
    return written.select(
        C.ROW_NUMBER, lit(num_rows >= row_cap).alias(OVER_CAP), *TEXT_COLUMNS
    )


def _daily_record_counts(records: DataFrame) -> DataFrame:
    return (
        records.filter(isnotnull(C.PUBLISHED))
        .groupBy(C.PUBLISHED)
        .agg(row_count(RECORD_COUNT))
    )


def _explode_slices() -> Column:
    day = col(C.PUBLISHED)
    return explode(
        array(*(slices.build_slice(day, grain) for grain in slices.SLICE_GRAINS))
    )


def _sum_counts_by_slice(daily_counts: DataFrame, *keys: str) -> DataFrame:
    return (
        daily_counts.groupBy(*keys, "slice")
        .agg(*sum_columns(RECORD_COUNT))
        .select(*keys, "slice.*", RECORD_COUNT)
    )


def _planned_slice_name(plan: Sequence[Row]) -> Column:
    """Build an expression that maps each record to its slice name in the plan."""
    day = col(C.PUBLISHED)
    split_months = {
        row.first_date.replace(day=1) for row in plan if row.grain != "month"
    }
    single_days = {row.first_date for row in plan if row.grain == "day"}
    return (
        when(day.isin(single_days), slices.slice_name(day, "day"))
        .when(trunc(day, "month").isin(split_months), slices.slice_name(day, "week"))
        .otherwise(slices.slice_name(day, "month"))
    )


def _write(sliced: DataFrame, folder: str, max_slice_rows: int, part_rows: int) -> None:
    numbered = assign_partitioned_row_numbers(
        sliced.select(C.SLICE, C.RECORD_ID, *TEXT_COLUMNS),
        by=C.SLICE,
        position=C.RECORD_ID,
        name=C.ROW_NUMBER,
        largest_group=max_slice_rows,
        part_rows=part_rows,
    )
    exports.write_exports(numbered, folder)


def _archive_superseded_exports(
    spark: SparkSession, folder: str, months: Period, current_names: set[str]
) -> None:
    first_month, last_month = months.month_range
    existing_names = exports.list_export_names(spark, folder)
    names_in_period = {
        name
        for name in existing_names
        if first_month <= slices.parse_slice_month(name) <= last_month
    }
    exports.archive_superseded_exports(spark, folder, names_in_period - current_names)


def _warn_over_cap(name: str, num_rows: int, row_cap: int) -> None:
    log.warning(
        "export %s has %d rows, which is at or over the cap of %d",
        name,
        num_rows,
        row_cap,
    )
