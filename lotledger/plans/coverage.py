"""Measure the date coverage of downloads and the publication delay of contracts.

Filenames encode date ranges, so the number of distinct names per folder is bounded by the calendar.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    expr,
    inline,
    isnotnull,
    last_day,
    lead,
    row_number,
    struct,
    trunc,
    when,
)

from lotledger import columns as C
from lotledger.functions.aggregates import sum_where
from lotledger.functions.dates import parse_spanish_date
from lotledger.functions.slices import folder_of, parse_slice_filename, slice_date_range
from lotledger.operators.quantiles import cumulative_counts, value_at_percentile
from lotledger.operators.running import cumulative_window


def covered_ranges(files: DataFrame) -> DataFrame:
    """Return the folder and date range of each distinct file with a valid slice name."""
    return (
        files.select(C.FILENAME)
        .distinct()
        .select(C.FILENAME, inline(array(parse_slice_filename(C.FILENAME))))
        .withColumn("ends", slice_date_range(col("month"), col("week"), col("day")))
        .select(folder_of(C.FILENAME).alias("folder"), C.FILENAME, "month", "ends.*")
        .filter("month IS NOT NULL AND first_date <= last_date")
    )


def find_overlapping_exports(files: DataFrame) -> DataFrame:
    """Find pairs of files in a folder whose date ranges overlap, which double-counts contracts."""
    ranges = covered_ranges(files)
    overlap_condition = "a.first_date <= b.last_date AND b.first_date <= a.last_date"
    # The self-join stays small: slices never span months, and a month has at most ~300 names.
    return (
        ranges.alias("a")
        .join(ranges.alias("b"), ["folder", "month"])
        .filter(f"a.filename < b.filename AND {overlap_condition}")
        .selectExpr(
            "a.filename AS filename_a",
            "b.filename AS filename_b",
            "greatest(a.first_date, b.first_date) AS first_date",
            "least(a.last_date, b.last_date) AS last_date",
        )
    )


def find_coverage_gaps(files: DataFrame) -> DataFrame:
    """Find date ranges that no file covers, from each folder's first to its last covered month."""
    folder_window = Window.partitionBy("folder").orderBy("first_date", C.FILENAME)
    covered_until = F.max("last_date").over(
        cumulative_window(["folder"], ["first_date", C.FILENAME])
    )
    next_start = lead("first_date").over(folder_window)
    gap_after = struct(
        date_add(covered_until, 1).alias("first_date"),
        coalesce(date_sub(next_start, 1), last_day("month")).alias("last_date"),
    )
    leading_gap = struct(
        when(row_number().over(folder_window) == 1, col("month")).alias("first_date"),
        date_sub("first_date", 1).alias("last_date"),
    )
    return (
        covered_ranges(files)
        .select("folder", array(leading_gap, gap_after).alias("gaps"))
        .select("folder", inline("gaps"))
        .withColumn("missing_days", expr("datediff(last_date, first_date) + 1L"))
        .filter("missing_days > 0")
    )


def publication_delay(records: DataFrame, late_after_days: int = 90) -> DataFrame:
    """Summarize the days from contract signing to publication, by publication month."""
    delays = (
        records.filter(isnotnull(C.TITLE))
        .select(
            C.RECORD_ID,
            trunc(C.PUBLISHED, "month").alias("period_start"),
            datediff(C.PUBLISHED, parse_spanish_date(col(C.DATE))).alias("delay"),
        )
        .groupBy(C.RECORD_ID, "period_start")
        .agg(F.max("delay").alias("delay"))
        .filter("delay IS NOT NULL")
        .withColumn("delay", col("delay").cast("long"))
    )
    return (
        cumulative_counts(delays, ["period_start"], "delay")
        .groupBy("period_start")
        .agg(
            F.sum("rows").alias("contracts"),
            value_at_percentile("delay", 50).alias("median_days"),
            value_at_percentile("delay", 90).alias("p90_days"),
            F.max("delay").alias("max_days"),
            sum_where(col("delay") > late_after_days, "rows").alias("late_contracts"),
        )
    )
