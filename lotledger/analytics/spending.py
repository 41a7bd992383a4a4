"""Spend analysis by authority hierarchy, dimension, time and company."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    date_add,
    date_from_unix_date,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    sequence,
    size,
    unix_date,
    when,
    year,
)

from lotledger import columns as C
from lotledger.functions.aggregates import sum_where, sum_columns
from lotledger.functions.authorities import LEVEL_SEPARATOR, split_hierarchy_levels
from lotledger.functions.numbers import or_zero, percentage
from lotledger.operators.ranking import RANK, desc_with_tiebreakers, rank_by, top_k
from lotledger.operators.running import running_totals, cumulative_window
from lotledger.parallel import num_partitions_for_input
from lotledger.plans import marts, refine
from lotledger.plans.periods import Period
from lotledger.reports.rankings import attach_company_name
from lotledger.scratch import materialize

CUBE_DIMENSIONS = (C.YEAR, C.ROOT_AUTHORITY, *marts.TYPES)
CUBE_ROWS_PER_TASK = 100_000


def company_spend_per_authority(lots: DataFrame) -> DataFrame:
    """Aggregate spend per authority, year and tax id, excluding null authorities and tax ids."""
    valid_lots = lots.filter(isnotnull(C.AUTHORITY) & isnotnull(C.TAX_ID))
    return marts.aggregate_spend(
        marts.with_year(valid_lots), C.AUTHORITY, C.YEAR, C.TAX_ID
    )


def authority_hierarchy_spend(raw: DataFrame) -> DataFrame:
    """Compute rolled-up and direct spend for every node in the authority hierarchy.

    Takes raw rows because the fact table keeps only the root and leaf of each path.
    """
    node_path = array_join(F.slice("levels", 1, col("depth")), LEVEL_SEPARATOR)
    return (
        marts.aggregate_spend(refine.build_unnumbered_lots(raw), C.AUTHORITY_PATH)
        .withColumn("levels", split_hierarchy_levels(col(C.AUTHORITY_PATH)))
        .filter(size("levels") > 0)
        .withColumn("depth", explode(sequence(lit(1), size("levels"))))
        .groupBy(node_path.alias("node_path"), col("depth").cast("long").alias("depth"))
        .agg(
            F.sum(C.COUNT).alias("lots"),
            *sum_columns(C.TOTAL),
            sum_where(col("depth") == size("levels"), C.TOTAL).alias("direct_total"),
        )
    )


def spend_cube(lots: DataFrame, task_rows: int = CUBE_ROWS_PER_TASK) -> DataFrame:
    """Build a four-dimension cube (16 grouping sets) of lots, amounts and exact company counts.

    ``rolled_up`` is a bitmask of the rolled-up dimensions, with year as the highest bit.
    ``task_rows`` is the target number of (company, base cell) rows per distinct-count task.
    """
    base_spend = materialize(
        marts.aggregate_spend(marts.with_year(lots), *CUBE_DIMENSIONS, C.TAX_ID)
    )
    base_spend = base_spend.withColumn("rolled_up", lit(0).cast("long"))
    cube_keys = ["rolled_up", *CUBE_DIMENSIONS]
    amounts = _expand_grouping_sets(
        base_spend.groupBy(*cube_keys).agg(*sum_columns(C.COUNT, C.TOTAL)),
        *CUBE_DIMENSIONS,
    )
    # Partition by company and root authority (few rows per key) to deduplicate the expanded rows
    # without another shuffle. Each task holds all its distinct rows, so scale tasks with row count.
    num_partitions = max(
        num_partitions_for_input(base_spend), base_spend.count() // task_rows
    )
    companies = (
        base_spend.filter(isnotnull(C.TAX_ID))
        .select(*cube_keys, C.TAX_ID)
        .transform(_expand_grouping_sets, C.ROOT_AUTHORITY)
        .repartition(num_partitions, C.TAX_ID, C.ROOT_AUTHORITY)
        .transform(_expand_grouping_sets, C.YEAR, *marts.TYPES)
        .distinct()
    )
    return (
        amounts.unionByName(companies, allowMissingColumns=True)
        .groupBy(*cube_keys)
        .agg(
            F.sum(C.COUNT).alias("lots"),
            *sum_columns(C.TOTAL),
            count(C.TAX_ID).alias("companies"),
        )
    )


def daily_spend_trend(lots: DataFrame, period: Period) -> DataFrame:
    """Compute gap-filled daily spend per contract type, with 30-day and year-to-date totals."""
    daily_spend = marts.aggregate_spend(
        lots.filter(period.holds(C.DATE)), C.CONTRACT_TYPE, C.DATE
    )
    date_window = Window.partitionBy(C.CONTRACT_TYPE).orderBy(C.DATE)
    # Each row fills the date gap before it; the last row also fills through the end of the period.
    fill_start = coalesce(date_add(lag(C.DATE).over(date_window), 1), lit(period.first))
    fill_end = when(lead(C.DATE).over(date_window).isNull(), period.last).otherwise(
        col(C.DATE)
    )
    is_original_date = col("spend_date") == col(C.DATE)
    trailing_window = (
        Window.partitionBy(C.CONTRACT_TYPE).orderBy("spend_date").rowsBetween(-29, 0)
    )
    ytd_window = cumulative_window(
        [C.CONTRACT_TYPE, year("spend_date")], ["spend_date"]
    )
    return (
        daily_spend.withColumn(
            "days", sequence(unix_date(fill_start), unix_date(fill_end))
        )
        .withColumn("day", explode("days"))
        .withColumn("spend_date", date_from_unix_date("day"))
        .select(
            C.CONTRACT_TYPE,
            "spend_date",
            or_zero(when(is_original_date, col(C.COUNT))).alias("lots"),
            or_zero(when(is_original_date, col(C.TOTAL))).alias(C.TOTAL),
        )
        .withColumn("trailing_30_days", F.sum(C.TOTAL).over(trailing_window))
        .withColumn("year_to_date", F.sum(C.TOTAL).over(ytd_window))
    )


def top_companies_per_authority(lots: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` companies by spend for each authority and year."""
    sort_order = desc_with_tiebreakers(C.TOTAL, C.TAX_ID)
    top_companies = top_k(
        company_spend_per_authority(lots), sort_order, k, [C.AUTHORITY, C.YEAR]
    )
    return attach_company_name(top_companies, marts.all_companies(lots)).select(
        C.AUTHORITY,
        C.YEAR,
        RANK,
        C.TAX_ID,
        C.AWARDEE,
        col(C.COUNT).alias("lots"),
        C.TOTAL,
    )


def company_rank_changes(lots: DataFrame) -> DataFrame:
    """Compute each company's yearly rank and its change from the previous calendar year."""
    yearly_spend = marts.amount_per_company_and_year(
        lots.filter(isnotnull(C.TAX_ID))
    ).drop(C.COUNT)
    company_window = Window.partitionBy(C.TAX_ID).orderBy(C.YEAR)
    is_consecutive_year = lag(C.YEAR).over(company_window) == col(C.YEAR) - 1
    previous_year_columns = {
        "previous_total": when(is_consecutive_year, lag(C.TOTAL).over(company_window)),
        "previous_rank": when(is_consecutive_year, lag(RANK).over(company_window)),
    }
    return (
        rank_by(materialize(yearly_spend), C.TOTAL, [C.YEAR])
        .withColumns(previous_year_columns)
        .withColumn("places_gained", col("previous_rank") - col(RANK))
    )


def company_spend_shares(lots: DataFrame) -> DataFrame:
    """Rank companies with positive spend, largest first, with individual and cumulative shares."""
    totals = marts.aggregate_spend(lots.filter(isnotnull(C.TAX_ID)), C.TAX_ID).drop(
        C.COUNT
    )
    positive_totals = totals.filter(col(C.TOTAL) > 0)
    running_columns = {RANK: lit(1), "running_total": col(C.TOTAL)}
    ranked = running_totals(
        positive_totals, running_columns, order=desc_with_tiebreakers(C.TOTAL, C.TAX_ID)
    )
    grand_total = ranked.agg(F.sum(C.TOTAL)).scalar()
    return ranked.select(
        C.TAX_ID,
        RANK,
        C.TOTAL,
        "running_total",
        percentage(col(C.TOTAL), grand_total).alias("share_pct"),
        percentage(col("running_total"), grand_total).alias("running_pct"),
    )


def _expand_grouping_sets(rows: DataFrame, *dimensions: str) -> DataFrame:
    """Emit each row once per subset of ``dimensions``, nulled out and flagged in ``rolled_up``."""
    dimension_bits = {
        name: 2 ** CUBE_DIMENSIONS[::-1].index(name) for name in dimensions
    }
    grouping_ids = sorted(
        {
            mask & sum(dimension_bits.values())
            for mask in range(2 ** len(CUBE_DIMENSIONS))
        }
    )
    masked_columns = {
        name: when(col("subset").bitwiseAND(bit) == 0, col(name))
        for name, bit in dimension_bits.items()
    }
    return (
        rows.withColumn("subset", explode(lit(grouping_ids)))
        .withColumns(masked_columns | {"rolled_up": col("rolled_up") + col("subset")})
        .drop("subset")
    )
