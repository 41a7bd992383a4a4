"""Statistics page datasets: time series from the daily mart. Empty periods are not gap-filled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, year

from lotledger import columns as C
from lotledger.functions.aggregates import sum_columns
from lotledger.functions.dates import GRAINS, period_start
from lotledger.functions.reshape import explode_labeled_values
from lotledger.operators.ranking import asc_nulls_last
from lotledger.reports import filters
from lotledger.reports.filters import DEFAULT_SELECTION, SELECTION_ID, Selection

PERIOD = "period_start"
# Measure column names for the type breakdown charts.
SERIES_COUNT = "count_contracts"
SERIES_AMOUNT = "total_importe"
BREAKDOWNS = {"publication_type": C.PUBLICATION_TYPE, "contract_type": C.CONTRACT_TYPE}
# Time axis column name for a single chart, keyed by grain.
AXIS_COLUMNS = {"year": "anio", "quarter": "trimestre", "month": "mes", "day": "dia"}


def roll_up_by_period(
    daily_df: DataFrame, grains: Sequence[str] = GRAINS, by: Sequence[str] = ()
) -> DataFrame:
    """Roll up daily amounts and counts to all the given grains in one pass."""
    periods = explode_labeled_values(
        {grain: period_start(col(C.DATE), grain) for grain in grains}
    )
    return (
        daily_df.select(periods.alias("grain", PERIOD), *by, C.TOTAL, C.COUNT)
        .groupBy("grain", PERIOD, *by)
        .agg(*sum_columns(C.TOTAL, C.COUNT))
    )


def build_time_series(
    daily_df: DataFrame,
    selection: Selection = DEFAULT_SELECTION,
    grains: Sequence[str] = GRAINS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the selection's amounts and counts by grain and period, in date order."""
    periods_df = roll_up_by_period(daily_df.filter(selection.passes()), grains, by)
    return periods_df.orderBy(*asc_nulls_last("grain", PERIOD, *by))


def build_time_series_by_type(
    daily_df: DataFrame,
    type_column: str,
    selection: Selection = DEFAULT_SELECTION,
    grains: Sequence[str] = GRAINS,
) -> DataFrame:
    """Build the time series grouped by publication type or contract type."""
    return (
        build_time_series(daily_df, selection, grains, [type_column])
        .withColumnsRenamed({C.COUNT: SERIES_COUNT, C.TOTAL: SERIES_AMOUNT})
        .select("grain", PERIOD, type_column, SERIES_COUNT, SERIES_AMOUNT)
    )


def build_totals_chart(
    daily_df: DataFrame, grain: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Build a chart of amounts and counts at a single grain."""
    series_df = build_time_series(daily_df, selection, [grain])
    return series_df.select(col(PERIOD).alias(AXIS_COLUMNS[grain]), C.TOTAL, C.COUNT)


def build_type_chart(
    daily_df: DataFrame,
    grain: str,
    type_column: str,
    measure: str,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Build a chart of ``count_contracts`` or ``total_importe`` by type at a single grain."""
    series_df = build_time_series_by_type(daily_df, type_column, selection, [grain])
    return series_df.select(
        col(PERIOD).alias(AXIS_COLUMNS[grain]), type_column, measure
    )


def build_statistics_for_selections(
    daily_df: DataFrame, selections_df: DataFrame
) -> DataFrame:
    """Build the time series for each saved selection."""
    daily_totals_df = (
        _join_selections(daily_df, selections_df)
        .groupBy(SELECTION_ID, C.DATE)
        .agg(*sum_columns(C.TOTAL, C.COUNT))
    )
    periods_df = roll_up_by_period(daily_totals_df, by=[SELECTION_ID])
    return periods_df.select(SELECTION_ID, "grain", PERIOD, C.TOTAL, C.COUNT)


def build_type_charts(
    daily_df: DataFrame, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Build all 16 type breakdown charts for one selection of years and types.

    There is one chart per measure, ``breakdown`` and ``grain``, ordered by date and then type.
    """
    return _aggregate_by_type(daily_df.filter(selection.passes()))


def build_type_charts_for_selections(
    daily_df: DataFrame, selections_df: DataFrame
) -> DataFrame:
    """Build the charts from ``build_type_charts`` for each saved selection."""
    return _aggregate_by_type(_join_selections(daily_df, selections_df), SELECTION_ID)


def _join_selections(daily_df: DataFrame, selections_df: DataFrame) -> DataFrame:
    """Join each daily mart row to every saved selection whose filters it matches."""
    selection_years_df = filters.explode_selections_by_year(selections_df, daily_df)
    return daily_df.join(selection_years_df, year(C.DATE) == col(C.YEAR)).filter(
        filters.matches_selected_types()
    )


def _aggregate_by_type(daily_df: DataFrame, *page_keys: str) -> DataFrame:
    breakdowns = explode_labeled_values(BREAKDOWNS).alias("breakdown", "name")
    unpivoted_df = daily_df.select(*page_keys, breakdowns, C.DATE, C.TOTAL, C.COUNT)
    key_columns = [*page_keys, "breakdown", "grain", PERIOD, "name"]
    return (
        roll_up_by_period(unpivoted_df, by=[*page_keys, "breakdown", "name"])
        .select(
            *key_columns,
            col(C.COUNT).alias(SERIES_COUNT),
            col(C.TOTAL).alias(SERIES_AMOUNT)
        )
        .orderBy(*asc_nulls_last(*key_columns))
    )
