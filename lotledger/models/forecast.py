"""Forecast monthly lot counts from an annual trend and a seasonal profile.

Each month is compared with the same month in other years. A recurring peak is therefore forecast
in full, while a one-off backlog affects neither the seasonality nor the trend.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, make_date, month

from lotledger import columns as C
from lotledger.functions.aggregates import row_count, sum_columns
from lotledger.functions.numbers import or_zero
from lotledger.scratch import materialize
from lotledger.shipping import ship_package

MONTHS = 12
# Lot count at which a type's own trend and seasonality get the same weight as the pooled ones.
_MIN_LOTS_FOR_TYPE_MODEL = 2000


def forecast_monthly_awards(
    lots: DataFrame, year: int, history_years: int = 4
) -> DataFrame:
    """Forecast each month of ``year`` per publication type from the preceding ``history_years``.

    The ``lots`` output column is the month's actual count to date and does not affect
    ``forecast_lots``.
    """
    if history_years < 2:
        raise ValueError("a trend needs at least two years of history")
    years = range(year - history_years, year)
    monthly = materialize(
        lots.filter(
            isnotnull(C.PUBLICATION_TYPE) & F.year(C.DATE).between(years[0], year)
        )
        .groupBy(
            C.PUBLICATION_TYPE,
            F.year(C.DATE).alias("year"),
            month(C.DATE).alias("month"),
        )
        .agg(row_count("lots"))
    )
    history = monthly.filter(col("year") < year)
    actual = monthly.filter(col("year") == year)
    pooled_counts = _build_year_month_matrix(
        history.groupBy("year", "month").agg(*sum_columns("lots")).toArrow(), years
    )

    def forecast_group(counts: pa.Table) -> pa.Table:
        return pa.table(
            {
                C.PUBLICATION_TYPE: pa.repeat(counts[C.PUBLICATION_TYPE][0], MONTHS),
                "month": np.arange(1, MONTHS + 1, dtype=np.int32),
                "forecast_lots": forecast_next_year(
                    _build_year_month_matrix(counts, years), pooled_counts
                ),
            }
        )

    ship_package(lots.sparkSession)
    return (
        history.groupBy(C.PUBLICATION_TYPE)
        .applyInArrow(
            forecast_group,
            f"{C.PUBLICATION_TYPE} string, month int, forecast_lots double",
        )
        .join(actual, [C.PUBLICATION_TYPE, "month"], "left")
        .select(
            C.PUBLICATION_TYPE,
            make_date(lit(year), "month", lit(1)).alias("period_start"),
            or_zero("lots").alias("lots"),
            "forecast_lots",
        )
    )


def forecast_next_year(
    type_counts: np.ndarray, pooled_counts: np.ndarray
) -> np.ndarray:
    """Forecast the next twelve months from a year-by-month count matrix.

    Estimates for low-volume types are shrunk towards those pooled across all types.
    """
    weight = type_counts.sum() / (type_counts.sum() + _MIN_LOTS_FOR_TYPE_MODEL)
    seasonality = weight * _seasonal_profile(type_counts) + (
        1 - weight
    ) * _seasonal_profile(pooled_counts)
    levels = _estimate_annual_levels(type_counts, seasonality)
    pooled_levels = _estimate_annual_levels(
        pooled_counts, _seasonal_profile(pooled_counts)
    )
    growth = _extrapolate_linear_trend(pooled_levels) / (pooled_levels.mean() or 1)
    return seasonality * max(
        weight * _extrapolate_linear_trend(levels)
        + (1 - weight) * growth * levels.mean(),
        0,
    )


def _build_year_month_matrix(counts: pa.Table, years: range) -> np.ndarray:
    matrix = np.zeros((len(years), MONTHS))
    matrix[counts["year"].to_numpy() - years[0], counts["month"].to_numpy() - 1] = (
        counts["lots"]
    )
    return matrix


def _seasonal_profile(counts: np.ndarray) -> np.ndarray:
    """Return each month's median share of the year, normalised and ignoring years with no lots."""
    active_years = counts[counts.any(axis=1)]
    shares = np.median(active_years / active_years.sum(axis=1, keepdims=True), axis=0)
    return shares / shares.sum() if shares.any() else np.full(MONTHS, 1 / MONTHS)


def _estimate_annual_levels(counts: np.ndarray, seasonality: np.ndarray) -> np.ndarray:
    """Estimate each year's total, trimming the months with the lowest and highest residual."""
    totals = counts.sum(axis=1)
    inlier_months = np.argsort(
        counts - np.outer(totals, seasonality), axis=1, kind="stable"
    )[:, 1:-1]
    trimmed_totals = np.take_along_axis(counts, inlier_months, axis=1).sum(axis=1)
    shares = seasonality[inlier_months].sum(axis=1)
    return np.divide(trimmed_totals, shares, out=totals, where=shares > 0)


def _extrapolate_linear_trend(levels: np.ndarray) -> float:
    """Fit a least-squares line to the levels and predict the next value."""
    return np.polyval(np.polyfit(np.arange(len(levels)), levels, 1), len(levels))
