"""Ranking page datasets: top companies and contracting authorities by awarded amount.

Names are truncated to 30-character labels, and rows with the same label are summed into one bar.
Pass ``label_length=None`` to group by the full name.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, substring

from lotledger import columns as C
from lotledger.functions.aggregates import sum_columns
from lotledger.operators.joins import union_all
from lotledger.operators.ranking import RANK, desc_with_tiebreakers, top_k
from lotledger.reports.filters import (
    SELECTION_ID,
    is_selected,
    explode_selections_by_year,
)

RANKING_SIZE = 50
LABEL_LENGTH = 30


def attach_company_name(df: DataFrame, companies_df: DataFrame) -> DataFrame:
    """Left join the name from the company directory on tax ID. Null tax IDs get a null name."""
    return df.join(companies_df.select(C.TAX_ID, C.AWARDEE), C.TAX_ID, "left")


def company_ranking(
    company_years_df: DataFrame,
    companies_df: DataFrame,
    years: Sequence[int],
    limit: int = RANKING_SIZE,
    label_length: int | None = LABEL_LENGTH,
) -> DataFrame:
    """Return the top companies by awarded amount in the given years."""
    totals_df = (
        _filter_by_years(company_years_df, years)
        .groupBy(C.TAX_ID)
        .agg(*sum_columns(C.TOTAL))
    )
    return _rank_by_total(
        attach_company_name(totals_df, companies_df), C.AWARDEE, limit, label_length
    )


def rank_authorities(
    authority_years_df: DataFrame,
    years: Sequence[int],
    limit: int = RANKING_SIZE,
    label_length: int | None = LABEL_LENGTH,
) -> DataFrame:
    """Return the top authorities by awarded amount in the given years."""
    return _rank_by_total(
        _filter_by_years(authority_years_df, years), C.AUTHORITY, limit, label_length
    )


def build_rankings_for_selections(
    company_years_df: DataFrame,
    companies_df: DataFrame,
    authority_years_df: DataFrame,
    daily_df: DataFrame,
    selections_df: DataFrame,
) -> DataFrame:
    """Build the company and authority rankings for the years of each saved selection."""
    ranking_inputs = {
        "company": (attach_company_name(company_years_df, companies_df), C.AWARDEE),
        "authority": (authority_years_df, C.AUTHORITY),
    }
    yearly_df = union_all(
        df.withColumns(
            {
                "ranking": lit(ranking),
                "label": _truncate_label(name_column, LABEL_LENGTH),
            }
        ).select("ranking", "label", C.YEAR, C.TOTAL)
        for ranking, (df, name_column) in ranking_inputs.items()
    )
    # Repartition by label first so that aggregating the join's fan-out needs no shuffle.
    totals_df = (
        yearly_df.groupBy("ranking", "label", C.YEAR)
        .agg(*sum_columns(C.TOTAL))
        .repartition("label")
        .join(explode_selections_by_year(selections_df, daily_df), C.YEAR)
        .groupBy(SELECTION_ID, "ranking", "label")
        .agg(*sum_columns(C.TOTAL))
    )
    ranked_df = top_k(
        totals_df,
        desc_with_tiebreakers(C.TOTAL, "label"),
        RANKING_SIZE,
        [SELECTION_ID, "ranking"],
    )
    return ranked_df.select(SELECTION_ID, "ranking", RANK, "label", C.TOTAL)


def _filter_by_years(yearly_df: DataFrame, years: Sequence[int]) -> DataFrame:
    return yearly_df.filter(is_selected(col(C.YEAR), years))


def _rank_by_total(
    df: DataFrame, name_column: str, limit: int, label_length: int | None
) -> DataFrame:
    totals_df = df.groupBy(
        _truncate_label(name_column, label_length).alias(name_column)
    ).agg(*sum_columns(C.TOTAL))
    return top_k(totals_df, desc_with_tiebreakers(C.TOTAL, name_column), limit).select(
        RANK, name_column, C.TOTAL
    )


def _truncate_label(name_column: str, max_length: int | None) -> Column:
    return (
        col(name_column)
        if max_length is None
        else substring(name_column, 1, max_length)
    )
