"""Company page datasets, from the spend mart by company, authority, contract and publication type.

Count charts count mart rows by default. Set ``count_lots`` to count lots instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from lotledger import columns as C
from lotledger.functions.aggregates import row_count, sum_columns
from lotledger.functions.numbers import percentage
from lotledger.functions.reshape import explode_labeled_values
from lotledger.operators.joins import with_key_count
from lotledger.operators.ranking import SHARE, asc_nulls_last, desc_with_tiebreakers
from lotledger.reports import filters
from lotledger.reports.filters import DEFAULT_SELECTION, SELECTION_ID, Selection
from lotledger.scratch import materialize

BREAKDOWNS = {
    "authority": C.AUTHORITY,
    "contract_type": C.CONTRACT_TYPE,
    "publication_type": C.PUBLICATION_TYPE,
}
MART_ROWS = "mart_rows"
MEASURES = (MART_ROWS, C.TOTAL)


def filter_by_tax_id(df: DataFrame, tax_id: str | None = None) -> DataFrame:
    """Filter to an exact tax ID match, or to all non-null tax IDs if ``tax_id`` is ``None``."""
    return df.filter(isnotnull(C.TAX_ID) if tax_id is None else col(C.TAX_ID) == tax_id)


def profile_options(company_dims_df: DataFrame) -> DataFrame:
    """Return the heading names and type filter options for each company."""
    facets = {
        "name": C.AWARDEE,
        "publication_type": C.PUBLICATION_TYPE,
        "contract_type": C.CONTRACT_TYPE,
    }
    return filters.build_facet_table(
        filter_by_tax_id(company_dims_df), facets, C.TAX_ID
    )


def count_chart(
    company_dims_df: DataFrame,
    breakdown: str,
    selection: Selection = DEFAULT_SELECTION,
    count_lots: bool = False,
) -> DataFrame:
    """Return each company's count (``value``) per breakdown ``name``, in descending order."""
    count_expr = F.sum(C.COUNT) if count_lots else count("*")
    return _build_chart(company_dims_df, breakdown, selection, count_expr)


def amount_chart(
    company_dims_df: DataFrame, breakdown: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return each company's amount (``value``) per breakdown ``name``, in descending order."""
    return _build_chart(company_dims_df, breakdown, selection, F.sum(C.TOTAL))


def company_profiles(
    company_dims_df: DataFrame, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return each company's counts, shares and amounts for all three breakdowns."""
    return _build_profiles(
        filter_by_tax_id(company_dims_df).filter(selection.passes_types()), C.TAX_ID
    )


def profiles_for_selections(
    company_dims_df: DataFrame, selections_df: DataFrame
) -> dict[str, DataFrame]:
    """Return each saved selection's company profile, filtered to its types, keyed by measure.

    ``mart_rows`` is sorted for the three count charts and ``importe_total`` for the three amount
    charts. Within each chart, rows are ordered by the measure descending, then by name.
    """
    join_condition = col(C.TAX_ID) == col("nif")
    # Spark pushes the semi join below the mart's aggregation if the mart is not yet materialized.
    joined_df = (
        company_dims_df.drop(C.AWARDEE)
        .join(selections_df, join_condition, "semi")
        .join(selections_df, join_condition)
    )
    profiles_df = _build_profiles(
        materialize(joined_df.filter(filters.matches_selected_types())), SELECTION_ID
    )
    chart_order = asc_nulls_last(SELECTION_ID, "breakdown")
    return {
        measure: profiles_df.orderBy(
            *chart_order, *desc_with_tiebreakers(measure, "name")
        )
        for measure in MEASURES
    }


def _build_chart(
    df: DataFrame, breakdown: str, selection: Selection, agg_expr: Column
) -> DataFrame:
    return (
        df.filter(selection.passes_types())
        .groupBy(C.TAX_ID, col(BREAKDOWNS[breakdown]).alias("name"))
        .agg(agg_expr.alias("value"))
        .orderBy(C.TAX_ID, *desc_with_tiebreakers("value", "name"))
    )


def _build_profiles(df: DataFrame, page_key: str) -> DataFrame:
    """Aggregate each page's breakdowns. They cover the same mart rows, so share one denominator."""
    share = percentage(col(MART_ROWS), col("page_rows")).alias(SHARE)
    return (
        with_key_count(df, page_key, "page_rows")
        .select(
            page_key,
            "page_rows",
            explode_labeled_values(BREAKDOWNS).alias("breakdown", "name"),
            C.TOTAL,
        )
        .groupBy(page_key, "page_rows", "breakdown", "name")
        .agg(row_count(MART_ROWS), *sum_columns(C.TOTAL))
        .select(page_key, "breakdown", "name", MART_ROWS, share, C.TOTAL)
    )
