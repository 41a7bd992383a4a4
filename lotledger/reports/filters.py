"""Filter options and predicates for the report pages.

"Select all" behaves like an explicit value list, so it excludes nulls. An empty list matches no rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode_outer,
)

from lotledger import columns as C
from lotledger.functions.dates import year_of
from lotledger.functions.reshape import explode_labeled_values

SELECTION_ID = "selection_id"


@dataclass(frozen=True)
class Selection:
    """The filter values selected on a page. ``None`` means "select all"."""

    years: Sequence[int] | None = None
    contract_types: Sequence[str] | None = None
    publication_types: Sequence[str] | None = None

    def passes_types(self) -> Column:
        """Return a predicate matching the selected contract types and publication types."""
        contract_type_filter = is_selected(col(C.CONTRACT_TYPE), self.contract_types)
        return contract_type_filter & is_selected(
            col(C.PUBLICATION_TYPE), self.publication_types
        )

    def passes(self) -> Column:
        """Return a predicate matching the selected years, contract types and publication types."""
        return is_selected(year_of(C.DATE), self.years) & self.passes_types()


DEFAULT_SELECTION = Selection()


def is_selected(column: Column, selected_values: Sequence[object] | None) -> Column:
    """Return a predicate matching the selected values, or any non-null value if given ``None``."""
    return (
        column.isNotNull()
        if selected_values is None
        else column.isin(list(selected_values))
    )


def get_facet_values(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the distinct values of a facet, including null."""
    return df.select(*columns).distinct()


def build_facet_table(
    df: DataFrame, facets: Mapping[str, Column | str], *group_columns: str
) -> DataFrame:
    """Compute the distinct ``facet`` and ``facet_value`` pairs for several facets in one pass."""
    return df.select(
        *group_columns, explode_labeled_values(facets).alias("facet", "facet_value")
    ).distinct()


def get_filter_options(daily_df: DataFrame) -> DataFrame:
    """Return the year and type filter options for the ranking and statistics pages."""
    facets = {
        "year": year_of(C.DATE).cast("string"),
        "contract_type": C.CONTRACT_TYPE,
        "publication_type": C.PUBLICATION_TYPE,
    }
    return build_facet_table(daily_df, facets)


def get_available_years(daily_df: DataFrame) -> list[int]:
    """Return the sorted distinct years. Their low cardinality makes them safe to collect."""
    return sorted(
        year for (year,) in get_facet_values(daily_df, year_of(C.DATE)).collect()
    )


def explode_selections_by_year(
    selections_df: DataFrame, daily_df: DataFrame
) -> DataFrame:
    """Explode each saved selection into one row per selected year, to use year as a join key."""
    available_years = daily_df.agg(collect_set(year_of(C.DATE))).scalar()
    with_years_df = selections_df.withColumn(
        C.YEAR, array_distinct(coalesce("contract_years", available_years))
    )
    return with_years_df.withColumn(C.YEAR, explode_outer(C.YEAR))


def matches_selected_types() -> Column:
    """Return the contract and publication type predicate for mart rows joined to saved selections."""

    def in_selection(selection_column: str, value_column: str) -> Column:
        return array_contains(
            coalesce(selection_column, array(value_column)), col(value_column)
        )

    contract_type_filter = in_selection("contract_types", C.CONTRACT_TYPE)
    return contract_type_filter & in_selection("publication_types", C.PUBLICATION_TYPE)
