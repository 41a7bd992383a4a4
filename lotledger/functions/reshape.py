"""Expressions for unpivoting columns into rows."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, lit, map_from_arrays


def explode_labeled_values(values_by_label: Mapping[str, Column | str]) -> Column:
    """Explode a mapping into one (label, value) row per entry."""
    return explode(
        map_from_arrays(lit(list(values_by_label)), array(*values_by_label.values()))
    )
