"""Parse the contracting authority hierarchy, which the portal exports as a delimited path."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    lit,
    split,
    substring_index,
    try_element_at,
    when,
)

# Regex for the delimiter between levels, and the maximum number of levels to parse.
LEVEL_SEPARATOR = "··>"
MAX_DEPTH = 5


def split_hierarchy_levels(path: Column) -> Column:
    """Return the non-empty levels among the first five, root first and untrimmed."""
    return array_remove(F.slice(split(path, LEVEL_SEPARATOR), 1, MAX_DEPTH), "")


def hierarchy_root(path: Column) -> Column:
    """Return the first level, even if it is empty."""
    return substring_index(path, LEVEL_SEPARATOR, 1)


def hierarchy_leaf(path: Column) -> Column:
    """Return the deepest non-empty level among the first five, or null if there is none."""
    # Fast path: the last level is almost always non-empty and can be extracted without a split.
    truncated_path = substring_index(path, LEVEL_SEPARATOR, MAX_DEPTH)
    last_level = substring_index(truncated_path, LEVEL_SEPARATOR, -1)
    return when(last_level != "", last_level).otherwise(
        try_element_at(split_hierarchy_levels(path), lit(-1))
    )
