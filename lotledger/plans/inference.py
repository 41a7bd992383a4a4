"""Schema inference for exploring raw data. The jobs themselves read all columns as strings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, get, isnull, lit, when

from lotledger import columns as C
from lotledger.schema import TEXT_COLUMNS

# From narrowest to widest. A column gets the widest type that any of its values needs.
_INFERRED_TYPES = ("bigint", "double", "string")


def infer_schema(
    raw: DataFrame, type_overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Infer the type of each text column, per file and overall (rows with a null filename).

    ``type_overrides`` maps columns to explicit types. By default it keeps ``referencia`` as a
    string to preserve leading zeros.
    """
    type_overrides = (
        {C.REF_NUMBER: "string"} if type_overrides is None else type_overrides
    )
    if unknown := sorted(set(type_overrides) - set(TEXT_COLUMNS)):
        raise ValueError(
            f"cannot force the type of unknown columns: {', '.join(unknown)}"
        )
    per_file = raw.groupBy(C.FILENAME).agg(
        *(expr(f"count({name}) AS {name}_values") for name in TEXT_COLUMNS),
        *(
            F.max(_narrowest_type_index(name)).alias(f"{name}_type")
            for name in TEXT_COLUMNS
        ),
    )
    overall = per_file.selectExpr(
        f"NULL AS {C.FILENAME}",
        *(f"coalesce(sum({name}_values), 0)" for name in TEXT_COLUMNS),
        *(f"max({name}_type)" for name in TEXT_COLUMNS),
    )
    stack_args = ", ".join(
        f"'{name}', {name}_values, {name}_type" for name in TEXT_COLUMNS
    )
    inferred_type = coalesce(
        get(lit(list(_INFERRED_TYPES)), "type_number"), lit("string")
    )
    for name, override_type in type_overrides.items():
        inferred_type = when(col("column_name") == name, override_type).otherwise(
            inferred_type
        )
    return (
        per_file.union(overall)
        .selectExpr(
            C.FILENAME,
            f"stack({len(TEXT_COLUMNS)}, {stack_args}) (column_name, value_count, type_number)",
        )
        .select(
            C.FILENAME,
            "column_name",
            "value_count",
            inferred_type.alias("inferred_type"),
        )
    )


def with_inferred_types(
    raw: DataFrame, type_overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Cast each text column to the type inferred across all files."""
    overall = infer_schema(raw, type_overrides).filter(isnull(C.FILENAME))
    column_types = overall.select("column_name", "inferred_type").collect()
    return raw.withColumns(
        {name: col(name).cast(data_type) for name, data_type in column_types}
    )


def _narrowest_type_index(name: str) -> Column:
    """Return the ``_INFERRED_TYPES`` index of each value's narrowest type, or null for null."""
    return expr(
        rf"CASE WHEN NOT {name} RLIKE r'^[-+]?\d+(\.\d+)?\z' THEN 2"
        rf" ELSE int(NOT {name} RLIKE r'^[-+]?\d{{1,18}}\z') END"
    )
