"""Helpers for comparing a query's results with its reference SQL run in DuckDB."""

import math
import os
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from lotledger.queries.sql import statement
from lotledger.sources.tables import INPUT_SCHEMAS

# Ratios allow for floating-point error. All other values, including money, must match exactly.
_RATIO_SUFFIXES = ("_pct", "concentration")


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each input table."""
    conn = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = f"{data_dir}/{name}.parquet"
        file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
        conn.execute(f"CREATE VIEW {name} AS FROM '{file_pattern}'")
    return conn


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as conn:
        return conn.execute(sql).fetchall()


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, comparing float values last."""

    def sort_key(row: tuple) -> list:
        cells = sorted(enumerate(row), key=lambda cell: isinstance(cell[1], float))
        return [(index, value is None, value) for index, value in cells]

    return sorted(map(tuple, rows), key=sort_key)


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> int:
    """Assert that column names and rows match the reference SQL, and return the row count."""
    with connect(data_dir) as conn:
        expected = sort_rows(conn.execute(statement(query_name)).fetchall())
        assert df.columns == [column[0] for column in conn.description]
    actual = rows_of(df)
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"
    ratio_flags = [column.endswith(_RATIO_SUFFIXES) for column in df.columns]
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row, ratio_flags)
        ), f"{actual_row} is not {expected_row}"
    return len(actual)


def _values_match(got: object, wanted: object, is_ratio: bool) -> bool:
    return got == wanted or (is_ratio and math.isclose(got, wanted, rel_tol=1e-12))
