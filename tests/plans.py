"""Helpers for inspecting the physical plans of query results and of a job's intermediate writes."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def get_plan_text(df: DataFrame) -> str:
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def count_shuffles(column: str, plan: str) -> int:
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", plan))


def assert_scalable(plan: str) -> None:
    slow_operators = [operator for operator in SLOW_OPERATORS if operator in plan]
    assert not slow_operators, f"the plan has {slow_operators}"


@contextmanager
def written_plans(check: Callable[[str], None] | None = None) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written inside the ``with`` block.

    If ``check`` is given, each plan is passed to it instead of being added to the yielded list.
    """
    plans = []
    original_init = DataFrameWriter.__init__

    def patched_init(writer: DataFrameWriter, df: DataFrame) -> None:
        (check or plans.append)(get_plan_text(df))
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", patched_init):
        yield plans
