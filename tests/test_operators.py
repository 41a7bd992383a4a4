"""Tests for the DataFrame operators against pure-Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from lotledger.functions.aggregates import max_by_weight
from lotledger.functions.keys import fingerprint, row_hash
from lotledger.operators.joins import null_safe_join
from lotledger.operators.numbering import assign_partitioned_row_numbers
from lotledger.operators.quantiles import lower_median
from lotledger.operators.ranking import rank_by, sample_rows
from lotledger.operators.running import running_totals
from tests.builders import make_df
from tests.comparison import sort_rows, rows_of

pytestmark = pytest.mark.usefixtures("many_partitions")

RNG = random.Random(1)
NAMES = ["hot", "hot", "hot", "cold", "", None]
ROWS = [
    (RNG.choice(NAMES), n, RNG.choice([5, 5, RNG.randint(-9, 99)])) for n in range(300)
]
ROWS.append(("single", 300, 0))
SCHEMA = "name string, id long, value long"


def group_rows(rows):
    groups = defaultdict(list)
    for name, *rest in rows:
        groups[name].append(rest)
    return groups.items()


def test_null_join_keys_match_each_other_but_not_empty_strings(spark):
    left_df = make_df(spark, [(None, 1), ("", 2), ("a", 3)], "key string, x long")
    right_df = make_df(spark, [(None, 10), ("", 20)], "key string, y long")
    joined_df = null_safe_join(left_df, right_df, ["key"], "left")
    assert rows_of(joined_df) == [("", 2, 20), ("a", 3, None), (None, 1, 10)]


def test_hashes_distinguish_null_positions_and_field_boundaries(spark):
    keys = [(None, "a"), ("a", None), ("a", ""), ("", "a"), ("a|", "b"), ("a", "|b")]
    hashed_df = make_df(spark, keys, "x string, y string").select(
        row_hash("x", "y"), F.hex(fingerprint("x", "y"))
    )
    assert [len(set(column)) for column in zip(*hashed_df.collect(), strict=True)] == [
        6,
        6,
    ]


def test_max_by_weight_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    names_df = make_df(
        spark, [(None, 9), ("b", 2), ("a", 2), ("A", 1)], "name string, weight long"
    )
    assert rows_of(names_df.agg(max_by_weight("name", "weight"))) == [("a",)]


def test_running_totals_carry_across_range_partitions(spark):
    total_exprs = {"total": col("value")}
    result_df = running_totals(
        make_df(spark, ROWS, SCHEMA), total_exprs, by=["name"], order=["id"]
    )
    expected = (
        (name, *row, total)
        for name, rows in group_rows(ROWS)
        for row, total in zip(rows, accumulate(value for _, value in rows), strict=True)
    )
    assert rows_of(result_df) == sort_rows(expected)


def test_ties_share_a_rank_and_leave_a_gap(spark):
    expected = (
        (name, row_id, value, 1 + sum(other > value for _, other in rows))
        for name, rows in group_rows(ROWS)
        for row_id, value in rows
    )
    assert rows_of(
        rank_by(make_df(spark, ROWS, SCHEMA), "value", ["name"])
    ) == sort_rows(expected)


def test_median_is_exact_for_values_in_the_same_bucket(spark):
    rows = (
        ROWS + [("close", n, 10**9 + n * n % 17) for n in range(40)] + [("low", 0, -7)]
    )
    expected = (
        (name, len(group), sorted(value for _, value in group)[(len(group) - 1) // 2])
        for name, group in group_rows(rows)
    )
    medians_df = lower_median(make_df(spark, rows, SCHEMA), ["name"], "value")
    assert rows_of(medians_df) == sort_rows(expected)


def test_sample_depends_on_seed_but_not_row_order(spark):
    def draw_sample(rows, seed):
        return rows_of(
            sample_rows(make_df(spark, rows, SCHEMA), 5, ["id"], seed, ["name"])
        )

    sample = draw_sample(ROWS, 1)
    assert Counter(row[0] for row in sample) == {
        n: min(5, len(rows)) for n, rows in group_rows(ROWS)
    }
    assert sample == draw_sample(ROWS[::-1], 1) != draw_sample(ROWS, 2)


def test_sampling_is_uniform_within_each_stratum(spark):
    df = spark.range(8000).selectExpr("id div 4 AS stratum", "id % 4 AS place")
    sample_df = sample_rows(df, 1, ["stratum", "place"], 42, ["stratum"])
    assert all(
        420 < count < 580 for _, count in sample_df.groupBy("place").count().collect()
    )


@pytest.mark.parametrize(("part_rows", "copies"), [(1000, 3), (20, 3), (20, 150)])
def test_row_numbering_gives_duplicates_distinct_numbers_and_splits_large_groups(
    spark, part_rows, copies
):
    rows = [(name, n * n - 500, value) for name, n, value in ROWS] + [
        ("hot", 1001, 0)
    ] * copies
    numbered_df = assign_partitioned_row_numbers(
        make_df(spark, rows[::-1], SCHEMA),
        by="name",
        position="id",
        name="number",
        largest_group=max(len(group) for _, group in group_rows(rows)),
        part_rows=part_rows,
    )
    actual = numbered_df.withColumn("partition", spark_partition_id()).collect()
    expected = (
        (name, *row, row_number)
        for name, group in group_rows(rows)
        for row_number, row in enumerate(sorted(group), start=1)
    )
    assert sort_rows(row[:-1] for row in actual) == sort_rows(expected)
    hot_key_partitions = [
        row.partition
        for row in sorted(actual, key=lambda row: row.number)
        if row.name == "hot"
    ]
    assert hot_key_partitions == sorted(hot_key_partitions)
    assert (len(set(hot_key_partitions)) == 1) == (part_rows == 1000)
