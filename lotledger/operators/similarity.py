"""Exact similarity self-join for strings within an edit distance of two.

Each string is split into four segments. Two edits affect at most two of them, so a similar string
contains the other two, shifted by at most one character. Each pair of segments forms a blocking
key, and only strings in the same block are compared.

A long phrase common to many strings produces an oversized block. Such a block is split recursively
on the two remaining segments until it is small or all its pairs match. The cost therefore scales
with the input and output size, and no pair is missed.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr, levenshtein

from lotledger.functions.aggregates import row_count
from lotledger.operators.joins import null_safe_join, union_all
from lotledger.parallel import over_all_cores
from lotledger.scratch import materialize

MAX_EDIT_DISTANCE = 2
MAX_BLOCK_SIZE = 32
_NUM_SEGMENTS = 4


def find_similar_text_pairs(
    texts: DataFrame, max_block_size: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Return similar pairs ``text_a`` < ``text_b`` and their ``edits`` from one column of distinct strings."""
    # Segment each string at its own length (as an anchor), and also at lengths one and two
    # characters shorter, so that it can match shorter anchors.
    pending = (
        texts.toDF("text")
        .selectExpr(
            "text",
            "text AS rest",
            f"explode(sequence(0, {MAX_EDIT_DISTANCE})) AS growth",
        )
        .selectExpr(
            "*", "growth = 0 AS anchor", "bigint(length(text) - growth) AS block"
        )
        .filter("block >= 0")
    )
    candidate_dfs = []
    while not candidate_dfs or not pending.isEmpty():
        keyed_df = _expand_blocking_keys(over_all_cores(pending, "text", "block"))
        blocks = materialize(_filter_to_shared_blocks(keyed_df, max_block_size))
        candidate_dfs.append(_generate_candidate_pairs(blocks.filter("NOT crowded")))
        pending = blocks.filter("crowded").drop("crowded")
    candidates = over_all_cores(union_all(candidate_dfs), "text_a", "text_b").distinct()
    # levenshtein returns -1 when the distance exceeds the threshold.
    edit_distance = levenshtein("text_a", "text_b", MAX_EDIT_DISTANCE).cast("long")
    return candidates.withColumn("edits", edit_distance).filter("edits > 0")


def _segment_splits_sql() -> str:
    """Return SQL listing each pair of segments that may differ, and the first one's length change."""
    splits = (
        f"named_struct('first', {first}, 'second', {second}, 'shift', {shift})"
        for first, second in combinations(range(_NUM_SEGMENTS), 2)
        for shift in ((0,) if second == first + 1 else (-1, 0, 1))
    )
    return f"inline(array({', '.join(splits)}))"


def _expand_blocking_keys(pending: DataFrame) -> DataFrame:
    """Emit one row per possible split, moving two segments of ``rest`` into the block hash."""

    def segment_start_sql(segment: str) -> str:
        return f"int(({segment}) * (length(rest) - growth) div {_NUM_SEGMENTS})"

    def substring_sql(start: str, end: str) -> str:
        return f"substr(rest, {start} + 1, {end} - {start})"

    key_segments_sql = f"{substring_sql('0', 'a')}, {substring_sql('b', 'c')}, {substring_sql('d', 'length(rest)')}"
    return (
        pending.selectExpr("*", _segment_splits_sql())
        .filter("second = first + 1 OR growth - shift <= 1")
        .selectExpr(
            "*",
            f"{segment_start_sql('first')} AS a",
            f"{segment_start_sql('first + 1')} + shift AS b",
            f"{segment_start_sql('second')} + shift AS c",
            f"{segment_start_sql('second + 1')} + growth AS d",
        )
        .filter("a <= b AND c <= d")
        .selectExpr(
            "text",
            f"concat({substring_sql('a', 'b')}, {substring_sql('c', 'd')}) AS rest",
            "growth",
            "anchor AND shift = 0 AS anchor",
            f"xxhash64(block, first, second, {key_segments_sql}) AS block",
        )
    )


def _filter_to_shared_blocks(keyed_df: DataFrame, max_block_size: int) -> DataFrame:
    remaining_length = expr("max(length(rest) - growth) AS open_length")
    blocks = (
        keyed_df.groupBy("block")
        .agg(
            count_if("anchor").alias("anchors"), row_count("members"), remaining_length
        )
        .filter("anchors > 0 AND members > 1")
        .selectExpr(
            "block",
            f"anchors > {max_block_size} AND open_length > {MAX_EDIT_DISTANCE} AS crowded",
        )
    )
    # Spark's size estimates ignore explode. Materialize the blocks so they are broadcast only if small.
    return null_safe_join(keyed_df, materialize(blocks), ["block"])


def _generate_candidate_pairs(members: DataFrame) -> DataFrame:
    anchors = members.filter("anchor").selectExpr("block", "text AS other")
    pairs = null_safe_join(members, anchors, ["block"]).filter("text != other")
    return pairs.selectExpr(
        "least(text, other) AS text_a", "greatest(text, other) AS text_b"
    )
