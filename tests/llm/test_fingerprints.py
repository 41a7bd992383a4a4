"""Test bottom-k sketches against exact shingle sets."""

import pytest
from pyspark.sql.functions import col

from lotledger.llm.fingerprints import (
    BottomKSketcher,
    fingerprint_documents,
    from_hex,
    to_hex,
)
from tests.builders import make_df
from tests.comparison import sort_rows, rows_of
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.plans import get_plan_text

WORDS = generate_text(1, 9000).split()


def shingles(text):
    words = split_words((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def passage(start, end):
    return " ".join(WORDS[start:end])


def compare_pairs(spark, sketcher, pairs):
    pairs_df = make_df(spark, pairs, "a string, b string")
    sketches_df = pairs_df.select(
        sketcher.of(col("a")).alias("a"), sketcher.of(col("b")).alias("b")
    )
    a, b = col("a"), col("b")
    metrics = (
        sketcher.resemblance(a, b),
        sketcher.containment(a, b),
        sketcher.distinct_shingles(a),
    )
    return [tuple(row) for row in sketches_df.select(*metrics).collect()]


def test_metrics_are_exact_for_short_texts(spark):
    pairs = [(passage(0, 24), passage(10, 44)), ("A b", "a\tB"), ("a b", "b a")]
    pairs += [(None, ""), ("a", "")]
    expected = [(0.25, 0.5, 20), (1, 1, 1), (0, 0, 1), (1, 1, 0), (0, 0, 1)]
    assert compare_pairs(spark, BottomKSketcher(), pairs) == expected


def test_metrics_are_within_sampling_error_for_long_texts(spark):
    pairs = [
        (passage(0, 6004), passage(3000, 9000)),
        (passage(0, 3004), passage(0, 9000)),
    ]
    overlapping, contained = compare_pairs(spark, BottomKSketcher(1024), pairs)
    assert overlapping == pytest.approx((1 / 3, 1 / 2, 6000), rel=0.12)
    assert contained == pytest.approx((1 / 3, 1, 3000), rel=0.12)
    assert (
        compare_pairs(spark, BottomKSketcher(2), [("far too small", passage(0, 9000))])[
            0
        ][1]
        is None
    )


def test_merged_partial_sketches_equal_full_sketch(spark):
    sketcher = BottomKSketcher(64)
    parts = [("parts", passage(start, start + 304)) for start in range(0, 9000, 300)]
    rows = [*parts, ("whole", passage(0, 9000)), (None, None)]
    texts_df = make_df(spark, rows, "hash string, t string")
    merged_df = sketcher.merge_by(
        texts_df.withColumn("sketch", sketcher.of(col("t"))), "hash"
    )
    (_, merged_sketch), (_, full_sketch), null_row = rows_of(merged_df)
    assert (
        merged_sketch == full_sketch
        and len(full_sketch) == 64
        and null_row == (None, [])
    )
    assert "row_number(), 64, Partial" in get_plan_text(merged_df)


def test_edge_cases_get_fingerprints_that_round_trip_through_hex(spark):
    fingerprints_df = fingerprint_documents(make_documents_df(spark, edge_case_rows()))
    expected = sort_rows(
        (doc_id, len(shingles(text))) for doc_id, text in edge_case_rows()
    )
    assert rows_of(fingerprints_df, "doc_id", "n_shingles") == [
        (doc_id, size if size < 128 else pytest.approx(size, rel=0.3))
        for doc_id, size in expected
    ]
    assert fingerprints_df.filter(
        from_hex(to_hex(col("sketch"))) != col("sketch")
    ).isEmpty()
