"""Test suffix-array substring deduplication against a brute-force reference."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from lotledger.llm import arrays, minimizers, queries, repeats
from lotledger.llm.suffix_array import LEFT_DIVERSE, Pieces, find_repeats
from lotledger.llm.suffix_buckets import SuffixBuckets
from tests.comparison import sort_rows, rows_of
from tests.llm.corpora import (
    make_documents_df,
    read_document_rows,
    edge_case_rows,
    generate_text,
)

TEXTS = st.lists(st.text("ab", max_size=40).map(str.encode), min_size=1, max_size=5)


def covered_bytes(contents, width):
    """Yield a mask per text marking the bytes inside any window that occurs more than once."""
    counts = Counter(
        hash(c[i : i + width]) for c in contents for i in range(len(c) - width + 1)
    )
    for content in contents:
        mask = np.zeros(len(content), bool)
        for i in range(len(content) - width + 1):
            if counts[hash(content[i : i + width])] > 1:
                mask[i : i + width] = True
        yield mask


def expected_removal(rows, width):
    contents = [(text or "").encode() for _, text in rows]
    for row, content, mask in zip(
        rows, contents, covered_bytes(contents, width), strict=True
    ):
        spans = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
            -1, 2
        )
        kept_bytes = np.frombuffer(content, np.uint8)[~mask].tobytes()
        yield row[0], len(content), list(map(tuple, spans.tolist())), kept_bytes


def find_maximal_repeats(contents, width):
    """Map each maximal repeat to its set of (text index, start offset) occurrences."""
    occurrences = defaultdict(set)
    for text_index, content in enumerate(contents):
        for start in range(len(content)):
            for end in range(start + width, len(content) + 1):
                occurrences[content[start:end]].add((text_index, start))

    def has_diverse_context(positions, offset):
        return (
            len(
                {
                    contents[n][pos + offset : pos + offset + 1] or n
                    for n, pos in positions
                }
            )
            > 1
        )

    return {
        s: positions
        for s, positions in occurrences.items()
        if has_diverse_context(positions, -1) and has_diverse_context(positions, len(s))
    }


@examples(deadline=None, database=None)
@given(TEXTS, st.integers(1, 6))
def test_find_repeats_returns_maximal_repeats_with_all_occurrences(contents, width):
    contents = [content.ljust(width, b"a") for content in contents]
    sizes = np.array(list(map(len, contents)))
    data = b"".join(contents)
    offsets = arrays.lengths_to_offsets(sizes)
    left_contexts = np.full(len(sizes), LEFT_DIVERSE)
    pieces = Pieces(
        np.frombuffer(data, np.uint8),
        offsets,
        sizes - width + 1,
        left_contexts,
        sizes**0,
    )
    actual = {
        data[starts[0] : starts[0] + size]: sorted(starts)
        for size, _, starts in find_repeats(pieces, width)
    }
    assert actual == {
        repeat: sorted(offsets[text_index] + start for text_index, start in occurrences)
        for repeat, occurrences in find_maximal_repeats(contents, width).items()
    }


@pytest.mark.parametrize(("width", "span"), [(1, 1), (12, 1), (12, 9), (40, 30)])
def test_each_window_is_assigned_once_and_equal_windows_share_a_bucket(width, span):
    rng = random.Random(1)
    contents = [bytes(rng.choices(b"ab", k=size)) for size in (0, 5, 140_000, 0, 40, 3)]
    contents += [b"abc" * 500, contents[2][60_000:70_000], b""]
    offsets = arrays.lengths_to_offsets(list(map(len, contents)))
    segments = minimizers.split_into_segments(
        np.frombuffer(b"".join(contents), np.uint8), offsets, width, span
    )
    bucket_by_window, seen = {}, []
    for text_index, start, count, bucket, may_repeat in zip(*segments, strict=True):
        windows = [
            contents[text_index][i : i + width] for i in range(start, start + count)
        ]
        assert count <= 2 * span and (may_repeat or len(set(windows)) == count)
        assert all(
            bucket_by_window.setdefault(window, bucket) == bucket for window in windows
        )
        seen += [(text_index, i) for i in range(start, start + count)]
    assert seen == [
        (n, i) for n, c in enumerate(contents) for i in range(len(c) - width + 1)
    ]


def test_remove_repeats_is_exact_on_edge_cases_and_high_frequency_passage(spark):
    passage = generate_text(10, 20)
    rows = [
        (100 + n, f"{generate_text(n + 20, 12)} {passage} {generate_text(n + 900, 12)}")
        for n in range(60)
    ]
    rows += [
        *edge_case_rows(),
        (20, "ab" * 300),
        (21, passage[:30]),
        (22, "z" * 48),
        (23, "y" * 49),
    ]
    deduped_df = repeats.remove_repeats(
        make_documents_df(spark, rows), 48, bucket_suffixes=100
    )
    actual = rows_of(deduped_df, "doc_id", "n_bytes", "spans", "kept_bytes")
    assert actual == sort_rows(expected_removal(rows, 48))


def test_multi_megabyte_texts_avoid_quadratic_runtime(spark):
    long_text = random.Random(1).randbytes(2_000_000).hex()
    rows = [(1, f"<{long_text}"), (2, f"{long_text}>"), (3, "-" * 4_000_000)]
    deduped_df = repeats.remove_repeats(make_documents_df(spark, rows))
    assert rows_of(deduped_df, "doc_id", "kept_text") == [(1, "<"), (2, ">"), (3, "")]


def test_bucket_sizes_stay_within_limit_under_skew(spark):
    rows = [
        (
            n,
            f"{generate_text(n + 20, 12)} {generate_text(10, 20)} {generate_text(n + 900, 12)}",
        )
        for n in range(300)
    ]
    pieces_df = SuffixBuckets.of(make_documents_df(spark, rows), 48, 0, 400).pieces
    bucket_sizes_df = (
        pieces_df.select("bucket", "piece", "windows")
        .distinct()
        .groupBy("bucket")
        .sum("windows")
    )
    assert max(size for _, size in bucket_sizes_df.collect()) <= 400


def test_groups_match_maximal_repeats_including_those_longer_than_reach(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices("abc", k=120)) for _ in range(6)]
    texts += [
        texts[0][20:70] + texts[1][5:30],
        texts[0][40:90],
        "cabcabcabcab",
        "cabcabcabcab",
    ]
    groups_df = repeats.find_repeat_groups(
        make_documents_df(spark, enumerate(texts)), min_bytes=8, reach=32
    )
    actual = defaultdict(set)
    covered_positions = set()
    for row in groups_df.collect():
        covered_positions |= {
            (row.doc_id, pos) for pos in range(row.start, row.start + row.length)
        }
        if row.maximal:
            actual[row.group_id].add((row.doc_id, row.start))
    expected = find_maximal_repeats([text.encode() for text in texts], 8)
    assert actual == {hashlib.sha256(s).hexdigest()[:32]: expected[s] for s in expected}
    assert max(map(len, expected)) >= 40
    assert covered_positions == {
        (n, start + k)
        for s in expected
        for n, start in expected[s]
        for k in range(len(s))
    }


@pytest.mark.parametrize(
    ("reach", "bucket_suffixes"), [(0, 100_000), (5, 100_000), (200, 10)]
)
def test_groups_are_independent_of_reach_and_bucket_size(spark, reach, bucket_suffixes):
    rng = random.Random(reach)
    passage = "".join(rng.choices("abñ", k=90))
    texts = [
        f"{n}{passage[rng.randrange(20) : rng.randrange(40, 90)]}{n}" for n in range(12)
    ]
    texts += [
        passage,
        passage,
        passage[:50],
        "xy" * 45,
        "z" * 80,
        "",
        *["only in its copy"] * 2,
    ]
    groups_df = repeats.find_repeat_groups(
        make_documents_df(spark, enumerate(texts)), 8, reach, bucket_suffixes
    )
    assert rows_of(groups_df) == sort_rows(
        (hashlib.sha256(repeat).hexdigest()[:32], len(repeat), True, *occurrence)
        for repeat, occurrences in find_maximal_repeats(
            [text.encode() for text in texts], 8
        ).items()
        for occurrence in occurrences
    )


def test_long_passage_forms_single_group(spark):
    passage = random.Random(1).randbytes(50_000).hex()
    rows = [
        (1, f"<{passage}>"),
        (2, f"(({passage})"),
        (3, f"{passage[:3000]}!"),
        (4, None),
    ]
    assert rows_of(
        repeats.find_repeat_groups(make_documents_df(spark, rows)),
        "length",
        "doc_id",
        "start",
    ) == (
        sort_rows(
            [(3000, 1, 1), (3000, 2, 2), (3000, 3, 0), (100_000, 1, 1), (100_000, 2, 2)]
        )
    )
    assert repeats.find_repeat_groups(make_documents_df(spark, rows[2:])).isEmpty()


def test_strip_repeats_respects_utf8_boundaries_and_preserves_other_columns(spark):
    # The characters before the shared text have the same last UTF-8 byte; those after it, the same first byte.
    shared_text = generate_text(7, 15)
    rows = [
        (1, f"aé{shared_text}éb"),
        (2, f"cĩ{shared_text}üd"),
        (3, f" {shared_text}"),
        (4, None),
        (5, "alone"),
    ]
    docs_df = make_documents_df(spark, rows)
    stripped_df = repeats.strip_repeats(docs_df, 40)
    assert stripped_df.dtypes == docs_df.dtypes
    assert rows_of(stripped_df, "doc_id", "text", "n_chars", "spans") == [
        (1, "ab", 2, "mine"),
        (2, "cd", 2, "mine"),
        (4, None, 0, "mine"),
        (5, "alone", 5, "mine"),
    ]


def test_repeat_removal_query_matches_brute_force(spark, data_dir):
    expected = sort_rows(
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in expected_removal(
            read_document_rows(data_dir), 400
        )
    )
    assert rows_of(queries.repeat_removal(spark, data_dir)) == expected
