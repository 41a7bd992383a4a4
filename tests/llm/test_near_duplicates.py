"""Test SetSketch accuracy, and near-duplicate detection against an all-pairs reference."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lotledger.llm import arrays, near_duplicates, queries, setsketch
from lotledger.llm.linking import SimilarityConfig
from lotledger.llm.shingles import ShingleSets, build_shingle_sets
from tests.comparison import sort_rows, rows_of
from tests.llm.corpora import (
    ascii_lower,
    make_documents_df,
    replace_random_words,
    read_document_rows,
    edge_case_rows,
    generate_text,
    split_words,
)


def shingles(text, size):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def expected_clusters(rows, shingle_size, threshold_pct):
    shingle_sets = [set(map(hash, shingles(text, shingle_size))) for _, text in rows]
    labels = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        min_size, max_size = sorted((len(left), len(right)))
        if (
            min_size
            and 100 * min_size >= threshold_pct * max_size
            and labels[i] != labels[j]
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap):
                labels = [
                    labels[i] if label == labels[j] else label for label in labels
                ]
    doc_ids_by_label = defaultdict(list)
    for label, (doc_id, _) in zip(labels, rows, strict=True):
        doc_ids_by_label[label] += [doc_id] * (doc_id is not None)
    cluster_ids = [min(doc_ids_by_label[label], default=None) for label in labels]
    return sort_rows(
        (doc_id, len(shingle_set), cluster_id, doc_id == cluster_id)
        for (doc_id, _), shingle_set, cluster_id in zip(
            rows, shingle_sets, cluster_ids, strict=True
        )
    )


def make_sketches(*sets):
    hashes = arrays.splitmix64_mix(np.concatenate(sets).astype(np.uint64))
    return setsketch.compute_sketches(
        ShingleSets(hashes, arrays.lengths_to_offsets(list(map(len, sets))))
    )


@pytest.fixture
def cell_sizes(monkeypatch):
    """Record the number of texts in each cell, with one list per linking pass."""
    sizes_per_pass = []
    original_links = near_duplicates._links

    def spy_links(cells_df, config):
        sizes_per_pass.append(
            [row["count"] for row in cells_df.groupBy("hood", "cell").count().collect()]
        )
        return original_links(cells_df, config)

    monkeypatch.setattr(near_duplicates, "_links", spy_links)
    return sizes_per_pass


@pytest.mark.parametrize("size", [1, 3, 5])
def test_shingle_hashes_map_one_to_one_to_shingles(size):
    rng = random.Random(4)
    words = [
        "a",
        "A",
        "é",
        "É",
        "a\x00",
        "b" * 8,
        "b" * 9,
        "b" * 32,
        "b" * 33,
        "b" * 32 + "c",
    ]
    texts = [
        "",
        " ",
        *(" \t".join(rng.choices(words, k=rng.randint(1, 9))) for _ in range(300)),
    ]
    hashes, offsets = build_shingle_sets(pa.array(["skipped", *texts])[1:], size)
    expected = [shingles(text, size) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert len(set(hashes)) == len(set().union(*expected))


def test_merged_partial_sketches_equal_full_sketch():
    *partial_sketches, full_sketch = make_sketches(
        np.arange(3), np.arange(2, 900), np.arange(0), np.arange(900)
    )
    assert np.array_equal(setsketch.merge(np.array(partial_sketches)), full_sketch)


@pytest.mark.parametrize(
    ("shared", "left", "right"), [(8, 1, 1), (80, 20, 0), (4000, 400, 600)]
)
def test_pairs_at_threshold_are_estimated_accurately_and_never_pruned(
    shared, left, right
):
    estimates = []
    band_rows = SimilarityConfig().band_rows
    for start in range(0, 2_000_000, 10_000):
        elements = start + np.arange(left + shared + right)
        sketch_a, sketch_b = make_sketches(elements[: left + shared], elements[left:])
        comparison = setsketch.SketchComparison(
            sketch_a, left + shared, sketch_b[None], np.array([shared + right])
        )
        assert comparison.may_reach(0.8, 1e-5) and not comparison.may_reach(0.99, 1e-5)
        assert (
            (sketch_a == sketch_b)[: len(sketch_a) // band_rows * band_rows]
            .reshape(-1, band_rows)
            .all(axis=1)
            .any()
        )
        estimates.append(comparison.similarity())
    assert (
        np.mean(estimates) == pytest.approx(0.8, abs=0.006)
        and np.std(estimates) < 0.028
    )


def test_handles_edge_cases_transitive_matches_and_exact_threshold(spark):
    base_words = generate_text(9, 104).split()
    chain = [
        " ".join(generate_text(8, 400).split()[start : start + 100])
        for start in range(0, 300, 8)
    ]
    rows = [
        (30, " ".join(base_words)),
        (31, " ".join(base_words[:84])),
        (32, " ".join(base_words[21:])),
    ]
    rows += [
        *edge_case_rows(),
        (33, "ONE"),
        (34, ""),
        *enumerate(reversed(chain), start=100),
    ]
    actual = rows_of(
        near_duplicates.find_near_duplicates(make_documents_df(spark, rows))
    )
    assert actual == expected_clusters(rows, 5, 80)
    assert {(31, 80, 30, False), (32, 79, 32, True), (137, 96, 100, False)} < set(
        actual
    )


def test_many_texts_near_threshold_are_clustered_exactly_in_small_tiles(
    spark, cell_sizes
):
    base_text = generate_text(11, 150)
    texts = [replace_random_words(base_text, seed, 1 + seed % 5) for seed in range(150)]
    texts += [
        replace_random_words(text, 1000 + seed, 1)
        for seed, text in enumerate(texts[4::5])
    ]
    rows = list(enumerate(texts))
    actual = rows_of(
        near_duplicates.find_near_duplicates(
            make_documents_df(spark, rows), tile_shingles=8000
        )
    )
    assert (
        actual == expected_clusters(rows, 5, 80)
        and 10 < len({row[2] for row in actual}) < 150
    )
    assert len(cell_sizes) == 2 and max(map(max, cell_sizes)) < 50


def test_shared_boilerplate_does_not_cause_all_pairs_comparison(spark, cell_sizes):
    # Each truncated copy keeps 96 of its page's 120 shingles, exactly the 80% threshold.
    texts = [
        f"{generate_text(12, 95)} {generate_text(100 + n, 29)}" for n in range(400)
    ]
    texts += [" ".join(text.split()[:100]) for text in texts[:3]]
    texts += [replace_random_words(text, n, 2) for n, text in enumerate(texts[:40])]
    rows = list(enumerate(texts))
    actual = rows_of(
        near_duplicates.find_near_duplicates(
            make_documents_df(spark, rows), tile_shingles=8000
        )
    )
    assert actual == expected_clusters(rows, 5, 80)
    assert sum(cell_sizes[1]) < len(rows)


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    docs_df = make_documents_df(spark, edge_case_rows())
    deduped_df = near_duplicates.drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = sort_rows(
        {(*row, "mine") for row in edge_case_rows() if row[0] not in (7, 8)}
    )
    assert rows_of(deduped_df, "doc_id", "text", "wins") == expected


def test_near_dedup_query_matches_brute_force(spark, data_dir):
    assert rows_of(queries.near_dedup(spark, data_dir)) == expected_clusters(
        read_document_rows(data_dir), 3, 85
    )
