"""Test sequence packing against a brute-force reference and by reconstructing the documents."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from lotledger.llm import packing, queries
from tests.builders import make_df
from tests.comparison import sort_rows, rows_of
from tests.llm.corpora import make_documents_df, read_document_rows, edge_case_rows
from tests.llm.test_tokens import reference_token_ids

TOKENS_SCHEMA = "doc_id long, n_tokens long, ids binary, bucket string"
EOS_TOKEN_ID = 49_407


@examples(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 10**12), max_size=9),
    st.integers(1, 5),
)
def test_bucket_boundaries_minimize_padding(histogram, num_buckets):
    def count_padded_tokens(bounds):
        lengths = [*bounds, 10**15]
        return sum(
            n * min(b for b in lengths if b >= size) for size, n in histogram.items()
        )

    boundaries = packing.find_optimal_boundaries(histogram, num_buckets)
    assert len(boundaries) <= num_buckets and boundaries == sorted(set(boundaries))
    assert count_padded_tokens(boundaries) == min(
        map(
            count_padded_tokens,
            combinations(histogram, min(num_buckets, len(histogram))),
        )
    )


def test_batches_fill_token_budget_regardless_of_partitioning(spark, many_partitions):
    rows = [(n, n % 23, bytes([n % 251]) * (n % 23), "mine") for n in range(400)]
    tokens_df = make_df(spark, [*rows, (400, None, None, "mine")], TOKENS_SCHEMA)
    packed, repacked = (
        rows_of(packing.pack(tokens_df.repartition(n), 10, 3, 64)) for n in (1, 5)
    )
    assert packed == repacked and sum(row[5] for row in packed) == sum(
        row[1] for row in rows
    )
    slots_by_batch = defaultdict(list)
    for batch, slot, length, *_ in packed:
        slots_by_batch[batch, length].append(slot)
    last_batch_by_length = {length: batch for batch, length in slots_by_batch}
    assert [batch for batch, _ in slots_by_batch] == list(
        range(len(slots_by_batch))
    ) and len(last_batch_by_length) == 3
    for (batch, length), slots in slots_by_batch.items():
        assert (
            slots
            == list(range(64 // length))[
                : len(slots) if batch == last_batch_by_length[length] else None
            ]
        )


def test_builds_padded_matrix_from_batch(spark):
    tokens_df = make_df(
        spark, [(1, 1, b"aa", None), (None, 3, b"bbccdd", None)], TOKENS_SCHEMA
    )
    (batch,) = packing.build_padded_batches(
        packing.pack(tokens_df, 4, 1, 8), b"_."
    ).collect()
    rows = zip(
        batch.doc_ids, batch.lengths, (batch.ids[:6], batch.ids[6:]), strict=True
    )
    assert sort_rows(rows) == [(1, 1, b"aa_._."), (None, 3, b"bbccdd")]
    with pytest.raises(ValueError, match="must hold a sequence"):
        packing.pack(tokens_df, max_length=9, batch_tokens=8)


@pytest.mark.parametrize("table", ["odd", "given"])
def test_packs_every_token_exactly_once(spark, data_dir, table):
    if table == "odd":
        rows, packed_df = edge_case_rows(), packing.pack_documents(
            make_documents_df(spark, edge_case_rows())
        )
    else:
        rows, packed_df = read_document_rows(data_dir), queries.length_bucket_packing(
            spark, data_dir
        )
    packed_rows = packed_df.collect()
    actual = (
        (*row[3:5], np.frombuffer(row.ids, "<u2").tolist()) for row in packed_rows
    )
    assert sort_rows(actual) == sort_rows(
        (doc_id, start, ids[start : start + packing.MAX_LENGTH])
        for doc_id, ids in reference_token_ids(rows, EOS_TOKEN_ID)
        for start in range(0, len(ids), packing.MAX_LENGTH)
    )
    assert all(
        row.n_padding == row.padded_length - row.n_tokens >= 0 for row in packed_rows
    )
    assert sum(row.n_padding for row in packed_rows) < 0.07 * sum(
        row.n_tokens for row in packed_rows
    )
