"""Byte-level BPE against the tiktoken library."""

import hashlib
import random
import tracemalloc
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.errors import PythonException

from lotledger.llm import arrays, bpe, queries
from lotledger.llm.pretokens import PATTERN, merge_pairs, pretokenize
from lotledger.llm.tokens import vocabulary_path
from lotledger.llm.word_index import WordIndex
from tests.builders import make_df
from tests.comparison import sort_rows, rows_of
from tests.llm.corpora import (
    make_documents_df,
    read_document_rows,
    edge_case_rows,
    generate_text,
)

TEXT_FRAGMENTS = [
    *"aZéñ×語²1.'stl@[`{ \n\t\x1c\x85\u00a0\u2003\u180e\u0301😀",
    "  ",
    "'re",
    "'ll",
    " the",
]


def random_texts(count):
    rng = random.Random(7)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 10))) for _ in range(count)
    ]


def make_reference_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    return bpe.load_ranks(vocabulary_path(bpe.BYTE_VOCABULARY))


def test_words_are_the_matches_of_the_pattern():
    for texts in (random_texts(20_000), [""], ["a"], [" "], ["", ""]):
        words, at, offsets = pretokenize(pa.array(texts))
        found = words.take(at).to_pylist()
        expected = [regex.findall(PATTERN, text) for text in texts]
        assert [found[first:end] for first, end in pairwise(offsets)] == expected


@pytest.mark.parametrize("name", [bpe.BYTE_VOCABULARY, "byte_bpe_multi_50k.tiktoken"])
def test_merges_equal_the_librarys(name):
    rng = random.Random(8)
    known = bpe.load_ranks(vocabulary_path(name))
    words = [
        "".join(rng.choices("aaeinstñ語", k=rng.randint(1, 40))) for _ in range(3000)
    ]
    expected = make_reference_encoding(known).encode_ordinary_batch(
        [*words, "a" * 5001]
    )
    assert [
        merge_pairs(word.encode(), known) for word in [*words, "a" * 5001]
    ] == expected


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_the_index_tells_apart_words_that_share_a_checksum(kind):
    assert zlib.crc32(b"plumless") == zlib.crc32(b"buckeroo")
    sought = ["buckeroo", " año", "plumless", "absent", "\x00", "buckeroo"]
    for table in (["plumless", "\x00", " año", "buckeroo"], ["plumless"], []):
        index = WordIndex(pa.array(table, kind))
        expected = [table.index(word) if word in table else -1 for word in sought]
        assert index.rows_of(pa.array(sought)).tolist() == expected
        assert index.rows_of(pa.array([], pa.string())).tolist() == []


@pytest.mark.parametrize("common_words", [0, 300, bpe.MAX_COMMON_WORDS])
def test_odd_rows_are_encoded_and_decoded_however_the_words_are_joined(
    spark, ranks, common_words
):
    rows = [*edge_case_rows(), *enumerate(random_texts(2000))]
    encoding = make_reference_encoding(ranks)
    encoded = bpe.encode(make_documents_df(spark, rows), ranks, common_words)
    found = rows_of(bpe.decode(encoded.withColumn("copy", encoded.ids), ranks))
    all_ids = (
        (doc_id, text or "", encoding.encode_ordinary(text or ""))
        for doc_id, text in rows
    )
    assert found == sort_rows(
        (doc_id, len(ids), np.array(ids, "<u4").tobytes(), text.encode())
        for doc_id, text, ids in all_ids
    )


def test_tasks_need_little_memory_beside_their_input(spark, ranks, monkeypatch):
    unmetered, limit = arrays.map_partitions, 20 << 20

    def metered(rows, work, schema):
        def within_limit(batches):
            # The first array that a worker builds imports pandas, which is not the task's doing.
            pa.array([0])
            batches = list(batches)
            arrow_before = pa.total_allocated_bytes()
            tracemalloc.start()
            try:
                for result in work(batches):
                    in_arrow = pa.total_allocated_bytes() - arrow_before
                    if (used := tracemalloc.get_traced_memory()[1] + in_arrow) > limit:
                        raise ValueError(f"{work.__name__} took {used >> 20} MB")
                    yield result
            finally:
                tracemalloc.stop()

        return unmetered(rows, within_limit, schema)

    monkeypatch.setattr(arrays, "map_partitions", metered)
    text = generate_text(1, 1000)
    encoded = bpe.encode(
        make_documents_df(spark, enumerate([text] * 1200), partitions=1), ranks
    )
    found = bpe.decode(encoded, ranks).groupBy("n_tokens", "decoded").count()
    assert rows_of(found) == [
        (len(make_reference_encoding(ranks).encode_ordinary(text)), text.encode(), 1200)
    ]


def test_the_query_sends_its_tasks_small_batches(spark, tmp_path, monkeypatch):
    unmetered, limit = arrays.map_partitions, 5 << 20

    def metered(rows, work, schema):
        def within_limit(batch):
            if batch.nbytes > limit:
                raise ValueError(f"{work.__name__} was sent {batch.nbytes >> 20} MB")
            return batch

        return unmetered(rows, lambda batches: work(map(within_limit, batches)), schema)

    monkeypatch.setattr(arrays, "map_partitions", metered)
    docs = make_documents_df(
        spark, enumerate([generate_text(1, 1000)] * 1200), partitions=1
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert len(queries.bpe_round_trip(spark, str(tmp_path)).collect()) == 1200


def test_small_transfers_leave_the_sessions_setting_as_it_was(spark):
    session = spark.newSession()
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    with pytest.raises(KeyError), bpe.small_transfers(session):
        raise KeyError
    assert session.conf.get(setting, None) is None
    session.conf.set(setting, "1000")
    with bpe.small_transfers(session):
        assert session.conf.get(setting) == "1000"
    assert session.conf.get(setting) == "1000"


def test_null_ids_give_no_bytes_and_unknown_ones_an_error(spark, ranks):
    assert rows_of(bpe.decode(make_df(spark, [[None]], "ids binary"), ranks)) == [
        (b"",)
    ]
    with pytest.raises(PythonException, match="not in the vocabulary"):
        bpe.decode(make_df(spark, [[b"\xff" * 4]], "ids binary"), ranks).collect()


def test_the_query_equals_the_library(spark, data_dir, ranks):
    expected = []
    encoding = make_reference_encoding(ranks)
    for doc_id, text in read_document_rows(data_dir):
        ids = np.array(encoding.encode_ordinary(text), "<u4")
        digests = (
            hashlib.sha256(content).hexdigest() for content in (ids, text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert rows_of(queries.bpe_round_trip(spark, data_dir)) == sort_rows(expected)
