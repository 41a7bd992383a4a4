"""Test tokenization against the tokenizers library, and token file round trips."""

import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from lotledger.llm import queries, token_files, vbyte
from lotledger.llm.tokens import WORD_VOCABULARY, DocumentTokenizer, vocabulary_path
from tests.comparison import sort_rows, rows_of
from tests.llm.corpora import (
    make_documents_df,
    read_document_rows,
    id_order,
    edge_case_rows,
    generate_text,
)


def reference_token_ids(rows, eos_id, vocabulary_name=WORD_VOCABULARY):
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary_name))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [
        (doc_id, [*encoding.ids, eos_id])
        for (doc_id, _), encoding in zip(rows, encodings, strict=True)
    ]


@examples(deadline=None, database=None)
@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_vbyte_encoding_has_expected_size_and_round_trips(values):
    encoded = vbyte.encode(np.array(values, np.uint32))
    assert len(encoded) == -(-len(values) // 4) + sum(
        -(-(n | 1).bit_length() // 8) for n in values
    )
    assert vbyte.decode(encoded, len(values)).tolist() == values


def test_vbyte_control_bytes_precede_data_bytes():
    encoded = vbyte.encode(np.array([255, 256, 65_536, 2**24, 7], np.uint32))
    assert encoded.hex(" ") == "e4 00 ff 00 01 00 00 01 00 00 00 01 07"


@pytest.mark.parametrize("name", [WORD_VOCABULARY, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    rng = random.Random(6)
    fragments = [
        *"aAJéÜßΣİ.,'s1 \n\t\x1c\u00a0\u0301\u030c😀",
        "  ",
        "The",
        "<|endoftext|>",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 12)))) for n in range(3000)
    ] + edge_case_rows()
    tokenizer = DocumentTokenizer(vocabulary_path(name))
    encoded_rows = tokenizer.encode(make_documents_df(spark, rows)).collect()
    actual = [
        (row.doc_id, np.frombuffer(row.ids, tokenizer.dtype).tolist())
        for row in encoded_rows
    ]
    assert sort_rows(actual) == sort_rows(
        reference_token_ids(rows, tokenizer.end_id, name)
    )


@pytest.mark.parametrize("end", [2, 70_000])
def test_token_files_store_edge_cases_in_order_with_frequency_ranked_ids(
    spark, tmp_path, many_partitions, end
):
    rows = edge_case_rows() + [(n, generate_text(n, 30)) for n in range(50, 10, -1)]
    output_dir = tmp_path / "a b"
    tokenizer = DocumentTokenizer(vocabulary_path(WORD_VOCABULARY), end)
    token_files.write_token_files(
        make_documents_df(spark, rows), tokenizer, str(output_dir)
    )
    loaded_rows = (
        token_files.read_token_files(spark, str(output_dir)).orderBy("start").collect()
    )
    expected = reference_token_ids(rows, end)
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in loaded_rows
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert [row.doc_id for row in loaded_rows] == sorted(
        (doc_id for doc_id, _ in rows), key=id_order
    )
    assert [row.start for row in loaded_rows[1:]] == list(
        accumulate(row.n_tokens for row in loaded_rows[:-1])
    )

    counts = Counter(token for _, ids in expected for token in ids)
    counts_by_rank = [
        counts[token]
        for token in np.fromfile(output_dir / "ids_by_rank.u32", "<u4").tolist()
    ]
    assert counts_by_rank == sorted(counts_by_rank, reverse=True)
    files = list(output_dir.glob("*.svb"))
    assert (
        len(files) > 1
        and sum(file.stat().st_size for file in files) < 1.6 * counts.total()
    )


def test_rejects_existing_output_and_corrupt_block(spark, tmp_path):
    docs_df = make_documents_df(spark, [(1, "some words")])
    tokenizer = DocumentTokenizer(vocabulary_path(WORD_VOCABULARY))
    token_files.write_token_files(docs_df, tokenizer, str(tmp_path))
    with pytest.raises(FileExistsError):
        token_files.write_token_files(docs_df, tokenizer, str(tmp_path))
    # Simulate corruption by overwriting the last byte.
    (file,) = tmp_path.glob("*.svb")
    file.write_bytes(file.read_bytes()[:-1] + b"\x77")
    with pytest.raises(PythonException, match="damaged"):
        token_files.read_token_files(spark, str(tmp_path)).collect()


def test_token_file_query_matches_reference_tokenizer(spark, data_dir):
    expected, start = [], 0
    for doc_id, ids in sorted(reference_token_ids(read_document_rows(data_dir), 2)):
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert rows_of(queries.token_file_round_trip(spark, data_dir)) == expected
