"""Byte-level BPE tokenizer that encodes each distinct word in the corpus only once.

1. Pre-tokenize all texts, count the words in a single shuffle, and encode each distinct word.
2. Join the token IDs back to the word positions. Word frequencies are heavily skewed, so the join
   is split: a size-limited table of the most frequent words is broadcast, and the positions of the
   remaining words are exploded and shuffle-joined.
3. Reassemble each document by position.

Decoding looks up each ID in a token-to-bytes table. That table is bounded by the vocabulary size,
so it is broadcast and no shuffle is needed. Token IDs are little-endian unsigned 32-bit integers.
"""

import base64
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    floor,
    log2,
    make_valid_utf8,
    octet_length,
    struct,
)

from lotledger.llm import arrays, corpus, vbyte
from lotledger.llm.arrays import Batches
from lotledger.llm.pretokens import merge_pairs, pretokenize
from lotledger.llm.word_index import WordIndex
from lotledger.operators.joins import null_safe_join
from lotledger.scratch import materialize, scratch_scope

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
# These limits on word count and word length keep the broadcast to about 40 MB.
MAX_COMMON_WORDS = 1_000_000
_MAX_COMMON_WORD_BYTES = 32
# Processing a batch takes many times its size in memory, and Python workers retain peak memory.
_BATCH_BYTES = 1 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_KEY_COLUMNS = ["doc_id", "text_hash"]


def load_ranks(path: str) -> dict[bytes, int]:
    """Load a rank file in which each line contains a Base64-encoded token and its ID."""
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte")
    return ranks


@contextmanager
def small_transfers(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the Arrow batch size sent to Python, unless the session already sets it.

    By default Spark sends up to 64 MB per batch, which both the JVM and the worker hold off-heap.
    """
    is_unset = spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None
    if is_unset:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 4 * _BATCH_BYTES)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_ARROW_BATCH_BYTES_CONF)


def encode(
    docs_df: DataFrame,
    ranks: Mapping[bytes, int],
    max_common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens`` and ``ids``.

    Special tokens are neither added nor recognized. ``max_common_words`` only affects the join
    strategy, never the result. Null or empty text produces no tokens, and invalid UTF-8 is replaced
    with U+FFFD. Rows are encoded independently, regardless of their IDs. Write the result inside
    ``small_transfers`` to minimize memory use.
    """
    spark = docs_df.sparkSession
    text = make_valid_utf8(corpus.text_or_empty()).alias("text")
    texts_df = docs_df.select(corpus.document_key(), text).select("key.*", "text")
    with small_transfers(spark), scratch_scope(spark) as materialize_result:
        lexicon_df = materialize(_encode_words(_count_words(texts_df), ranks))
        is_common = _top_words_condition(lexicon_df, max_common_words)
        word_index, common_ids = _broadcast_common_words(lexicon_df.filter(is_common))
        rare_words_df = materialize_result(
            _find_rare_word_positions(texts_df, word_index)
            .join(lexicon_df.filter(~is_common), "word")
            .groupBy(*_KEY_COLUMNS)
            .agg(collect_set(struct("position", "ids")).alias("rare"))
        )
    return _assemble_token_ids(
        null_safe_join(
            _lookup_common_word_rows(texts_df, word_index),
            rare_words_df,
            _KEY_COLUMNS,
            "left",
        ),
        common_ids,
    )


def decode(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode token IDs, replacing the ``ids`` column with a binary ``decoded`` column.

    Null ``ids`` decode to empty bytes. An out-of-vocabulary ID fails the job.
    """
    tokens = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    token_table = encoded_df.sparkSession.sparkContext.broadcast(
        pa.array([*tokens, None], pa.binary())
    )

    def decode_batch(ids: pa.Array) -> list[pa.Array]:
        data, offsets = arrays.to_flat_bytes(ids)
        token_bytes = token_table.value.take(
            np.minimum(data.view("<u4"), len(token_table.value) - 1)
        )
        if token_bytes.null_count:
            raise ValueError("an id is not in the vocabulary")
        return [arrays.concat_binary_groups(token_bytes, offsets // 4)]

    input_df = encoded_df.drop("decoded")
    return arrays.map_column(
        input_df, "ids", decode_batch, "decoded binary", _BATCH_BYTES
    )


def _count_words(texts_df: DataFrame) -> DataFrame:
    def count_partition(batches: Batches) -> Batches:
        for batch in arrays.split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            pretokens = pretokenize(batch["text"])
            yield pa.record_batch(
                {"word": pretokens.words, "n": np.bincount(pretokens.at)}
            )

    partial_counts_df = arrays.map_partitions(
        texts_df.select("text"), count_partition, "word string, n long"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("n").alias("n"))


def _encode_words(words_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    broadcast_ranks = words_df.sparkSession.sparkContext.broadcast(ranks)

    def encode_batch(word_bytes: pa.Array) -> list[pa.Array]:
        token_ranks = broadcast_ranks.value
        ids = []
        offsets = [0]
        for word in word_bytes.to_numpy(zero_copy_only=False):
            ids += merge_pairs(word, token_ranks)
            offsets.append(len(ids))
        return [arrays.to_binary_array(np.array(ids, "<u4"), offsets)]

    word_bytes_df = words_df.withColumn("bytes", col("word").cast("binary"))
    return arrays.map_column(
        word_bytes_df, "bytes", encode_batch, "ids binary", _BATCH_BYTES
    )


def _top_words_condition(lexicon_df: DataFrame, limit: int) -> Column:
    """Build a filter matching at most ``limit`` frequent words, using a small count histogram."""
    is_short = octet_length("word") <= _MAX_COMMON_WORD_BYTES
    bucket_col = floor(4 * log2("n"))
    total_words = 0
    for bucket, num_words in sorted(
        lexicon_df.filter(is_short).groupBy(bucket_col).count().collect()
    )[::-1]:
        total_words += num_words
        if total_words > limit:
            return is_short & (bucket_col > bucket)
    return is_short


def _broadcast_common_words(common_words_df: DataFrame) -> tuple[Broadcast, Broadcast]:
    """Broadcast the word index and token IDs, most frequent first. No task needs both."""
    table = common_words_df.toArrow().sort_by([("n", "descending")])
    words, ids = (table[name].combine_chunks() for name in ("word", "ids"))
    sc = common_words_df.sparkSession.sparkContext
    return sc.broadcast(WordIndex(words)), sc.broadcast(ids.cast(pa.binary()))


def _find_rare_word_positions(texts_df: DataFrame, word_index: Broadcast) -> DataFrame:
    """Return one row per occurrence of a word that is not in the common-word index."""

    def explode_rare_words(batches: Batches) -> Batches:
        for batch in arrays.split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            pretokens = pretokenize(batch["text"])
            rare_positions = np.flatnonzero(
                (word_index.value.rows_of(pretokens.words) < 0)[pretokens.at]
            )
            doc_indices = (
                np.searchsorted(pretokens.offsets, rare_positions, "right") - 1
            )
            yield (
                batch.select(_KEY_COLUMNS)
                .take(doc_indices)
                .append_column(
                    "position",
                    pa.array(
                        rare_positions - pretokens.offsets[doc_indices], pa.int32()
                    ),
                )
                .append_column(
                    "word", pretokens.words.take(pretokens.at[rare_positions])
                )
            )

    schema = "doc_id long, text_hash long, position int, word string"
    return arrays.map_partitions(texts_df, explode_rare_words, schema)


def _lookup_common_word_rows(texts_df: DataFrame, word_index: Broadcast) -> DataFrame:
    """Map each word to its row in the common-word table, VByte-encoded to shrink the shuffle."""

    def lookup_batch(texts: pa.Array) -> list[pa.Array]:
        pretokens = pretokenize(texts)
        row_indices = np.maximum(word_index.value.rows_of(pretokens.words), 0)[
            pretokens.at
        ]
        encoded_rows = [
            vbyte.encode(row_indices[start:end])
            for start, end in pairwise(pretokens.offsets)
        ]
        return [
            pa.array(np.diff(pretokens.offsets), pa.int32()),
            pa.array(encoded_rows, pa.binary()),
        ]

    return arrays.map_column(
        texts_df, "text", lookup_batch, "n_words int, rows binary", _BATCH_BYTES
    )


def _assemble_token_ids(docs_df: DataFrame, common_ids: Broadcast) -> DataFrame:
    def assemble_partition(batches: Batches) -> Batches:
        for batch in arrays.split_batches_by_bytes(batches, "rows", _BATCH_BYTES // 2):
            word_counts = batch["n_words"].to_pylist()
            offsets = arrays.lengths_to_offsets(word_counts)
            row_indices = np.concatenate(
                list(map(vbyte.decode, batch["rows"].to_pylist(), word_counts))
            )
            positions, rare_ids = batch["rare"].flatten().flatten()
            doc_starts = np.repeat(
                offsets[:-1], batch["rare"].value_lengths().fill_null(0)
            )
            word_ids = _resolve_word_ids(
                common_ids.value,
                row_indices,
                doc_starts + positions.to_numpy(),
                rare_ids,
            )
            ids = arrays.concat_binary_groups(word_ids, offsets)
            n_tokens = np.diff(arrays.to_flat_bytes(ids)[1]) // 4
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": n_tokens, "ids": ids}
            )

    return arrays.map_partitions(
        docs_df, assemble_partition, "doc_id long, n_tokens long, ids binary"
    )


def _resolve_word_ids(
    common_ids: pa.Array,
    row_indices: np.ndarray,
    rare_positions: np.ndarray,
    rare_ids: pa.Array,
) -> pa.Array:
    """Return each position's token IDs, from ``rare_ids`` if rare and ``common_ids`` otherwise."""
    is_common = np.ones(len(row_indices), bool)
    is_common[rare_positions] = False
    matched_ids = common_ids.take(row_indices[is_common])
    take_indices = np.cumsum(is_common) - 1
    take_indices[rare_positions] = len(matched_ids) + np.arange(len(rare_positions))
    return pa.concat_arrays([matched_ids, rare_ids.cast(pa.binary())]).take(
        take_indices
    )
