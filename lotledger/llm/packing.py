"""Pack token sequences into training batches, using length buckets that minimise padding.

Documents are split into sequences of at most ``max_length`` tokens, so nothing is truncated. Bucket
boundaries are chosen by dynamic programming over the length histogram. Within each bucket,
sequences are shuffled by a seeded hash and assigned to batches of at most ``batch_tokens`` tokens.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    least,
    lit,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from lotledger.llm.corpus import document_id, let, places
from lotledger.llm.tokens import WORD_VOCABULARY, DocumentTokenizer, vocabulary_path
from lotledger.operators.running import before
from lotledger.scratch import materialize

MAX_LENGTH = 2048
NUM_BUCKETS = 16
BATCH_TOKENS = 65_536
MAX_BUCKETS = 64
# Each bucket is numbered in 2**8 to 2**16 hash ranges, which bounds the size of the offsets table.
_SLICE_BITS = (8, 16)
_SLICE_TOKENS = 1 << 20


def find_optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` ascending bucket boundaries that minimise total padding."""
    lengths = sorted(histogram)
    cum_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    buckets = min(buckets, len(lengths))
    # cost[k, j]: minimum token count, including padding, for the j shortest lengths in k buckets.
    cost = np.full((buckets + 1, len(cum_counts)), 2**62, np.int64)
    cost[0, 0] = 0
    splits = np.zeros_like(cost)
    for end, length in enumerate(lengths, start=1):
        candidates = cost[:-1, :end] + length * (cum_counts[end] - cum_counts[:end])
        splits[1:, end], cost[1:, end] = candidates.argmin(axis=1), candidates.min(
            axis=1
        )
    boundaries, end = [], len(lengths)
    for bucket in range(buckets, 0, -1):
        boundaries.append(lengths[end - 1])
        end = splits[bucket, end]
    return boundaries[::-1]


def pack(
    tokens: DataFrame,
    max_length: int = MAX_LENGTH,
    buckets: int = NUM_BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """Split rows of ``doc_id``, ``n_tokens`` and binary ``ids`` into sequences and batch them.

    Returns one row per sequence with its ``batch_id``, ``slot`` within the batch, its bucket's
    ``padded_length``, ``doc_id``, ``first_token`` (the offset within the document), ``n_tokens``,
    ``n_padding`` and ``ids``. Batch ids are consecutive from 0, and every batch except the last in
    each bucket is full. The result is independent of the input partitioning.

    Every row is packed regardless of its id; duplicate rows are not removed. Rows with null or
    empty tokens produce no sequences.
    """
    if not (0 < max_length <= batch_tokens and 0 < buckets <= MAX_BUCKETS):
        raise ValueError(
            f"a batch must hold a sequence, in one of 1 to {MAX_BUCKETS} buckets"
        )
    sequences = materialize(_split_into_sequences(tokens, max_length, seed))
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    boundaries = find_optimal_boundaries(histogram, buckets) or [max_length]
    bucket_sizes = np.zeros(len(boundaries), np.int64)
    np.add.at(
        bucket_sizes,
        np.searchsorted(boundaries, list(histogram)),
        list(histogram.values()),
    )
    capacities = batch_tokens // np.array(boundaries)
    batch_offsets = np.cumsum([0, *-(-bucket_sizes // capacities)])

    def lookup_by_bucket(values: np.ndarray | list[int]) -> Column:
        return array(*(lit(int(value)).cast("long") for value in values))[col("bucket")]

    bucket = size(F.filter(lit(boundaries), lambda length: length < col("n_tokens")))
    total_tokens = sum(length * count for length, count in histogram.items())
    numbered = _numbered(sequences.withColumn("bucket", bucket), total_tokens)
    return numbered.withColumn("capacity", lookup_by_bucket(capacities)).select(
        (lookup_by_bucket(batch_offsets) + expr("number DIV capacity")).alias(
            "batch_id"
        ),
        (col("number") % col("capacity")).alias("slot"),
        lookup_by_bucket(boundaries).alias("padded_length"),
        "doc_id",
        "first_token",
        "n_tokens",
        (lookup_by_bucket(boundaries) - col("n_tokens")).alias("n_padding"),
        "ids",
    )


def pack_documents(
    docs: DataFrame, tokenizer: DocumentTokenizer | None = None, **pack_options: int
) -> DataFrame:
    """Tokenize and ``pack`` documents. Null or empty text yields just the end token."""
    tokenizer = tokenizer or DocumentTokenizer(vocabulary_path(WORD_VOCABULARY))
    return pack(tokenizer.encode(docs), **pack_options)


def build_padded_batches(sequences: DataFrame, pad_token: bytes) -> DataFrame:
    """Aggregate ``pack`` output into one row per batch with ``doc_ids``, ``lengths`` and ``ids``.

    ``pad_token`` is a single token id with the same byte width as the others. ``ids`` is a matrix
    with one row of ``padded_length`` ids per sequence, so its size is bounded by the token budget.
    """
    padded_bytes = (col("padded_length") * len(pad_token)).cast("int")
    members = sort_array(collect_list(struct("slot", "doc_id", "n_tokens")))
    return (
        sequences.withColumn(
            "ids", call_function("rpad", "ids", padded_bytes, lit(pad_token))
        )
        .groupBy("batch_id", "padded_length")
        .agg(
            members["doc_id"].alias("doc_ids"),
            members["n_tokens"].alias("lengths"),
            expr("listagg(ids) WITHIN GROUP (ORDER BY slot)").alias("ids"),
        )
    )


def _split_into_sequences(tokens: DataFrame, max_length: int, seed: int) -> DataFrame:
    def build_chunk(ids: Column, index: Column) -> Column:
        start = index * max_length
        width = (F.length(ids) / col("n_tokens")).cast("int")
        return struct(
            start.cast("long").alias("first_token"),
            least(col("n_tokens") - start, lit(max_length))
            .cast("long")
            .alias("n_tokens"),
            substring(ids, start * width + 1, max_length * width).alias("ids"),
        )

    indices = places(ceil(col("n_tokens") / max_length).cast("int"))
    chunks = let(
        col("ids"), lambda ids: transform(indices, lambda i: build_chunk(ids, i))
    )
    sequences = tokens.filter(col("ids").isNotNull()).select(
        document_id(), inline(chunks)
    )
    return sequences.withColumn(
        "draw", xxhash64(lit(seed), "doc_id", "first_token", "ids")
    )


def _numbered(sequences: DataFrame, total_tokens: int) -> DataFrame:
    """Add a 0-based row number per bucket, ordered by ``draw`` and computed per hash range."""
    bits = int(np.clip((total_tokens // _SLICE_TOKENS).bit_length(), *_SLICE_BITS))
    sliced = sequences.withColumn("slice", shiftright("draw", 64 - bits))
    slice_offset = coalesce(F.sum("count").over(before(["bucket"], ["slice"])), lit(0))
    offsets = (
        sliced.groupBy("bucket", "slice").count().withColumn("earlier", slice_offset)
    )
    slice_window = Window.partitionBy("bucket", "slice").orderBy(
        "draw", "doc_id", "first_token"
    )
    return sliced.join(broadcast(offsets), ["bucket", "slice"]).withColumn(
        "number", col("earlier") + row_number().over(slice_window) - 1
    )
