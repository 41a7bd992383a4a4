"""A corpus-wide suffix array, partitioned into buckets that tasks sort and scan independently.

Suffixes with a common prefix of ``min_bytes`` have the same minimizer, so each LCP interval of that
depth lies in one bucket. Only hashes are shuffled to find the buckets with more than one suffix,
and only their pieces of text are fetched. Duplicate texts and pieces are aggregated into counts
before the shuffle. A bucket that is still oversized (for example, due to a passage quoted by a
third of all texts) is repartitioned by minimizers of longer substrings, up to the whole window.
Nothing is sampled or capped.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    first,
    inline,
    length,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from lotledger.llm import arrays, corpus, minimizers
from lotledger.llm.arrays import Batches
from lotledger.llm.corpus import let
from lotledger.llm.suffix_array import LEFT_DIVERSE, Pieces
from lotledger.operators.joins import null_safe_join, union_all
from lotledger.scratch import materialize

BUCKET_SUFFIXES = 100_000
_NARROWING_FACTOR = 8
_BATCH_BYTES = 2 << 20
_SEGMENT_FIELDS = ("offset", "windows", "bucket", "recurs")

# Takes the pieces of one or more complete buckets and each piece's reach. Yields dicts of result
# columns, which must include ``place``, the byte position in the pieces' data.
ScanFunction = Callable[
    [Pieces, np.ndarray], Iterator[dict[str, np.ndarray | pa.Array]]
]


@dataclass(frozen=True)
class SuffixBuckets:
    """The materialized suffix buckets of a corpus.

    ``texts`` holds each distinct text's ``digest``, ``n_bytes`` and number of ``copies``.
    ``pieces`` holds the ``digest`` and ``start`` of each piece of text that may contain a repeat.
    """

    texts: DataFrame
    pieces: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, min_bytes: int, reach: int, max_bucket_suffixes: int
    ) -> "SuffixBuckets":
        """Partition all suffixes into buckets.

        Each suffix keeps ``min_bytes + reach`` bytes, or only ``min_bytes`` if its bucket was
        oversized and had to be repartitioned.
        """
        if not 0 < min_bytes <= minimizers.MAX_WIDTH or reach < 0:
            raise ValueError(
                f"the least length must be 1 to {minimizers.MAX_WIDTH} bytes"
            )
        sources = corpus.with_text_digest(docs).select(
            "doc_id", "digest", col("text").cast("binary").alias("content")
        )
        span = max(3 * min_bytes // 4, 1)
        texts = materialize(
            _segment_sources(
                sources.withColumn("n_bytes", length("content")), min_bytes, span
            )
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("doc_id"),
                count("*").alias("copies"),
                first(struct("n_bytes", *_SEGMENT_FIELDS)).alias("cut"),
            )
            .select("digest", "doc_id", "copies", "cut.*")
        )
        sources = sources.withColumns({"start": lit(0), "before": lit(LEFT_DIVERSE)})
        pieces = _materialize_shared_pieces(
            sources, texts, ["digest", "doc_id"], min_bytes, reach
        )

        finalized = []
        while (
            span > 1
            and not (
                oversized := _find_oversized_buckets(pieces, max_bucket_suffixes)
            ).isEmpty()
        ):
            finalized.append(pieces.join(oversized, "bucket", "anti"))
            trimmed = substring("content", 1, col("windows") + min_bytes - 1).alias(
                "content"
            )
            sources = pieces.join(oversized, "bucket", "semi")
            sources = sources.select("digest", "start", "before", trimmed)
            span = max(span // _NARROWING_FACTOR, 1)
            segmented = materialize(
                _segment_sources(sources.drop("before"), min_bytes, span)
            )
            pieces = _materialize_shared_pieces(
                sources, segmented, ["digest", "start"], min_bytes, 0
            )
        return cls(
            texts.select("digest", "n_bytes", "copies"), union_all([*finalized, pieces])
        )

    def scan(self, scan_fn: ScanFunction, result_schema: str) -> DataFrame:
        """Apply ``scan_fn`` to all buckets.

        Returns the ``result_schema`` columns, the text's ``digest`` and the ``start`` offset in it.
        """

        def scan_partition(batches: Batches) -> Batches:
            for batch in _rebatch_by_bucket(batches):
                metadata = (
                    batch[name].to_numpy() for name in ("windows", "before", "count")
                )
                pieces = Pieces(*arrays.to_flat_bytes(batch["content"]), *metadata)
                for columns in scan_fn(pieces, batch["reach"].to_numpy()):
                    positions = columns.pop("place")
                    indices = np.searchsorted(pieces.offsets, positions, "right") - 1
                    piece = batch["piece"].take(indices)
                    offset = positions - pieces.offsets[indices]
                    yield pa.record_batch({"piece": piece, "offset": offset, **columns})

        grouped = self.pieces.groupBy(
            "bucket", "piece", "windows", "before", "reach", "content"
        )
        buckets = grouped.count().repartition("bucket").sortWithinPartitions("bucket")
        results = arrays.map_partitions(
            buckets, scan_partition, f"piece binary, offset long, {result_schema}"
        )
        joined = self.pieces.select("piece", "digest", "start").join(
            materialize(results), "piece"
        )
        return joined.withColumn("start", col("start") + col("offset")).drop(
            "piece", "offset"
        )


def _segment_sources(sources: DataFrame, min_bytes: int, span: int) -> DataFrame:
    """Replace ``content`` with array columns that describe its minimizer segments."""

    def compute_segments(contents: pa.Array) -> list[pa.Array]:
        segments = minimizers.split_into_segments(
            *arrays.to_flat_bytes(contents), min_bytes, span
        )
        offsets = np.searchsorted(segments.text, np.arange(len(contents) + 1))
        columns = (
            segments.start.astype("i4"),
            segments.windows.astype("i4"),
            segments.bucket,
            segments.recurs,
        )
        return [pa.ListArray.from_arrays(offsets, column) for column in columns]

    schema = "offset array<int>, windows array<int>, bucket array<long>, recurs array<boolean>"
    return arrays.map_column(sources, "content", compute_segments, schema, _BATCH_BYTES)


def _materialize_shared_pieces(
    sources: DataFrame,
    segmented: DataFrame,
    join_keys: list[str],
    min_bytes: int,
    reach: int,
) -> DataFrame:
    """Extract and materialize the text of segments whose bucket occurs more than once."""
    segments = segmented.select(*join_keys, inline(arrays_zip(*_SEGMENT_FIELDS)))
    counts = segments.groupBy("bucket").agg(
        F.sum(1 + col("recurs").cast("int")).alias("n")
    )
    shared_segments = materialize(
        null_safe_join(segments, counts.filter("n > 1"), ["bucket"], "semi")
        .groupBy(*join_keys)
        .agg(
            sort_array(collect_list(struct("offset", "windows", "bucket"))).alias(
                "wanted"
            )
        )
    )

    def build_piece(content: Column, segment: Column) -> Column:
        offset = segment["offset"]
        windows = segment["windows"]
        prev_byte = conv(F.hex(substring(content, offset, 1)), 16, 10).cast("int")
        return struct(
            (col("start") + offset).alias("start"),
            windows.alias("windows"),
            segment["bucket"].alias("bucket"),
            when(offset > 0, prev_byte).otherwise(col("before")).alias("before"),
            lit(reach).alias("reach"),
            substring(content, offset + 1, windows + (min_bytes - 1 + reach)).alias(
                "content"
            ),
        )

    piece_array = let(
        col("content"), lambda text: transform("wanted", lambda x: build_piece(text, x))
    )
    pieces = null_safe_join(sources, shared_segments, join_keys).select(
        "digest", inline(piece_array)
    )
    metadata = concat_ws(",", "bucket", "windows", "before", "reach", lit("")).cast(
        "binary"
    )
    return materialize(
        pieces.withColumn("piece", corpus.digest(concat(metadata, "content")))
    )


def _find_oversized_buckets(pieces: DataFrame, max_suffixes: int) -> DataFrame:
    distinct = pieces.select("bucket", "piece", "windows").distinct()
    sizes = distinct.groupBy("bucket").agg(F.sum("windows").alias("suffixes"))
    return materialize(sizes.filter(col("suffixes") > max_suffixes).select("bucket"))


def _rebatch_by_bucket(batches: Batches) -> Batches:
    """Regroup batches sorted by bucket into small batches, without splitting any bucket."""
    pending = []
    for batch in arrays.split_batches_by_bytes(batches, "content", _BATCH_BYTES):
        rows = pa.concat_batches([*pending, batch])
        last_bucket_start = int(arrays.find_run_offsets(rows["bucket"].to_numpy())[-2])
        pending = [rows.slice(last_bucket_start)]
        if last_bucket_start:
            yield rows.slice(0, last_bucket_start)
    yield from pending
