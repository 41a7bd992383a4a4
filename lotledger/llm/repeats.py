"""Suffix-array deduplication: find and remove long byte substrings that occur more than once.

The corpus's suffixes are partitioned into buckets (``SuffixBuckets``). In each bucket, a
stack-based scan of the enhanced suffix array yields the repeats and all their occurrences
(``find_repeats``). Repeats never cross document boundaries, but may overlap or occur within a
single document.

Each row is treated as a separate text regardless of its id, so a duplicate row counts as a repeat.
Null text is treated as empty, and a text shorter than ``min_bytes`` contains no repeats.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_min,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    first,
    flatten,
    get,
    inline,
    lead,
    least,
    lit,
    lower,
    nvl,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from lotledger.llm import arrays, corpus
from lotledger.llm.corpus import let
from lotledger.llm.suffix_array import LEFT_DIVERSE, Pieces, find_repeats
from lotledger.llm.suffix_buckets import BUCKET_SUFFIXES, SuffixBuckets
from lotledger.operators.joins import null_safe_join, union_all
from lotledger.scratch import ScratchTable, materialize, scratch_scope

MIN_BYTES = 400
CONTEXT_BYTES = 1024
_PREFIX_STEPS = 8


def find_repeat_groups(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    reach: int = CONTEXT_BYTES,
    bucket_suffixes: int = BUCKET_SUFFIXES,
) -> DataFrame:
    """Return one row per repeat occurrence: ``group_id``, ``length``, ``doc_id`` and ``start``.

    Every group is ``maximal``: a complete maximal repeat, of any length, with all its occurrences.
    ``reach`` and ``bucket_suffixes`` only affect how the work is partitioned. Repeats shorter than
    ``min_bytes + reach`` are resolved within their bucket unless it is oversized; all others are
    extended to their full length with joins.
    """

    def iter_occurrences(pieces: Pieces, context_sizes: np.ndarray) -> Iterator[dict]:
        for length, left_diverse, positions in find_repeats(pieces, min_bytes):
            group_id = hashlib.sha256(
                pieces.data[positions[0] : positions[0] + length]
            ).digest()[:16]
            depth = (
                min_bytes
                + context_sizes[
                    np.searchsorted(pieces.offsets, positions[0], "right") - 1
                ]
            )
            yield {
                "place": positions,
                "group_id": pa.repeat(group_id, len(positions)),
                "length": np.full(len(positions), length),
                "left_diverse": np.full(len(positions), left_diverse),
                "depth": np.full(len(positions), depth, np.int64),
            }

    with scratch_scope(docs.sparkSession) as persist:
        buckets = SuffixBuckets.of(docs, min_bytes, reach, bucket_suffixes)
        schema = "group_id binary, length long, left_diverse boolean, depth long"
        matches = materialize(buckets.scan(iter_occurrences, schema))
        duplicate_texts = _find_duplicate_texts(buckets, min_bytes)
        spans = _merge_spans(
            matches.select(*duplicate_texts.columns).unionByName(duplicate_texts)
        )
        repeats = (
            matches.filter("left_diverse AND length < depth"),
            _extend_truncated_repeats(
                matches.filter("left_diverse AND length >= depth"), spans, docs
            ),
            duplicate_texts.withColumn("group_id", col("digest")),
        )
        occurrences = union_all(
            df.select("group_id", "length", "digest", "start") for df in repeats
        )
        groups = persist(occurrences.distinct().withColumn("maximal", lit(True)))
    return null_safe_join(corpus.with_text_digest(docs), groups, ["digest"]).select(
        lower(F.hex("group_id")).alias("group_id"),
        "length",
        "maximal",
        "doc_id",
        "start",
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_suffixes: int = BUCKET_SUFFIXES
) -> DataFrame:
    """Remove from each text every byte covered by a repeat of at least ``min_bytes``.

    Returns each row's ``doc_id``, ``n_bytes``, the removed ``spans`` (``start`` and ``end``),
    ``kept_bytes``, ``kept_text`` and the original ``document``. ``kept_text`` also drops multi-byte
    characters split by a span boundary. All occurrences are removed, including the first, and
    repeats are detected on the original input only.
    """
    with scratch_scope(docs.sparkSession) as persist:
        buckets = SuffixBuckets.of(docs, min_bytes, 0, bucket_suffixes)
        covered = buckets.scan(
            lambda pieces, _: _find_covered_spans(pieces, min_bytes), "length long"
        )
        spans = persist(
            _merge_spans(covered.unionByName(_find_duplicate_texts(buckets, min_bytes)))
        )
    df = docs.select(
        corpus.document_id(), corpus.text_digest(), struct("*").alias("document")
    )
    df = null_safe_join(df, spans, ["digest"], "left")
    content = corpus.text_or_empty("document.text").cast("binary")
    return df.withColumn("spans", coalesce("spans", array())).select(
        "doc_id",
        F.length(content).cast("long").alias("n_bytes"),
        "spans",
        let(content, lambda text: _text_outside_spans(text, False))
        .cast("binary")
        .alias("kept_bytes"),
        let(content, lambda text: _text_outside_spans(text, True)).alias("kept_text"),
        "document",
    )


def strip_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Replace each text in ``docs`` with its ``remove_repeats`` output, preserving all columns.

    Documents that lose all their words are dropped.
    """
    cleaned = remove_repeats(docs, min_bytes)
    should_keep = (size("spans") == 0) | col("kept_text").rlike(corpus.WORD_PATTERN)
    return corpus.replace_document_text(cleaned.filter(should_keep), "kept_text")


def _extend_truncated_repeats(
    truncated: DataFrame, spans: DataFrame, docs: DataFrame
) -> DataFrame:
    """Extend matches whose suffixes were sorted only up to ``depth`` into maximal repeats.

    A substring is right-maximal if extending it by one byte reduces its occurrence count. Each pass
    narrows the search for those lengths by a factor of ``_PREFIX_STEPS``, from the covered span
    down to a single byte.
    """
    span_end = array_min(F.filter("spans.end", lambda end: end > col("start")))
    starts = truncated.select(
        "digest", "start", col("depth").alias("length")
    ).distinct()
    candidates = ScratchTable(
        null_safe_join(starts, spans, ["digest"])
        .withColumn("room", span_end - col("start"))
        .drop("spans")
    )
    texts = materialize(
        null_safe_join(
            corpus.with_text_digest(docs),
            candidates.rows.select("digest"),
            ["digest"],
            "semi",
        )
        .groupBy("digest")
        .agg(first("text").cast("binary").alias("content"), count("*").alias("copies"))
    )
    max_extension = candidates.rows.selectExpr("max(room - length)").first()[0] or 0
    step = 1
    while step * _PREFIX_STEPS <= max_extension:
        step *= _PREFIX_STEPS
    while step:
        prefixes = ScratchTable(_hash_prefixes(candidates.rows, texts, step))
        candidates.replace(_find_branching_repeats(prefixes.rows))
        prefixes.free()
        step //= _PREFIX_STEPS
    return candidates.rows


def _hash_prefixes(candidates: DataFrame, texts: DataFrame, step: int) -> DataFrame:
    """Hash each candidate's prefixes every ``step`` bytes from its length, capped at ``room``."""

    def hash_candidate(content: Column, candidate: Column) -> Column:
        start = candidate["start"]
        base_length = candidate["length"]
        max_length = candidate["room"]
        left_byte = conv(F.hex(substring(content, start, 1)), 16, 10).cast("int")
        return transform(
            sequence(
                base_length,
                least(base_length + _PREFIX_STEPS * step, max_length),
                lit(step).cast("long"),
            ),
            lambda length: struct(
                start.alias("start"),
                base_length.alias("base"),
                max_length.alias("room"),
                length.alias("length"),
                when(start > 0, left_byte).otherwise(LEFT_DIVERSE).alias("before"),
                corpus.digest(substring(content, start + 1, length)).alias("group_id"),
            ),
        )

    grouped = candidates.groupBy("digest").agg(
        collect_list(struct("start", "length", "room")).alias("wanted")
    )
    hashes = let(
        col("content"),
        lambda text: transform("wanted", lambda x: hash_candidate(text, x)),
    )
    return null_safe_join(texts, grouped, ["digest"]).select(
        "digest", "copies", inline(flatten(hashes))
    )


def _find_branching_repeats(prefixes: DataFrame) -> DataFrame:
    """Return the left-diverse repeats whose occurrence count drops within the next step."""
    key_cols = ["base", "group_id"]
    is_diverse = (F.min("before") < F.max("before")) | (F.max("before") == LEFT_DIVERSE)
    counts = prefixes.groupBy(*key_cols).agg(
        F.sum("copies").alias("n"), is_diverse.alias("diverse")
    )
    length_window = Window.partitionBy("digest", "start", "base").orderBy("length")
    count_drops = lead("n", 1, 0).over(length_window) < col("n")
    return (
        null_safe_join(prefixes, counts.filter("n > 1 AND diverse"), key_cols)
        .withColumn(
            "branches",
            count_drops & (row_number().over(length_window) <= _PREFIX_STEPS),
        )
        .filter("branches")
        .select("group_id", "length", "digest", "start", "room")
    )


def _find_covered_spans(pieces: Pieces, min_bytes: int) -> Iterator[dict]:
    """Yield the byte ranges covered by repeats in each piece; far fewer rows than occurrences."""
    max_lengths = np.zeros(len(pieces.data), np.int64)
    for repeat in find_repeats(pieces, min_bytes):
        max_lengths[repeat.places] = np.maximum(
            max_lengths[repeat.places], repeat.length
        )
    starts = np.flatnonzero(max_lengths)
    if len(starts):
        ends = np.maximum.accumulate(starts + max_lengths[starts])
        runs = arrays.find_run_offsets(np.cumsum(starts >= np.append(0, ends[:-1])))
        yield {
            "place": starts[runs[:-1]],
            "length": ends[runs[1:] - 1] - starts[runs[:-1]],
        }


def _find_duplicate_texts(buckets: SuffixBuckets, min_bytes: int) -> DataFrame:
    """Return exact duplicates as whole-text repeats, since the buckets store each text once."""
    duplicates = buckets.texts.filter(
        (col("copies") > 1) & (col("n_bytes") >= min_bytes)
    )
    return duplicates.select(
        "digest", lit(0).alias("start"), col("n_bytes").alias("length")
    )


def _merge_spans(covered: DataFrame) -> DataFrame:
    """Merge each text's ranges into ``spans``, sorting starts and ends separately to find gaps."""
    endpoints = (
        covered.distinct()
        .groupBy("digest")
        .agg(
            sort_array(collect_list("start")).alias("starts"),
            sort_array(collect_list(col("start") + col("length"))).alias("ends"),
        )
    )
    starts = F.filter(
        "starts", lambda start, i: nvl(start > get("ends", i - 1), lit(True))
    )
    ends = F.filter("ends", lambda end, i: nvl(end < get("starts", i + 1), lit(True)))
    spans = arrays_zip(starts, ends).cast("array<struct<start: int, end: int>>")
    return endpoints.select("digest", spans.alias("spans"))


def _text_outside_spans(content: Column, align_to_chars: bool) -> Column:
    def align_offset(offset: Column, direction: int) -> Column:
        """Move to the nearest UTF-8 character boundary in ``direction``, if aligning."""
        if not align_to_chars:
            return offset
        candidates = [offset + direction * step for step in range(4)]
        is_continuation = [
            substring(content, pos + 1, 1).between(b"\x80", b"\xbf")
            for pos in candidates
        ]
        return coalesce(
            *(
                when(~flag, pos)
                for flag, pos in zip(is_continuation, candidates, strict=True)
            ),
            offset
        )

    def extract_segment(start: Column, end: Column) -> Column:
        start = align_offset(start, 1)
        end = align_offset(end, -1)
        return substring(content, start + 1, end - start).cast("string")

    starts = array_prepend(col("spans.end"), 0)
    ends = array_append(col("spans.start"), F.length(content))
    return array_join(zip_with(starts, ends, extract_segment), "")
