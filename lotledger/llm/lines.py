"""Line deduplication: keep menus, footers and other widely shared lines in only one document.

Lines are compared by a normalized *key*: the line trimmed of whitespace and ASCII-lowercased.
Documents are processed in batches. Each batch is anti-joined with the sorted runs of previously
seen line hashes, and its new hashes are written as a new run (see ``LineRunStore``).
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    inline,
    length,
    lit,
    md5,
    percentile_approx,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
)

from lotledger.llm import corpus
from lotledger.llm.corpus import let
from lotledger.llm.line_runs import LineRunStore
from lotledger.operators.joins import null_safe_join
from lotledger.scratch import materialize, new_scratch_path, scratch_scope

MIN_CHARS = 20
MIN_DOCS = 3
NUM_BATCHES = 4


def dedup_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_docs: int = MIN_DOCS,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Deduplicate lines across documents.

    Returns each row's ``doc_id``, ``n_lines``, ``n_dropped``, ``kept_text`` and full ``document``.

    A line whose key has at least ``min_chars`` code points and occurs under at least ``min_docs``
    distinct ids is kept only under the largest of those ids. The corpus is split into ``batches``
    id ranges, processed in descending order; the number of batches does not affect the result.

    A null or empty text counts as one empty line. Rows that share an id count as one document, and
    null is treated as the smallest id.
    """
    spark = docs.sparkSession
    with scratch_scope(spark) as persist_result:
        lines = materialize(_hash_long_lines(docs, min_chars))
        run_store = LineRunStore(spark, new_scratch_path(spark))
        for batch_filter in _descending_id_ranges(lines, batches):
            run_store.add(lines.filter(batch_filter))
        duplicates = materialize(_find_duplicate_lines(lines, run_store))
        doc_counts = duplicates.groupBy("line_hash").agg(
            count_distinct(struct("doc_id")).alias("n")
        )
        frequent_hashes = doc_counts.filter(col("n") + 1 >= min_docs).select(
            "line_hash"
        )
        dropped = persist_result(
            _collect_dropped_line_numbers(
                null_safe_join(duplicates, frequent_hashes, ["line_hash"], "semi")
            )
        )
    return _drop_lines(docs, dropped)


def dedup_batch(
    batch: DataFrame, run_store: LineRunStore, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Incrementally deduplicate one batch, returning the same columns as ``dedup_lines``.

    Keys seen in earlier batches are dropped, and each new key is kept under its largest id. Earlier
    batches are immutable, so a key is dropped as soon as it appears in a second document.
    Reprocessing a batch gives the same result.
    """
    with scratch_scope(batch.sparkSession) as persist_result:
        lines = materialize(_hash_long_lines(batch, min_chars))
        run_store.add(lines)
        dropped = persist_result(
            _collect_dropped_line_numbers(_find_duplicate_lines(lines, run_store))
        )
    return _drop_lines(batch, dropped)


def strip_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS
) -> DataFrame:
    """Return all rows and columns of ``docs``, with each text deduplicated by ``dedup_lines``."""
    return corpus.replace_document_text(
        dedup_lines(docs, min_chars, min_docs), "kept_text"
    )


def _hash_long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    texts = docs.select(corpus.document_key(), corpus.text_or_empty())
    lines = texts.select(
        "key", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    stripped = btrim("line", lit(corpus.WHITESPACE_CHARS))
    line_hash = unhex(md5(corpus.ascii_lower(stripped))).alias("line_hash")
    return lines.filter(length(stripped) >= min_chars).select(
        "key.*", "line_no", line_hash
    )


def _descending_id_ranges(lines: DataFrame, batches: int) -> list[Column]:
    """Return predicates that split the ids into descending ranges with similar line counts."""
    doc_id = col("doc_id")
    fractions = [step / batches for step in range(1, batches)]
    quantiles = (
        lines.agg(percentile_approx(doc_id, fractions, 100)).first()[0]
        if fractions
        else None
    )
    if not quantiles:
        return [lit(True)]
    bounds = sorted(set(quantiles), reverse=True)
    middle_ranges = [
        (doc_id > low) & (doc_id <= high) for high, low in pairwise(bounds)
    ]
    return [
        doc_id > bounds[0],
        *middle_ranges,
        (doc_id <= bounds[-1]) | doc_id.isNull(),
    ]


def _find_duplicate_lines(lines: DataFrame, run_store: LineRunStore) -> DataFrame:
    """Return the lines retained by another document.

    Including ``doc_id`` in the join key avoids skew from very common lines.
    """
    return null_safe_join(lines, run_store.keepers(), ["line_hash", "doc_id"], "anti")


def _collect_dropped_line_numbers(lines: DataFrame) -> DataFrame:
    by_document = lines.groupBy(struct("doc_id", "text_hash").alias("key"))
    return by_document.agg(sort_array(collect_set("line_no")).alias("dropped"))


def _drop_lines(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    dropped_indices = coalesce(col("dropped"), array())

    def build_result(lines: Column) -> Column:
        kept_indices = array_except(corpus.places(size(lines)), dropped_indices)
        text = array_join(transform(kept_indices, lambda index: lines[index]), "\n")
        return array(
            struct(
                size(lines).cast("long").alias("n_lines"),
                size(dropped_indices).cast("long").alias("n_dropped"),
                text.alias("kept_text"),
            )
        )

    all_lines = split(corpus.text_or_empty("document.text"), "\n")
    return null_safe_join(
        corpus.with_document_key(docs), dropped, ["key"], "left"
    ).select("key.doc_id", inline(let(all_lines, build_result)), "document")
