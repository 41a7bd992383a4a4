"""License detection by diagonal voting, using only built-in Spark functions.

Each word n-gram of a document is joined to its occurrences in the templates. The document position
minus the template position is a *diagonal*: an exact copy of a template casts all its votes on one
diagonal, and an inserted or deleted word shifts the remaining votes to an adjacent one. Nearby
diagonals are merged into a candidate span, which is then verified by word-level edit distance.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    floor,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from lotledger.llm import corpus
from lotledger.llm.corpus import let
from lotledger.llm.license_templates import TEMPLATES, LicenseTemplate
from lotledger.operators.joins import null_safe_join
from lotledger.scratch import materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NGRAM_WORDS = 3
# Templates are broadcast, so their size is limited.
MAX_TEMPLATE_WORDS = 20_000
MAX_TOTAL_WORDS = 1_000_000
# Spark's levenshtein works on characters, so each word is encoded as one code point, starting here.
_FIRST_SYMBOL_CODE_POINT = 0x4E00


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and verified ``matches``, sorted by position.

    Each match has a ``start`` and ``length`` in words, the ``template`` index in ``templates``, its
    ``label`` and a ``similarity`` of at most 1. Matches may overlap. Text is tokenized on ASCII
    whitespace and punctuation, and matching is ASCII case-insensitive. A null text has no words and
    no matches. Rows are scanned independently, even if they share an id.
    """
    lengths = _validate_template_lengths(templates)
    template_df = _build_template_table(docs.sparkSession, templates)
    texts = docs.select(corpus.document_key(), corpus.text_or_empty())
    votes = _collect_diagonal_votes(
        texts, template_df, sorted({min(length, NGRAM_WORDS) for length in lengths})
    )
    # Materialize so Spark knows the candidates' size and avoids shuffling the texts if it is small.
    candidates = materialize(_find_candidate_spans(votes, template_df))
    symbols = split(
        lit(
            "".join(chr(_FIRST_SYMBOL_CODE_POINT + n) for n in range(max(lengths) + 1))
        ),
        "",
    )

    def build_result(words: Column) -> Column:
        spans = coalesce(col("spans"), array())
        matches = array_compact(
            transform(spans, lambda span: _verify_span(words, span, symbols))
        )
        return array(
            struct(
                F.size(words).cast("long").alias("n_words"),
                sort_array(matches).alias("matches"),
            )
        )

    return null_safe_join(texts, candidates, ["key"], "left").select(
        "key.doc_id", inline(let(_words(col("text")), build_result))
    )


def _validate_template_lengths(templates: Sequence[LicenseTemplate]) -> list[int]:
    lengths = [
        len(re.findall(WORD_PATTERN, template.text.lower())) for template in templates
    ]
    if not lengths or not 0 < min(lengths) <= max(lengths) <= MAX_TEMPLATE_WORDS:
        raise ValueError(f"a scan needs templates of 1 to {MAX_TEMPLATE_WORDS} words")
    if sum(lengths) > MAX_TOTAL_WORDS:
        raise ValueError(
            f"scan for at most {MAX_TOTAL_WORDS} words of templates at a time"
        )
    return lengths


def _words(text: Column) -> Column:
    return corpus.extract_words(corpus.ascii_lower(text), WORD_PATTERN)


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    rows = [
        struct(
            lit(index).alias("template"),
            lit(template.label).alias("label"),
            lit(template.text).alias("text"),
            lit(template.required).alias("required"),
            lit(template.tolerance_percent).alias("tolerance"),
        )
        for index, template in enumerate(templates)
    ]
    return (
        spark.range(0, 1, 1, 1)
        .select(inline(array(*rows)))
        .withColumns(
            {"wording": _words(col("text")), "required": _words(col("required"))}
        )
        .withColumn("gram", least(F.size("wording"), lit(NGRAM_WORDS)))
        .withColumn("edits", floor(F.size("wording") * col("tolerance") / 100))
    )


def _collect_diagonal_votes(
    texts: DataFrame, template_df: DataFrame, ngram_sizes: Sequence[int]
) -> DataFrame:
    """Collect the template ``offsets`` of matching n-grams per document, template and diagonal."""

    def hash_ngrams(words: Column, size: int) -> Column:
        starts = corpus.places(F.size(words) - size + 1)
        return transform(starts, lambda start: corpus.ngram_hash(words, start, size))

    template_hashes = coalesce(
        *(when(col("gram") == n, hash_ngrams(col("wording"), n)) for n in ngram_sizes)
    )
    template_ngrams = template_df.select(
        "template", posexplode(template_hashes).alias("offset", "hash")
    )
    hashes_by_size = let(
        _words(col("text")),
        lambda words: array(*(hash_ngrams(words, n) for n in ngram_sizes)),
    )
    return (
        texts.select("key", explode(hashes_by_size).alias("hashes"))
        .select("key", posexplode("hashes").alias("start", "hash"))
        .join(broadcast(template_ngrams), "hash")
        .groupBy("key", "template", (col("start") - col("offset")).alias("diagonal"))
        .agg(collect_set("offset").alias("offsets"))
    )


def _find_candidate_spans(votes: DataFrame, template_df: DataFrame) -> DataFrame:
    """Return each document's candidate ``spans`` around peak diagonals with enough nearby votes.

    One edit shifts the diagonal by at most one and invalidates at most n of the n-grams.
    """
    diagonal = col("diagonal")
    vote_count = F.size("offsets")
    diagonal_window = (
        Window.partitionBy("key", "template")
        .orderBy(diagonal / (col("edits") + 0.5))
        .rangeBetween(-1, 1)
    )

    def argmax_diagonal(score: Column) -> Column:
        return F.max(struct(score, vote_count, diagonal)).over(diagonal_window)[
            "diagonal"
        ]

    min_votes = F.size("wording") + 1 - col("gram") * (col("edits") + 1)
    start = greatest(argmax_diagonal(-array_min("offsets")), lit(0))
    end = argmax_diagonal(array_max("offsets")) + F.size("wording")
    is_candidate = (argmax_diagonal(vote_count) == diagonal) & (
        F.sum(vote_count).over(diagonal_window) >= min_votes
    )
    merged = votes.join(broadcast(template_df), "template").withColumns(
        {"start": start, "end": end, "leads": is_candidate}
    )
    span = struct("start", "end", "template", "label", "wording", "required", "edits")
    return merged.filter("leads").groupBy("key").agg(collect_set(span).alias("spans"))


def _verify_span(words: Column, span: Column, symbols: Column) -> Column:
    """Return a match, or null if the span exceeds the edit limit or lacks the required phrase."""

    def encode_words(passage: Column) -> Column:
        chars = transform(
            passage,
            lambda word: symbols[array_position(span["wording"], word).cast("int")],
        )
        return array_join(chars, "")

    def join_with_padding(passage: Column) -> Column:
        return concat_ws(" ", lit(""), passage, lit(""))

    def build_match(passage: Column, distance: Column) -> Column:
        match = struct(
            span["start"].cast("long").alias("start"),
            F.size(passage).alias("length"),
            span["template"].alias("template"),
            span["label"].alias("label"),
            (1 - distance / F.size(span["wording"])).alias("similarity"),
        )
        has_required_phrase = join_with_padding(passage).contains(
            join_with_padding(span["required"])
        )
        return when((distance <= span["edits"]) & has_required_phrase, match)

    return let(
        F.slice(
            words, span["start"] + 1, greatest(span["end"] - span["start"], lit(0))
        ),
        lambda passage: let(
            levenshtein(encode_words(passage), encode_words(span["wording"])),
            lambda distance: build_match(passage, distance),
        ),
    )
