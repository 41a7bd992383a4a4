"""Rule-based quality filtering for documents and the hosts that publish them.

A host whose pages mostly fail the rules is treated as a content farm, so its remaining pages are
rejected too. Small samples, such as three failures in four pages, are unreliable. Each host's
failure rate is therefore shrunk towards a beta prior fitted to all hosts, and a host is rejected
only on strong evidence. Only built-in Spark functions are used.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    count_if,
    flatten,
    get,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    try_parse_url,
    var_pop,
    when,
)

from lotledger.llm import corpus
from lotledger.llm.corpus import let
from lotledger.operators.joins import null_safe_join
from lotledger.scratch import materialize, scratch_scope

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 3
# Lower and upper bounds on the prior's effective sample size, in documents.
_PRIOR_WEIGHT_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A document that violates one is rejected and counts against its host."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_percent: int = 25
    max_mean_word_chars: int = 20
    max_dup_lines_per_100_words: int = 5
    max_host_rate: float = 0.5
    host_deviations: float = 2.0

    def base_failed(self) -> Column:
        """Return a predicate on the signal columns: the document is too short or too repetitive."""
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * col(
            "n_words"
        )
        return (col("n_words") < self.min_words) | is_repetitive

    def any_failed(self) -> Column:
        """Return a predicate on the signal columns: the document violates at least one rule."""
        n_words = col("n_words")
        violations = [
            self.base_failed(),
            100 * col("n_symbols") > self.max_symbols_percent * n_words,
            col("word_chars") > self.max_mean_word_chars * n_words,
            100 * col("n_dup_lines") > self.max_dup_lines_per_100_words * n_words,
        ]
        return reduce(or_, violations)


def extract_domain(url: Column) -> Column:
    """Return the URL's lowercased host without a leading ``www.``, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def compute_text_signals(text: Column) -> Column:
    """Compute a struct of the ``SIGNALS`` for a text, in near-linear time.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line.
    ``n_repeat_words`` counts words covered by trigrams that occur more than once in the text.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(corpus.WORD_PATTERN))

    def build_signals(words: Column) -> Column:
        counts = (
            size(words),
            length(array_join(words, "")),
            regexp_count(text, lit(_SYMBOL_PATTERN)),
            let(lines, lambda arr: size(arr) - size(array_distinct(arr))),
            _count_repeated_words(words),
        )
        return struct(
            *(
                count.cast("long").alias(name)
                for name, count in zip(SIGNALS, counts, strict=True)
            )
        )

    return let(corpus.extract_words(text), build_signals)


def evaluate_hosts(
    signals: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute ``n_docs``, ``n_failed``, ``host_rate`` and ``host_rejected`` per non-null ``host``.

    ``host_rate`` is the posterior mean failure rate. A host is rejected if this exceeds
    ``max_host_rate`` by more than ``host_deviations`` standard deviations.
    """
    host_stats = materialize(
        signals.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("n_docs"), count_if(rules.any_failed()).alias("n_failed")
        )
    )
    prior_mean, prior_weight = _fit_beta_prior(host_stats)
    posterior_weight = col("n_docs") + prior_weight
    rate = (col("n_failed") + prior_mean * prior_weight) / posterior_weight
    stddev = sqrt(rate * (1 - rate) / (posterior_weight + 1))
    is_rejected = rate - rules.host_deviations * stddev > rules.max_host_rate
    return host_stats.withColumns({"host_rate": rate, "host_rejected": is_rejected})


def judge_documents(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, ``host``, signals, ``base_failed``, host results and ``kept``.

    A document is kept unless it violates a rule or its host is rejected. Null text has no words
    and fails. A row with a null host has a null ``host_rate`` and is evaluated on its text alone.
    Duplicate rows are counted separately. Texts are read once and never shuffled.
    """
    evaluated = _apply_quality_rules(docs, host, rules)
    return evaluated.select("key.doc_id", *evaluated.drop("key").columns)


def filter_quality_documents(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Filter ``docs`` to the rows that ``judge_documents`` keeps, preserving all columns."""
    with scratch_scope(docs.sparkSession) as persist:
        rejected = persist(
            _apply_quality_rules(docs, host, rules)
            .filter(~col("kept"))
            .select("key", "host")
        )
    remaining = null_safe_join(
        corpus.with_document_key(docs, _host_column(host)),
        rejected,
        ["key", "host"],
        "anti",
    )
    return remaining.select("document.*")


def _apply_quality_rules(
    docs: DataFrame, host: Column | str, rules: QualityRules
) -> DataFrame:
    signal_cols = inline(array(compute_text_signals(corpus.text_or_empty())))
    signals = materialize(
        docs.select(corpus.document_key(), _host_column(host), signal_cols)
    )
    host_results = evaluate_hosts(signals, rules).select(
        "host", "host_rate", "host_rejected"
    )
    is_host_rejected = coalesce("host_rejected", lit(False))
    # Host stats are materialized, so Spark broadcasts them if small and otherwise splits skewed keys.
    return null_safe_join(signals, host_results, ["host"], "left").withColumns(
        {
            "host_rejected": is_host_rejected,
            "base_failed": rules.base_failed(),
            "kept": ~(rules.any_failed() | is_host_rejected),
        }
    )


def _host_column(host: Column | str) -> Column:
    return (col(host) if isinstance(host, str) else host).cast("string").alias("host")


def _fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to host failure rates by the method of moments; return its mean and weight.

    Hosts are weighted equally so that a very large one cannot dominate. The variance is that of the
    observed rates minus their sampling variance, which requires hosts with at least two documents.
    """
    rate = col("n_failed") / col("n_docs")
    sampling_variance = avg(try_divide(rate * (1 - rate), col("n_docs") - 1))
    between_host_variance = var_pop(when(col("n_docs") > 1, rate)) - sampling_variance
    mean, variance = (
        host_stats.agg(avg(rate), between_host_variance).fillna(0.0).first()
    )
    min_weight, max_weight = _PRIOR_WEIGHT_BOUNDS
    weight = mean * (1 - mean) / variance - 1 if variance > 0 else max_weight
    return mean, min(max(weight, min_weight), max_weight)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting by hash to make duplicates adjacent."""
    ngrams = transform(
        corpus.places(size(words) - _WINDOW_WORDS + 1),
        lambda start: struct(
            corpus.ngram_hash(words, start, _WINDOW_WORDS).alias("hash"),
            start.alias("start"),
        ),
    )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        repeated = F.filter(
            sorted_ngrams,
            lambda ngram, i: (ngram["hash"] == get(sorted_ngrams, i - 1)["hash"])
            | (ngram["hash"] == get(sorted_ngrams, i + 1)["hash"]),
        )
        spans = transform(
            repeated["start"], lambda start: sequence(start, start + _WINDOW_WORDS - 1)
        )
        return size(array_distinct(flatten(spans)))

    return let(sort_array(ngrams), count_covered_words)
