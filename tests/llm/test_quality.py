"""Test quality signals against a brute-force reference, and host filtering on synthetic hosts."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, count_if

from lotledger.llm import quality, queries
from tests.builders import make_df
from tests.comparison import sort_rows, rows_of
from tests.llm.corpora import (
    make_documents_df,
    read_document_rows,
    edge_case_rows,
    generate_text,
    split_words,
)


def expected_signals(rows):
    for doc_id, text in rows:
        words = split_words(text)
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = Counter(trigrams)
        repeat_starts = (i for i, trigram in enumerate(trigrams) if counts[trigram] > 1)
        n_repeated_words = len(
            {start + offset for start in repeat_starts for offset in range(3)}
        )
        n_symbols = sum(map((text or "").count, "#*$%&|<>"))
        signals = (
            len(words),
            len("".join(words)),
            n_symbols,
            len(lines) - len(set(lines)),
            n_repeated_words,
        )
        yield doc_id, *signals, len(words) < 50 or 2 * n_repeated_words > len(words)


def test_signals_match_brute_force_on_edge_cases_and_at_thresholds(spark):
    rng = random.Random(3)
    repeated_text = generate_text(6, 13)
    texts = [
        "".join(rng.choices("aab#é  \n\t", k=rng.randint(0, 40))) for _ in range(500)
    ]
    texts += [
        generate_text(7, 49),
        generate_text(7, 50),
        *(f"{repeated_text} {generate_text(8, n)} {repeated_text}" for n in (25, 26)),
    ]
    rows = [*edge_case_rows(), *enumerate([*texts, "spam " * 50_000])]
    scored_df = quality.judge_documents(make_documents_df(spark, rows))
    actual = rows_of(scored_df, "doc_id", *quality.SIGNALS, "base_failed")
    assert actual == sort_rows(expected_signals(rows))


def test_rejects_host_only_with_sufficient_evidence(spark):
    page_counts = {f"usual{n}.example": (2 + n % 5, 40) for n in range(30)}
    page_counts |= {
        "farm.example": (80, 20),
        "unlucky.example": (3, 1),
        "huge.example": (100, 900),
    }
    pages = [
        (f"https://WWW.{host}/{i}", "too short" if i < n_bad else generate_text(1, 60))
        for host, (n_bad, n_good) in page_counts.items()
        for i in range(n_bad + n_good)
    ]
    pages += [("no url", "too short")] * 50 + [("no url", generate_text(1, 60))]
    docs_df = make_df(
        spark, ((0, *page) for page in pages), "doc_id long, url string, text string"
    )
    scored_df = quality.judge_documents(docs_df, quality.extract_domain(col("url")))
    host_stats = scored_df.groupBy("host", "host_rate").agg(count_if("kept")).collect()
    kept_counts, host_rates = (
        {row.host: row[col_index] for row in host_stats} for col_index in (2, 1)
    )
    assert kept_counts == {
        host: n_good for host, (_, n_good) in page_counts.items()
    } | {"farm.example": 0, None: 1}
    assert 0.15 < host_rates["unlucky.example"] < 0.5 < host_rates["farm.example"] < 0.8
    assert (
        host_rates["huge.example"] == pytest.approx(0.1, abs=0.002)
        and host_rates[None] is None
    )


def test_filter_keeps_clean_rows_unchanged(spark):
    clean_rows = [(1, generate_text(1, 60))] * 2 + [(None, generate_text(2, 60))]
    docs_df = make_documents_df(
        spark,
        [
            *clean_rows,
            (1, "short"),
            (None, None),
            (2, generate_text(3, 60) + " #$%" * 9),
        ],
    )
    filtered_df = quality.filter_quality_documents(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert rows_of(filtered_df, "doc_id", "text", "kept") == [
        (*row, "mine") for row in clean_rows
    ]


def test_quality_query_matches_brute_force_and_keeps_documents_labelled_good(
    spark, data_dir
):
    scored_df = queries.quality_rules(spark, data_dir)
    assert rows_of(scored_df, *scored_df.columns[:7]) == sort_rows(
        expected_signals(read_document_rows(data_dir))
    )
    good_labels_df = spark.read.parquet(f"{data_dir}/labels.parquet").filter(
        "quality = 1"
    )
    assert set(
        rows_of(
            scored_df.join(good_labels_df, "doc_id").filter("NOT base_failed"), "kept"
        )
    ) == {(True,)}
