"""Test license scanning against a brute-force reference and on synthetically modified notices."""

import random
import re

import pytest

from lotledger.llm import licenses, queries
from lotledger.llm.license_templates import (
    BASE_PHRASES,
    LICENSE_NOTICES,
    LicenseTemplate,
)
from tests.comparison import sort_rows
from tests.llm.corpora import (
    ascii_lower,
    make_documents_df,
    read_document_rows,
    edge_case_rows,
    generate_text,
)


def words(text):
    return re.findall(licenses.WORD_PATTERN, ascii_lower(text))


def places(text, templates):
    doc_words = words(text)
    phrases = [(words(template.text), template.label) for template in templates]
    return [
        (start, label)
        for start in range(len(doc_words))
        for phrase, label in phrases
        if doc_words[start : start + len(phrase)] == phrase
    ]


def matches(spark, texts, templates):
    scanned_df = licenses.scan_licenses(
        make_documents_df(spark, enumerate(texts)), templates
    )
    return [
        [
            (match.label, match.start, match.length, match.similarity)
            for match in row.matches
        ]
        for row in sorted(scanned_df.collect())
    ]


def test_finds_phrases_at_exact_positions(spark):
    rng = random.Random(5)
    fragments = [
        "MIT ",
        "mİt ",
        "license",
        "LICENSE, ",
        "apache-",
        "general public\n",
        "x ",
        "x_",
        "é",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(600)]
    rows = [*edge_case_rows(), *enumerate(texts), *[(None, "the MIT license")] * 2]
    templates = (
        LicenseTemplate("one", "apache"),
        *BASE_PHRASES,
        LicenseTemplate("four", "x x x x"),
    )
    scanned_df = licenses.scan_licenses(make_documents_df(spark, rows), templates)
    actual = [
        (*row[:2], [(match.start, match.label) for match in row[2]])
        for row in scanned_df.collect()
    ]
    expected = [
        (doc_id, len(words(text)), places(text, templates)) for doc_id, text in rows
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_distinguishes_similar_notices_and_finds_consecutive_occurrences(spark):
    texts = [
        f"{generate_text(1, 7)} {notice.text.upper()}. {notice.text}"
        for notice in LICENSE_NOTICES
    ]
    word_counts = [len(words(notice.text)) for notice in LICENSE_NOTICES]
    assert matches(spark, texts, LICENSE_NOTICES) == [
        [(notice.label, 7, n_words, 1), (notice.label, 7 + n_words, n_words, 1)]
        for notice, n_words in zip(LICENSE_NOTICES, word_counts, strict=True)
    ]


def test_fuzzy_match_merges_nearby_diagonals_and_verifies_span(spark):
    template_words = generate_text(2, 40).split()
    variants = [
        [
            "a",
            *template_words[:10],
            "b",
            "c",
            *template_words[10:20],
            *template_words[23:30],
            "x",
            *template_words[31:],
        ],
        template_words[4:],
        [*template_words[:15], *["other"] * 8, *template_words[23:]],
        [*template_words[:15], *["other"] * 9, *template_words[24:]],
        template_words[20:] + template_words[:20],
    ]
    actual = matches(
        spark,
        map(" ".join, variants),
        [LicenseTemplate("t", " ".join(template_words), 20)],
    )
    assert actual == [
        [("t", 1, 39, 0.85)],
        [("t", 0, 36, 0.9)],
        [("t", 0, 40, 0.8)],
        [],
        [],
    ]


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="templates of 1 to"):
        licenses.scan_licenses(
            make_documents_df(spark, []), [LicenseTemplate("none", "...")]
        )


def test_license_scan_query_matches_brute_force(spark, data_dir):
    actual = queries.license_scan(spark, data_dir).orderBy("doc_id").collect()
    for row, (doc_id, text) in zip(
        actual, sorted(read_document_rows(data_dir)), strict=True
    ):
        base_matches = dict(places(text, BASE_PHRASES))
        position_range = min(base_matches, default=None), max(
            base_matches, default=None
        )
        assert row[:5] == (doc_id, len(words(text)), len(base_matches), *position_range)
        assert row.base_labels == ",".join(sorted(set(base_matches.values())))
        assert set(base_matches.values()) <= set(
            row.labels.split(",")
        ) and row.score == bool(row.labels)
        assert ("cc-by-nc" in row.labels) == ("cc by nc" in " ".join(words(text)))
