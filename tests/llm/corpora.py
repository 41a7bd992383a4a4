"""Small test corpora. All text is synthetic."""

import os
import random
import re
import string
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_df

Row = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key document digest host kept kept_text spans dropped first n_words n_shingles ids place "
    "content start bucket node wins"
).split() + ["odd.name"]
_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int) -> str:
    """Generate ``num_words`` random pseudo-words with few duplicates."""
    rng = random.Random(seed)
    syllables = [a + b for a in "bdfgklmnprstñ" for b in "aeiouéü"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_rows() -> list[Row]:
    """Return rows with nulls, empty, blank and long text, duplicate ids and rows, and unusual Unicode."""
    footer = "\nAll of these pages end in this footer"
    duplicate_text = generate_text(1, 90) + footer
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\r\x0b\x0c"),
        (4, "one"),
        (None, None),
        (None, generate_text(2, 70) + footer),
        (5, duplicate_text),
        (5, duplicate_text),
        (6, generate_text(3, 80)),
        (6, generate_text(4, 80) + footer.upper()),
        (7, duplicate_text),
        (8, replace_random_words(duplicate_text, 0, 1)),
        (9, "İstanbul \u212a ΣΑΣ J\u030c e\u0301 😀😀 it's <|endoftext|>"),
        (-(2**63), "a\u00a0b\u2003c\u0085d\x1ce\x00f"),
        (2**63 - 1, generate_text(5, 40_000) + " " + "x" * 30_000),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Row], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with extra columns that collide with internal column names."""
    extra_cols_ddl = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    schema_ddl = (
        f"doc_id long, text string, source string, n_chars long, {extra_cols_ddl}"
    )
    extra_values = ["mine"] * len(CONFLICTING_COLUMNS)
    document_rows = (
        (doc_id, text, None, len(text or ""), *extra_values) for doc_id, text in rows
    )
    return make_df(spark, document_rows, schema_ddl).repartition(partitions)


def read_document_rows(data_dir: str) -> list[Row]:
    table = pq.read_table(os.path.join(data_dir, "documents.parquet"))
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def id_order(doc_id: int | None) -> tuple[bool, int]:
    """Return a sort key that orders document ids with nulls first."""
    return doc_id is not None, doc_id or 0
