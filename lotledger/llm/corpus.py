"""Document and text helpers shared by all corpus operators. Uses only Spark built-in functions."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    inline,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from a data directory."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def document_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit("")).alias("text")


def document_key() -> Column:
    """Build the ``key`` for joining results back to their rows, even with null or duplicate IDs.

    Rows share a key only if they have the same ID and text, in which case their results also match.
    """
    return struct(document_id(), xxhash64(text_or_empty()).alias("text_hash")).alias(
        "key"
    )


def digest(content: Column) -> Column:
    """Return the first 128 bits of a string or binary value's SHA-256, for use as a join key."""
    return substring(unhex(sha2(content, 256)), 1, 16)


def text_digest() -> Column:
    """Return the ``digest`` of a document's text."""
    return digest(text_or_empty()).alias("digest")


def with_text_digest(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``digest`` and ``text`` for each row."""
    return docs_df.select(document_id(), text_digest(), text_or_empty())


def with_document_key(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Add ``key`` and nest the original row in a ``document`` struct to avoid name collisions."""
    return docs_df.select(document_key(), struct("*").alias("document"), *extra_cols)


def replace_document_text(df: DataFrame, text_col: str) -> DataFrame:
    """Flatten the ``document`` struct, replacing its text and updating ``n_chars`` if present.

    Null text stays null, and documents whose text is unchanged are returned as is.
    """
    updated_doc = col("document").withField("text", col(text_col))
    doc_schema = df.schema["document"].dataType
    if "n_chars" in doc_schema.names:
        updated_doc = updated_doc.withField(
            "n_chars", length(text_col).cast(doc_schema["n_chars"].dataType)
        )
    is_unchanged = col(text_col) == text_or_empty("document.text")
    return df.select(
        inline(array(when(is_unchanged, col("document")).otherwise(updated_doc)))
    )


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract all matches of a word pattern, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return let(
        text,
        lambda value: when(
            octet_length(value) == length(value), lower(value)
        ).otherwise(translate(value, string.ascii_uppercase, string.ascii_lowercase)),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` for reuse in higher-order function lambdas.

    Otherwise Spark re-evaluates the expression for every array element, even copying binary columns.
    """
    return transform(array(value), lambda x: body(x))[0]


def places(count: Column) -> Column:
    """Return the indices 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    empty_array = array().cast("array<int>")
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(empty_array)


def ngram_hash(words: Column, start: Column, size: int) -> Column:
    """Return a 64-bit hash of up to ``size`` words beginning at index ``start``."""
    return xxhash64(lit(size), *(get(words, start + offset) for offset in range(size)))
