"""Feature engineering helpers shared by several models."""

from collections.abc import Iterable, Sequence

from pyspark.ml.feature import CountVectorizer, HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    concat_ws,
    flatten,
    floor,
    lit,
    log,
    lower,
    regexp_extract_all,
    unwrap_udt,
    zip_with,
)

from lotledger import columns as C

FEATURES = "features"
TERMS = "terms"


def tokenize_title() -> Column:
    """Return the distinct lower-case words of the full title, or an empty array if it is null."""
    words = regexp_extract_all(lower(C.TITLE), lit(r"\p{L}{2,}"), 0)
    return coalesce(array_distinct(words), array())


def category_terms(feature_crosses: Iterable[Sequence[str]]) -> Column:
    """Build one categorical term per combination of columns, treating null as its own value."""
    terms = (
        concat_ws("|", lit(index), *(coalesce(name, lit("?")) for name in columns))
        for index, columns in enumerate(feature_crosses)
    )
    return array(*terms)


def build_term_vectorizer() -> CountVectorizer:
    """Return a vectorizer from ``terms`` to ``features`` that keeps the full vocabulary."""
    return CountVectorizer(inputCol=TERMS, outputCol=FEATURES, vocabSize=2**31 - 1)


def with_hashed_terms(df: DataFrame, terms: Column, num_buckets: int) -> DataFrame:
    """Add a ``terms`` column holding the hash bucket of each term, out of ``num_buckets``."""
    hasher = HashingTF(inputCol=TERMS, outputCol=FEATURES, numFeatures=num_buckets)
    counts = unwrap_udt(FEATURES)
    buckets = zip_with(
        counts["indices"],
        counts["values"],
        lambda bucket, count: array_repeat(
            bucket.cast("string"), count.cast("integer")
        ),
    )
    hashed = hasher.transform(df.withColumn(TERMS, terms))
    return hashed.withColumn(TERMS, flatten(buckets)).drop(FEATURES)


def log_budget() -> Column:
    """Return the natural log of the budget, or null if the budget is not positive."""
    return log(col(C.BUDGET).cast("double"))


def budget_bucket() -> Column:
    """Return the floor of the log budget as a categorical feature."""
    return floor(log_budget()).cast("string")
