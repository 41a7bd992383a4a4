"""Company search by name substring or tax ID prefix.

Matching is case-insensitive but sensitive to accents and spaces. Terms support the SQL LIKE
wildcards ``%`` (any text) and ``_`` (one character). A blank term matches nothing.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    concat,
    concat_ws,
    contains,
    explode,
    expr,
    length,
    like,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_replace,
    replace,
    sequence,
    split,
    startswith,
    struct,
    substr,
    substring,
    transform,
    trim,
    when,
    xxhash64,
)

from lotledger import columns as C
from lotledger.operators.joins import union_all
from lotledger.operators.ranking import RANK, desc_with_tiebreakers, top_k
from lotledger.reports.home import company_url

MAX_RESULTS = 10
# Approximate size of each broadcast batch of distinct terms (about 200,000 terms).
BATCH_BYTES = 16 * 2**20
_ROW_BYTES = 64
_NGRAM_SIZE = 3


def filter_companies_by_term(companies_df: DataFrame, term: str | None) -> DataFrame:
    """Return all companies that match a single search term."""
    normalized_term = lower(lit(term).cast("string"))
    return (
        _add_normalized_columns(companies_df)
        .filter(_is_valid_term(normalized_term) & _matches_term(normalized_term))
        .select(*companies_df.columns)
    )


def get_top_matches(
    companies_df: DataFrame, term: str | None, k: int = MAX_RESULTS
) -> DataFrame:
    """Return the top ``k`` matches for a single search term."""
    return _rank_matches(filter_companies_by_term(companies_df, term), k)


def search_companies(
    companies_df: DataFrame,
    searches_df: DataFrame,
    k: int = MAX_RESULTS,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return the top ``k`` matches for each ``search_id`` and ``term``.

    Company n-grams are broadcast joined to the terms, so each company is only checked against its
    candidate terms, without a shuffle. Only each partition's top matches per term are shuffled.
    """
    valid_searches_df = searches_df.select(
        "search_id", lower("term").alias("term")
    ).filter(_is_valid_term("term"))
    literals = split("term", "[%_]")
    literals_with_length = transform(
        literals, lambda literal: struct(length(literal), literal.alias("run"))
    )
    terms_df = (
        valid_searches_df.select("term")
        .distinct()
        .withColumn("run", array_max(literals_with_length)["run"])
    )
    terms_df = terms_df.withColumn("gram", substring("run", 1, _NGRAM_SIZE))
    estimated_bytes = valid_searches_df.agg(
        F.sum(2 * octet_length("term") + _ROW_BYTES)
    ).first()[0]
    num_batches = math.ceil((estimated_bytes or 1) / batch_bytes)
    batch_id = pmod(xxhash64("term"), lit(num_batches))

    ngrams_df = _explode_ngrams(_add_normalized_columns(companies_df))
    candidates_df = union_all(
        ngrams_df.join(broadcast(terms_df.filter(batch_id == i)), "gram")
        for i in range(num_batches)
    )
    term = col("term")
    longest_literal = col("run")
    literal_match = contains("folded_name", term) | startswith("folded_id", term)
    contains_literal = contains("folded_name", longest_literal) | contains(
        "folded_id", longest_literal
    )
    is_duplicate_ngram = expr("instr(text, gram) < place")
    is_match = (
        when(is_duplicate_ngram, False)
        .when(term == longest_literal, literal_match)
        .when(contains_literal, _matches_term(term))
    )
    matches_df = candidates_df.filter(is_match)
    return valid_searches_df.join(_rank_matches(matches_df, k, "term"), "term").drop(
        "term"
    )


def _explode_ngrams(normalized_df: DataFrame) -> DataFrame:
    """Explode each company's ``text`` into n-grams (``gram``) and their positions (``place``).

    These always include the n-gram that a matching term uses as its join key.
    """
    return (
        normalized_df.withColumn("text", concat_ws(" ", "folded_name", "folded_id"))
        .withColumn("size", explode(lit(list(range(_NGRAM_SIZE + 1)))))
        .withColumn("last", expr("if(size = 0, 1, length(text) - size + 1)"))
        .filter("last > 0")
        .withColumn("place", explode(sequence(lit(1), "last")))
        .withColumn("gram", substr("text", "place", "size"))
    )


def _add_normalized_columns(companies_df: DataFrame) -> DataFrame:
    normalized_columns = {"folded_name": lower(C.AWARDEE), "folded_id": lower(C.TAX_ID)}
    return companies_df.withColumns(normalized_columns)


def _is_valid_term(term: Column | str) -> Column:
    return trim(term) != ""


def _matches_term(term: Column) -> Column:
    wildcard = lit("%")
    escaped_term = replace(term, lit("\\"), lit("\\\\"))
    prefix_pattern = regexp_replace(concat(escaped_term, wildcard), "%+", "%")
    return like("folded_name", concat(wildcard, prefix_pattern)) | like(
        "folded_id", prefix_pattern
    )


def _rank_matches(matches_df: DataFrame, k: int, *group_columns: str) -> DataFrame:
    ranked_df = top_k(
        matches_df,
        desc_with_tiebreakers(C.COUNT, C.AWARDEE, C.TAX_ID),
        k,
        group_columns,
    )
    return ranked_df.select(
        *group_columns, RANK, C.AWARDEE, C.TAX_ID, company_url(), C.TOTAL, C.COUNT
    )
