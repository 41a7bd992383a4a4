"""Document fingerprints: the smallest hashes of a text's word shingles, a bottom-k sketch.

A sketch is a sorted array of at most ``size`` distinct longs. It is a uniform sample of the
shingles, and the same one wherever they occur. So sketches of parts merge into exactly the sketch
of the whole, and two sketches tell how alike their texts are (Broder, "On the resemblance and
containment of documents", 1997). Estimates are exact for texts with fewer than ``size`` shingles;
otherwise their relative error is about ``1 / sqrt(size)``. Only built-in functions are used.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    row_number,
    sequence,
    sign,
    sort_array,
    transform,
    try_divide,
    when,
)

from lotledger.llm.corpus import (
    document_id,
    ngram_hash,
    let,
    places,
    text_or_empty,
    extract_words,
)

_MAX_HASH = 2**63 - 1
# A long text is sketched in parts of so many shingles, so no more than these are sorted at once.
_SHINGLES_PER_CHUNK = 2048


@dataclass(frozen=True)
class BottomKSketcher:
    """A kind of sketch. Only sketches of one kind can be merged and compared."""

    size: int = 128
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.size < 2 or self.shingle_words < 1:
            raise ValueError(
                "a sketch needs at least two hashes, and a shingle at least one word"
            )

    def of(self, text: Column) -> Column:
        """The sketch of a text. Too few words for a shingle make one, and no words make none."""
        return let(extract_words(lower(coalesce(text, lit("")))), self._of_words)

    def merge(self, *sketches: Column) -> Column:
        """The sketch of all shingles behind the given sketches."""
        return F.slice(sort_array(array_distinct(concat(*sketches))), 1, self.size)

    def merge_by(self, rows: DataFrame, key: str, sketch: str = "sketch") -> DataFrame:
        """One merged sketch for each key, such as a source or the parts of a book.

        Every task cuts a key down to its smallest hashes before the shuffle, so a key may hold any
        share of the rows.
        """
        hashes = rows.select(
            col(key).alias("group"), explode_outer(sketch).alias("hash")
        )
        place = row_number().over(
            Window.partitionBy("group").orderBy(asc_nulls_last("hash"))
        )
        smallest = (
            hashes.distinct()
            .withColumn("place", place)
            .filter(col("place") <= self.size)
        )
        return (
            smallest.groupBy("group")
            .agg(sort_array(collect_list("hash")))
            .toDF(key, sketch)
        )

    def distinct_shingles(self, sketch: Column) -> Column:
        """The number of distinct shingles, from the share of all hashes that the sketch spans."""
        spanned = (self._horizon(sketch).cast("double") + 2.0**63) / 2.0**64
        exact = F.size(sketch).cast("double")
        return when(exact < self.size, exact).otherwise((self.size - 1) / spanned)

    def resemblance(self, first: Column, second: Column) -> Column:
        """Shared shingles over all shingles of two texts; 1 if neither has any."""
        return self._shared_part(first, second, array_union)

    def containment(self, part: Column, whole: Column) -> Column:
        """The share of ``part``'s shingles that ``whole`` has too; 1 if it has none.

        It is null if ``part`` is so much smaller that none of it falls into the other's sample.
        """
        sampled = (F.size(part) == 0) | (get(part, 0) <= self._horizon(whole))
        return when(sampled, self._shared_part(part, whole, lambda own, _: own))

    def _of_words(self, words: Column) -> Column:
        shingles = greatest(F.size(words) - self.shingle_words + 1, sign(F.size(words)))
        shingles = shingles.cast("int")

        def with_part(sketch: Column, part: Column) -> Column:
            first = part * _SHINGLES_PER_CHUNK
            starts = sequence(first, least(first + _SHINGLES_PER_CHUNK, shingles) - 1)
            hashes = transform(
                starts, lambda start: ngram_hash(words, start, self.shingle_words)
            )
            return self.merge(sketch, hashes)

        parts = places(ceil(shingles / _SHINGLES_PER_CHUNK).cast("int"))
        return aggregate(parts, array().cast("array<long>"), with_part)

    def _horizon(self, sketch: Column) -> Column:
        """The hash up to which a sketch holds every shingle of its text."""
        return coalesce(get(sketch, self.size - 1), lit(_MAX_HASH))

    def _shared_part(
        self, first: Column, second: Column, base: Callable[[Column, Column], Column]
    ) -> Column:
        horizon = least(self._horizon(first), self._horizon(second))
        sample = F.filter(base(first, second), lambda value: value <= horizon)
        shared = F.size(array_intersect(first, second))
        return coalesce(try_divide(shared, F.size(sample)), lit(1.0))


def to_hex(sketch: Column) -> Column:
    """A sketch as text, with 16 hexadecimal digits for each hash."""
    digits = transform(sketch, lambda value: lpad(F.hex(value), 16, "0"))
    return lower(array_join(digits, ""))


def from_hex(fingerprint: Column) -> Column:
    """The sketch that ``to_hex`` wrote."""
    return transform(
        extract_words(fingerprint, ".{16}"),
        lambda digits: conv(digits, 16, -10).cast("long"),
    )


def fingerprint_documents(
    docs: DataFrame, kind: BottomKSketcher = BottomKSketcher()
) -> DataFrame:
    """Each row's ``doc_id``, its ``sketch`` and its estimated ``n_shingles``, without a shuffle.

    A null, empty or blank text has an empty sketch. Ids are only passed through.
    """
    sketches = docs.select(document_id(), kind.of(text_or_empty()).alias("sketch"))
    return sketches.withColumn("n_shingles", kind.distinct_shingles(col("sketch")))
