"""Build sets of word shingles, as 64-bit hashes, for a batch of texts."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lotledger.llm import arrays

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Hashing is vectorized, 8 bytes at a time, up to this word length; longer words are hashed singly.
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class ShingleSets(NamedTuple):
    """The sorted, distinct shingle hashes of each text, delimited by consecutive ``offsets``."""

    hashes: np.ndarray
    offsets: np.ndarray


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Hash each text's word shingles, splitting on ASCII whitespace and ignoring ASCII case.

    A text with fewer than ``shingle_size`` words yields a single shingle of all its words, and a
    text with no words yields none.
    """
    word_hashes, counts = _hash_words(texts)
    # Zero-pad after each text so that shingles never cross into the next one.
    starts = arrays.lengths_to_offsets(counts + shingle_size)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[arrays.concat_ranges(starts[:-1], counts)] = word_hashes
    rolling_hashes = padded[: starts[-1]].copy()
    for step in range(1, shingle_size):
        rolling_hashes *= _MULTIPLIER
        rolling_hashes += padded[step : step + len(rolling_hashes)]
    counts = np.maximum(counts - shingle_size + 1, counts > 0)
    hashes = arrays.splitmix64_mix(
        rolling_hashes[arrays.concat_ranges(starts[:-1], counts)]
    )
    offsets = arrays.lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first)
    return ShingleSets(
        hashes[unique_indices[:-1]], np.searchsorted(unique_indices, offsets)
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and the word count of each text."""
    normalized = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "", " "
    )
    data, offsets = arrays.to_flat_bytes(normalized)
    in_word = (data != ord(" ")) & (data - np.uint8(ord("\t")) > 4)
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[0::2]
    lengths = boundaries[1::2] - boundaries[0::2]
    content = data.tobytes() + bytes(8)
    uint64_view = np.ndarray(len(data), "<u8", content, strides=1)

    hashes = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = arrays.splitmix64_mix(hashes + lengths.astype(np.uint64) * _MULTIPLIER)
    pending = np.flatnonzero(lengths > 8)
    for consumed in range(8, _SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - consumed
        block = (
            uint64_view[starts[pending] + consumed]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = arrays.splitmix64_mix(hashes[pending] ^ block)
        pending = pending[remaining > 8]
    for index, start, length in zip(
        pending, starts[pending], lengths[pending], strict=True
    ):
        hashes[index] = xxhash.xxh3_64_intdigest(content[start : start + length])
    return hashes, np.diff(np.searchsorted(starts, offsets))
