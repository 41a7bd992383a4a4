"""Task-local byte-level BPE: pre-tokenize texts into words and apply merges to each word."""

import heapq
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from lotledger.llm import arrays

# The split pattern that the public byte-level rank files were trained with.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SPLIT_REGEX = regex.compile(PATTERN)
_SINGLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"


class PreTokens(NamedTuple):
    """Dictionary-encoded matches of ``PATTERN`` in a batch of texts."""

    words: pa.Array
    """The distinct matches."""
    at: np.ndarray
    """The index into ``words`` of each match, concatenated across texts."""
    offsets: np.ndarray
    """The start offset of each text in ``at``, followed by the end offset of the last text."""


def pretokenize(texts: pa.Array) -> PreTokens:
    """Split texts into words, running the slow regex only once per distinct non-trivial chunk.

    A match always ends between an ASCII letter and an ASCII non-letter, and before a space followed
    by a letter. The pattern has no lookbehind, so texts can safely be chunked at those boundaries.
    """
    data, offsets = arrays.to_flat_bytes(texts)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[:-2] |= (data[:-1] == ord(" ")) & is_letter[1:]
    # Don't split before a trailing space just because the next text starts with a letter.
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = (
        arrays.to_binary_array(data, chunk_offsets)
        .view(pa.string())
        .dictionary_encode()
    )

    distinct = chunks.dictionary
    is_word = pc.match_substring_regex(distinct, _SINGLE_WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    regex_chunks = distinct.filter(~is_word).to_numpy(zero_copy_only=False)
    matches = pa.concat_arrays(
        [
            pa.array(
                [_SPLIT_REGEX.findall(chunk) for chunk in regex_chunks],
                pa.list_(pa.string()),
            ),
            pa.ListArray.from_arrays(
                np.arange(is_word.sum() + 1), distinct.filter(is_word)
            ),
        ]
    )
    match_rows = (
        np.where(is_word, len(regex_chunks) + np.cumsum(is_word), np.cumsum(~is_word))
        - 1
    )

    words = matches.flatten().dictionary_encode()
    word_ids = pa.ListArray.from_arrays(matches.offsets, words.indices)
    chunk_word_ids = word_ids.take(match_rows[chunks.indices.to_numpy()])
    text_offsets = chunk_word_ids.offsets.to_numpy()[
        np.searchsorted(chunk_offsets, offsets)
    ]
    return PreTokens(
        words.dictionary, chunk_word_ids.flatten().to_numpy(), text_offsets
    )


def merge_pairs(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word as token ids by repeatedly merging the lowest-ranked pair, leftmost first.

    Candidate pairs are kept in a heap, so even a million-byte word takes only seconds.
    """
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # Tokens are indexed by start offset. A token's end is set to 0 once merged into its predecessor.
    ends = list(range(1, size + 2))
    previous = list(range(-1, size))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(word[start : start + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], previous[end] = end, 0, start
        if start and (rank := get_rank(word[previous[start] : end])) is not None:
            heapq.heappush(heap, (rank, previous[start], end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends[:size]) if end]
