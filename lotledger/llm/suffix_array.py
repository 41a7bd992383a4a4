"""Find repeats using an enhanced suffix array: sorted suffixes plus their LCP array.

Suffixes that share a prefix form a longest-common-prefix (LCP) interval, and these intervals nest
like the nodes of a suffix tree. A single stack-based scan visits them bottom-up. An interval's
prefix is right-maximal. If its suffixes are preceded by different bytes, it is also left-maximal
and therefore a maximal repeat (Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with
enhanced suffix arrays", 2004).
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from lotledger.llm import arrays
from lotledger.llm.minimizers import window_hashes

# Sentinel for the preceding byte: either the start of a text or several different bytes.
LEFT_DIVERSE = 256
_SUFFIXES_PER_ARRAY = 20_000


class Pieces(NamedTuple):
    """Distinct text fragments. Only suffixes at each one's first ``windows`` offsets are sorted."""

    data: np.ndarray
    offsets: np.ndarray
    windows: np.ndarray
    before: np.ndarray
    """The byte preceding each piece in its text, or ``LEFT_DIVERSE``."""
    copies: np.ndarray
    """The number of occurrences of each piece."""


class Repeat(NamedTuple):
    """A substring that occurs more than once, with all its positions in ``Pieces.data``."""

    length: int
    left_diverse: bool
    places: np.ndarray


def iter_lcp_intervals(
    lcp: Sequence[int], left_bytes: Sequence[int]
) -> Iterator[tuple[int, int, int, bool]]:
    """Yield ``(depth, start_row, end_row, left_diverse)`` for each LCP interval, children first.

    ``lcp[i]`` is the length of the common prefix of rows ``i`` and ``i + 1``, and 0 for the last
    row. ``left_bytes[i]`` is the byte preceding the suffix in row ``i``.
    """
    stack = [[0, 0, LEFT_DIVERSE]]
    for row, (depth, left_byte) in enumerate(zip(lcp, left_bytes, strict=True)):
        start = row
        while depth < stack[-1][0]:
            interval_depth, start, interval_left_byte = stack.pop()
            left_byte = left_byte if left_byte == interval_left_byte else LEFT_DIVERSE
            yield interval_depth, start, row + 1, left_byte == LEFT_DIVERSE
        if depth > stack[-1][0]:
            stack.append([depth, start, left_byte])
        elif left_byte != stack[-1][2]:
            stack[-1][2] = LEFT_DIVERSE


def find_repeats(pieces: Pieces, min_length: int) -> Iterator[Repeat]:
    """Yield maximal repeats of at least ``min_length``, and parts of those split across pieces.

    A repeat that begins before a piece is not left-diverse here, but is still reported from the
    start of the piece. The results therefore cover every window that occurs more than once.
    """
    content = pieces.data.tobytes()
    for piece_ids, positions, left_bytes in _branching_suffixes(pieces, min_length):
        ends = pieces.offsets[piece_ids + 1]
        suffixes = [
            content[pos:end]
            for pos, end in zip(positions.tolist(), ends.tolist(), strict=True)
        ]
        order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
        lcp = [
            _common_prefix_length(suffixes[i], suffixes[j]) for i, j in pairwise(order)
        ]
        positions = positions[order]
        cum_piece_starts = arrays.lengths_to_offsets(
            positions == pieces.offsets[piece_ids[order]]
        ).tolist()
        for depth, start, end, is_diverse in iter_lcp_intervals(
            [*lcp, 0], left_bytes[order].tolist()
        ):
            if depth >= min_length and (
                is_diverse or cum_piece_starts[start] < cum_piece_starts[end]
            ):
                yield Repeat(depth, is_diverse, positions[start:end])


def _branching_suffixes(
    pieces: Pieces, min_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield bounded, independent batches of suffixes to sort: piece id, position and left byte.

    Most suffixes lie inside a repeat: every occurrence of their window is preceded by the same
    byte, so none of their intervals would be reported. These are pruned by window hash; a collision
    only leaves more suffixes to sort. A duplicated piece is included twice so it matches itself.
    """
    piece_ids = np.repeat(np.arange(len(pieces.windows)), pieces.windows)
    positions = arrays.concat_ranges(pieces.offsets[:-1], pieces.windows)
    hashes = window_hashes(pieces.data, min_length)[positions]
    order = np.argsort(hashes)
    piece_ids = piece_ids[order]
    positions = positions[order]
    runs = arrays.find_run_offsets(hashes[order])
    is_piece_start = positions == pieces.offsets[piece_ids]
    left_bytes = np.where(
        is_piece_start, pieces.before[piece_ids], pieces.data[positions - 1]
    )
    multiplicity = np.minimum(pieces.copies, 2)[piece_ids]

    is_branching = is_piece_start | (
        left_bytes != np.repeat(left_bytes[runs[:-1]], np.diff(runs))
    )
    needs_sort = np.logical_or.reduceat(is_branching, runs[:-1]) & (
        np.add.reduceat(multiplicity, runs[:-1]) > 1
    )
    run_starts = runs[:-1][needs_sort]
    run_sizes = np.diff(runs)[needs_sort]
    for start, end in arrays.slices(
        arrays.lengths_to_offsets(run_sizes), _SUFFIXES_PER_ARRAY
    ):
        rows = arrays.concat_ranges(run_starts[start:end], run_sizes[start:end])
        rows = np.repeat(rows, multiplicity[rows])
        yield piece_ids[rows], positions[rows], left_bytes[rows]


def _common_prefix_length(lesser: bytes, greater: bytes) -> int:
    if greater.startswith(lesser):
        return len(lesser)
    size = min(len(lesser), len(greater))
    diff_bits = int.from_bytes(lesser[:size]) ^ int.from_bytes(greater[:size])
    return size - (diff_bits.bit_length() + 7) // 8
