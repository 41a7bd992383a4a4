"""Partition text suffixes by minimizer, so that suffixes with a long common prefix share a bucket.

A *window* is the first ``width`` bytes of a suffix. Its bucket is its minimizer: the smallest hash
among the ``span`` shorter substrings it contains. Equal windows always share a bucket and adjacent
windows usually do, so about ``span / 2`` consecutive windows can be shuffled as one text segment
(Roberts et al., "Reducing storage requirements for biological sequence comparison", 2004).
"""

import functools
from typing import NamedTuple

import numpy as np

from lotledger.llm import arrays

_CHUNK_SIZE = 1 << 16
MAX_WIDTH = _CHUNK_SIZE
_POSITION_BITS = 17
_MULTIPLIER = 0x9E3779B97F4A7C15


class Segments(NamedTuple):
    """Runs of consecutive windows that share a bucket, in text order."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    bucket: np.ndarray
    recurs: np.ndarray
    """Whether the minimizer occurs at multiple positions, so the run may contain equal windows."""


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return the polynomial rolling hash of every full ``width``-byte window in ``data``."""
    powers, inverse_powers = _multiplier_powers()
    hashes = np.empty(max(len(data) - width + 1, 0), np.uint64)
    for chunk_start in range(0, len(hashes), _CHUNK_SIZE):
        chunk = data[chunk_start : chunk_start + _CHUNK_SIZE + width - 1]
        chunk_hashes = hashes[chunk_start : chunk_start + _CHUNK_SIZE]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * inverse_powers[: len(chunk)], out=prefix_sums[1:])
        np.subtract(prefix_sums[width:], prefix_sums[:-width], out=chunk_hashes)
        chunk_hashes *= powers[width : width + len(chunk_hashes)]
    return hashes


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, width: int, span: int
) -> Segments:
    """Split the texts delimited by ``offsets`` into segments of at most ``2 * span`` windows."""
    num_windows = max(len(data) - width + 1, 0)
    run_starts, buckets, recurs = _find_minimizers(data, num_windows, width, span)
    text_ends = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    boundaries = np.unique(
        np.minimum(np.concatenate([run_starts, offsets, text_ends]), num_windows)
    )
    segment_counts = -(-np.diff(boundaries) // (2 * span))
    starts = (
        np.repeat(boundaries[:-1], segment_counts)
        + arrays.concat_ranges(0 * segment_counts, segment_counts) * 2 * span
    )
    ends = np.append(starts, num_windows)[1:]
    text_ids = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts < text_ends[text_ids]
    starts = starts[in_bounds]
    ends = ends[in_bounds]
    text_ids = text_ids[in_bounds]
    run_ids = np.searchsorted(run_starts, starts, "right") - 1
    return Segments(
        text_ids,
        starts - offsets[text_ids],
        ends - starts,
        buckets[run_ids],
        recurs[run_ids],
    )


def _find_minimizers(
    data: np.ndarray, num_windows: int, width: int, span: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, hash and recurrence flag of each run of windows sharing a minimizer."""
    positions = np.arange(2 * _CHUNK_SIZE, dtype=np.uint64)
    position_mask = np.uint64(2**_POSITION_BITS - 1)
    chunk_results = [np.empty((4, 0), np.int64)]
    for chunk_start in range(0, num_windows, _CHUNK_SIZE):
        hashes = window_hashes(
            data[chunk_start : chunk_start + _CHUNK_SIZE + width - 1], width - span + 1
        )
        # Pack the position into the low bits so a plain minimum finds the leftmost smallest hash.
        minima = hashes & ~position_mask | positions[: len(hashes)]
        covered = 1
        while covered < span:
            step = min(covered, span - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        change_points = arrays.find_run_offsets(minima)[:-1]
        min_positions = (minima[change_points] & position_mask).view(np.int64)
        min_hashes = hashes[min_positions].view(np.int64)
        run_offsets = arrays.find_run_offsets(min_hashes)
        position_bounds = (
            chunk_start + min_positions[run_offsets[:-1]],
            chunk_start + min_positions[run_offsets[1:] - 1],
        )
        chunk_results.append(
            np.stack(
                [
                    chunk_start + change_points[run_offsets[:-1]],
                    min_hashes[run_offsets[:-1]],
                    *position_bounds,
                ]
            )
        )
    starts, buckets, first_positions, last_positions = np.hstack(chunk_results)
    run_offsets = arrays.find_run_offsets(buckets)
    recurs = first_positions[run_offsets[:-1]] != last_positions[run_offsets[1:] - 1]
    return starts[run_offsets[:-1]], buckets[run_offsets[:-1]], recurs


@functools.cache
def _multiplier_powers() -> tuple[np.ndarray, np.ndarray]:
    """Return the powers of the multiplier and of its inverse, modulo 2**64."""
    factors = (_MULTIPLIER, pow(_MULTIPLIER, -1, 2**64))
    return tuple(
        np.cumprod(np.full(2 * _CHUNK_SIZE, factor, np.uint64)) for factor in factors
    )
