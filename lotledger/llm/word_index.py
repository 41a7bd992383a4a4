"""Word lookups in a large broadcast table without a full scan."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class WordIndex:
    """Index of distinct words: binary search on checksums, verified by exact comparison."""

    def __init__(self, words: pa.Array) -> None:
        checksums = _checksums(words)
        self._words = words
        self._rows = np.argsort(checksums).astype(np.int32)
        self._checksums = checksums[self._rows]

    def rows_of(self, words: pa.Array) -> np.ndarray:
        """Return the row index of each word, or -1 if it is not found."""
        checksums = _checksums(words)
        rows = np.full(len(words), -1, np.int32)
        query_indices = np.argsort(checksums)
        positions = np.searchsorted(self._checksums, checksums[query_indices])
        ends = np.searchsorted(self._checksums, checksums[query_indices], "right")
        # Words with colliding checksums are adjacent, so each pass probes the next candidate.
        while (active := positions < ends).any():
            query_indices = query_indices[active]
            positions = positions[active]
            ends = ends[active]
            candidates = self._rows[positions]
            is_match = np.asarray(
                pc.equal(self._words.take(candidates), words.take(query_indices))
            )
            rows[query_indices[is_match]] = candidates[is_match]
            positions += 1
        return rows


def _checksums(words: pa.Array) -> np.ndarray:
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(zlib.crc32, word_bytes), np.uint32, len(word_bytes))
