"""SetSketch: MinHash with minima quantized to small integers on a logarithmic scale.

Each element generates exponentially spaced points and assigns them to the registers using its own
random permutation. A register stores ``floor(1 - log(point))``, in base ``BASE``, for its smallest
point. Sketches are merged by element-wise maximum, and the fraction of equal registers approximates
the Jaccard similarity (Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog", 2021).
"""

import functools
import math

import numpy as np

from lotledger.llm import arrays
from lotledger.llm.shingles import ShingleSets

NUM_REGISTERS = 256
BASE = 1.001
RATE = 20
DTYPE = np.dtype("<u2")
_ORDER_BITS = 12
_SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15


def compute_sketches(sets: ShingleSets) -> np.ndarray:
    """Compute one row of registers per set. An empty set yields all zeros.

    An element's points are ascending, so it is dropped as soon as it cannot lower any of its set's
    minima. This makes the cost per element constant for large sets.
    """
    sizes = np.diff(sets.offsets)
    minima = np.full((len(sizes), NUM_REGISTERS), np.inf)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    hashes = sets.hashes
    points = np.zeros(len(hashes))
    for step, step_registers in enumerate(_register_permutations()):
        if not len(hashes):
            break
        bits = arrays.splitmix64_mix(
            hashes + np.uint64((step + 1) * _SPLITMIX_INCREMENT % 2**64)
        )
        points -= np.log(((bits >> 11).view(np.int64) + 0.5) / 2**53) / (
            NUM_REGISTERS - step
        )
        permutation_ids = (hashes >> (64 - _ORDER_BITS)).view(np.int64)
        register = step_registers.take(permutation_ids) ^ hashes.astype(np.uint8)
        np.minimum.at(minima.ravel(), set_ids * NUM_REGISTERS + register, points)
        runs = arrays.find_run_offsets(set_ids)
        is_active = points < np.repeat(
            minima[set_ids[runs[:-1]]].max(axis=1), np.diff(runs)
        )
        if not is_active.all():
            active = np.flatnonzero(is_active)
            set_ids = set_ids[active]
            hashes = hashes[active]
            points = points[active]
    with np.errstate(divide="ignore"):
        levels = np.floor(1 - np.log(minima / RATE) / math.log(BASE))
    return np.clip(levels, 0, np.iinfo(DTYPE).max).astype(DTYPE)


def merge(sketches: np.ndarray) -> np.ndarray:
    """Merge sketches, one per row, into the sketch of the union of their sets."""
    return sketches.max(axis=0)


def band_rows(similarity: float, miss_rate: float) -> int:
    """Return the largest LSH band size that meets the target ``miss_rate`` at ``similarity``."""
    for rows in range(NUM_REGISTERS, 0, -1):
        if (1 - similarity**rows) ** (NUM_REGISTERS // rows) <= miss_rate:
            return rows
    raise ValueError(
        f"{NUM_REGISTERS} registers cannot find pairs with a similarity of {similarity}"
    )


class SketchComparison:
    """Compare one sketch against several others, given their set sizes. Sets must be non-empty.

    A register is larger, smaller or equal depending on whether the union's minimum element is in
    the first set, the second or both. The three counts are multinomial and, given the set sizes,
    depend only on the similarity. ``BASE`` is close enough to 1 to ignore ties from quantization.
    """

    def __init__(
        self, sketch: np.ndarray, size: int, others: np.ndarray, other_sizes: np.ndarray
    ) -> None:
        self._larger = np.count_nonzero(sketch > others, axis=1)
        self._smaller = np.count_nonzero(sketch < others, axis=1)
        self._equal = NUM_REGISTERS - self._larger - self._smaller
        self._own = size / (size + other_sizes)
        self._other = other_sizes / (size + other_sizes)

    def similarity(self) -> np.ndarray:
        """Return the maximum-likelihood estimate of the Jaccard similarity."""
        own_term = self._own**2 * (self._equal + self._smaller)
        other_term = self._other**2 * (self._equal + self._larger)
        cross_term = self._own * self._other
        root = np.sqrt(
            (own_term - other_term) ** 2
            + 4 * self._smaller * self._larger * cross_term**2
        )
        return (own_term + other_term - root) / (2 * NUM_REGISTERS * cross_term)

    def may_reach(self, threshold: float, miss_rate: float) -> np.ndarray:
        """Run a likelihood-ratio test with false negative rate ``miss_rate`` at ``threshold``."""
        estimate = self.similarity()
        log_ratio = self._log_likelihood(estimate) - self._log_likelihood(threshold)
        sizes_compatible = (
            abs(self._own - self._other) <= (1 - threshold) / (1 + threshold) + 1e-9
        )
        return sizes_compatible & (
            (estimate >= threshold) | (log_ratio <= -math.log(miss_rate))
        )

    def _log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        outcomes = (
            (self._larger, self._own - self._other * similarity),
            (self._smaller, self._other - self._own * similarity),
            (self._equal, similarity),
        )
        return sum(count * np.log(np.maximum(prob, 1e-12)) for count, prob in outcomes)


@functools.cache
def _register_permutations() -> np.ndarray:
    """Return fixed random register permutations, one per column. Each element XOR-masks one."""
    sort_keys = arrays.splitmix64_mix(
        np.arange(1, (NUM_REGISTERS << _ORDER_BITS) + 1, dtype=np.uint64)
        * _SPLITMIX_INCREMENT
    )
    return np.argsort(sort_keys.reshape(NUM_REGISTERS, -1), axis=0).astype(np.uint8)
