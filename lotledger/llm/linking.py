"""Per-task near-deduplication: cluster the texts of one size-bounded cell into components."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from lotledger.llm import arrays, setsketch
from lotledger.llm.shingles import build_shingle_sets


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose shingle sets have Jaccard similarity >= ``percent``.

    Every link is verified on the full sets. For a pair exactly at the threshold, LSH banding and
    the sketch estimate each have a false negative probability of at most ``miss``. It is much lower
    for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    miss: float = 1e-5

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss < 1
        ):
            raise ValueError(f"{self} is out of range")

    @cached_property
    def band_rows(self) -> int:
        """The number of registers per LSH band."""
        return setsketch.band_rows(self.percent / 100, self.miss)

    @property
    def bands(self) -> int:
        """The number of LSH bands."""
        return setsketch.NUM_REGISTERS // self.band_rows


def link_similar_texts(cell: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return spanning forest edges that connect the ``component`` labels of similar texts.

    Each ``left`` text is compared with the ``right`` texts not yet in its component. A pair must
    share an LSH band, pass the likelihood test, and then meet the exact Jaccard threshold. Texts
    with the highest ``pull`` go first, since they tend to merge their whole component in one step.
    """
    num_rows = cell.num_rows
    sketches = arrays.to_flat_bytes(cell["registers"].combine_chunks())[0].view(
        setsketch.DTYPE
    )
    sketches = sketches.reshape(num_rows, -1)
    band_registers = sketches[:, : config.bands * config.band_rows].reshape(
        num_rows, config.bands, -1
    )
    weights = arrays.splitmix64_mix(np.arange(1, config.band_rows + 1, dtype=np.uint64))
    band_hashes = ((band_registers * weights).sum(axis=2) >> 32).astype(np.uint32)
    sizes = cell["n_shingles"].to_numpy()
    shingle_sets = _LazyShingleSets(cell["text"].combine_chunks(), config)

    labels = cell["component"].to_numpy()
    components = labels.copy()
    is_pending = cell["right"].to_numpy().copy()
    order = np.argsort(-cell["pull"].to_numpy(), kind="stable")
    for row in order[cell["left"].to_numpy()[order]]:
        is_pending[row] = False
        candidates = np.flatnonzero(is_pending & (components != components[row]))
        candidates = candidates[
            (band_hashes[candidates] == band_hashes[row]).any(axis=1)
        ]
        if len(candidates):
            comparison = setsketch.SketchComparison(
                sketches[row], sizes[row], sketches[candidates], sizes[candidates]
            )
            candidates = candidates[
                comparison.may_reach(config.percent / 100, config.miss)
            ]
        if len(candidates) and len(
            matches := candidates[shingle_sets.alike(row, candidates)]
        ):
            labels_to_merge = np.append(components[matches], components[row])
            components[np.isin(components, labels_to_merge)] = labels_to_merge.min()
    labels, first_indices = np.unique(labels, return_index=True)
    is_relabelled = labels != components[first_indices]
    return pa.table(
        {
            "component": labels[is_relabelled],
            "joins": components[first_indices][is_relabelled],
        }
    )


class _LazyShingleSets:
    """The shingle sets of a cell's texts, built lazily on the first comparison."""

    def __init__(self, texts: pa.Array, config: SimilarityConfig) -> None:
        self._texts, self._likeness = texts, config

    def alike(self, row: int, candidates: np.ndarray) -> np.ndarray:
        shingle_ids, offsets, membership = self._numbered
        row_shingles = shingle_ids[offsets[row] : offsets[row + 1]]
        sizes = offsets[candidates + 1] - offsets[candidates]
        candidate_shingles = np.concatenate(
            [shingle_ids[offsets[i] : offsets[i + 1]] for i in candidates]
        )
        membership[row_shingles] = 1
        overlap = np.add.reduceat(
            membership.take(candidate_shingles),
            arrays.lengths_to_offsets(sizes)[:-1],
            dtype=np.int64,
        )
        membership[row_shingles] = 0
        return 100 * overlap >= self._likeness.percent * (
            len(row_shingles) + sizes - overlap
        )

    @cached_property
    def _numbered(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shingle_sets = build_shingle_sets(self._texts, self._likeness.shingle_words)
        unique_hashes, shingle_ids = np.unique(shingle_sets.hashes, return_inverse=True)
        return shingle_ids, shingle_sets.offsets, np.zeros(len(unique_hashes), np.uint8)
