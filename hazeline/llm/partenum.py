"""PartEnum signatures for Jaccard similarity (Arasu, Ganti and Kaushik, VLDB 2006).

Similar sets have similar sizes, so sizes are grouped into bands. Within a band, a similarity threshold
implies a bound k on the Hamming distance (the size of the symmetric difference). Elements are hashed into n
partitions of three parts each. Every pair of parts in a partition gives a signature: a hash of the set's
elements in them. A partition with at most one difference has at least one matching signature, so two sets
with at most k differences share at least 2n - k signatures.

The paper uses the smallest n that makes this 1. Here n is 20% larger, so a set can drop its most frequent
signatures, which come from empty parts and boilerplate, without causing false negatives.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np

from hazeline.llm.batches import enumerate_runs, lengths_to_offsets, splitmix64

_PARTS = 3
_SUBSETS = tuple(combinations(range(_PARTS), 2))
_MAX_SIZE = 2**31


@dataclass(frozen=True)
class Signatures:
    """Parallel arrays of each signature's value, set index, band, and the signature overlap required in that band."""

    values: np.ndarray
    rows: np.ndarray
    bands: np.ndarray
    needed: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """The signature scheme for one similarity threshold."""

    threshold: Fraction

    @property
    def signatures_per_element(self) -> float:
        """The approximate number of signatures per element for a large set."""
        return 3.2 * float(1 / self.threshold - 1)

    def sign(self, elements: np.ndarray, sizes: np.ndarray) -> Signatures:
        """Compute signatures for concatenated sets of well-mixed 64-bit `elements`, skipping empty sets.

        A pair is matched in the band of its smaller set, so each set gets signatures for its own band and
        for the band below if that could contain a similar set.
        """
        denominator = self.threshold.denominator
        numerator = self.threshold.numerator
        limits = self._band_limits()
        own_band = np.searchsorted(limits, sizes)
        lowest_band = np.searchsorted(limits, -(-sizes * numerator // denominator))
        nonempty_rows = np.flatnonzero(sizes)
        two_band_rows = np.flatnonzero(lowest_band < own_band)
        rows = np.concatenate([nonempty_rows, two_band_rows])
        bands = np.concatenate([own_band[nonempty_rows], lowest_band[two_band_rows]])
        max_match_sizes = np.concatenate(
            [
                sizes[nonempty_rows] * denominator // numerator,
                limits[lowest_band[two_band_rows]],
            ]
        )

        n_partitions = (
            self._differences(limits[bands], limits[bands] * denominator // numerator)
            * 3
            // 5
            + 3
        )
        min_overlap = 2 * n_partitions - self._differences(sizes[rows], max_match_sizes)

        set_band_index, position = enumerate_runs(sizes[rows])
        members = elements[lengths_to_offsets(sizes)[rows][set_band_index] + position]
        part = (members >> 1).astype(np.int64) % (_PARTS * n_partitions)[set_band_index]
        part_sums = np.zeros((n_partitions.sum(), _PARTS), np.uint64)
        np.add.at(
            part_sums.reshape(-1),
            _PARTS * lengths_to_offsets(n_partitions)[set_band_index] + part,
            members,
        )

        subset_sums = np.column_stack(
            [part_sums[:, first] + part_sums[:, second] for first, second in _SUBSETS]
        ).ravel()
        set_band_index, subset = enumerate_runs(len(_SUBSETS) * n_partitions)
        values = splitmix64(
            subset_sums + splitmix64(bands[set_band_index] << 40 | subset)
        )
        return Signatures(
            values,
            rows[set_band_index],
            bands[set_band_index],
            min_overlap[set_band_index],
        )

    def _band_limits(self) -> np.ndarray:
        """Return each band's maximum set size. Bands are wide enough that at most half of the sets need two."""
        growth = max(1 / self.threshold**2, Fraction(9, 8))
        limits = [1]
        while limits[-1] < _MAX_SIZE:
            limits.append(min(int((limits[-1] + 1) * growth), _MAX_SIZE))
        return np.array(limits)

    def _differences(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between two similar sets of the given sizes."""
        max_distance_ratio = (1 - self.threshold) / (1 + self.threshold)
        return (
            (size + other_size)
            * max_distance_ratio.numerator
            // max_distance_ratio.denominator
        )
