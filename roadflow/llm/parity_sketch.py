"""Word shingle sets and their parity sketches.

A parity sketch XORs each shingle's hash into the cell selected by that hash. A shingle shared by
two sets affects both sketches identically, and any other shingle changes at most one cell. The
Hamming distance between two sketches is therefore a lower bound on the size of the sets' symmetric
difference. Sketches with 64-bit cells provide join keys; sketches with one-bit cells provide a fast
filter for candidate pairs.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from roadflow.llm.arrays import (
    lengths_to_bounds,
    bounds_to_sequence_ids,
    concat_ranges,
    run_start_mask,
    sums,
)
from roadflow.llm.words import WHITE_SPACE, split_words

# The low bits of a cell's key store its band. The next bit is left unset for use as a flag.
BAND_MASK = 63
SPARE_BIT = 64

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIN_BAND = 6
# Band b has 2^b cells and handles pairs that differ in at most 5/8 * 2^b shingles.
_BAND_TOLERANCE = (5 << np.arange(40, dtype=np.int64)) // 8


class ShingleSets(NamedTuple):
    """Sets of sorted, distinct 64-bit hashes. Set `i` is `hashes[bounds[i]:bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the number of shingles in each set."""
        return np.diff(self.bounds)

    def members(self, index: int) -> np.ndarray:
        """Return the hashes of the set at `index`."""
        return self.hashes[self.bounds[index] : self.bounds[index + 1]]

    def take(self, indices: np.ndarray) -> "ShingleSets":
        """Return the sets at `indices`."""
        sizes = self.sizes()[indices]
        return ShingleSets(
            self.hashes[concat_ranges(self.bounds[indices], sizes)],
            lengths_to_bounds(sizes),
        )


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash each text's `width`-word shingles. A shorter text has one, or none if it has no words."""
    words = split_words(texts, WHITE_SPACE)
    lengths = np.diff(words.bounds)
    # Zero-pad after each text so that shingles do not cross text boundaries.
    starts = words.bounds[:-1] + width * np.arange(len(lengths))
    padded = np.zeros(len(words.codes) + width * (len(lengths) + 1), np.uint64)
    padded[concat_ranges(starts, lengths)] = words.hashes()
    shingles = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        shingles ^= shingles >> 32
        shingles += padded[offset : offset + len(shingles)]
        shingles *= _HASH_MULTIPLIER
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    for start, end in zip(starts.tolist(), (starts + counts).tolist()):
        shingles[start:end].sort()
    hashes = shingles[concat_ranges(starts, counts)]
    bounds = lengths_to_bounds(counts)
    is_distinct = run_start_mask(hashes)
    is_distinct[bounds[:-1][counts > 0]] = True
    return ShingleSets(
        hashes[is_distinct], lengths_to_bounds(sums(is_distinct, bounds))
    )


def max_symmetric_difference(sizes: np.ndarray, threshold_pct: int) -> np.ndarray:
    """Return each set's maximum symmetric difference from a set at least `threshold_pct` similar."""
    return sizes * (100 - threshold_pct) // threshold_pct


def get_size_band(sizes: np.ndarray, threshold_pct: int) -> np.ndarray:
    """Return the size band in which each set is joined with similar sets of equal or larger size."""
    return np.maximum(
        np.searchsorted(
            _BAND_TOLERANCE, max_symmetric_difference(sizes, threshold_pct)
        ),
        _MIN_BAND,
    )


class BandSketches(NamedTuple):
    """The non-empty sketch cells in one band, for the sets indexed by `numbers`.

    Two sets share a key for each cell in which their sketches agree. By the pigeonhole principle,
    a similar set in this band shares at least `overlaps` of a set's keys.
    """

    band: int
    numbers: np.ndarray
    keys: np.ndarray
    cells: np.ndarray
    overlaps: np.ndarray


def build_band_sketches(
    sets: ShingleSets, threshold_pct: int
) -> Iterator[BandSketches]:
    """Sketch each non-empty set in its own band and in the bands of smaller sets it could match."""
    sizes = sets.sizes()
    min_bands = get_size_band(-(-sizes * threshold_pct // 100), threshold_pct)
    max_bands = get_size_band(sizes, threshold_pct)
    for band in range(min_bands.min(), max_bands.max() + 1):
        set_indices = np.flatnonzero(
            (min_bands <= band) & (band <= max_bands) & (sizes > 0)
        )
        hashes, bounds = sets.take(set_indices)
        # The high bits select the cell, so each cell's shingles are contiguous.
        is_cell_start = run_start_mask(hashes >> (64 - band))
        is_cell_start[bounds[:-1]] = True
        cell_starts = np.flatnonzero(is_cell_start)
        parities = np.bitwise_xor.reduceat(hashes, cell_starts) + (
            hashes[cell_starts] >> (64 - band)
        )
        cell_bounds = np.searchsorted(cell_starts, bounds)
        max_diffs = np.minimum(
            max_symmetric_difference(sizes[set_indices], threshold_pct),
            _BAND_TOLERANCE[band],
        )
        overlaps = np.diff(cell_bounds) - max_diffs
        # Similar sets that could differ in all their non-empty cells join on an empty cell's key.
        is_sparse = overlaps <= 0
        parities = np.insert(parities, cell_bounds[1:][is_sparse], 0) * _HASH_MULTIPLIER
        keys = parities.view(np.int64) & ~(SPARE_BIT | BAND_MASK) | band
        yield BandSketches(
            band, set_indices, keys, np.diff(cell_bounds) + is_sparse, overlaps
        )


def build_bit_sketches(sets: ShingleSets, num_bits: int) -> np.ndarray:
    """Return each set's sketch of `num_bits` one-bit cells, packed into a row of 64-bit words."""
    cells = (
        bounds_to_sequence_ids(sets.bounds) * num_bits
        + (sets.hashes >> 16).view(np.int64) % num_bits
    )
    sketches = np.zeros((len(sets.bounds) - 1, num_bits // 64), np.uint64)
    np.bitwise_xor.at(
        sketches.reshape(-1), cells >> 6, 1 << (cells & 63).view(np.uint64)
    )
    return sketches
