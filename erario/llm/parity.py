"""Shingle sets and their parity sketches.

A sketch is an array of cells, and each shingle is XORed into the cell selected by its hash.
Shingles shared by two sets cancel out and each remaining shingle changes one cell, so the Hamming
distance between two sketches is at most the size of the sets' symmetric difference.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from erario.llm.arrays import (
    changes,
    parent_indices,
    lengths_to_offsets,
    concat_ranges,
    window_hashes,
)
from erario.llm.texts import Texts, ascii_lower, tokenize_whitespace

# Wide enough that the differing shingles of two similar sets rarely collide on the same bit.
_BITS_PER_SHINGLE = 4


class Sets(NamedTuple):
    """Flattened sets of hashes. Set ``i`` is ``values[offsets[i]:offsets[i + 1]]``, ascending."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of elements in each set."""
        return np.diff(self.offsets)

    def take(self, numbers: np.ndarray) -> "Sets":
        """Return the sets at the given indices, in that order."""
        sizes = self.offsets[numbers + 1] - self.offsets[numbers]
        return Sets(
            self.values[concat_ranges(self.offsets[numbers], sizes)],
            lengths_to_offsets(sizes),
        )


def shingle_sets(texts: Texts, width: int) -> Sets:
    """Return the hashes of each text's distinct shingles of ``width`` lower-cased words.

    A text with at least one word but fewer than ``width`` yields a single shingle.
    """
    words = tokenize_whitespace(ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, width))
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()

    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    hashes = window_hashes(padded_hashes, width)[
        concat_ranges(padded_offsets[:-1], shingle_counts)
    ]
    offsets = lengths_to_offsets(shingle_counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    distinct_indices = np.flatnonzero(changes(hashes, parent_indices(offsets)))
    return Sets(hashes[distinct_indices], np.searchsorted(distinct_indices, offsets))


def cell_sketches(sets: Sets, cell_counts: np.ndarray) -> np.ndarray:
    """Return concatenated sketches with ``cell_counts[i]`` 64-bit cells for set ``i``.

    The cells are suitable as join keys.
    """
    offsets = lengths_to_offsets(cell_counts)
    cell_indices = (sets.values >> 32).view(np.int64) * np.repeat(
        cell_counts, sets.sizes
    ) >> 32
    sketches = np.zeros(offsets[-1], np.uint64)
    np.bitwise_xor.at(
        sketches, np.repeat(offsets[:-1], sets.sizes) + cell_indices, sets.values
    )
    return sketches


def bit_sketches(sets: Sets) -> np.ndarray:
    """Return sketches of one-bit cells for fast comparison, as one row of 64-bit words per set."""
    words_per_sketch = int(sets.sizes.max()) * _BITS_PER_SHINGLE // 64 + 1
    word_indices = (sets.values >> 32).view(np.int64) * words_per_sketch >> 32
    sketches = np.zeros(len(sets.sizes) * words_per_sketch, np.uint64)
    bit_masks = np.uint64(1) << (sets.values & 63)
    np.bitwise_xor.at(
        sketches,
        parent_indices(sets.offsets) * words_per_sketch + word_indices,
        bit_masks,
    )
    return sketches.reshape(-1, words_per_sketch)


def find_similar_pairs(
    sets: Sets,
    is_left: np.ndarray,
    is_right: np.ndarray,
    threshold: Fraction,
    spanning: bool,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield a left set's index, the indices of similar right sets and exact Jaccard similarities.

    Sketches prune most pairs, and the rest are verified by intersection. Each pair is reported
    once. With ``spanning``, only edges that connect separate components are checked and reported.
    """
    sketches, sizes = bit_sketches(sets), sets.sizes
    numerator = threshold.numerator
    denominator = threshold.denominator
    component_ids = np.arange(len(sizes))
    is_pending = is_right.copy()
    for left in np.flatnonzero(is_left):
        is_pending[left] = False
        candidates = np.flatnonzero(
            (is_pending if is_right[left] else is_right)
            & (component_ids != component_ids[left])
        )
        distances = np.bitwise_count(sketches[candidates] ^ sketches[left]).sum(
            axis=1, dtype=np.int64
        )
        max_distances = (
            (sizes[candidates] + sizes[left])
            * (denominator - numerator)
            // (denominator + numerator)
        )
        candidates = candidates[distances <= max_distances]
        if not len(candidates):
            continue
        intersection_sizes = _intersection_sizes(sets, left, candidates)
        union_sizes = sizes[candidates] + sizes[left] - intersection_sizes
        matches = np.flatnonzero(
            intersection_sizes * denominator >= union_sizes * numerator
        )
        if spanning:
            merged_ids, first_indices = np.unique(
                component_ids[candidates[matches]], return_index=True
            )
            component_ids[np.isin(component_ids, merged_ids)] = component_ids[left]
            matches = matches[first_indices]
        yield left, candidates[matches], intersection_sizes[matches] / union_sizes[
            matches
        ]


def _intersection_sizes(sets: Sets, left: int, candidates: np.ndarray) -> np.ndarray:
    left_values = sets.values[sets.offsets[left] : sets.offsets[left + 1]]
    right_sets = sets.take(candidates)
    is_shared = (
        left_values.take(np.searchsorted(left_values, right_sets.values), mode="clip")
        == right_sets.values
    )
    return np.add.reduceat(is_shared, right_sets.offsets[:-1], dtype=np.int64)
