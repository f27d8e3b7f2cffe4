"""NumPy building blocks for the work inside a task. Hashes and keys are unsigned 64-bit."""

from collections.abc import Iterator, Sequence

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble each value, one to one."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of each ordered pair. ``left`` holds hashes or small numbers, not raw bytes."""
    return mix64(
        left.astype(np.uint64, copy=False) * GOLDEN_RATIO_64
        + right.astype(np.uint64, copy=False)
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive hashes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = combine(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where lists of these lengths start when laid end to end, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For lists laid end to end, the number of the list that holds each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def parent_indices_at(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Like ``list_numbers``, for some ascending positions only."""
    return parent_indices(np.searchsorted(positions, offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of each range, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def range_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mark half-open ranges, which may overlap or be empty. Their starts and ends ascend."""
    filled = starts < ends
    starts = starts[filled].clip(0, size)
    ends = ends[filled].clip(0, size)
    edges = np.zeros(2 * len(starts) + 2, np.int64)
    edges[2:-1:2], edges[-1] = ends, size
    edges[1:-1:2] = np.maximum(starts, edges[:-2:2])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def changes(*columns: np.ndarray) -> np.ndarray:
    """Mark the first row, and every row that differs from the one before it."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_offsets(heads: np.ndarray) -> np.ndarray:
    """The offsets of the runs whose first rows are marked."""
    return np.append(np.flatnonzero(heads), len(heads))


def radix_argsort(columns: Sequence[np.ndarray]) -> np.ndarray:
    """The stable order of rows of non-negative integers, by the first column, then the next.

    Each pass sorts a digit and the row's place as one number, which NumPy does several times
    faster than ``lexsort``.
    """
    places = np.arange(len(columns[0]), dtype=np.uint64)
    order, place_bits = None, len(places).bit_length()
    for digit in _radix_digits(columns, 64 - place_bits):
        digit = (digit if order is None else digit[order]) << place_bits
        digit |= places
        digit.sort()
        digit &= (1 << place_bits) - 1
        order = digit.view(np.int64) if order is None else order[digit.view(np.int64)]
    return places.view(np.int64) if order is None else order


def _radix_digits(columns: Sequence[np.ndarray], width: int) -> Iterator[np.ndarray]:
    """The rows' bits from the lowest up, ``width`` at a time. Bits above those may be set too."""
    digit, filled = 0, 0
    for column in reversed(columns):
        column = column.astype(np.uint64, copy=False)
        left = int(column.max(initial=0)).bit_length()
        while left:
            taken = min(left, width - filled)
            digit = digit | column << filled if filled else column
            left = left - taken
            filled = (filled + taken) % width
            if not filled:
                yield digit
                column = column >> taken
    if filled:
        yield digit


class Groups:
    """The rows of some columns, grouped by equality. Groups are numbered in ascending order."""

    def __init__(self, columns: Sequence[np.ndarray]):
        self.order = radix_argsort(columns)
        ordered = [column.take(self.order) for column in columns]
        self.heads = changes(*ordered)
        self.offsets = run_offsets(self.heads)
        self.keys = [column.take(self.offsets[:-1]) for column in ordered]

    def reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Per group, its rows' values combined."""
        return operation.reduceat(values[self.order], self.offsets[:-1])

    def numbers(self) -> np.ndarray:
        """Per row, the number of its group."""
        return invert_permutation(np.cumsum(self.heads) - 1, self.order)


def invert_permutation(values: np.ndarray, places: np.ndarray | slice) -> np.ndarray:
    """Undo a permutation: the array whose ``[places]`` are the values."""
    result = np.empty_like(values)
    result[places] = values
    return result
