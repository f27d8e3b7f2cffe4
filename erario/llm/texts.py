"""Vectorized tokenization and hashing of texts stored in a contiguous byte array."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from erario.llm.arrays import (
    changes,
    combine,
    lengths_to_offsets,
    range_mask,
    concat_ranges,
    run_offsets,
)

# Target number of bytes that a task processes at a time. Longer texts are not split.
SLICE_BYTES = 1 << 20
_BYTES_PER_ROW = 32


class Texts(NamedTuple):
    """Texts packed into one buffer, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a view of a string or binary column, treating nulls as empty texts."""
        column = whole(column).cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_arrow(self) -> pa.BinaryArray:
        """Return the texts as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def without(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Remove byte ranges, which must be sorted, disjoint and each within a single text."""
        removed_before = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        keep_mask = ~range_mask(len(self.data), starts, ends)
        return Texts(self.data[keep_mask], self.offsets - removed_before)


class Words:
    """Maximal runs of word bytes. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: Texts, word_mask: np.ndarray):
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
        continues_word[texts.offsets] = False
        self._data, self._marked = texts.data, word_mask
        self.starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        self.ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, texts.offsets)

    def to_arrow(self) -> pa.BinaryArray:
        """Return the words of all texts as a flat Arrow binary array."""
        return Texts(
            self._data[self._marked], lengths_to_offsets(self.ends - self.starts)
        ).to_arrow()

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and integer-encoded prefixes of words with at least ``length`` bytes.

        ``length`` is the prefix length and must not exceed 8.
        """
        word_indices = np.flatnonzero(self.ends - self.starts >= length)
        return word_indices, sliding_uint64(self._data)[self.starts[word_indices]] << (
            64 - 8 * length
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word from its length and all of its bytes."""
        uint64_view = sliding_uint64(self._data)
        lengths = self.ends - self.starts
        unused_bits = (64 - 8 * np.minimum(lengths, 8)).astype(np.uint64)
        hashes = combine(lengths, uint64_view[self.starts] << unused_bits)

        long_words = np.flatnonzero(lengths > 8)
        num_chunks = (lengths[long_words] - 1) // 8
        chunk_numbers = concat_ranges(1, num_chunks)
        chunk_hashes = combine(
            chunk_numbers,
            uint64_view[
                np.repeat(self.ends[long_words], num_chunks) - 8 * chunk_numbers
            ],
        )
        hashes[long_words] = combine(
            hashes[long_words],
            np.add.reduceat(chunk_hashes, lengths_to_offsets(num_chunks)[:-1]),
        )
        return hashes


def tokenize_whitespace(texts: Texts) -> Words:
    """Split texts on ASCII whitespace (space, and tab through carriage return)."""
    return Words(
        texts, (texts.data != ord(" ")) & ~_in_char_range(texts.data, "\t", "\r")
    )


def tokenize_alphanumeric(texts: Texts) -> Words:
    """Split texts into runs of ASCII letters, ASCII digits and non-ASCII characters."""
    return Words(texts, _is_alphanumeric(texts.data))


def tokenize_normalized(column: pa.Array) -> Words:
    """Tokenize a string column in any script, lowercasing it and dropping punctuation."""
    texts = Texts.of(pc.replace_substring(pc.utf8_lower(column), "ß", "ss"))
    word_mask = _is_alphanumeric(texts.data)
    # In UTF-8, Latin-1 symbols start with C2, and typographic spaces, dashes and quotes with E2 80.
    symbol_starts = np.flatnonzero(texts.data == 0xC2)
    punct_starts = np.flatnonzero((texts.data[:-1] == 0xE2) & (texts.data[1:] == 0x80))
    word_mask[
        np.concatenate(
            [
                symbol_starts,
                symbol_starts + 1,
                punct_starts,
                punct_starts + 1,
                punct_starts + 2,
            ]
        )
    ] = False
    return Words(texts, word_mask)


def ascii_lower(texts: Texts) -> Texts:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return Texts(
        texts.data + _in_char_range(texts.data, "A", "Z") * np.uint8(32), texts.offsets
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split the rows of a text column into slices of about ``size`` bytes."""
    lengths = pc.binary_length(column).fill_null(0).to_numpy() + _BYTES_PER_ROW
    bounds = run_offsets(changes(lengths_to_offsets(lengths)[:-1] // size)).tolist()
    return map(slice, bounds, bounds[1:])


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices holding about ``size`` bytes of ``column`` each."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slices(batch[column], size)
    )


def whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a contiguous array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def _is_alphanumeric(data: np.ndarray) -> np.ndarray:
    return (
        _in_char_range(data | 32, "a", "z")
        | _in_char_range(data, "0", "9")
        | (data >= 0x80)
    )


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))
