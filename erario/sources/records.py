"""Vectorized CSV parser that extracts whole columns from a chunk at once.

Double-quoted fields may contain separators, line breaks and escaped (doubled) quotes. All other
quotes, backslashes and bare CRs are literal text. Records end with LF or CRLF, and empty lines are
skipped. A chunk is a byte string that ends with a line feed.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

_LF, _CR, _QUOTE = b'\n\r"'


def column_names(header: Iterable[str]) -> list[str]:
    """Normalize header fields to lowercase column names, mapping ``Año`` to ``ano``."""
    return ["ano" if name == "año" else name for name in map(str.lower, header)]


def positions(columns: Iterable[str], header: Iterable[str] | None) -> list[int]:
    """Return each column's first index in the header, or -1 if missing, in a single pass."""
    index_by_name = {}
    for index, name in enumerate(() if header is None else header):
        index_by_name.setdefault(name, index)
    return [index_by_name.get(name, -1) for name in columns]


class QuoteScanner:
    """Locates a chunk's quoted regions. Set ``starts_open`` if it starts inside a quoted field.

    An even-length run of quotes preserves the quote state. An odd-length run toggles it after a
    separator or line end and otherwise resets it to unquoted, so no per-byte loop is needed.
    """

    def __init__(self, content: bytes, separator: str, starts_open: bool = False):
        self._data = data = np.frombuffer(content, np.uint8)
        quote_offsets = np.flatnonzero(data == _QUOTE)
        run_starts = np.flatnonzero(np.diff(quote_offsets, prepend=-2) > 1)
        self._runs = quote_offsets[run_starts]
        run_lengths = np.diff(run_starts, append=len(quote_offsets))
        prev_bytes = data[self._runs - 1]
        is_odd = run_lengths % 2 == 1
        may_open = (prev_bytes == ord(separator)) | (prev_bytes == _LF)
        toggles = np.cumsum(is_odd & may_open) + starts_open
        toggles_at_reset = np.maximum.accumulate(
            np.where(is_odd & ~may_open, toggles, 0)
        )
        self._is_open = np.append(starts_open, (toggles - toggles_at_reset) % 2 == 1)

        in_quotes = self._is_open[:-1]
        literal_counts = np.select(
            [in_quotes, may_open],
            [run_lengths // 2, (run_lengths - 1) // 2],
            run_lengths,
        )
        self._markup = quote_offsets[
            quote_offsets >= np.repeat(self._runs + literal_counts, run_lengths)
        ]
        self.ends_open = bool(self._is_open[-1])
        self.line_ends = self._unquoted(data == _LF) + 1

    def rest(self) -> bytes:
        """Return the trailing partial record, whose quoted field is still unclosed."""
        return self._data[self.line_ends.max(initial=0) :].tobytes()

    def count_fields(self, separator: str) -> np.ndarray:
        """Count the fields in each line (0 if empty) without computing field offsets."""
        line_ends = self.line_ends
        counts_at_runs, counts_at_ends = _counts_before(
            self._data == ord(separator), self._runs, line_ends - 1
        )
        quoted_counts = np.append(
            0, np.cumsum(np.diff(counts_at_runs, prepend=0) * self._is_open[:-1])
        )
        separator_counts = np.diff(
            counts_at_ends - quoted_counts[np.searchsorted(self._runs, line_ends)],
            prepend=0,
        )
        line_lengths = (
            np.diff(line_ends, prepend=0) - 1 - (self._data[line_ends - 2] == _CR)
        )
        return np.where(line_lengths > 0, separator_counts + 1, 0)

    def _unquoted(self, mask: np.ndarray) -> np.ndarray:
        positions = np.flatnonzero(mask)
        return positions[
            np.repeat(~self._is_open, _count_per_interval(positions, self._runs))
        ]


class CsvChunk(QuoteScanner):
    """Parses the complete records in a chunk that starts at a record boundary."""

    def __init__(self, content: bytes, separator: str):
        super().__init__(content, separator)
        delimiter_offsets = self._unquoted(
            (self._data == ord(separator)) | (self._data == _LF)
        )
        last_field_idx = np.searchsorted(delimiter_offsets, self.line_ends - 1)
        self._starts = np.append(0, delimiter_offsets + 1)[:-1]
        self._ends = delimiter_offsets
        self._ends[last_field_idx] -= (
            self._data[delimiter_offsets[last_field_idx] - 1] == _CR
        )

        widths = np.diff(last_field_idx, prepend=-1)
        is_nonempty = (widths > 1) | (
            self._starts[last_field_idx] < self._ends[last_field_idx]
        )
        self.widths = widths[is_nonempty]
        self._firsts = (last_field_idx + 1 - widths)[is_nonempty]

    def header(self) -> list[str] | None:
        """Return the first record as column names, or ``None`` if there are no records."""
        if not len(self.widths):
            return None
        header_slice = slice(self._firsts[0], self._firsts[0] + self.widths[0])
        return column_names(
            self._fields(header_slice).to_numpy(zero_copy_only=False)[::2]
        )

    def records_before(self, offsets: np.ndarray) -> np.ndarray:
        """Count the records that start before each byte offset."""
        return np.searchsorted(self._starts[self._firsts], offsets)

    def keep(self, kept: np.ndarray) -> None:
        """Filter the records in place using the boolean mask ``kept``."""
        self.widths, self._firsts = self.widths[kept], self._firsts[kept]

    def columns(
        self, positions: Iterable[np.ndarray], row_mask: np.ndarray
    ) -> list[pa.Array]:
        """Extract columns by per-record position; null if empty, missing (-1) or masked out."""
        fields = self._fields(slice(None))
        is_empty = np.diff(np.frombuffer(fields.buffers()[1], np.int32)) == 0
        columns = []
        for position in positions:
            field_idx = 2 * (
                self._firsts + np.where(row_mask, np.maximum(position, 0), 0)
            )
            is_null = ~row_mask | is_empty[field_idx] | (position < 0)
            columns.append(fields.take(pa.array(field_idx, mask=is_null)))
        return columns

    def texts(self, row_mask: np.ndarray) -> pa.Array:
        """Return the raw text of each record selected by ``row_mask``, and null for the others."""
        ends = self._ends[self._firsts + self.widths - 1]
        records = _string_array_view(self._data, self._starts[self._firsts], ends)
        return records.take(pa.array(2 * np.arange(len(row_mask)), mask=~row_mask))

    def _fields(self, field_slice: slice) -> pa.Array:
        starts, ends = self._starts[field_slice], self._ends[field_slice]
        data = self._data[: ends.max(initial=0)]
        quotes_to_strip = self._markup[self._markup < len(data)]
        shifts = np.arange(len(quotes_to_strip) + 1)
        starts, ends = (
            pos - np.repeat(shifts, _count_per_interval(pos, quotes_to_strip))
            for pos in (starts, ends)
        )
        return _string_array_view(np.delete(data, quotes_to_strip), starts, ends)


def _count_per_interval(positions: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Count sorted positions in each right-inclusive interval and after the last boundary."""
    return np.diff(
        np.searchsorted(positions, boundaries, "right"),
        prepend=0,
        append=len(positions),
    )


def _counts_before(mask: np.ndarray, *positions: np.ndarray) -> list[np.ndarray]:
    """For each positions array, count true mask values before each position via 64-bit popcount."""
    words = np.append(np.packbits(mask, bitorder="little"), np.zeros(8, np.uint8))
    words = words[: len(words) // 8 * 8].view("<u8")
    prefix_sums = np.cumsum(np.bitwise_count(words), dtype=np.int64)
    return [
        prefix_sums[pos // 64]
        - np.bitwise_count(words[pos // 64] >> (pos % 64).astype(np.uint64))
        for pos in positions
    ]


def _string_array_view(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return a zero-copy string array with sorted byte ranges at even indices and gaps at odd."""
    offsets = np.full(2 * len(starts) + 1, len(data), np.int32)
    offsets[:-1:2], offsets[1::2] = starts, ends
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
