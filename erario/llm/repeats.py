"""Remove detected duplicate byte or word windows from documents."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from erario.llm.arrays import (
    changes,
    parent_indices,
    parent_indices_at,
    lengths_to_offsets,
    run_offsets,
)
from erario.llm.blocks import Block, BlockTable, key_columns
from erario.llm.documents import TEXT_KEY
from erario.llm.texts import Texts, slice_batches, tokenize_whitespace

_SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def remove_windows(
    documents: DataFrame, duplicate_windows: BlockTable, width: int, by_words: bool
) -> DataFrame:
    """Return each document's ``doc_id``, ``size``, merged ``removed`` spans and ``kept`` bytes.

    ``duplicate_windows`` holds the ``positions`` of the windows to remove from the first occurrence
    of each text. Later duplicates have every window removed, which covers the whole text unless it
    is shorter than one window. Sizes and spans are in words if ``by_words``, otherwise in bytes.
    """
    schema = f"owner long, digest binary, removed {_SPANS_SCHEMA}"
    spans_df = duplicate_windows.unpacked(partial(_merge_windows, width=width), schema)
    return (
        documents.join(spans_df, TEXT_KEY, "left")
        .select("doc_id", "text", "removed")
        .mapInArrow(
            partial(_remove_spans, width=width, by_words=by_words),
            f"doc_id long, size long, removed {_SPANS_SCHEMA}, kept binary",
        )
    )


def _merge_windows(block: Block, width: int) -> pa.RecordBatch:
    positions = block["positions"]
    offsets = block["offsets"]
    text_indices = parent_indices_at(positions, offsets)
    is_span_start = changes(text_indices)
    is_span_start[1:] |= np.diff(positions) > width
    span_offsets = run_offsets(is_span_start)
    text_indices = text_indices[span_offsets[:-1]]
    starts = positions[span_offsets[:-1]]
    ends = positions[span_offsets[1:] - 1] + width
    removed = _span_lists(
        len(offsets) - 1,
        text_indices,
        starts - offsets[text_indices],
        ends - offsets[text_indices],
    )
    return pa.record_batch(key_columns(block) | {"removed": removed})


def _remove_spans(
    batches: Iterator[pa.RecordBatch], width: int, by_words: bool
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        texts = Texts.of(batch["text"])
        units = tokenize_whitespace(texts) if by_words else texts
        sizes = np.diff(units.offsets)
        rows, starts, ends = _resolve_removal_spans(batch["removed"], sizes, width)
        absolute_starts = units.offsets[rows] + starts
        absolute_ends = units.offsets[rows] + ends
        if by_words:
            absolute_starts = units.starts[absolute_starts]
            absolute_ends = units.ends[absolute_ends - 1]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": sizes,
                "removed": _span_lists(len(batch), rows, starts, ends),
                "kept": texts.without(absolute_starts, absolute_ends).to_arrow(),
            }
        )


def _resolve_removal_spans(
    removed: pa.ListArray, sizes: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, start and end of each span to remove.

    A null list marks a later duplicate, which is removed in full unless shorter than ``width``.
    """
    duplicate_rows = np.flatnonzero(
        removed.is_null().to_numpy(zero_copy_only=False) & (sizes >= width)
    )
    span_rows = parent_indices(
        lengths_to_offsets(removed.value_lengths().fill_null(0).to_numpy())
    )
    spans = removed.flatten()
    rows = np.concatenate([span_rows, duplicate_rows])
    starts = np.concatenate(
        [spans.field("start").to_numpy(), np.zeros_like(duplicate_rows)]
    )
    ends = np.concatenate([spans.field("end").to_numpy(), sizes[duplicate_rows]])
    order = np.argsort(rows, kind="stable")
    return rows[order], starts[order], ends[order]


def _span_lists(
    size: int, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    offsets = np.searchsorted(rows, np.arange(size + 1)).astype(np.int32)
    spans = pa.StructArray.from_arrays(
        [pa.array(starts), pa.array(ends)], ["start", "end"]
    )
    return pa.ListArray.from_arrays(offsets, spans)
