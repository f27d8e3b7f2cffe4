"""Deduplicate byte sequences across documents by sorting suffixes with prefix doubling.

A suffix's initial rank is its first few bytes. Each pass pairs the rank at a position with the
rank at a fixed offset, sorts the pairs across the cluster and ranks them, up to doubling the
ranked prefix length (Manber and Myers, 1993). A suffix is discarded once its rank is unique
(Dementiev et al., "Better external memory suffix array construction", 2008). When the prefixes
reach the threshold, equal ranks mean equal strings. Exact duplicate texts are sorted only once.

Most suffixes are pruned as unique before the first pass. Each window selects an anchor, a shorter
substring chosen by content alone (Schleimer et al., "Winnowing", 2003). A window whose anchor
occurs in no other text cannot be a duplicate, so pruning it causes no false negatives.
"""

from collections.abc import Generator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from erario.llm.arrays import (
    GOLDEN_RATIO_64,
    Groups,
    changes,
    combine,
    parent_indices_at,
    mix64,
    range_mask,
    run_offsets,
)
from erario.llm.blocks import Block, derive_block, build_text_blocks
from erario.llm.documents import deduplicate_texts, with_text_key
from erario.llm.repeats import remove_windows
from erario.llm.tally import KeyRequest, count_keys, first_owners, rank_keys
from erario.llm.texts import Texts, sliding_uint64

_MAX_INITIAL_PREFIX_BYTES = 8
# Sorting shuffles many times the input size, so process the blocks one part at a time.
_NUM_PARTS = 2


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every window of ``min_bytes`` UTF-8 bytes found in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (``start``
    and exclusive ``end``), and the ``kept`` bytes, which may begin or end inside a character.
    Matches never cross document boundaries and are computed against the original input.

    Null texts are treated as empty, and texts shorter than the threshold are unchanged. Long texts
    are searched in full. Null ids sort last. Rows with the same id are not deduplicated against
    each other, so duplicate rows get the same result. Other columns are ignored, and empty input
    produces empty output.
    """
    if min_bytes < 2 * _MAX_INITIAL_PREFIX_BYTES:
        raise ValueError(f"min_bytes must be at least {2 * _MAX_INITIAL_PREFIX_BYTES}")
    documents = with_text_key(docs, id_col, text_col)
    prefix_lengths = [min_bytes]
    anchor_length = 2 * min_bytes // 3
    while prefix_lengths[0] > _MAX_INITIAL_PREFIX_BYTES:
        prefix_lengths.insert(0, (prefix_lengths[0] + 1) // 2)

    build_block = partial(_build_anchor_block, width=min_bytes, anchor=anchor_length)
    blocks = build_text_blocks(deduplicate_texts(documents), build_block)
    hash_bits = min(64, blocks.size.bit_length() + 8)
    prefilter = partial(
        _rank_candidate_suffixes,
        ranked=prefix_lengths[0],
        width=min_bytes,
        anchor=anchor_length,
        hash_bits=hash_bits,
    )
    blocks = count_keys(
        blocks, prefilter, columns=1, density=2 / (min_bytes - anchor_length + 2)
    )

    blocks = blocks.split(_NUM_PARTS)
    for length, next_length in zip(prefix_lengths, prefix_lengths[1:-1]):
        step = partial(
            _double_prefixes,
            offset=next_length - length,
            stretch=min_bytes - next_length + 1,
        )
        # The initial ranks are raw bytes, so the first pass has the widest pairs.
        blocks = rank_keys(
            blocks,
            step,
            columns=2,
            waves=_NUM_PARTS if length == prefix_lengths[0] else 1,
        )
    blocks = first_owners(
        blocks,
        partial(_find_duplicate_windows, offset=min_bytes - prefix_lengths[-2]),
        columns=2,
    )

    deduplicated_df = remove_windows(documents, blocks, min_bytes, by_words=False)
    return deduplicated_df.withColumnRenamed("size", "n_bytes")


def _build_anchor_block(texts: Texts, width: int, anchor: int) -> Block:
    """Build a text block with the start and anchor offset of each run of same-anchor windows."""
    anchors = _anchor_positions(sliding_uint64(texts.data), choices=width - anchor + 1)
    anchors[
        ~range_mask(len(anchors), texts.offsets[:-1], texts.offsets[1:] - width + 1)
    ] = -1
    run_starts = np.flatnonzero(changes(anchors) & (anchors >= 0)).astype(np.int32)
    return texts._asdict() | {
        "first": run_starts,
        "lead": anchors[run_starts] - run_starts,
    }


def _rank_candidate_suffixes(
    block: Block, ranked: int, width: int, anchor: int, hash_bits: int
) -> Generator:
    """Assign initial ranks to suffixes in windows whose anchor also occurs in another text."""
    run_starts = block["first"]
    offsets = block["offsets"]
    uint64_view = sliding_uint64(block["data"])
    anchor_starts = (run_starts + block["lead"]).astype(np.int64)
    text_indices = parent_indices_at(run_starts, offsets)
    chunks = (uint64_view[anchor_starts + offset] for offset in range(0, anchor - 8, 8))
    hashes = reduce(combine, chunks, mix64(uint64_view[anchor_starts + anchor - 8]))

    key_counts = yield KeyRequest([hashes >> (64 - hash_bits)], text_indices)

    candidate_runs = np.flatnonzero(key_counts.count > 1)
    next_run_starts = np.append(run_starts, len(uint64_view))[candidate_runs + 1]
    run_ends = np.minimum(
        next_run_starts, offsets[text_indices[candidate_runs] + 1] - width + 1
    )
    is_candidate = range_mask(
        len(uint64_view), run_starts[candidate_runs], run_ends + width - ranked
    )
    positions = np.flatnonzero(is_candidate)
    prefixes = pa.array(
        uint64_view[positions].byteswap() >> (64 - 8 * ranked)
    ).dictionary_encode()
    groups = Groups([prefixes.dictionary.to_numpy()])
    yield _build_ranked_block(
        block, positions, groups.keys[0], groups.numbers().take(prefixes.indices)
    )


def _build_ranked_block(
    block: Block, positions: np.ndarray, ranks: np.ndarray, rank_indices: np.ndarray
) -> Block:
    """Build a block of suffixes whose ranks are indices into the sorted, distinct ``ranks``."""
    int32_arrays = {
        "positions": positions.astype(np.int32),
        "places": rank_indices.astype(np.int32),
    }
    return derive_block(block, ranks=ranks, **int32_arrays)


def _anchor_positions(uint64_view: np.ndarray, choices: int) -> np.ndarray:
    """Return the leftmost minimum-hash position in each sliding window of ``choices`` positions."""
    minimizers = uint64_view * GOLDEN_RATIO_64
    minimizers &= np.uint64(0xFFFFFFFF00000000)
    minimizers |= np.arange(len(uint64_view), dtype=np.uint64)
    window_size = 1
    while window_size < choices:
        step = min(window_size, choices - window_size)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        window_size += step
    return minimizers.astype(np.int32)


def _double_prefixes(block: Block, offset: int, stretch: int) -> Generator:
    """Rank longer prefixes and keep runs of duplicates long enough to fill a window.

    ``stretch`` is the minimum run length, in consecutive positions.
    """
    positions, pairs = _rank_pairs(block, offset)

    key_counts = yield KeyRequest(pairs, alphabet=block["ranks"])

    is_duplicate = (key_counts.counts > 1)[key_counts.key]
    positions = positions[is_duplicate]
    rank_indices = key_counts.key[is_duplicate]
    run_lengths = np.diff(run_offsets(changes(positions - np.arange(len(positions)))))
    is_long_enough = np.repeat(run_lengths >= stretch, run_lengths)
    yield _build_ranked_block(
        block,
        positions[is_long_enough],
        key_counts.labels,
        rank_indices[is_long_enough],
    )


def _find_duplicate_windows(block: Block, offset: int) -> Generator:
    """Key each window by its rank pair and keep those found in a document with a smaller id."""
    positions, pairs = _rank_pairs(block, offset)
    owners = block["owner"][parent_indices_at(positions, block["offsets"])]

    key_counts = yield KeyRequest(pairs, owners=owners, alphabet=block["ranks"])

    yield derive_block(block, positions=positions[key_counts.label < owners])


def _rank_pairs(block: Block, offset: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return positions still ranked for the next ``offset`` bytes, and both ends' rank indices."""
    positions = block["positions"]
    rank_indices = block["places"]
    is_contiguous = positions[offset:] - positions[:-offset] == offset
    return positions[:-offset][is_contiguous], [
        rank_indices[:-offset][is_contiguous],
        rank_indices[offset:][is_contiguous],
    ]
