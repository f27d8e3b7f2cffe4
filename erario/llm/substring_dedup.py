"""Deduplicate word sequences using recompression (Jeż, "Recompression", 2016).

Each pass rewrites all texts with a shared grammar. Runs of equal symbols collapse into one symbol.
A hash bit then classifies each symbol as left or right, and adjacent left-right pairs are merged.
Spark assigns ids to these runs and pairs and counts them across the corpus.

Merges depend only on adjacent symbols, so identical passages get identical symbols except near
their boundaries. Each symbol tracks its *context*, the span of words that determined it and its
merges: every copy of a window covering that context also contains the symbol. A unique symbol
therefore prunes all windows covering its context. The remaining candidates consist of repeated
symbols at every level, and are verified with a 128-bit fingerprint of their words.
"""

from collections.abc import Generator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from erario.llm.arrays import (
    changes,
    combine,
    parent_indices_at,
    lengths_to_offsets,
    range_mask,
    run_offsets,
    window_hashes,
)
from erario.llm.blocks import Block, derive_block, build_text_blocks
from erario.llm.documents import deduplicate_texts, with_text_key
from erario.llm.repeats import remove_windows
from erario.llm.tally import KeyRequest, first_owners, name_keys
from erario.llm.texts import Texts, tokenize_whitespace

# The low bits of a symbol id store its level to prevent collisions between levels.
_LEVEL_BITS = 6
# On average, a quarter of adjacent symbol pairs are left-right pairs.
_MERGED_SHARE = 0.25


def remove_repeated_words(
    docs: DataFrame, min_words: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every window of ``min_words`` consecutive words that has an earlier occurrence.

    An occurrence is earlier if it is in a document with a smaller id or starts earlier in the same
    text. Words are split on ASCII whitespace and compared without normalization. Windows are
    matched against the original input. Returns one row per input row: ``doc_id``, ``n_words``, the
    maximal ``removed`` word spans (``start`` and exclusive ``end``), and the ``kept`` text with its
    original whitespace.

    Null texts are treated as empty, and texts shorter than a window are unchanged. Long texts are
    searched in full. Null ids sort last. Rows with the same id are not deduplicated against each
    other, so duplicate rows get the same result. Other columns are ignored, and empty input
    produces empty output.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    documents = with_text_key(docs, id_col, text_col)
    blocks = build_text_blocks(deduplicate_texts(documents), _dictionary_encode_words)
    blocks = name_keys(
        blocks, partial(_assign_word_symbols, width=min_words), columns=1, density=0.25
    )
    for level in range(1, _estimate_num_levels(min_words) + 1):
        step = partial(_recompress, level=level, width=min_words)
        blocks = name_keys(blocks, step, columns=4, density=_MERGED_SHARE)
    blocks = first_owners(blocks, partial(_verify, width=min_words), columns=2)

    return remove_windows(documents, blocks, min_words, by_words=True).select(
        "doc_id", col("size").alias("n_words"), "removed", col("kept").cast("string")
    )


def _estimate_num_levels(width: int) -> int:
    """Estimate how many passes can run before a typical context exceeds the window width."""
    num_levels = 0
    context_size = 1.0
    words_per_symbol = 1.0
    while (context_size := context_size + 3 * words_per_symbol) <= width:
        num_levels = num_levels + 1
        words_per_symbol = words_per_symbol / (1 - _MERGED_SHARE)
    return num_levels


def _dictionary_encode_words(texts: Texts) -> Block:
    words = tokenize_whitespace(texts)
    encoded = pa.array(words.hashes()).dictionary_encode()
    return {
        "offsets": words.offsets,
        "vocabulary": encoded.dictionary.to_numpy(),
        "words": encoded.indices.to_numpy(),
    }


def _assign_word_symbols(block: Block, width: int) -> Generator:
    """Build level 0: one symbol per word, with the word itself as its context."""
    words, offsets = block["words"], block["offsets"]

    key_counts = yield KeyRequest([block["vocabulary"]])

    is_unique = (key_counts.count == 1) & (
        np.bincount(words, minlength=len(key_counts.count)) == 1
    )
    unique_positions = np.flatnonzero(is_unique[words])
    windows = range_mask(len(words), offsets[:-1], offsets[1:] - width + 1)
    windows &= ~_covering_window_mask(
        len(words), unique_positions, unique_positions + 1, width
    )
    word_ids = key_counts.label[words[_covered_word_mask(windows, width)]]
    yield derive_block(block, windows=windows, words=word_ids)


def _recompress(block: Block, level: int, width: int) -> Generator:
    """Merge runs, then pairs, and prune windows that cover the context of a unique symbol."""
    windows = block["windows"]
    symbols, repeats, starts, ends = _merge_runs(*_symbols(block, width))
    hashes = combine(combine(symbols, repeats), np.array([level]))
    is_left = hashes >> 63 == 1

    # Merged or not, a left symbol depends on the next symbol and a right symbol on the previous.
    starts = np.where(is_left, starts, _previous_context_starts(starts))
    ends = np.where(is_left, _next_context_ends(ends), ends)
    pair_indices = np.flatnonzero(is_left[:-1] & ~is_left[1:])
    right_symbols = np.zeros_like(symbols)
    right_repeats = np.zeros_like(repeats)
    right_symbols[pair_indices], right_repeats[pair_indices] = (
        symbols[pair_indices + 1] + 1,
        repeats[pair_indices + 1],
    )
    keep_mask = np.ones(len(symbols), bool)
    keep_mask[pair_indices + 1] = False
    merged = np.flatnonzero(keep_mask & ((right_symbols > 0) | (repeats > 0)))

    key_counts = yield KeyRequest(
        [symbols[merged], repeats[merged], right_symbols[merged], right_repeats[merged]]
    )

    symbols[merged] = key_counts.label << _LEVEL_BITS | level
    unique_indices = merged[key_counts.count == 1]
    candidates = windows & ~_covering_window_mask(
        len(windows), starts[unique_indices], ends[unique_indices], width
    )
    keep_mask &= _is_within_window(candidates, starts, ends, width)
    yield derive_block(
        block,
        windows=candidates,
        words=block["words"][
            _covered_word_mask(candidates, width)[_covered_word_mask(windows, width)]
        ],
        symbols=symbols[keep_mask],
        since=starts[keep_mask],
        until=ends[keep_mask],
    )


def _symbols(block: Block, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the current level's symbols and the start and end word offsets of their contexts."""
    if "symbols" in block:
        return block["symbols"], block["since"], block["until"]
    positions = np.flatnonzero(_covered_word_mask(block["windows"], width)).astype(
        np.int32
    )
    return block["words"] << _LEVEL_BITS, positions, positions + 1


def _merge_runs(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each run's symbol, its length minus one, and a context including both neighbours."""
    offsets = run_offsets(changes(symbols))
    first, last = offsets[:-1], offsets[1:] - 1
    repeats = (last - first).astype(np.uint64)
    return (
        symbols[first],
        repeats,
        _previous_context_starts(starts)[first],
        _next_context_ends(ends)[last],
    )


def _previous_context_starts(starts: np.ndarray) -> np.ndarray:
    """Return each previous symbol's context start, or an out-of-range sentinel if there is none."""
    return np.insert(starts, 0, -1)[:-1]


def _next_context_ends(ends: np.ndarray) -> np.ndarray:
    """Return each next symbol's context end, or an out-of-range sentinel if there is none."""
    return np.insert(ends, len(ends), np.iinfo(ends.dtype).max)[1:]


def _covering_window_mask(
    size: int, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the start positions of windows that cover any of the given contexts."""
    return range_mask(size, ends - width, starts + 1)


def _is_within_window(
    windows: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return whether each context is contained in a candidate window."""
    prefix_sums = lengths_to_offsets(windows)
    return prefix_sums[starts + 1] > prefix_sums[(ends - width).clip(0, len(windows))]


def _covered_word_mask(windows: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the words covered by candidate windows."""
    boundaries = np.flatnonzero(np.diff(windows, prepend=False, append=False))
    return range_mask(len(windows), boundaries[::2], boundaries[1::2] + width - 1)


def _verify(block: Block, width: int) -> Generator:
    """Keep candidate windows that also occur under a smaller id or earlier in the same text."""
    windows = block["windows"]
    positions = np.flatnonzero(windows)
    starts = np.flatnonzero(windows[_covered_word_mask(windows, width)])
    hash_halves = [
        window_hashes(combine(np.array([seed]), block["words"]), width)
        for seed in (1, 2)
    ]
    text_indices = parent_indices_at(positions, block["offsets"])
    owners = block["owner"][text_indices]

    key_counts = yield KeyRequest(
        [half[starts] for half in hash_halves], text_indices, owners
    )

    yield derive_block(
        block,
        positions=positions[(key_counts.label < owners) | ~key_counts.is_new_in_text()],
    )
