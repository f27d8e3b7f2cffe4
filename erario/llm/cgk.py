"""Approximate passage search using the CGK embedding of edit distance into Hamming distance.

The embedding of Chakraborty, Goldenberg and Koucký (2016) is a random walk over a window. Each
step emits the current word, and a random bit derived from the step and the word decides whether to
advance. Two walks diverge at an edit but soon resynchronize, so windows a few edits apart have
similar embeddings. Sampling a few steps of several walks gives locality-sensitive hash (LSH) keys
on which such windows collide (Zhang and Zhang, "EmbedJoin", 2017). Each candidate is then verified
by exact edit distance.

Words are passed as a flat array of 64-bit hashes, with offsets marking the text boundaries.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np

from erario.llm.arrays import combine, lengths_to_offsets, concat_ranges
from erario.llm.hash_filter import HashFilter

_MAX_GRAM_SIZE = 3
_STEPS_PER_WORD = 2
_STEPS_PER_KEY = 4
_KEYS_PER_WALK = 4
_MAX_WALKS = 256
_RECALL_TRIALS = 400
_WINDOW_BATCH_SIZE = 512


class _LengthBucket(NamedTuple):
    """Passages of similar length, with the q-gram counts a window needs to match any of them."""

    words: int
    passages: np.ndarray
    reach: int
    grams_needed: list[int]


class PassageIndex:
    """An LSH index of passages, each with its own maximum word-level edit distance."""

    def __init__(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        edits: np.ndarray,
        walks: int,
        seed: int,
    ):
        self.walks, self.lengths = walks, np.diff(offsets)
        self._words = words
        self._starts = offsets[:-1]
        self._edits = edits
        self._grams = HashFilter(np.concatenate(_grams(words)))
        self._sizes = list(_bucket_by_length(self.lengths, edits))

        rng = np.random.default_rng(seed)
        num_steps = _STEPS_PER_WORD * self._sizes[-1].words
        self._coins = rng.integers(0, 2**64, (num_steps, walks, 1), np.uint64) | 1
        # A key samples one step from each quarter of its walk.
        jitter = rng.random((_STEPS_PER_KEY, walks, _KEYS_PER_WALK))
        self._samples = (
            np.arange(_STEPS_PER_KEY)[:, None, None] + jitter
        ) / _STEPS_PER_KEY

        keys, starts = zip(
            *self._keys(words, [self._starts[b.passages] for b in self._sizes])
        )
        passage_ids = np.tile(
            np.searchsorted(self._starts, np.concatenate(starts)), len(keys[0])
        )
        keys = np.concatenate(keys, axis=1).ravel()
        order = np.argsort(keys)
        self._known = HashFilter(keys)
        self._sorted_keys = keys[order]
        self._owners = passage_ids[order].astype(np.int32)

    def search(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return matches as rows of (text, passage, edit distance, exclusive end word offset)."""
        candidates = [np.zeros(0, np.int64)]
        for keys, starts in self._keys(words, self._promising_starts(words)):
            hits = np.flatnonzero(self._known.admits(keys.ravel()))
            first = np.searchsorted(self._sorted_keys, keys.ravel()[hits], "left")
            count = (
                np.searchsorted(self._sorted_keys, keys.ravel()[hits], "right") - first
            )
            start = np.repeat(starts[hits % len(starts)], count)
            candidates.append(
                np.unique(start << 32 | self._owners[concat_ranges(first, count)])
            )
        start, passage = np.divmod(np.concatenate(candidates), 1 << 32)
        batches = (
            slice(i, i + _WINDOW_BATCH_SIZE)
            for i in range(0, len(start), _WINDOW_BATCH_SIZE)
        )
        verified = (
            self._verify(words, offsets, start[batch], passage[batch])
            for batch in batches
        )
        return np.concatenate([np.zeros((0, 4), np.int64), *verified])

    def recall(self, seed: int) -> float:
        """Estimate recall on random passages perturbed with their maximum number of edits."""
        rng = np.random.default_rng([seed, _RECALL_TRIALS])
        sampled = rng.integers(len(self.lengths), size=_RECALL_TRIALS)
        texts = [self._damaged(passage, rng) for passage in sampled]
        matches = self.search(
            np.concatenate(texts), lengths_to_offsets(np.array(list(map(len, texts))))
        )
        return (
            len(np.unique(matches[sampled[matches[:, 0]] == matches[:, 1], 0]))
            / _RECALL_TRIALS
        )

    def _damaged(self, passage: int, rng: np.random.Generator) -> np.ndarray:
        def random_words(length: int) -> list[int]:
            return rng.integers(0, 2**64, length, np.uint64).tolist()

        words = self._words[self._starts[passage] :][: self.lengths[passage]].tolist()
        for i in sorted(rng.choice(len(words), self._edits[passage], replace=False))[
            ::-1
        ]:
            words[i : i + 1] = [[], random_words(1), [*random_words(1), words[i]]][
                rng.integers(3)
            ]
        margin = self._sizes[-1].reach // 2
        return np.array(random_words(margin) + words + random_words(margin), np.uint64)

    def _promising_starts(self, words: np.ndarray) -> list[np.ndarray]:
        """Return the window starts that pass the q-gram count filter, for each length bucket.

        An edit destroys at most q of a passage's q-grams (Ukkonen, 1992). A window with too few
        q-grams from the indexed passages cannot match, so skipping it does not affect recall.
        """
        padding = np.zeros(self._sizes[-1].reach + _MAX_GRAM_SIZE, bool)
        hit_sums = [
            lengths_to_offsets(np.append(self._grams.admits(grams), padding))
            for grams in _grams(words)
        ]
        result = []
        for bucket in self._sizes:
            max_gram_hits = (
                hit_sums[-1][bucket.reach :][: len(words)] - hit_sums[-1][: len(words)]
            )
            starts = np.flatnonzero(max_gram_hits >= bucket.grams_needed[-1])
            for prefix_sum, min_hits in zip(hit_sums[:-1], bucket.grams_needed):
                starts = starts[
                    prefix_sum[starts + bucket.reach] - prefix_sum[starts] >= min_hits
                ]
            result.append(starts)
        return result

    def _keys(
        self, words: np.ndarray, starts_by_bucket: list[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield LSH key matrices, one column per window, with the starts of those windows.

        Windows with the same start share their walks regardless of size, and emit 0 past their end.
        """
        all_starts = np.unique(np.concatenate(starts_by_bucket))
        words = np.append(words, np.zeros(len(self._coins), np.uint64))
        walk_ids = np.arange(self.walks)[:, None]
        for i in range(0, len(all_starts), _WINDOW_BATCH_SIZE):
            batch = all_starts[i : i + _WINDOW_BATCH_SIZE]
            positions = self._walk(words, batch)
            for bucket, candidates in zip(self._sizes, starts_by_bucket):
                starts = candidates[
                    slice(*np.searchsorted(candidates, [batch[0], batch[-1] + 1]))
                ]
                if len(starts):
                    steps = (self._samples * _STEPS_PER_WORD * bucket.words).astype(
                        np.int64
                    )
                    sampled_pos = positions[steps, walk_ids][
                        ..., np.searchsorted(batch, starts)
                    ]
                    emitted = np.where(
                        sampled_pos < bucket.words, words[starts + sampled_pos], 0
                    )
                    emitted = emitted.reshape(_STEPS_PER_KEY, -1, len(starts))
                    table_ids = np.arange(emitted.shape[1])[:, None] + (
                        bucket.words << 32
                    )
                    yield reduce(combine, emitted, table_ids), starts

    def _walk(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return walk positions relative to the window start, indexed by (step, walk, start)."""
        positions = np.zeros((len(self._coins), self.walks, len(starts)), np.int16)
        for step, multiplier in enumerate(self._coins[:-1]):
            advances = (words.take(starts + positions[step]) * multiplier).view(
                np.int64
            ) < 0
            np.add(positions[step], advances, out=positions[step + 1])
        return positions

    def _verify(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        start: np.ndarray,
        passage: np.ndarray,
    ) -> np.ndarray:
        """Verify candidates by aligning each full passage to nearby text (Sellers' algorithm)."""
        text_idx = np.searchsorted(offsets, start, "right") - 1
        lengths = self.lengths[passage]
        max_edits = self._edits[passage]
        region_start = np.maximum(start - lengths // 2, offsets[text_idx])
        width = (
            np.minimum(start + 3 * lengths // 2 + max_edits, offsets[text_idx + 1])
            - region_start
        )
        columns = np.arange(width.max() + 1, dtype=np.int16)
        region = words.take(region_start[:, None] + columns[:-1], mode="clip")

        costs = np.zeros((len(start), len(columns)), np.int16)
        final_costs = costs.copy()
        for i in range(lengths.max()):
            word = self._words.take(self._starts[passage] + i, mode="clip")
            substitution_costs = costs[:, :-1] + (region != word[:, None])
            costs += 1
            np.minimum(costs[:, 1:], substitution_costs, out=costs[:, 1:])
            costs = np.minimum.accumulate(costs - columns, axis=1) + columns
            final_costs[lengths == i + 1] = costs[lengths == i + 1]
        final_costs[columns > width[:, None]] = np.iinfo(np.int16).max
        distance = final_costs.min(axis=1)
        rows = np.stack(
            [text_idx, passage, distance, region_start + final_costs.argmin(axis=1)],
            axis=1,
        )
        return rows[distance <= max_edits]


def build_index_for_recall(
    words: np.ndarray, offsets: np.ndarray, edits: np.ndarray, recall: float, seed: int
) -> PassageIndex:
    """Build an index, doubling the number of walks until its measured recall meets the target."""
    walks = 2
    while (index := PassageIndex(words, offsets, edits, walks, seed)).recall(
        seed
    ) < recall:
        if (walks := 2 * walks) > _MAX_WALKS:
            raise ValueError(
                f"{_MAX_WALKS} walks miss a recall of {recall}; allow fewer edits"
            )
    return index


def _grams(words: np.ndarray) -> list[np.ndarray]:
    """Return the word q-gram hashes for each q from 1 to ``_MAX_GRAM_SIZE``."""
    grams = [words]
    for length in range(1, _MAX_GRAM_SIZE):
        grams.append(combine(grams[-1][:-1], words[length:]))
    return grams


def _bucket_by_length(
    lengths: np.ndarray, edits: np.ndarray
) -> Iterator[_LengthBucket]:
    """Bucket passages so that each is at most 25% longer than its bucket's window size."""
    remaining = np.arange(len(lengths))
    while len(remaining):
        window_size = int(lengths[remaining].min())
        in_bucket = 4 * lengths[remaining] <= 5 * window_size
        passages, remaining = remaining[in_bucket], remaining[~in_bucket]
        min_hits = [
            int((lengths[passages] + 1 - q * (edits[passages] + 1)).min())
            for q in range(1, _MAX_GRAM_SIZE + 1)
        ]
        yield _LengthBucket(
            window_size,
            passages,
            int((lengths[passages] + edits[passages]).max()),
            min_hits,
        )
