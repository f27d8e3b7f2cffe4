"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index.

Vectors are grouped into blocks, and the index stores each term's maximum weight per block. This
gives an upper bound on a query's score in that block. A query scans blocks in descending order of
bound and stops once no remaining block can affect its top k (Ding and Suel, 2011; Mallia et al.,
2024).
"""

from typing import NamedTuple

import numpy as np

from erario.llm.arrays import (
    changes,
    parent_indices,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

_BLOCK_SIZE = 64
_QUERY_BATCH_SIZE = 512
# Round scores so that ties do not depend on floating-point summation order.
_DECIMALS = 12


class Vectors(NamedTuple):
    """Sparse vectors in compressed sparse row (CSR) format.

    Vector ``i`` has the ``terms`` and positive ``weights`` at ``offsets[i]:offsets[i + 1]``.
    """

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def take(self, numbers: np.ndarray) -> "Vectors":
        """Return the vectors at the indices in ``numbers``, in that order."""
        lengths = self.offsets[numbers + 1] - self.offsets[numbers]
        entries = concat_ranges(self.offsets[numbers], lengths)
        return Vectors(
            self.terms[entries], self.weights[entries], lengths_to_offsets(lengths)
        )


class BlockMaxIndex:
    """A block-max inverted index over ``vectors`` with term IDs in ``range(num_terms)``."""

    def __init__(self, vectors: Vectors, num_terms: int):
        # Cluster vectors by their highest-weighted term to keep the upper bounds tight.
        parent_ids = parent_indices(vectors.offsets)
        top_entries = np.lexsort([-vectors.weights, parent_ids])[
            np.flatnonzero(changes(parent_ids))
        ]
        ids = parent_ids[top_entries][
            np.argsort(vectors.terms[top_entries], kind="stable")
        ]
        self._blocks = -(-len(ids) // _BLOCK_SIZE)
        self._numbers = np.append(ids, np.full(-len(ids) % _BLOCK_SIZE, -1)).reshape(
            -1, _BLOCK_SIZE
        )

        vectors = vectors.take(ids)
        block_ids, slots = np.divmod(parent_indices(vectors.offsets), _BLOCK_SIZE)
        cells = vectors.terms * self._blocks + block_ids
        order = np.argsort(cells, kind="stable")
        self._slots = slots[order].astype(np.uint8)
        self._weights = vectors.weights[order]

        # A cell holds the postings for one (term, block) pair.
        self._cell_offsets = run_offsets(changes(cells[order]))
        self._cells = cells[order][self._cell_offsets[:-1]]
        self._cell_maxima = np.maximum.reduceat(self._weights, self._cell_offsets[:-1])
        self._term_offsets = np.searchsorted(
            self._cells, np.arange(num_terms + 1) * self._blocks
        )

    def nearest(self, queries: Vectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and dot products of each query's top ``k`` vectors, highest score first.

        Ties go to the lower ID. If fewer than ``k`` vectors share a term with the query, its
        results are padded with ID -1 and score 0.
        """
        num_queries = len(queries.offsets) - 1
        ids = np.full((num_queries, k), -1)
        scores = np.zeros((num_queries, k))
        non_empty = np.flatnonzero(np.diff(queries.offsets))
        for start in range(0, len(non_empty), _QUERY_BATCH_SIZE):
            batch = non_empty[start : start + _QUERY_BATCH_SIZE]
            ids[batch], scores[batch] = self._search(queries.take(batch), k)
        return ids, scores

    def _search(self, queries: Vectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        bounds = self._bounds(queries)
        active = np.arange(len(bounds))
        ids = np.full((len(active), k), -1)
        scores = np.zeros((len(active), k))
        for block_ids in np.argsort(-bounds, axis=1).T:
            bound = bounds[active, block_ids[active]]
            active = active[
                (bound > 0) & (bound + 10.0**-_DECIMALS >= scores[active, -1])
            ]
            if not len(active):
                break
            block_scores = self._scores(queries.take(active), block_ids[active])
            candidate_scores = np.hstack([scores[active], block_scores])
            candidate_ids = np.hstack([ids[active], self._numbers[block_ids[active]]])
            top_k = np.lexsort([candidate_ids, -candidate_scores])[:, :k]
            scores[active] = np.take_along_axis(candidate_scores, top_k, axis=1)
            ids[active] = np.take_along_axis(candidate_ids, top_k, axis=1)
        return ids, scores

    def _bounds(self, queries: Vectors) -> np.ndarray:
        """Compute an upper bound on each query's score in each block."""
        starts = self._term_offsets[queries.terms]
        counts = self._term_offsets[queries.terms + 1] - starts
        cells = concat_ranges(starts, counts)
        block_ids = self._cells[cells] % max(self._blocks, 1)
        return _accumulate_scores(
            queries, counts, block_ids, self._cell_maxima[cells], self._blocks
        )

    def _scores(self, queries: Vectors, block_ids: np.ndarray) -> np.ndarray:
        """Compute each query's exact scores against its corresponding block in ``block_ids``."""
        query_cells = (
            queries.terms * self._blocks + block_ids[parent_indices(queries.offsets)]
        )
        starts = self._cell_offsets[np.searchsorted(self._cells, query_cells, "left")]
        counts = (
            self._cell_offsets[np.searchsorted(self._cells, query_cells, "right")]
            - starts
        )
        postings = concat_ranges(starts, counts)
        scores = _accumulate_scores(
            queries, counts, self._slots[postings], self._weights[postings], _BLOCK_SIZE
        )
        return scores.round(_DECIMALS)


def _accumulate_scores(
    queries: Vectors,
    counts: np.ndarray,
    columns: np.ndarray,
    weights: np.ndarray,
    width: int,
) -> np.ndarray:
    """Sum weight products into a score matrix with one row per query.

    ``counts`` gives the number of entries in ``columns`` and ``weights`` for each query term.
    """
    num_queries = len(queries.offsets) - 1
    flat_indices = np.repeat(parent_indices(queries.offsets), counts) * width + columns
    products = np.repeat(queries.weights, counts) * weights
    return np.bincount(flat_indices, products, num_queries * width).reshape(
        num_queries, width
    )
