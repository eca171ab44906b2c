"""Exact top-k cosine similarity search using a block-max inverted index (Ding and Suel, 2011)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from rowhouse.llm.batches import concat_ranges

BLOCK_SIZE = 64

# Floating-point sums depend on summation order, so similarities are rounded before comparison.
_DECIMALS = 9

# An L2-normalized sparse vector: distinct term IDs and their positive weights.
SparseVector = tuple[np.ndarray, np.ndarray]


class BlockMaxIndex:
    """Inverted index that stores each term's maximum weight per block of examples.

    The maxima give an upper bound on the score of any example in a block. Blocks are scored in
    descending order of that bound, until no remaining block can improve the top-k results.
    Examples are sorted by their highest-weighted term and its weight to keep the bounds tight.
    """

    def __init__(self, examples: Sequence[SparseVector], n_terms: int) -> None:
        order = sorted(
            range(len(examples)), key=lambda i: _top_term_sort_key(*examples[i])
        )
        self._examples = np.array(order, np.int64)
        ordered = [examples[i] for i in self._examples]
        terms = np.concatenate(
            [np.empty(0, np.int64), *(terms for terms, _ in ordered)]
        )
        weights = np.concatenate([np.empty(0), *(weights for _, weights in ordered)])
        positions = np.repeat(
            np.arange(len(ordered)), [len(terms) for terms, _ in ordered]
        )

        term_order = np.argsort(terms, kind="stable")
        blocks, self._slots = np.divmod(positions[term_order], BLOCK_SIZE)
        terms, self._weights = terms[term_order], weights[term_order]
        self._earliest = np.minimum.reduceat(
            self._examples, np.arange(0, len(order), BLOCK_SIZE)
        )
        self._n_blocks = len(self._earliest)

        # A segment holds the postings of one term within one block.
        self._starts = np.flatnonzero(
            np.diff(terms * self._n_blocks + blocks, prepend=-1)
        )
        self._sizes = np.diff(self._starts, append=len(terms))
        self._blocks = blocks[self._starts]
        self._maxima = np.maximum.reduceat(self._weights, self._starts)
        self._first_segments = np.searchsorted(
            terms[self._starts], np.arange(n_terms + 1)
        )

    def nearest(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and similarities of the top ``k`` examples sharing a term with the query.

        Ties are broken by the lowest example ID.
        """
        terms, weights = query
        top_ids = np.empty(0, np.int64)
        similarities = np.empty(0)
        if not len(terms):
            return top_ids, similarities
        n_segments = self._first_segments[terms + 1] - self._first_segments[terms]
        segments = concat_ranges(self._first_segments[terms], n_segments)
        query_weights = np.repeat(weights, n_segments)
        bounds = np.bincount(
            self._blocks[segments], query_weights * self._maxima[segments]
        )
        bounds = (bounds * (1 + 1e-12)).round(_DECIMALS)
        pending = np.argsort(-bounds, kind="stable")[: np.count_nonzero(bounds)]

        batch_size = 4
        while len(pending):
            blocks = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            example_ids, scores = self._score(blocks, segments, query_weights)
            top_ids = np.append(top_ids, example_ids)
            similarities = np.append(similarities, scores)
            top_k = np.lexsort((top_ids, -similarities))[:k]
            top_ids = top_ids[top_k]
            similarities = similarities[top_k]
            if len(top_ids) == k:
                margin = bounds[pending] - similarities[-1]
                pending = pending[
                    (margin > 0)
                    | (margin == 0) & (self._earliest[pending] < top_ids[-1])
                ]
        return top_ids, similarities

    def _score(
        self, blocks: np.ndarray, segments: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute exact similarities within ``blocks`` from the query's segments and weights."""
        rows = np.full(self._n_blocks, -1)
        rows[blocks] = np.arange(len(blocks))
        rows = rows[self._blocks[segments]]
        segments = segments[rows >= 0]
        query_weights = query_weights[rows >= 0]
        rows = rows[rows >= 0]
        sizes = self._sizes[segments]
        postings = concat_ranges(self._starts[segments], sizes)
        score_indices = np.repeat(rows * BLOCK_SIZE, sizes) + self._slots[postings]
        scores = np.bincount(
            score_indices, np.repeat(query_weights, sizes) * self._weights[postings]
        )
        matched = np.flatnonzero(scores)
        positions = blocks[matched // BLOCK_SIZE] * BLOCK_SIZE + matched % BLOCK_SIZE
        return self._examples[positions], scores[matched].round(_DECIMALS)


def _top_term_sort_key(terms: np.ndarray, weights: np.ndarray) -> tuple:
    return (terms[weights.argmax()], -weights.max()) if len(terms) else ()
