"""Exact nearest-neighbour search over sparse unit vectors using a block-max inverted index (Ding and Suel, 2011).

Vectors are partitioned into blocks, and each term's postings are stored per block with their maximum weight.
These maxima give an upper bound on the cosine similarity between a query and any vector in a block. Blocks are
scored in descending order of upper bound, and the search stops when no remaining block can change the top k.
"""

import numpy as np

from tierwatch.llm.ragged import Ragged, concat_ranges

# Cosine similarities are rounded to this many decimals so that ties do not depend on summation order.
_DECIMALS = 9


class BlockMaxIndex:
    """An inverted index over sparse vectors, given as term ids and a parallel array of positive weights.

    Pruning is most effective when similar vectors are adjacent.
    """

    def __init__(
        self,
        terms: Ragged,
        weights: np.ndarray,
        vocabulary_size: int,
        block_size: int = 32,
    ):
        order = np.argsort(terms.values, kind="stable")
        self._blocks = len(terms) // block_size + 1
        self._vectors = terms.owners[order]
        self._weights = weights[order]
        run_keys, self._run_starts, self._run_lengths = np.unique(
            terms.values[order].astype(np.int64) * self._blocks
            + self._vectors // block_size,
            return_index=True,
            return_counts=True,
        )
        self._run_blocks = run_keys % self._blocks
        self._run_maxima = np.maximum.reduceat(self._weights, self._run_starts)
        self._first_run = np.searchsorted(
            run_keys, np.arange(vocabulary_size + 1) * self._blocks
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and cosine similarities of the ``k`` nearest vectors that share a term with the query.

        Results are sorted by descending similarity, with ties broken by lowest index.
        """
        runs_per_term = self._first_run[terms + 1] - self._first_run[terms]
        runs = concat_ranges(self._first_run[terms], runs_per_term)
        query_weights = np.repeat(weights, runs_per_term)
        blocks = self._run_blocks[runs]
        upper_bounds = np.bincount(
            blocks, query_weights * self._run_maxima[runs], self._blocks
        )
        pending_blocks = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        neighbours = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 4
        while pending_blocks.size:
            in_batch = np.zeros(self._blocks, bool)
            in_batch[pending_blocks[:batch_size]] = True
            vector_ids, batch_scores = self._read(
                runs[in_batch[blocks]], query_weights[in_batch[blocks]]
            )
            neighbours = np.append(neighbours, vector_ids)
            scores = np.append(scores, batch_scores)
            top_k = np.lexsort((neighbours, -scores))[:k]
            neighbours = neighbours[top_k]
            scores = scores[top_k]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = batch_size * 4
            if len(neighbours) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1] - 10.0**-_DECIMALS
                ]
        return neighbours, scores

    def _read(
        self, runs: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = self._run_lengths[runs]
        postings = concat_ranges(self._run_starts[runs], lengths)
        vector_ids, inverse = np.unique(self._vectors[postings], return_inverse=True)
        return vector_ids, np.bincount(
            inverse, self._weights[postings] * np.repeat(query_weights, lengths)
        ).round(_DECIMALS)
