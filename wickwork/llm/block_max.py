"""Exact top-k search by dot product in a block-max inverted index (Ding and Suel, 2011)."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np

Vector = Mapping[int, float]


class BlockMaxIndex:
    """Inverted index of sparse vectors with positive weights, with postings split into row blocks.

    A block's maximum term weights give an upper bound on its scores. A search visits blocks in
    descending order of that bound and stops at the first that cannot reach the top k. Pruning is
    most effective when similar vectors are adjacent in the input.
    """

    def __init__(self, vectors: Sequence[Vector], block_size: int = 128):
        self._block_size = block_size
        self._blocks = [
            _build_postings(vectors[start : start + block_size])
            for start in range(0, len(vectors), block_size)
        ]
        self._maxima = _build_postings(
            [
                {term: weights.max() for term, (_, weights) in block.items()}
                for block in self._blocks
            ]
        )

    def nearest(self, query: Vector, count: int) -> list[tuple[int, float]]:
        """Return the top `count` (row, score) pairs scoring > 0, best first; lower rows win ties."""
        upper_bounds = _scores(query, self._maxima, len(self._blocks))
        top_k, threshold = [], np.finfo(float).tiny
        for block_id in np.argsort(-upper_bounds).tolist():
            if upper_bounds[block_id] < threshold:
                break
            scores = _scores(query, self._blocks[block_id], self._block_size)
            rows = np.flatnonzero(scores >= threshold)
            candidates = zip(
                (-scores[rows]).tolist(), (rows + block_id * self._block_size).tolist()
            )
            top_k = sorted([*top_k, *candidates])[:count]
            if len(top_k) == count:
                threshold = -top_k[-1][0]
        return [(row, -neg_score) for neg_score, row in top_k]


def _build_postings(
    vectors: Sequence[Vector],
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Build each term's postings list as parallel arrays of row indices and weights."""
    postings = defaultdict(list)
    for row, vector in enumerate(vectors):
        for term, weight in vector.items():
            postings[term].append((row, weight))
    return {term: tuple(map(np.array, zip(*pairs))) for term, pairs in postings.items()}


def _scores(query: Vector, postings: Mapping[int, tuple], size: int) -> np.ndarray:
    scores = np.zeros(size)
    for term, query_weight in query.items():
        if term in postings:
            rows, weights = postings[term]
            scores[rows] += query_weight * weights
    return scores
