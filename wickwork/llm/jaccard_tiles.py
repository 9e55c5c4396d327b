"""Final candidate filtering and verification for the Jaccard join, within one tile of sets.

Subsets of a tile are represented as bitsets: Python integers with one bit per set.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa

from wickwork.llm.words import mix64

# Each seed defines a pseudo-random shingle ordering, used in addition to the frequency ordering.
ORDER_SEEDS = (1, 2)

LINK_SCHEMA = "doc_id long, other_id long, jaccard double, root long"
_LINK_ARROW_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "other_id": pa.int64(),
        "jaccard": pa.float64(),
        "root": pa.int64(),
    }
)


def prefix_length(sizes: np.ndarray, least: Fraction) -> np.ndarray:
    """Return the prefix lengths guaranteed to overlap any set with similarity >= `least`."""
    return sizes + (-sizes * least.numerator // least.denominator) + 1


def find_candidates(sets: list[np.ndarray], prefix_lengths: list[int]) -> list[int]:
    """For each set, return a bitset of the sets that share a prefix shingle under every ordering.

    Each set's shingles must be sorted by ascending frequency.
    """
    candidates = _find_sets_sharing_keys(
        [shingles[:length].tolist() for shingles, length in zip(sets, prefix_lengths)]
    )
    for seed in ORDER_SEEDS:
        rehashed = (
            np.sort(mix64(shingles.view(np.uint64) + np.uint64(seed)))
            for shingles in sets
        )
        matches = _find_sets_sharing_keys(
            [
                hashes[:length].tolist()
                for hashes, length in zip(rehashed, prefix_lengths)
            ]
        )
        candidates = [acc & mask for acc, mask in zip(candidates, matches)]
    return candidates


def find_tile_links(tile: pa.Table, least: Fraction, all_links: bool) -> pa.Table:
    """Return a spanning forest of a tile's links, each with its tree's `root`, or all links.

    If the tile spans two chunks, only cross-chunk pairs are compared.
    """
    tile = tile.sort_by("doc_id").combine_chunks()
    ids = tile["doc_id"].to_pylist()
    sizes = tile["n_shingles"].to_numpy()
    shingle_lists = tile["shared"].chunk(0)
    shingles = shingle_lists.flatten().to_numpy()
    split_points = shingle_lists.offsets.to_numpy()[1:-1]
    candidates = find_candidates(
        np.split(shingles, split_points), tile["prefix"].to_pylist()
    )
    if tile["low"][0] != tile["high"][0]:
        same_chunk = _find_sets_sharing_keys(
            [[chunk] for chunk in tile["chunk"].to_pylist()]
        )
        candidates = [
            mask & ~chunk_mask for mask, chunk_mask in zip(candidates, same_chunk)
        ]
    counter = _IntersectionCounter(shingles, split_points)

    def find_neighbors(probe: int, search_mask: int) -> Iterable[tuple[int, float]]:
        if not candidates[probe] & search_mask:
            return ()
        others = _bitset_to_indices(candidates[probe] & search_mask)
        intersections = counter.between(probe, others)
        unions = sizes[probe] + sizes[others] - intersections
        is_similar = intersections * least.denominator >= unions * least.numerator
        return zip(
            others[is_similar].tolist(), intersections[is_similar] / unions[is_similar]
        )

    if all_links:
        pairs = (
            (probe, *match)
            for probe in range(len(ids))
            for match in find_neighbors(probe, 2**probe - 1)
        )
        links = ((probe, other, jaccard, other) for probe, other, jaccard in pairs)
    else:
        links = _build_spanning_forest(tile["component"].to_pylist(), find_neighbors)
    rows = [
        (ids[node], ids[other], jaccard, ids[root])
        for node, other, jaccard, root in links
    ]
    return pa.Table.from_struct_array(pa.array(rows, _LINK_ARROW_TYPE))


def _build_spanning_forest(
    components: list[int], find_neighbors: Callable
) -> Iterator[tuple[int, int, float, int]]:
    """Yield the edges of a spanning forest, verifying only pairs that are not yet connected."""
    component_masks = _find_sets_sharing_keys([[component] for component in components])
    unvisited = 2 ** len(components) - 1
    for root in range(len(components)):
        frontier = component_masks[root] & unvisited
        unvisited &= ~frontier
        while frontier:
            current = (frontier & -frontier).bit_length() - 1
            frontier ^= 1 << current
            for neighbor, jaccard in find_neighbors(current, unvisited):
                if component_masks[neighbor] & unvisited:
                    yield neighbor, current, jaccard, root
                    frontier |= component_masks[neighbor]
                    unvisited &= ~component_masks[neighbor]


class _IntersectionCounter:
    """Computes exact intersection sizes between one set and many others."""

    def __init__(self, shingles: np.ndarray, split_points: np.ndarray):
        unique_shingles, codes = np.unique(shingles, return_inverse=True)
        self._sets = np.split(codes, split_points)
        self._lengths = np.diff(split_points, prepend=0, append=len(codes))
        self._marks = np.zeros(len(unique_shingles), np.int32)

    def between(self, probe: int, others: np.ndarray) -> np.ndarray:
        self._marks[self._sets[probe]] = 1
        hits = self._marks[np.concatenate([self._sets[other] for other in others])]
        self._marks[self._sets[probe]] = 0
        return np.add.reduceat(
            hits, np.cumsum(self._lengths[others]) - self._lengths[others]
        )


def _find_sets_sharing_keys(keys_per_set: list[Iterable[int]]) -> list[int]:
    """For each set, return a bitset of the sets that contain any of its keys."""
    inverted_index = defaultdict(int)
    for set_idx, keys in enumerate(keys_per_set):
        for key in keys:
            inverted_index[key] |= 1 << set_idx
    return [reduce(or_, map(inverted_index.get, keys), 0) for keys in keys_per_set]


def _bitset_to_indices(bitset: int) -> np.ndarray:
    packed = np.frombuffer(
        bitset.to_bytes(bitset.bit_length() // 8 + 1, "little"), np.uint8
    )
    return np.flatnonzero(np.unpackbits(packed, bitorder="little"))
