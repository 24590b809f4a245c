"""Task-local hierarchical index over fingerprints that Spark has sorted by Gray rank.

Adjacent fingerprints in Gray order share many bits. Each node stores the bits common to its subtree
that are not already fixed by an ancestor. A search accumulates Hamming distance as it descends and
prunes a subtree once the threshold is exceeded (Tang et al., "Efficient Processing of
Hamming-Distance-Based Similarity-Search Queries Over MapReduce", 2015).
"""

from typing import NamedTuple

import numpy as np

from txnlab.llm.texts import concat_ranges

_FAN_OUT = 4

# Approximate number of (fingerprint, node) pairs a search holds in memory per level.
_VISITS_AT_ONCE = 2**16


class IndexLevel(NamedTuple):
    """The nodes at one level of the index. Leaf nodes are individual fingerprints."""

    mask: np.ndarray  # Bits fixed by this node but not by its ancestors.
    pattern: np.ndarray  # Values of the masked bits.
    first: np.ndarray  # Index of the first fingerprint in the node's subtree.
    children: np.ndarray  # Offsets into the level below.


def build_index(fingerprints: np.ndarray, cell_sizes: np.ndarray) -> list[IndexLevel]:
    """Build one tree per cell of consecutive fingerprints and return the levels, leaves first."""
    levels = []
    and_bits, or_bits = fingerprints, fingerprints
    first = np.arange(len(fingerprints))
    children = np.empty(0, np.int64)
    while cell_sizes.max() > 1:
        starts = np.flatnonzero(
            concat_ranges(np.zeros_like(cell_sizes), cell_sizes) % _FAN_OUT == 0
        )
        offsets = np.append(starts, len(and_bits))
        parent_and = np.bitwise_and.reduceat(and_bits, starts)
        parent_or = np.bitwise_or.reduceat(or_bits, starts)
        parent_free_bits = np.repeat(parent_and ^ parent_or, np.diff(offsets))
        levels.append(
            IndexLevel(
                ~(and_bits ^ or_bits) & parent_free_bits, and_bits, first, children
            )
        )
        and_bits = parent_and
        or_bits = parent_or
        first = first[starts]
        children = offsets
        cell_sizes = -(-cell_sizes // _FAN_OUT)
    return [*levels, IndexLevel(~(and_bits ^ or_bits), and_bits, first, children)]


def find_linked_components(
    fingerprints: np.ndarray, cell_sizes: np.ndarray, max_distance: int
) -> np.ndarray:
    """Label each fingerprint with the lowest index in its connected component within its cell.

    Each fingerprint is queried against those before it. Subtrees already entirely in its component
    are skipped, which avoids pairwise comparisons in large clusters of near-duplicates.
    """
    levels = build_index(fingerprints, cell_sizes)
    indices = np.arange(len(fingerprints))
    components = _get_node_components(levels, indices)
    roots = np.repeat(np.arange(len(cell_sizes)), cell_sizes)
    stack = [(len(levels) - 1, indices, roots, np.zeros(len(indices), np.uint8))]
    while stack:
        height, queries, nodes, distances = stack.pop()
        level = levels[height]
        diff_bits = (fingerprints[queries] ^ level.pattern[nodes]) & level.mask[nodes]
        distances = distances + np.bitwise_count(diff_bits)
        is_candidate = (
            (distances <= max_distance)
            & (level.first[nodes] < queries)
            & (components[height][nodes] != components[0][queries])
        )
        queries, nodes, distances = (
            queries[is_candidate],
            nodes[is_candidate],
            distances[is_candidate],
        )
        if height > 0:
            n_children = level.children[nodes + 1] - level.children[nodes]
            nodes = concat_ranges(level.children[nodes], n_children)
            queries, distances = np.repeat(queries, n_children), np.repeat(
                distances, n_children
            )
            # Interleave batches so each query finds its component before visiting most nodes.
            n_batches = -(-len(nodes) // _VISITS_AT_ONCE)
            batches = (slice(i, None, n_batches) for i in range(n_batches))
            stack += [
                (height - 1, queries[batch], nodes[batch], distances[batch])
                for batch in batches
            ]
        elif len(nodes):
            components = _get_node_components(
                levels, _merge_components(components[0], queries, nodes)
            )
    return components[0]


def _get_node_components(
    levels: list[IndexLevel], leaf_components: np.ndarray
) -> list[np.ndarray]:
    """Return each node's component by level, or -1 if its subtree spans multiple components."""
    components = [leaf_components]
    for level in levels[1:]:
        min_labels = np.minimum.reduceat(components[-1], level.children[:-1])
        max_labels = np.maximum.reduceat(components[-1], level.children[:-1])
        components.append(np.where(min_labels == max_labels, min_labels, -1))
    return components


def _merge_components(
    components: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge components along the ``src``-``dst`` edges, labelling each by its lowest index."""
    components = components.copy()
    while (unmerged := components[src] != components[dst]).any():
        src = components[src[unmerged]]
        dst = components[dst[unmerged]]
        np.minimum.at(components, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := components[components], components):
            components = compressed
    return components
