"""Task-local hierarchical index for Hamming distance search over Gray-ordered fingerprints.

Fingerprints that are adjacent in Gray code order share many bits. Contiguous ranges form the nodes
of a tree, and each node stores a masked pattern of the bits common to its members but not to all of
its parent's. A search accumulates the Hamming distance to these patterns as it descends, and prunes
a subtree once the distance exceeds the threshold (Tang et al., "Efficient processing of
Hamming-distance-based similarity-search queries over MapReduce", EDBT 2015).
"""

import numpy as np

_FANOUT = 4
_VISITS_AT_ONCE = 1 << 16


def find_bucket_components(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    """Label each entry with the lowest index in its connected component within its bucket.

    Entries must be sorted by bucket and Gray rank. Components are merged as edges are found, and
    nodes already in the query's component are skipped, which avoids enumerating all pairs in a
    dense cluster.
    """
    levels = _build_tree_levels(fingerprints)
    indices = np.arange(len(fingerprints))
    bucket_ends = _run_ends(buckets)
    matches_next = (
        np.bitwise_count(fingerprints[:-1] ^ fingerprints[1:]) <= max_distance
    )
    adjacent_matches = np.flatnonzero(matches_next & (buckets[:-1] == buckets[1:]))
    labels = _merge_components(indices, adjacent_matches, adjacent_matches + 1)
    label_run_ends = _run_ends(labels)

    zeros = np.zeros_like(indices)
    stack = [(len(levels) - 1, indices, zeros, zeros)]
    while stack:
        height, queries, nodes, distances = stack.pop()
        patterns, masks = levels[height]
        differing_bits = (fingerprints[queries] ^ patterns[nodes]) & masks[nodes]
        distances = distances + np.bitwise_count(differing_bits)
        starts = np.maximum(nodes * _FANOUT**height, queries + 1)
        ends = np.minimum((nodes + 1) * _FANOUT**height, bucket_ends[queries])
        active = np.flatnonzero((distances <= max_distance) & (starts < ends))
        starts, ends = starts[active], ends[active]
        active = active[
            (labels[starts] != labels[queries[active]])
            | (label_run_ends[starts] < ends)
        ]
        if height:
            for offset in range(0, len(active), _VISITS_AT_ONCE // _FANOUT):
                parents = active[offset : offset + _VISITS_AT_ONCE // _FANOUT].repeat(
                    _FANOUT
                )
                children = nodes[parents] * _FANOUT + np.arange(len(parents)) % _FANOUT
                stack.append(
                    (height - 1, queries[parents], children, distances[parents])
                )
        elif len(active):
            labels = _merge_components(labels, queries[active], nodes[active])
            label_run_ends = _run_ends(labels)
    return labels


def _build_tree_levels(fingerprints: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build the node patterns and masks for each tree level, from the leaves to the root."""
    levels = []
    and_bits = or_bits = fingerprints
    while len(and_bits) > 1:
        and_bits, or_bits = (
            np.pad(bits, (0, -len(bits) % _FANOUT), "edge")
            for bits in (and_bits, or_bits)
        )
        parent_and = np.bitwise_and.reduce(and_bits.reshape(-1, _FANOUT), axis=1)
        parent_or = np.bitwise_or.reduce(or_bits.reshape(-1, _FANOUT), axis=1)
        levels.append(
            (and_bits, ~(and_bits ^ or_bits) & (parent_and ^ parent_or).repeat(_FANOUT))
        )
        and_bits, or_bits = parent_and, parent_or
    return [*levels, (and_bits, ~(and_bits ^ or_bits))]


def _run_ends(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the exclusive end index of its run of equal values."""
    ends = np.append(np.flatnonzero(values[:-1] != values[1:]) + 1, len(values))
    return ends.repeat(np.diff(ends, prepend=0))


def _merge_components(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge components connected by ``(src, dst)`` edges, labeling each with its lowest index."""
    labels = labels.copy()
    while (labels[src] != labels[dst]).any():
        src_labels, dst_labels = labels[src], labels[dst]
        np.minimum.at(
            labels,
            np.maximum(src_labels, dst_labels),
            np.minimum(src_labels, dst_labels),
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
