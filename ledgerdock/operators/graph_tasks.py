"""Vectorized label propagation over one bounded partition of edges, using integer node IDs."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Labels are packed into an int64 with distance in the high bits and origin in the low bits, so
# the minimum value is the shortest distance, with ties broken by origin.
_HOP_INCREMENT = 1 << 32
_UNREACHED = np.iinfo(np.int64).max


def local_shortcuts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the nodes whose (distance, origin) label improves within this partition.

    Input batches have the columns ``src``, ``src_label``, ``dst`` and ``dst_label``.
    """
    if not (batches := list(batches)):
        return
    edges = pa.concat_batches(batches)
    endpoints = pa.concat_arrays([edges["src"], edges["dst"]]).dictionary_encode()
    labels = pa.concat_arrays([edges["src_label"], edges["dst_label"]])
    distances, origins = labels.drop_null().flatten()
    origin_names = origins.unique().sort()
    old_labels = np.full(len(endpoints.dictionary), _UNREACHED)
    old_labels[endpoints.indices.filter(labels.is_valid()).to_numpy()] = (
        distances.to_numpy() * _HOP_INCREMENT
        + pc.index_in(origins, origin_names).to_numpy()
    )
    src_ids = endpoints.indices.to_numpy()
    new_labels = _propagate_labels(old_labels, src_ids, np.roll(src_ids, len(edges)))
    improved_ids = np.flatnonzero(new_labels < old_labels)
    improved_labels = pa.StructArray.from_arrays(
        [
            new_labels[improved_ids] // _HOP_INCREMENT,
            origin_names.take(new_labels[improved_ids] % _HOP_INCREMENT),
        ],
        ["distance", "origin"],
    )
    yield pa.record_batch(
        {"node": endpoints.dictionary.take(improved_ids), "label": improved_labels}
    )


def _propagate_labels(
    labels: np.ndarray, src_ids: np.ndarray, dst_ids: np.ndarray
) -> np.ndarray:
    """Relax edges one frontier at a time until the labels converge."""
    labels = labels.copy()
    dst_ids = dst_ids[np.argsort(src_ids)]
    degrees = np.bincount(src_ids, minlength=len(labels))
    end_offsets = np.cumsum(degrees)
    frontier = np.flatnonzero(labels < _UNREACHED)
    while len(frontier):
        fanout = degrees[frontier]
        offsets = np.repeat(end_offsets[frontier] - np.cumsum(fanout), fanout)
        edge_indices = offsets + np.arange(len(offsets))
        targets = dst_ids[edge_indices]
        candidates = np.repeat(labels[frontier] + _HOP_INCREMENT, fanout)
        frontier = np.unique(targets[candidates < labels[targets]])
        np.minimum.at(labels, targets, candidates)
    return labels
