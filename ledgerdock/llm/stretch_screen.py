"""Hash prefilter for stretches (token n-grams) that may occur in several partitions of a host.

Most stretches occur on only one page, and their full hashes would be larger than the pages
themselves. Adjacent stretches usually share an anchor (minimizer), so each partition first shuffles
just three bytes per anchor. Equal stretches have equal anchors, so there are no false negatives. A
false positive only causes a few extra stretches to be counted.
"""

from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

ANCHORS_DDL = "host string, part long, bucket long, anchors binary"

_HASH_BYTES = 3
_HASH_BITS = 8 * _HASH_BYTES


def anchor_keys(anchors: np.ndarray, num_buckets: int) -> np.ndarray:
    """Encode each anchor as a key: its bucket in the high bits, a truncated hash in the low bits."""
    return ((anchors >> 32) % num_buckets) << _HASH_BITS | anchors & (
        (1 << _HASH_BITS) - 1
    )


def pack_anchor_keys(host: str, part: int, keys: np.ndarray) -> pa.Table:
    """Deduplicate a partition's keys and serialize them into one row per bucket."""
    keys = np.sort(pd.unique(keys))
    bucket_ids, starts = np.unique(keys >> _HASH_BITS, return_index=True)
    keys_by_bucket = zip(bucket_ids.tolist(), np.split(keys, starts[1:]))
    return _pack_rows(
        (host, part, bucket, bucket_keys) for bucket, bucket_keys in keys_by_bucket
    )


def shared_anchors(bucket: pa.Table) -> pa.Table:
    """Return each partition's keys that also occur in another partition."""
    keys = unpack_anchor_keys(bucket)
    shared_indices = np.flatnonzero(pd.Index(keys).duplicated(keep=False))
    keys_by_row = np.split(
        keys[shared_indices],
        np.searchsorted(shared_indices, np.cumsum(_key_counts(bucket))),
    )
    row_ids = zip(*(bucket[name].to_pylist() for name in ("host", "part", "bucket")))
    return _pack_rows(
        (*row_id, shared_keys)
        for row_id, shared_keys in zip(row_ids, keys_by_row)
        if len(shared_keys)
    )


def unpack_anchor_keys(table: pa.Table) -> np.ndarray:
    """Deserialize the keys of all rows into a flat array."""
    hash_bytes = np.frombuffer(b"".join(table["anchors"].to_pylist()), np.uint8)
    hashes = hash_bytes.reshape(-1, _HASH_BYTES) @ 256 ** np.arange(_HASH_BYTES)
    return (
        np.repeat(table["bucket"].to_numpy(), _key_counts(table)) << _HASH_BITS | hashes
    )


def _key_counts(table: pa.Table) -> np.ndarray:
    return pc.binary_length(table["anchors"]).to_numpy() // _HASH_BYTES


def _pack_rows(rows: Iterable[tuple[str, int, int, np.ndarray]]) -> pa.Table:
    packed = [
        (
            *row_id,
            keys.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :_HASH_BYTES].tobytes(),
        )
        for *row_id, keys in rows
    ]
    fields = {
        "host": pa.string(),
        "part": pa.int64(),
        "bucket": pa.int64(),
        "anchors": pa.binary(),
    }
    return pa.Table.from_struct_array(pa.array(packed, pa.struct(fields)))
