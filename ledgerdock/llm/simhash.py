"""Near-duplicate detection using 64-bit SimHash and a hierarchical index in Gray code order.

Only distinct fingerprints are searched, so exact duplicates add no search cost. No match is missed.

1. Fingerprints within the Hamming distance threshold agree on some combination of bit blocks. Each
   combination defines a bucket in which the fingerprint is indexed.
2. Entries are range-partitioned by bucket and Gray rank into segments of bounded size. A skewed
   bucket spans several segments, and the bits common to its entries in each one form the top-level
   nodes of its index. An entry probes another segment only if it is within the threshold on those
   bits.
3. Each task builds and searches the lower index levels, emitting at most one edge per entry.
4. The connected components of these edges are the near-duplicate groups.
"""

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from ledgerdock.llm.columns import document_key, long_array
from ledgerdock.llm.gray_index import find_bucket_components
from ledgerdock.operators.graph import connected_components
from ledgerdock.operators.skew import broadcast_if_small, skew_aware_join
from ledgerdock.runtime.session import get_shuffle_partitions
from ledgerdock.runtime.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEGMENT_ENTRIES = 1 << 18

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_USUAL_BUCKET_ENTRIES = 2048
_MAX_AGREEING_BLOCKS = 3


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of the full text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, so ties produce 0.
    Words are split on ASCII whitespace, and only A to Z are lowercased. Text shorter than a shingle
    is treated as a single shingle. Null or blank text has fingerprint zero.
    """

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(t.as_py() or b"", shingle_words) for t in texts],
            pa.int64(),
        )

    return fingerprints(text.cast("binary"))


def near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    ``component_id`` is the lowest ``doc_id`` reachable through edges with a Hamming distance of at
    most ``max_distance``, and is null only if all those ids are null. Null and empty texts are
    matched like any other. Other columns are ignored, and empty input produces an empty result.
    """
    fingerprints_df = _materialize_fingerprints(docs_df, shingle_words)
    return skew_aware_join(
        fingerprints_df,
        _select_representatives(fingerprints_df, max_distance),
        "fingerprint",
    ).select(
        "document.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def remove_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` (nulls last) in each group, preserving all columns.

    Ties are broken by a content hash, and exact duplicates are reduced to one row.
    """
    fingerprints_df = _materialize_fingerprints(docs_df, shingle_words)
    counts_df = fingerprints_df.groupBy("document", "fingerprint").count()
    duplicates_df = materialize(
        skew_aware_join(
            counts_df,
            _select_representatives(fingerprints_df, max_distance),
            "fingerprint",
        )
        .filter("document <> keeper OR count > 1")
        .selectExpr("document", "document = keeper AS keep_one"),
        "duplicates",
    )
    keyed_df = docs_df.select(
        document_key().alias("document"), struct("*").alias("row")
    )
    deduplicated_df = keyed_df.join(
        broadcast_if_small(duplicates_df), "document", "left_anti"
    )
    tied_keys_df = duplicates_df.filter("keep_one")
    if not tied_keys_df.isEmpty():
        window = Window.partitionBy("document").orderBy(
            xxhash64(col("row").cast("string"))
        )
        tied_rows_df = keyed_df.join(
            broadcast_if_small(tied_keys_df), "document", "left_semi"
        )
        first_rows_df = tied_rows_df.withColumn(
            "copy", row_number().over(window)
        ).filter("copy = 1")
        deduplicated_df = deduplicated_df.union(first_rows_df.drop("copy"))
    return deduplicated_df.select("row.*")


def find_hamming_edges(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segment_entries: int = SEGMENT_ENTRIES,
) -> DataFrame:
    """Return ``src``, ``dst`` edges between fingerprints at most ``max_distance`` bits apart.

    Redundant edges may be omitted, but the connected components are the same as for all matching
    pairs. ``fingerprints_df`` must be materialized and unique on ``fingerprint``.
    """
    num_fingerprints = fingerprints_df.count()
    masks = _bucket_masks(num_fingerprints, max_distance)
    min_segments = math.ceil(num_fingerprints * len(masks) / segment_entries)
    num_segments = max(
        get_shuffle_partitions(fingerprints_df.sparkSession), min_segments
    )
    fingerprint = col("fingerprint")
    bucket = xxhash64("mask", fingerprint.bitwiseAND(col("mask")))
    entries_df = materialize(
        fingerprints_df.select("fingerprint", explode(long_array(masks)).alias("mask"))
        .select(bucket.alias("bucket"), fingerprint)
        .repartitionByRange(num_segments, "bucket", _gray_rank(fingerprint))
        .withColumn("segment", spark_partition_id()),
        "gray-segments",
    )
    same_segment_df = entries_df.withColumn("other", col("segment"))
    return (
        same_segment_df.unionByName(_with_candidate_segments(entries_df, max_distance))
        .select(
            least("segment", "other").alias("low"),
            greatest("segment", "other").alias("high"),
            "bucket",
            "fingerprint",
            _gray_rank(fingerprint).alias("rank"),
        )
        .repartition(num_segments, "low", "high")
        .groupBy("low", "high")
        .applyInArrow(
            lambda table: _find_segment_edges(table, max_distance), "src long, dst long"
        )
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for hashes in _shingle_hashes(text.lower().split(), shingle_words):
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def _shingle_hashes(words: list[bytes], shingle_words: int) -> Iterator[np.ndarray]:
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED)
    )
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        yield batch


def _materialize_fingerprints(docs_df: DataFrame, shingle_words: int) -> DataFrame:
    columns = document_key().alias("document"), simhash(
        col("text"), shingle_words
    ).alias("fingerprint")
    return materialize(docs_df.select(*columns), "simhashes")


def _select_representatives(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Map each ``fingerprint`` to the lowest document key in its group, as ``keeper``."""
    sort_key = struct(col("document.doc_id").isNull().alias("unnamed"), "document")
    first_docs_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first")
    )
    distinct_df = materialize(first_docs_df, "distinct-simhashes")
    components_df = connected_components(
        find_hamming_edges(distinct_df, max_distance).distinct()
    )
    labeled_df = distinct_df.join(
        components_df.toDF("fingerprint", "leader"), "fingerprint", "left"
    )
    labeled_df = labeled_df.withColumn("leader", coalesce("leader", "fingerprint"))
    representatives_df = labeled_df.groupBy("leader").agg(
        F.min("first")["document"].alias("keeper")
    )
    return skew_aware_join(labeled_df, representatives_df, "leader").select(
        "fingerprint", "keeper"
    )


def _bucket_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any pair within ``max_distance`` matches on at least one.

    Larger inputs use more and wider masks to keep the typical bucket small.
    """
    for matching_blocks in range(1, _MAX_AGREEING_BLOCKS + 1):
        num_blocks = max_distance + matching_blocks
        if num_fingerprints <= _USUAL_BUCKET_ENTRIES << (
            64 * matching_blocks // num_blocks
        ):
            break
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(combination) for combination in combinations(block_masks, matching_blocks)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _gray_rank(code: Column) -> Column:
    """Return a bit pattern's rank in the reflected Gray code, offset to sort as a signed long."""
    rank = aggregate(
        lit([1, 2, 4, 8, 16, 32]),
        code,
        lambda bits, shift: bits.bitwiseXOR(
            call_function("shiftrightunsigned", bits, shift)
        ),
    )
    return rank.bitwiseXOR(lit(-(2**63)))


def _with_candidate_segments(entries_df: DataFrame, max_distance: int) -> DataFrame:
    """Pair entries with the ``other`` segments of their bucket, pruning by top-level index node."""
    segment_bounds_df = entries_df.groupBy("segment").agg(
        array(F.min("bucket"), F.max("bucket")).alias("ends")
    )
    split_buckets_df = (
        segment_bounds_df.select(explode(array_distinct("ends")).alias("bucket"))
        .groupBy("bucket")
        .count()
        .filter("count > 1")
    )
    # Safe to broadcast: only boundary buckets can be split, so there are fewer than segments.
    split_entries_df = entries_df.join(
        broadcast(split_buckets_df), "bucket", "left_semi"
    )
    top_nodes_df = split_entries_df.groupBy(
        "bucket", col("segment").alias("other")
    ).agg(
        expr("bit_and(fingerprint) AS pattern"),
        expr("~(bit_and(fingerprint) ^ bit_or(fingerprint)) AS mask"),
    )
    return (
        split_entries_df.join(broadcast(top_nodes_df), "bucket")
        .filter(
            f"other <> segment AND bit_count((fingerprint ^ pattern) & mask) <= {max_distance}"
        )
        .drop("pattern", "mask")
    )


def _find_segment_edges(entries: pa.Table, max_distance: int) -> pa.Table:
    entries = entries.sort_by([("bucket", "ascending"), ("rank", "ascending")])
    fingerprints = entries["fingerprint"].to_numpy()
    roots = find_bucket_components(
        entries["bucket"].to_numpy(), fingerprints.view(np.uint64), max_distance
    )
    is_non_root = roots != np.arange(len(roots))
    return pa.table(
        {"src": fingerprints[roots[is_non_root]], "dst": fingerprints[is_non_root]}
    )
