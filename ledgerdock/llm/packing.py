"""Best-fit bin packing of documents into training sequences, keeping related documents apart.

Pieces are packed in descending order of length. Open bins are sorted by remaining capacity, and
each tracks its sources and duplicate clusters in two bitmaps. The search starts at the fullest bin
that fits the piece and scans forward until neither bitmap has the piece's bit set.

Pieces are hash-partitioned into pools, which are packed in parallel. This spreads a hot source or
cluster evenly and gives every pool the same length distribution as the corpus.
"""

import math
from bisect import bisect_left, insort
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    format_string,
    greatest,
    least,
    lit,
    pmod,
    raise_error,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledgerdock.operators.skew import skew_aware_join, replicate_rows
from ledgerdock.runtime.session import get_shuffle_partitions
from ledgerdock.runtime.workspace import materialize

PIECES_PER_POOL = 2000

_POOL_BITS = 24
_PACKING_ORDER = [
    ("n_tokens", "descending"),
    *(
        (name, "ascending")
        for name in ("doc_id", "copy_no", "doc_offset", "source", "cluster")
    ),
]


def pack_best_fit(
    docs_df: DataFrame, capacity: int = 2048, pieces_per_pool: int = PIECES_PER_POOL
) -> DataFrame:
    """Assign documents, given as ``doc_id``, ``n_tokens``, ``source`` and ``cluster``, to bins.

    Returns one row per piece, with those four columns plus ``copy_no``, ``doc_offset``, ``bin_id``
    and ``bin_offset``. No bin exceeds ``capacity`` or contains two pieces from the same source or
    cluster. Bin ids are unique but not consecutive.

    Only documents longer than ``capacity`` are split, into full-size pieces and a remainder. A null
    source or cluster never conflicts. A null, zero or negative length produces one empty piece.
    Ties are broken by lowest id and oldest bin. Duplicate rows are packed separately and identified
    by ``copy_no``. Other columns are ignored, and empty input produces an empty result.
    """
    if capacity < 1:
        raise ValueError("A bin must hold at least one token.")
    spark = docs_df.sparkSession
    pieces_df = materialize(_split_documents(docs_df, capacity), "pieces")
    num_pools = max(1, math.ceil(pieces_df.count() / pieces_per_pool))
    output_schema = pieces_df.selectExpr(
        "*", "0L AS bin_id", "0L AS bin_offset"
    ).schema.toNullable()
    return (
        pieces_df.withColumn("pool", pmod(xxhash64(*pieces_df.columns), lit(num_pools)))
        .repartition(get_shuffle_partitions(spark), "pool")
        .groupBy("pool")
        .applyInArrow(lambda pool: _pack_pool(pool, capacity), output_schema)
    )


def fill_bins(assignments_df: DataFrame, docs_df: DataFrame) -> DataFrame:
    """Build one sequence per ``bin_id``, with its ``input_ids``, ``doc_ids`` and ``doc_ends``.

    ``assignments_df`` is the output of ``pack_best_fit``, and ``docs_df`` has each document's
    ``doc_id``, ``cluster`` and token ``ids``. ``doc_ends`` holds the exclusive end offset of each
    piece, which a trainer uses to build its attention mask. Sequences are not padded.

    Documents are deduplicated and joined on id and cluster, using null-safe equality. Null or
    empty ``ids`` produce an empty piece, and a piece with missing tokens fails the job. Other
    columns are ignored, and empty input produces an empty result.
    """
    join_key = struct("doc_id", "cluster").alias("document")
    tokens_df = docs_df.select(join_key, "ids").dropDuplicates(["document"])
    pieces_df = assignments_df.select(
        join_key, "doc_id", "n_tokens", "doc_offset", "bin_id", "bin_offset"
    )
    ids = expr("slice(coalesce(ids, array()), int(doc_offset) + 1, int(n_tokens))")
    validated_ids = when(size(ids) == col("n_tokens"), ids).otherwise(
        raise_error(
            format_string("Document %s has fewer ids than were packed.", "doc_id")
        )
    )
    piece = struct("bin_offset", "n_tokens", "doc_id", validated_ids.alias("ids"))
    return (
        skew_aware_join(pieces_df, tokens_df, "document", "left")
        .select("bin_id", piece.alias("piece"))
        .groupBy("bin_id")
        .agg(sort_array(collect_list("piece")).alias("pieces"))
        .selectExpr(
            "bin_id",
            "flatten(pieces.ids) AS input_ids",
            "pieces.doc_id AS doc_ids",
            "transform(pieces, piece -> piece.bin_offset + piece.n_tokens) AS doc_ends",
        )
    )


def _split_documents(docs_df: DataFrame, capacity: int) -> DataFrame:
    length = greatest(col("n_tokens").cast("long"), lit(0)).alias("length")
    lengths_df = docs_df.select("doc_id", length, "source", "cluster")
    copies_df = replicate_rows(
        lengths_df.groupBy(lengths_df.columns).count(), col("count")
    )
    starts = sequence(lit(0), greatest(col("length") - 1, lit(0)), lit(capacity))
    return copies_df.withColumn("doc_offset", explode(starts)).select(
        "doc_id",
        least(col("length") - col("doc_offset"), lit(capacity)).alias("n_tokens"),
        "source",
        "cluster",
        "copy_no",
        "doc_offset",
    )


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    pool = pool.sort_by(_PACKING_ORDER)
    source_masks = _conflict_masks(pool["source"].to_pylist())
    cluster_masks = _conflict_masks(pool["cluster"].to_pylist())
    bin_indices, offsets = _best_fit(
        pool["n_tokens"].to_pylist(), source_masks, cluster_masks, capacity
    )
    base_bin_id = pool["pool"][0].as_py() << _POOL_BITS
    return (
        pool.drop_columns("pool")
        .append_column(
            "bin_id",
            pa.array(
                [base_bin_id + bin_index for bin_index in bin_indices], pa.int64()
            ),
        )
        .append_column("bin_offset", pa.array(offsets, pa.int64()))
    )


def _conflict_masks(values: list) -> list[int]:
    """Assign a bit to each repeated value. Unique and null values cannot conflict and map to 0."""
    duplicates = [
        value
        for value, count in Counter(values).items()
        if count > 1 and value is not None
    ]
    mask_by_value = {value: 1 << bit for bit, value in enumerate(duplicates)}
    return [mask_by_value.get(value, 0) for value in values]


def _best_fit(
    lengths: list[int], source_masks: list[int], cluster_masks: list[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Return each piece's bin index and its offset within that bin."""
    open_bins: list[tuple[int, int, int, int]] = []
    bin_indices, offsets = [], []
    for length, source_mask, cluster_mask in zip(lengths, source_masks, cluster_masks):
        for i in range(bisect_left(open_bins, (length,)), len(open_bins)):
            remaining, bin_index, bin_sources, bin_clusters = open_bins[i]
            if not (bin_sources & source_mask or bin_clusters & cluster_mask):
                del open_bins[i]
                break
        else:
            remaining = capacity
            bin_index = len(open_bins)
            bin_sources = 0
            bin_clusters = 0
        insort(
            open_bins,
            (
                remaining - length,
                bin_index,
                bin_sources | source_mask,
                bin_clusters | cluster_mask,
            ),
        )
        bin_indices.append(bin_index)
        offsets.append(capacity - remaining)
    return bin_indices, offsets
