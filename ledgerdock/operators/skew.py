"""Join, aggregation and partitioning helpers for skewed data."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from ledgerdock.runtime.metadata import collect_metadata
from ledgerdock.runtime.session import get_shuffle_partitions

COPIES_PER_CHUNK = 10_000
BROADCAST_BYTES = 64 << 20
ROWS_PER_TASK = 500_000
ROW_BUCKETS = 4096

_ROW_OVERHEAD_BYTES = 32


def estimate_num_partitions(rows: DataFrame, fan_out: int = 1) -> int:
    """Estimate the partitions needed to bound task size if each row expands to ``fan_out`` rows.

    This triggers a count, so the input should be materialized.
    """
    required_partitions = math.ceil(rows.count() * fan_out / ROWS_PER_TASK)
    return max(required_partitions, get_shuffle_partitions(rows.sparkSession))


def count_rows_per_bucket(rows: DataFrame) -> dict[int, int]:
    """Count the rows in each of a fixed number of hash buckets. Identical rows share a bucket."""
    return dict(collect_metadata(rows.groupBy(_hash_bucket(rows)).count(), "buckets"))


def preaggregate_hot_rows(
    rows: DataFrame, bucket_counts: Mapping[int, int] | None = None
) -> DataFrame:
    """Pre-aggregate duplicate rows into a ``count`` to avoid skew when shuffling on all columns.

    Only rows in hot buckets are grouped, which limits memory per task. All others pass through with
    a count of 1. ``bucket_counts`` accepts a precomputed :func:`count_rows_per_bucket` result.
    """
    bucket_counts = (
        count_rows_per_bucket(rows) if bucket_counts is None else bucket_counts
    )
    threshold = sum(bucket_counts.values()) / ROW_BUCKETS + ROWS_PER_TASK
    in_hot_bucket = _hash_bucket(rows).isin(
        [bucket for bucket, count in bucket_counts.items() if count > threshold]
    )
    aggregated = rows.filter(in_hot_bucket).groupBy(rows.columns).count()
    return aggregated.union(rows.filter(~in_hot_bucket).withColumn("count", lit(1)))


def aggregate_by_key(
    rows: DataFrame, key: Sequence[str], step: str, *aggregations: Column
) -> DataFrame:
    """Compute sums or counts by ``key`` and ``step``, partitioned for a join or window on ``key``.

    Intended for high-cardinality groupings, where a plain aggregation would hold an entire input
    split in memory. Rows are first shuffled into partitions of bounded size. Groups are salted with
    the input partition ID, so hot groups are also spread across tasks.
    """
    num_partitions = estimate_num_partitions(rows)
    group_columns = [*key, step]
    salted = rows.withColumn("split", spark_partition_id()).repartition(
        num_partitions, *group_columns, "split"
    )
    subtotals = salted.groupBy(*group_columns, "split").agg(*aggregations).drop("split")
    sums = [
        F.sum(name).alias(name)
        for name in subtotals.columns
        if name not in group_columns
    ]
    return (
        subtotals.repartition(num_partitions, *key).groupBy(*group_columns).agg(*sums)
    )


def skew_aware_join(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join rows that may have a hot key to a table that was aggregated by that key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
    and Spark does not shuffle a side that an aggregation has already partitioned by the key.
    Joining on both the key and its hash forces that small shuffle.
    """
    key_hash = F.hash(key).alias("key_hash")
    joined = rows.select("*", key_hash).join(
        table.select("*", key_hash), [key, "key_hash"], how
    )
    return joined.drop("key_hash")


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table's estimated size is at most ``BROADCAST_BYTES``.

    Estimating the size scans the table once, so it should be materialized.
    """
    row_bytes = octet_length(struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    total_bytes = table.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(table) if total_bytes <= BROADCAST_BYTES else table


def replicate_rows(
    rows: DataFrame, num_copies: Column, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``num_copies`` times (must be at least 1), adding a 1-based ``copy_no``.

    Copies are distributed in chunks, so a row with billions of them cannot overload a single task.
    """
    chunk_start = col("first_copy")
    chunks = rows.withColumn(
        "first_copy", explode(sequence(lit(1), num_copies, lit(chunk)))
    )
    copy_numbers = sequence(chunk_start, least(chunk_start + chunk - 1, num_copies))
    return (
        chunks.hint("rebalance")
        .withColumn("copy_no", explode(copy_numbers))
        .drop("first_copy")
    )


def _hash_bucket(rows: DataFrame) -> Column:
    return pmod(xxhash64(*rows.columns), lit(ROW_BUCKETS))
