"""Global ordering by an integer key, without a single-partition sort."""

import operator
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    get,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from ledgerdock.llm.columns import long_array
from ledgerdock.llm.copies import deduplicate_with_counts
from ledgerdock.runtime.session import get_shuffle_partitions

_MIN_KEY = -(2**63)


def range_partition_id(
    df: DataFrame, key: str, tie_breaker: Column, num_partitions: int
) -> Column:
    """Return each row's zero-based partition id when ``df`` is split into balanced key ranges.

    Nulls sort first. A skewed key that spans several partitions is split across them in order of
    ``tie_breaker``, a 64-bit hash. The range bounds are embedded as literals, so later jobs and
    task retries always assign a row to the same partition.
    """
    if num_partitions == 1:
        return lit(0)
    value = coalesce(col(key).cast("long"), lit(_MIN_KEY))
    probabilities = [i / num_partitions for i in range(1, num_partitions)]
    quantiles = df.select(value.alias("key")).approxQuantile(
        "key", probabilities, 0.05 / num_partitions
    )
    bounds = [min(int(quantile), -_MIN_KEY - 1) for quantile in quantiles]
    first_partition = _count_preceding_bounds(bounds, operator.lt, value)
    if len(set(bounds)) == len(bounds):
        return first_partition
    partition_span = (
        _count_preceding_bounds(bounds, operator.le, value) - first_partition + 1
    )
    hash_prefix = shiftright(tie_breaker, 32) + 2**31
    return (first_partition + shiftright(hash_prefix * partition_span, 32)).cast("int")


def with_row_numbers(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Return each ``row`` struct with its zero-based ``row_number`` by key, and the row count.

    Ties are broken by a content hash, so the numbering is independent of input partitioning and
    order. Rows are shuffled once, with duplicates collapsed into a single row that is assigned a
    consecutive range of numbers.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    deduplicated = deduplicate_with_counts(
        df.select(col(key).alias("key"), struct("*").alias("row")), "key"
    )
    content_hash = xxhash64(col("row").cast("string"))
    rows_df = deduplicated.rows.withColumn(
        "range",
        range_partition_id(deduplicated.rows, "key", content_hash, num_partitions),
    )
    counts = dict(rows_df.groupBy("range").sum("copies").collect())
    *partition_offsets, row_count = accumulate(
        (counts.get(i, 0) for i in range(num_partitions)), initial=0
    )
    window = Window.partitionBy("range").orderBy("key", content_hash)
    running_count = F.sum("copies").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    run_end = long_array(partition_offsets)[col("range")] + running_count
    runs_df = rows_df.repartitionById(num_partitions, "range").select(
        "row", "copies", run_end.alias("run_end")
    )
    return (
        deduplicated.unfold(runs_df).selectExpr(
            "row", "run_end - copy_no AS row_number"
        ),
        row_count,
    )


def _count_preceding_bounds(
    bounds: list[int], precedes: Callable, value: Column
) -> Column:
    """Count the sorted bounds that precede ``value``, using binary search."""
    bounds_array = long_array(bounds)
    strides = long_array(
        [1 << bit for bit in reversed(range(len(bounds).bit_length()))]
    )
    return aggregate(
        strides.cast("array<int>"),
        lit(0),
        lambda acc, stride: when(
            precedes(get(bounds_array, acc + stride - 1), value), acc + stride
        ).otherwise(acc),
    )
