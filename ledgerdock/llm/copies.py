"""Skew handling for exact duplicate rows, which hash partitioning cannot spread across tasks.

Duplicates are collapsed into one row with a count before a shuffle and expanded again afterwards.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, xxhash64

from ledgerdock.operators.skew import (
    COPIES_PER_CHUNK,
    broadcast_if_small,
    replicate_rows,
)
from ledgerdock.runtime.workspace import materialize


@dataclass(frozen=True)
class DeduplicatedRows:
    """Distinct rows with a ``copies`` count. ``most_copies`` is an upper bound on that count."""

    rows: DataFrame
    most_copies: int

    def unfold(self, df: DataFrame) -> DataFrame:
        """Replicate each row ``copies`` times and add a 1-based ``copy_no`` column.

        Shuffles only if a row may have more copies than a single task should generate.
        """
        copies = col("copies")
        if self.most_copies > COPIES_PER_CHUNK:
            return replicate_rows(df, copies).drop("copies")
        return df.withColumn("copy_no", explode(sequence(lit(1), copies))).drop(
            "copies"
        )


def deduplicate_with_counts(df: DataFrame, *key_columns: str) -> DeduplicatedRows:
    """Collapse exact duplicates into one row with a count, treating nulls as equal.

    ``key_columns`` should be narrow, high-cardinality columns. Only rows with a duplicate key are
    compared on all columns, and they are pre-aggregated before the shuffle.
    """
    keyed_df = df.withColumn("key_hash", xxhash64(*key_columns))
    duplicate_key_counts = materialize(
        keyed_df.groupBy("key_hash").count().filter("count > 1"), "shared-keys"
    )
    max_copies = duplicate_key_counts.agg(F.max("count")).first()[0]
    single_copy = lit(1).cast("long").alias("copies")
    if not max_copies:
        return DeduplicatedRows(df.select("*", single_copy), 1)
    duplicate_keys = broadcast_if_small(duplicate_key_counts.select("key_hash"))
    unique_df = keyed_df.join(duplicate_keys, "key_hash", "left_anti").select(
        *df.columns, single_copy
    )
    counts_df = (
        keyed_df.join(duplicate_keys, "key_hash", "left_semi")
        .groupBy(df.columns)
        .count()
    )
    return DeduplicatedRows(
        unique_df.union(materialize(counts_df, "folded-rows")), max_copies
    )
