"""Operators that merge delivered rows into stored tables and reconcile the two.

Delivered rows include ``file_id`` and ``folder_date``, and are ordered by ``file_no`` and
``line_pos``.
"""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    least,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from ledgerdock.operators.postings import TRANSACTION_COLUMNS
from ledgerdock.operators.rows import ROW_KEY, encode_row_key
from ledgerdock.operators.skew import (
    preaggregate_hot_rows,
    skew_aware_join,
    replicate_rows,
)
from ledgerdock.runtime.session import get_shuffle_partitions

MEMBER_DETAIL_COLUMNS = ["first_name", "last_name", "dob"]

DELIVERED_PER_TASK = 250_000


def get_latest_delivered_rows(
    delivered: DataFrame, key: list[str], value_columns: list[str]
) -> DataFrame:
    """Return the latest delivered ``value_columns`` for each key, ignoring rows with null keys."""
    latest = max_by(struct(*value_columns), struct("file_no", "line_pos"))
    return (
        delivered.dropna(subset=key)
        .groupBy(*key)
        .agg(latest.alias("last"))
        .select(*key, "last.*")
    )


def merge_members(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Upsert members, replacing all stored rows for a GUID with its latest delivered record.

    ``outcome`` is inserted, updated, unchanged or, for a row that was not delivered, kept.
    """
    latest_members = get_latest_delivered_rows(
        delivered, ["member_guid"], [*MEMBER_DETAIL_COLUMNS, "folder_date"]
    )
    details = struct(*MEMBER_DETAIL_COLUMNS)
    stored_bounds = stored.groupBy("member_guid").agg(
        F.min(details).alias("least"), F.max(details).alias("greatest")
    )
    outcome = (
        when(col("least").isNull(), "inserted")
        .when((col("least") == details) & (col("greatest") == details), "unchanged")
        .otherwise("updated")
    )
    upserted = latest_members.join(stored_bounds, "member_guid", "left").select(
        "member_guid",
        *MEMBER_DETAIL_COLUMNS,
        col("folder_date").alias("source_folder"),
        outcome.alias("outcome"),
    )
    retained = skew_aware_join(
        stored, latest_members, "member_guid", "left_anti"
    ).withColumn("outcome", lit("kept"))
    return upserted.unionByName(retained, allowMissingColumns=True)


def find_new_transactions(
    stored: DataFrame,
    delivered: DataFrame,
    stored_bucket_counts: Mapping[int, int] | None = None,
    delivered_count: int | None = None,
) -> DataFrame:
    """Return distinct rows that occur more often in any single folder than in the stored table.

    Duplicates within a folder are separate transactions; duplicates across folders are resends.
    Each task hashes a bounded partition of delivered rows and streams the stored side of the join.
    ``stored_bucket_counts`` (from ``count_rows_per_bucket``) and ``delivered_count`` each require
    an extra scan if omitted.
    """
    row_count = delivered.count() if delivered_count is None else delivered_count
    num_partitions = max(
        get_shuffle_partitions(stored.sparkSession),
        math.ceil(row_count / DELIVERED_PER_TASK),
    )
    # A struct key makes the join null-safe and lets all steps share one partitioning.
    row_key = struct(*TRANSACTION_COLUMNS).alias("row")
    delivered_copies = (
        delivered.groupBy(*TRANSACTION_COLUMNS, "folder_date")
        .count()
        .select(row_key, "count")
        .repartition(num_partitions, "row")
        .groupBy("row")
        .agg(F.max("count").alias("delivered_copies"))
    )
    stored_copies = preaggregate_hot_rows(
        stored.select(*TRANSACTION_COLUMNS), stored_bucket_counts
    ).select(row_key, "count")
    return (
        delivered_copies.hint("shuffle_hash")
        .join(stored_copies.repartition(num_partitions, "row"), "row", "left")
        .groupBy("row", "delivered_copies")
        .agg(zeroifnull(F.sum("count")).alias("stored_copies"))
        .select("row.*", "stored_copies", "delivered_copies")
        .withColumn("added_copies", expr("delivered_copies - stored_copies"))
        .filter("added_copies > 0")
    )


def append_new_transactions(
    stored: DataFrame, new_transactions: DataFrame
) -> DataFrame:
    """Append the missing copies identified by :func:`find_new_transactions` to the stored rows."""
    new_rows = replicate_rows(new_transactions, col("added_copies"))
    return stored.select(*TRANSACTION_COLUMNS).union(
        new_rows.select(*TRANSACTION_COLUMNS)
    )


def rows_found(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Count the records of each ``file_id`` found in the stored table, including duplicates."""
    delivered_counts = (
        encode_row_key(delivered, stored.columns).groupBy("file_id", *ROW_KEY).count()
    )
    stored_counts = encode_row_key(stored, stored.columns).groupBy(*ROW_KEY).count()
    return (
        delivered_counts.join(
            stored_counts.withColumnRenamed("count", "stored_count"), ROW_KEY
        )
        .groupBy("file_id")
        .agg(F.sum(least("count", "stored_count")).alias("rows_found"))
    )
