"""Data quality checks for the loaded ledger."""

from pyspark.sql import DataFrame, SparkSession

from ledgerdock.operators import estimates, integrity, patterns, similarity
from ledgerdock.operators.profile import profile_columns
from ledgerdock.sources.ledger import Ledger


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each ledger column: null count, distinct count, range and top value frequency."""
    return profile_columns(
        spark, Ledger.in_folder(spark, data_dir).all_tables()
    ).select(
        "table_name",
        "column_name",
        "row_count",
        "null_count",
        "distinct_count",
        "top_count",
        "min_value",
        "max_value",
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan GUIDs that silently exclude accounts and transactions from reports."""
    ledger = Ledger.in_folder(spark, data_dir)
    return integrity.find_orphan_keys(
        ledger.members,
        ledger.accounts,
        ledger.checking,
        ledger.loans,
        ledger.transactions,
    )


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the master tables, classified as exact duplicates or conflicts."""
    ledger = Ledger.in_folder(spark, data_dir)
    return integrity.find_duplicate_keys(
        ledger.members, ledger.accounts, ledger.checking, ledger.loans
    )


def repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential duplicate transactions and their impact on each account's balance."""
    return patterns.find_duplicate_transactions(
        Ledger.in_folder(spark, data_dir).transactions
    )


def postings_before_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with transactions dated before the account was created."""
    ledger = Ledger.in_folder(spark, data_dir)
    return integrity.find_postings_before_opening(ledger.accounts, ledger.transactions)


def similar_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential duplicate members by exact birth date and fuzzy name matching."""
    return similarity.find_similar_members(Ledger.in_folder(spark, data_dir).members)


def latest_custom_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest custom field record for each member or account."""
    ledger = Ledger.in_folder(spark, data_dir)
    return integrity.get_latest_custom_fields(
        ledger.custom_fields, ledger.members, ledger.accounts
    )


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise containment between GUID columns to identify foreign keys."""
    return estimates.estimate_key_overlap(
        {
            f"{name}.{column}": table.select(column)
            for name, table in Ledger.in_folder(spark, data_dir).all_tables().items()
            for column in table.columns
            if column.endswith("_guid")
        }
    )
