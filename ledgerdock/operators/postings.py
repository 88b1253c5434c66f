"""Helpers for analyzing the ledger over time. A posting is a transaction row with no nulls.

Accounts are deduplicated to their maximum opening amount, so duplicate master rows cannot cause
join fan-out. Postings are aggregated by day or month before window functions are applied, so an
account's window has at most one row per calendar day regardless of its transaction volume.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, trunc

from ledgerdock.functions.money import credit_total, debit_total
from ledgerdock.operators.skew import aggregate_by_key

TRANSACTION_COLUMNS = ["account_guid", "transaction_amount", "post_date"]


def filter_valid_postings(transactions: DataFrame) -> DataFrame:
    return transactions.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in TRANSACTION_COLUMNS)
    )


def filter_debits(transactions: DataFrame) -> DataFrame:
    return filter_valid_postings(transactions).filter("transaction_amount < 0")


def get_starting_balances(checking: DataFrame) -> DataFrame:
    """Return the maximum ``starting_balance`` for each checking account that has one."""
    return _get_max_opening_amounts(checking, "starting_balance")


def get_starting_debts(loans: DataFrame) -> DataFrame:
    """Return the maximum ``starting_debt`` for each loan that has one."""
    return _get_max_opening_amounts(loans, "starting_debt")


def get_creation_dates(accounts: DataFrame) -> DataFrame:
    """Return the earliest ``creation_date`` for each account that has one."""
    valid_accounts = accounts.filter(
        "account_guid IS NOT NULL AND creation_date IS NOT NULL"
    )
    return valid_accounts.groupBy("account_guid").agg(
        F.min("creation_date").alias("creation_date")
    )


def get_ownerships(accounts: DataFrame) -> DataFrame:
    """Return the distinct non-null pairs of ``account_guid`` and ``member_guid``."""
    valid_accounts = accounts.filter(
        "account_guid IS NOT NULL AND member_guid IS NOT NULL"
    )
    return valid_accounts.select("account_guid", "member_guid").distinct()


def aggregate_activity(
    transactions: DataFrame, grain: Column | str | None = None
) -> DataFrame:
    """Aggregate posting counts, net amount, credits and debits by account and optional ``grain``."""
    amount = col("transaction_amount")
    aggregations = [
        count("*").alias("posting_count"),
        F.sum(amount).alias("net_amount"),
        count_if(amount > 0).alias("credit_count"),
        credit_total(amount).alias("credits"),
        debit_total(amount).alias("debits"),
    ]
    if grain is None:
        return (
            filter_valid_postings(transactions)
            .groupBy("account_guid")
            .agg(*aggregations)
        )
    postings = filter_valid_postings(transactions).select("account_guid", amount, grain)
    return aggregate_by_key(
        postings, ["account_guid"], postings.columns[-1], *aggregations
    )


def post_month() -> Column:
    """Truncate ``post_date`` to the first day of its month."""
    return trunc("post_date", "month")


def account_window(order_by: Column | str = "post_date") -> WindowSpec:
    return Window.partitionBy("account_guid").orderBy(order_by)


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def cumulative_net_amount(order_by: str = "post_date") -> Column:
    return F.sum("net_amount").over(cumulative_window(account_window(order_by)))


def _get_max_opening_amounts(
    product_accounts: DataFrame, amount_column: str
) -> DataFrame:
    valid_accounts = product_accounts.filter(
        f"account_guid IS NOT NULL AND {amount_column} IS NOT NULL"
    )
    return valid_accounts.groupBy("account_guid").agg(
        F.max(amount_column).alias(amount_column)
    )
