"""Jobs that analyze checking accounts, loans and the overall portfolio over time."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ledgerdock.operators import checking, loans, portfolio
from ledgerdock.plans.periods import BOOKS_OPENED, YEAR_END, YEAR_START
from ledgerdock.sources.ledger import Ledger


def daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each checking account's end-of-day balance for every day with activity."""
    ledger = Ledger.in_folder(spark, data_dir)
    return checking.daily_balances(ledger.checking, ledger.transactions)


def monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly statements for each checking account, including months with no activity."""
    ledger = Ledger.in_folder(spark, data_dir)
    return checking.build_monthly_statements(ledger.checking, ledger.transactions)


def average_daily_balance(
    spark: SparkSession,
    data_dir: str,
    first_day: date = YEAR_START,
    last_day: date = YEAR_END,
) -> DataFrame:
    """Compute mean and minimum checking balances and days overdrawn, for interest and fees."""
    ledger = Ledger.in_folder(spark, data_dir)
    return checking.compute_average_daily_balance(
        ledger.checking, ledger.transactions, first_day, last_day
    )


def overdraft_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each checking account's overdraft episodes, with their lowest balance and duration."""
    ledger = Ledger.in_folder(spark, data_dir)
    return checking.find_overdraft_episodes(ledger.checking, ledger.transactions)


def dormant_accounts(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Find checking accounts with a nonzero balance and no activity for six months."""
    ledger = Ledger.in_folder(spark, data_dir)
    return checking.find_dormant_accounts(ledger.checking, ledger.transactions, as_of)


def largest_deposits(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """Rank the largest checking balances and compute their share of total deposits."""
    ledger = Ledger.in_folder(spark, data_dir)
    return checking.rank_largest_deposits(ledger.checking, ledger.transactions, top)


def loan_payoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each loan's payoff date and any payments made after it."""
    ledger = Ledger.in_folder(spark, data_dir)
    return loans.find_loan_payoffs(ledger.loans, ledger.transactions)


def loan_payment_aging(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Classify outstanding loans by the time since their last payment."""
    ledger = Ledger.in_folder(spark, data_dir)
    return loans.compute_loan_payment_aging(ledger.loans, ledger.transactions, as_of)


def loan_interest_schedule(
    spark: SparkSession,
    data_dir: str,
    first_month: date = BOOKS_OPENED,
    months: int = 24,
    monthly_rate: Decimal = Decimal("0.005"),
) -> DataFrame:
    """Build a hypothetical monthly compound interest schedule for each loan."""
    ledger = Ledger.in_folder(spark, data_dir)
    return loans.build_loan_interest_schedule(
        ledger.loans, ledger.transactions, first_month, months, monthly_rate
    )


def total_assets_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-of-day total assets for each day with transactions."""
    ledger = Ledger.in_folder(spark, data_dir)
    return portfolio.compute_daily_total_assets(
        ledger.checking, ledger.loans, ledger.transactions
    )


def member_net_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's checking total, loan total and net position."""
    ledger = Ledger.in_folder(spark, data_dir)
    return portfolio.compute_member_net_position(
        ledger.members,
        ledger.accounts,
        ledger.checking,
        ledger.loans,
        ledger.transactions,
    )


def cash_flow_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up inflows and outflows by product, year and month, with subtotals and a grand total."""
    ledger = Ledger.in_folder(spark, data_dir)
    return portfolio.build_cash_flow_rollup(
        ledger.checking, ledger.loans, ledger.transactions
    )


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts in each opening-month cohort that are active in later months."""
    ledger = Ledger.in_folder(spark, data_dir)
    return portfolio.compute_cohort_activity(ledger.accounts, ledger.transactions)
