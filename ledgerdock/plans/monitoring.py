"""Ledger monitoring jobs: transaction patterns, link analysis and approximate statistics."""

from pyspark.sql import DataFrame, SparkSession

from ledgerdock.operators import estimates, households, patterns, transfers
from ledgerdock.runtime.workspace import new_output_path, write_and_reload
from ledgerdock.sources.ledger import Ledger


def reversed_debits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find debits followed within a week by a credit of the same amount on the same account."""
    return patterns.find_reversed_debits(Ledger.in_folder(spark, data_dir).transactions)


def own_account_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely transfers between a member's accounts, such as loan payments from checking."""
    ledger = Ledger.in_folder(spark, data_dir)
    return transfers.own_account_transfers(
        ledger.accounts, ledger.loans, ledger.transactions
    )


def peak_outflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 30-day window with the highest outflow for each account."""
    return patterns.compute_peak_outflow(Ledger.in_folder(spark, data_dir).transactions)


def unusual_debits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find large outlier debits per account, which may indicate data entry errors or fraud."""
    return patterns.find_outlier_debits(Ledger.in_folder(spark, data_dir).transactions)


def member_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group members into households linked directly or transitively by joint accounts."""
    return households.assign_households(Ledger.in_folder(spark, data_dir).accounts)


def overdraft_exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's hop count to an overdrawn account in the joint ownership graph."""
    ledger = Ledger.in_folder(spark, data_dir)
    return households.compute_overdraft_exposure_hops(
        ledger.accounts, ledger.checking, ledger.transactions
    )


def approx_active_accounts(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate active accounts over a month or longer."""
    sketches = estimates.build_monthly_account_sketches(
        Ledger.in_folder(spark, data_dir).transactions
    )
    return estimates.estimate_active_accounts(
        write_and_reload(sketches, path or new_output_path(spark, "sketches"))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of credit and debit amounts for each month."""
    return estimates.estimate_amount_quantiles(
        Ledger.in_folder(spark, data_dir).transactions
    )


def approx_busy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts with a disproportionate share of all transaction rows."""
    return estimates.find_heavy_hitter_accounts(
        Ledger.in_folder(spark, data_dir).transactions
    )


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible sample of transactions, weighted toward larger amounts."""
    return estimates.draw_audit_sample(
        Ledger.in_folder(spark, data_dir).transactions, seed=seed
    )
