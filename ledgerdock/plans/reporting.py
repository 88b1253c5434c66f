"""Jobs for the bank's standard reports and their reconciliation checks."""

from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

from ledgerdock import reports
from ledgerdock.operators import balances
from ledgerdock.reports import standard, text
from ledgerdock.reports.custom import ReportRegistry
from ledgerdock.runtime.workspace import new_output_path
from ledgerdock.sources.ledger import Ledger

EXAMPLE_REPORTS = resources.files(reports) / "examples"


def overdrawn_checking_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members with an overdrawn checking account, along with its balance."""
    return standard.overdrawn(Ledger.in_folder(spark, data_dir))


def overpaid_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members whose loan payments exceed the starting debt, with the overpaid amount."""
    return standard.overpaid(Ledger.in_folder(spark, data_dir))


def total_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total checking balances minus total outstanding loan debt as a single row."""
    return standard.total_assets(Ledger.in_folder(spark, data_dir))


def analysis_report(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the three standard reports as one text report and return its lines by section."""
    lines = text.report_lines(Ledger.in_folder(spark, data_dir))
    text.write_report(lines, path or new_output_path(spark, "analysis-report"))
    return lines


def custom_sql_report(
    spark: SparkSession, data_dir: str, sql_folder: Traversable = EXAMPLE_REPORTS
) -> DataFrame:
    """Run the standard reports and a folder of custom SQL reports, returning each row as JSON."""
    registry = ReportRegistry(spark)
    registry.register_folder(sql_folder)
    return registry.run_all(Ledger.in_folder(spark, data_dir))


def checking_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current balance of every checking account, including those with no owner."""
    ledger = Ledger.in_folder(spark, data_dir)
    return balances.checking_balances(ledger.checking, ledger.transactions)


def loan_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outstanding debt of every loan, including those with no owner."""
    ledger = Ledger.in_folder(spark, data_dir)
    return balances.loan_balances(ledger.loans, ledger.transactions)


def balance_distortion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where duplicate master rows cause transaction join fan-out in the overdraft report."""
    ledger = Ledger.in_folder(spark, data_dir)
    return balances.balance_distortion(
        ledger.checking, ledger.accounts, ledger.members, ledger.transactions
    )


def assets_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile total assets from control totals, orphans, null opening balances and duplicates."""
    ledger = Ledger.in_folder(spark, data_dir)
    return balances.assets_reconciliation(
        ledger.checking, ledger.loans, ledger.transactions
    )
