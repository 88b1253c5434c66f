"""The three standard reports: overdrawn accounts, overpaid loans and total assets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DecimalType

from ledgerdock.errors import NotLoadedError
from ledgerdock.functions.money import MONEY
from ledgerdock.operators import balances
from ledgerdock.operators.rows import union_by_name
from ledgerdock.sources.ledger import DELIVERED_NAMES, Ledger

_REQUIRED_COLUMNS = {
    "members": ["member_guid", "first_name", "last_name"],
    "accounts": ["account_guid", "member_guid"],
    "checking": ["account_guid", "starting_balance"],
    "loans": ["account_guid", "starting_debt"],
    "ledger_transactions": ["account_guid", "transaction_amount"],
}
_AMOUNT_COLUMNS = {"starting_balance", "starting_debt", "transaction_amount"}


def overdrawn(ledger: Ledger) -> DataFrame:
    tables = _load_inputs(
        ledger, "checking", "accounts", "members", "ledger_transactions"
    )
    return balances.overdrawn_checking_accounts(*tables)


def overpaid(ledger: Ledger) -> DataFrame:
    tables = _load_inputs(ledger, "loans", "accounts", "members", "ledger_transactions")
    return balances.overpaid_loans(*tables)


def total_assets(ledger: Ledger) -> DataFrame:
    return balances.total_assets(
        *_load_inputs(ledger, "checking", "loans", "ledger_transactions")
    )


STANDARD_REPORTS = {
    "overdrawn": overdrawn,
    "overpaid": overpaid,
    "total_assets": total_assets,
}


def build_combined_report(ledger: Ledger) -> DataFrame:
    """Union the three reports, with a ``report`` name and an ``amount`` rounded to cents.

    The reports run in one query plan, so they read the same data and share one transactions scan.
    """
    report_dfs = []
    for name, report in STANDARD_REPORTS.items():
        result = report(ledger)
        *owner_columns, amount_column = result.columns
        rounded_amount = col(amount_column).cast(MONEY).alias("amount")
        report_dfs.append(
            result.select(lit(name).alias("report"), *owner_columns, rounded_amount)
        )
    return union_by_name(report_dfs)


def _load_inputs(ledger: Ledger, *table_names: str) -> list[DataFrame]:
    """Load the tables and cast all amount columns to their largest manifest-declared scale.

    Spark would otherwise round to the smallest scale when combining them.
    """
    dfs = [_load_validated_table(ledger, table_name) for table_name in table_names]
    scale = max(
        f.dataType.scale for df in dfs for f in df.schema if f.name in _AMOUNT_COLUMNS
    )
    return [
        df.selectExpr(
            *[
                f"{c}::decimal(38,{scale}) AS {c}" if c in _AMOUNT_COLUMNS else c
                for c in df.columns
            ]
        )
        for df in dfs
    ]


def _load_validated_table(ledger: Ledger, table_name: str) -> DataFrame:
    """Load a table, raising NotLoadedError if a required column is missing or mistyped."""
    df = ledger.table(table_name)
    for name in _REQUIRED_COLUMNS[table_name]:
        qualified_name = f"{DELIVERED_NAMES[table_name]}.{name.upper()}"
        if name not in df.columns:
            raise NotLoadedError(
                f"Column {qualified_name} is not declared. Add it and run the load."
            )
        if name in _AMOUNT_COLUMNS and not isinstance(
            df.schema[name].dataType, DecimalType
        ):
            raise NotLoadedError(
                f"Column {qualified_name} is not NUMERIC. Retype it and run the load."
            )
    return df
