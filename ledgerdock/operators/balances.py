"""Current balances and debts, with the overdraft, overpaid loan and total assets reports.

Results are equivalent to joining every transaction to every matching master row and then
aggregating, so each duplicate master row counts an account's transactions again. The implementation
instead pre-aggregates each table to one row per key with a row count, then multiplies the counts.
Transactions are partially aggregated before their only shuffle, and duplicate keys do not fan out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from ledgerdock.functions.money import MONEY, negate, zero_if_null, times, total

CHECKING, LOAN = "checking", "loan"

OWNER_COLUMNS = ["member_guid", "first_name", "last_name", "account_guid"]


def net_by_account(transactions: DataFrame) -> DataFrame:
    """Sum transaction amounts per ``account_guid`` as ``net``, regardless of date."""
    return transactions.groupBy("account_guid").agg(
        total("transaction_amount").alias("net")
    )


def union_products(checking: DataFrame, loans: DataFrame) -> DataFrame:
    """Union both product tables as ``product``, ``account_guid`` and ``opening_amount``."""
    return _label_product(checking, CHECKING, "starting_balance").union(
        _label_product(loans, LOAN, "starting_debt")
    )


def product_openings(checking: DataFrame, loans: DataFrame) -> DataFrame:
    """Deduplicate :func:`union_products`, storing each row's count in ``copies``."""
    return _count_distinct_rows(union_products(checking, loans), "copies")


def asset_value() -> Column:
    """Return the opening amount's contribution to total assets, negated for loans."""
    opening_amount = col("opening_amount")
    return when(col("product") == CHECKING, opening_amount).otherwise(
        negate(opening_amount)
    )


def checking_balances(checking: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute the balance of each distinct checking row, including accounts with no owner.

    A null starting balance produces a null balance.
    """
    net_df = _with_net(
        checking.select("account_guid", "starting_balance"), transactions
    )
    balance = col("starting_balance") + _weighted_net(net_df, "copies")
    return net_df.select("account_guid", "starting_balance", balance.alias("balance"))


def loan_balances(loans: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute the remaining debt of each distinct loan row, including loans with no owner.

    The remaining debt may be negative.
    """
    net_df = _with_net(loans.select("account_guid", "starting_debt"), transactions)
    debt = col("starting_debt") - _weighted_net(net_df, "copies")
    return net_df.select("account_guid", "starting_debt", debt.alias("remaining_debt"))


def overdrawn_checking_accounts(
    checking: DataFrame,
    accounts: DataFrame,
    members: DataFrame,
    transactions: DataFrame,
) -> DataFrame:
    """Return each known owner of a checking account with a negative balance."""
    net_df = _with_net(
        checking.select("account_guid", "starting_balance").dropna(), transactions
    )
    candidates = net_df.filter("starting_balance < 0 OR net < 0")
    balance = col("starting_balance") + _weighted_net(net_df, "multiplier")
    return (
        _with_owners(candidates, accounts, members)
        .select(*OWNER_COLUMNS, balance.alias("balance"))
        .filter("balance < 0")
    )


def overpaid_loans(
    loans: DataFrame, accounts: DataFrame, members: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return each known owner of a loan whose net payments exceed its starting debt."""
    net_df = _with_net(
        loans.select("account_guid", "starting_debt").dropna(), transactions
    )
    overpaid_amount = _weighted_net(net_df, "multiplier") - col("starting_debt")
    return (
        _with_owners(net_df, accounts, members)
        .select(*OWNER_COLUMNS, overpaid_amount.alias("overpaid_amount"))
        .filter("overpaid_amount > 0")
    )


def total_assets(
    checking: DataFrame, loans: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return total checking balances minus total remaining debt as a single row.

    Transactions are scanned once. A payment either increases a balance or reduces a debt, so it
    adds to the total for both products.
    """
    net_df = (
        product_openings(checking, loans)
        .filter("opening_amount IS NOT NULL")
        .groupBy("account_guid")
        .agg(F.sum(asset_value()).alias("value"), F.sum("copies").alias("weight"))
        .join(net_by_account(transactions), "account_guid", "left")
    )
    return net_df.agg(
        total(col("value") + _weighted_net(net_df, "weight")).alias("total_assets")
    )


def balance_distortion(
    checking: DataFrame,
    accounts: DataFrame,
    members: DataFrame,
    transactions: DataFrame,
) -> DataFrame:
    """Find overdraft report groups where duplicate master rows overcount transactions."""
    net_df = _with_net(
        checking.select("account_guid", "starting_balance").dropna(), transactions
    )
    unweighted_balance = col("starting_balance") + zero_if_null("net")
    reported_balance = col("starting_balance") + _weighted_net(net_df, "multiplier")
    return (
        _with_owners(net_df, accounts, members)
        .filter("multiplier > 1")
        .select(
            *OWNER_COLUMNS,
            "starting_balance",
            "multiplier",
            unweighted_balance.alias("plain_balance"),
            reported_balance.alias("reported_balance"),
            ((unweighted_balance < 0) != (reported_balance < 0)).alias(
                "verdict_differs"
            ),
        )
    )


def assets_reconciliation(
    checking: DataFrame, loans: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Reconcile the raw control totals to total assets in seven line items.

    An account's weight is its number of product rows with a non-null opening amount, each of which
    counts its transactions. The adjustments cover every weight other than 1.
    """
    value, product = asset_value(), col("product")
    per_account = (
        product_openings(checking, loans)
        .groupBy("account_guid")
        .agg(
            F.sum(when(product == CHECKING, value)).alias("checking_value"),
            F.sum(when(product == LOAN, value)).alias("loan_value"),
            total(when(value.isNotNull(), col("copies"))).alias("weight"),
        )
        .join(net_by_account(transactions), "account_guid", "full")
    )
    net, weight = col("net"), col("weight")
    items = {
        "checking_openings": total("checking_value"),
        "loan_openings": total("loan_value"),
        "all_transactions": total(net),
        "no_product": negate(total(when(weight.isNull(), net))),
        "null_opening": negate(total(when(weight == 0, net))),
        "counted_again": total(when(weight > 1, net * (weight - 1))),
    }
    items["total_assets"] = sum(items.values())
    totals = per_account.agg(
        *[amount.cast(MONEY).alias(item) for item, amount in items.items()]
    )
    return totals.unpivot([], list(items), "item", "amount")


def _label_product(df: DataFrame, label: str, opening_col: str) -> DataFrame:
    return df.selectExpr(
        f"'{label}' product", "account_guid", f"{opening_col} opening_amount"
    )


def _count_distinct_rows(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy(*df.columns).agg(count("*").alias(count_col))


def _with_net(df: DataFrame, transactions: DataFrame) -> DataFrame:
    return _count_distinct_rows(df, "copies").join(
        net_by_account(transactions), "account_guid", "left"
    )


def _with_owners(
    net_df: DataFrame, accounts: DataFrame, members: DataFrame
) -> DataFrame:
    """Join each account to its known owners and add ``multiplier``, the join fan-out factor."""
    ownerships = _count_distinct_rows(
        accounts.select("account_guid", "member_guid"), "ownerships"
    )
    names = _count_distinct_rows(
        members.select("member_guid", "first_name", "last_name"), "registrations"
    )
    return (
        net_df.join(ownerships, "account_guid")
        .join(names, "member_guid")
        .withColumn("multiplier", expr("copies * ownerships * registrations"))
    )


def _weighted_net(net_df: DataFrame, weight_col: str) -> Column:
    return times(zero_if_null("net"), col(weight_col), net_df.schema["net"].dataType)
