"""Checking accounts over time: balances, statements, overdrafts and dormancy."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    months_between,
    row_number,
    sequence,
    when,
)

from ledgerdock.functions.money import zero_if_null, total
from ledgerdock.operators.balances import net_by_account
from ledgerdock.operators.postings import (
    account_window,
    aggregate_activity,
    cumulative_net_amount,
    post_month,
    filter_valid_postings,
    cumulative_window,
    get_starting_balances,
)


def current_balances(checking: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return ``account_guid`` and ``balance`` after all transactions, including undated ones."""
    balance = col("starting_balance") + zero_if_null("net")
    return (
        get_starting_balances(checking)
        .join(net_by_account(transactions), "account_guid", "left")
        .select("account_guid", balance.alias("balance"))
    )


def daily_balances(checking: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute each account's end-of-day balance for every day with postings."""
    balance = col("starting_balance") + cumulative_net_amount()
    return (
        aggregate_activity(transactions, "post_date")
        .join(get_starting_balances(checking), "account_guid")
        .withColumn("balance", balance)
        .select("account_guid", "post_date", "posting_count", "net_amount", "balance")
    )


def build_monthly_statements(checking: DataFrame, transactions: DataFrame) -> DataFrame:
    """Build a statement for every month from an account's first posting to its last.

    Inactive months are forward-filled from the previous active month, avoiding a calendar join.
    """
    active_month = col("active_month")
    closing_balance = col("closing_balance")
    fill_end_month = add_months(
        lead(active_month).over(account_window(active_month)), -1
    )
    months = (
        aggregate_activity(transactions, post_month().alias("active_month"))
        .join(get_starting_balances(checking), "account_guid")
        .withColumns(
            {
                "closing_balance": col("starting_balance")
                + cumulative_net_amount("active_month"),
                "through": coalesce(fill_end_month, active_month),
            }
        )
        .withColumn("quiet_months", months_between("through", active_month).cast("int"))
        .withColumn("months_later", explode(sequence(lit(0), "quiet_months")))
    )
    net, credits, debits, posting_count = (
        when(col("months_later") == 0, col(measure)).otherwise(0)
        for measure in ("net_amount", "credits", "debits", "posting_count")
    )
    return months.select(
        "account_guid",
        add_months(active_month, "months_later").alias("statement_month"),
        (closing_balance - net).alias("opening_balance"),
        credits.alias("credits"),
        debits.alias("debits"),
        posting_count.alias("posting_count"),
        closing_balance,
    )


def compute_average_daily_balance(
    checking: DataFrame, transactions: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute each account's average and minimum daily balance and days overdrawn in a period.

    Each balance is weighted by its duration in days, which avoids generating a row per day.
    """
    start = lit(first_day)
    end = lit(last_day + timedelta(days=1))
    day, opening, balance, days = map(
        col, ("day", "starting_balance", "balance", "days")
    )
    daily_activity = aggregate_activity(
        transactions.filter(col("post_date") <= last_day),
        greatest("post_date", start).alias("day"),
    )
    next_change = coalesce(lead(day).over(account_window(day)), end)
    balance_intervals = (
        get_starting_balances(checking)
        .join(daily_activity, "account_guid", "left")
        .withColumns(
            {
                "balance": opening + cumulative_net_amount("day"),
                "days": datediff(next_change, day),
            }
        )
    )
    days_at_opening = datediff(coalesce(F.min(day), end), start)
    balance_days = total(balance * days) + opening * days_at_opening
    overdrawn_days = total(when(balance < 0, days)) + when(
        opening < 0, days_at_opening
    ).otherwise(0)
    return (
        balance_intervals.groupBy("account_guid", opening)
        .agg(
            (balance_days.cast("double") / datediff(end, start)).alias(
                "average_balance"
            ),
            least(F.min(balance), when(days_at_opening > 0, opening)).alias(
                "lowest_balance"
            ),
            overdrawn_days.cast("int").alias("overdrawn_days"),
        )
        .drop("starting_balance")
    )


def find_overdraft_episodes(checking: DataFrame, transactions: DataFrame) -> DataFrame:
    """Find each run of posting days with a negative closing balance, and its cure date, if any."""
    is_overdrawn = col("balance") < 0
    day = col("post_date")
    preceding_window = account_window().rowsBetween(Window.unboundedPreceding, -1)
    return (
        daily_balances(checking, transactions)
        .withColumn("sound_days_before", count_if(~is_overdrawn).over(preceding_window))
        .groupBy("account_guid", "sound_days_before")
        .agg(
            F.min(when(is_overdrawn, day)).alias("start_date"),
            F.min(when(~is_overdrawn, day)).alias("cured_date"),
            F.min("balance").alias("lowest_balance"),
        )
        .filter("start_date IS NOT NULL")
        .select(
            "account_guid",
            "start_date",
            "cured_date",
            datediff("cured_date", "start_date").alias("days_overdrawn"),
            "lowest_balance",
        )
    )


def find_dormant_accounts(
    checking: DataFrame, transactions: DataFrame, as_of: date, min_idle_days: int = 180
) -> DataFrame:
    """Find inactive accounts with a nonzero balance on ``as_of``.

    An account is inactive if it has no postings yet, or none for at least ``min_idle_days``.
    """
    activity = (
        filter_valid_postings(transactions)
        .filter(col("post_date") <= as_of)
        .groupBy("account_guid")
        .agg(
            F.sum("transaction_amount").alias("net"),
            F.max("post_date").alias("last_activity"),
        )
    )
    idle_days = col("idle_days")
    return (
        get_starting_balances(checking)
        .join(activity, "account_guid", "left")
        .select(
            "account_guid",
            (col("starting_balance") + zero_if_null("net")).alias("balance"),
            "last_activity",
            datediff(lit(as_of), "last_activity").alias("idle_days"),
        )
        .filter(
            (col("balance") != 0) & (idle_days.isNull() | (idle_days >= min_idle_days))
        )
    )


def rank_largest_deposits(
    checking: DataFrame, transactions: DataFrame, top_n: int = 100
) -> DataFrame:
    """Rank the ``top_n`` positive balances and compute their shares of total deposits.

    Each task keeps only its local top N, so the ranking window processes at most ``top_n`` rows.
    """
    deposits = current_balances(checking, transactions).filter("balance > 0")
    sort_order = [desc("balance"), asc("account_guid")]
    window = Window.orderBy(*sort_order)
    total_deposits = col("all_deposits")
    return (
        deposits.orderBy(*sort_order)
        .limit(top_n)
        .withColumn(
            "all_deposits", deposits.select(F.sum("balance").cast("double")).scalar()
        )
        .select(
            "account_guid",
            row_number().over(window).alias("rank_no"),
            "balance",
            (col("balance") / total_deposits).alias("deposit_share"),
            (F.sum("balance").over(cumulative_window(window)) / total_deposits).alias(
                "cumulative_share"
            ),
        )
    )
