"""Loans over time: payoffs, aging, interest and repayment trends."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    col,
    collect_list,
    concat,
    count,
    datediff,
    element_at,
    explode,
    get,
    lit,
    map_from_entries,
    max_by,
    months_between,
    regr_slope,
    sequence,
    struct,
    try_element_at,
    unix_date,
    when,
)

from ledgerdock.functions.money import MONEY, zero_if_null, total
from ledgerdock.operators.postings import (
    account_window,
    aggregate_activity,
    cumulative_net_amount,
    post_month,
    filter_valid_postings,
    cumulative_window,
    get_starting_debts,
)

MIN_TREND_POINTS = 3

# Daily debt reduction must exceed this threshold for a loan to count as being repaid.
MIN_REPAYMENT_RATE = 0.001


def compute_daily_debts(loans: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute each loan's activity and end-of-day ``debt`` for every day with postings."""
    return (
        aggregate_activity(transactions, "post_date")
        .join(get_starting_debts(loans), "account_guid")
        .withColumn("debt", col("starting_debt") - cumulative_net_amount())
    )


def find_loan_payoffs(loans: DataFrame, transactions: DataFrame) -> DataFrame:
    """Find the date each loan was first fully repaid and summarize any later payments."""
    day = col("post_date")
    payoff_date = F.min(when(col("debt") <= 0, day)).over(
        cumulative_window(account_window())
    )
    is_after_payoff = day > col("payoff_date")
    return (
        compute_daily_debts(loans.filter("starting_debt > 0"), transactions)
        .withColumn("payoff_date", payoff_date)
        .filter("payoff_date IS NOT NULL")
        .groupBy("account_guid", "payoff_date")
        .agg(
            total(when(is_after_payoff, col("credit_count"))).alias("later_payments"),
            total(when(is_after_payoff, col("credits"))).alias("later_amount"),
            max_by("debt", day).alias("remaining_debt"),
        )
    )


def compute_loan_payment_aging(
    loans: DataFrame, transactions: DataFrame, as_of: date
) -> DataFrame:
    """Assign loans outstanding on ``as_of`` to aging buckets by days since the last payment."""
    amount = col("transaction_amount")
    day = col("post_date")
    payment_summary = (
        filter_valid_postings(transactions)
        .filter(day <= as_of)
        .groupBy("account_guid")
        .agg(
            F.sum(amount).alias("net"),
            F.max(when(amount > 0, day)).alias("last_payment"),
        )
    )
    days_since_payment = datediff(lit(as_of), "last_payment")
    aging_bucket = (
        when(days_since_payment.isNull(), "never paid")
        .when(days_since_payment <= 30, "0-30")
        .when(days_since_payment <= 60, "31-60")
        .when(days_since_payment <= 90, "61-90")
        .otherwise("over 90")
    )
    return (
        get_starting_debts(loans)
        .join(payment_summary, "account_guid", "left")
        .select(
            "account_guid",
            (col("starting_debt") - zero_if_null("net")).alias("remaining_debt"),
            "last_payment",
            days_since_payment.alias("days_since"),
            aging_bucket.alias("age_band"),
        )
        .filter("remaining_debt > 0")
    )


def build_loan_interest_schedule(
    loans: DataFrame,
    transactions: DataFrame,
    first_month: date,
    num_months: int,
    rate: Decimal,
) -> DataFrame:
    """Build a monthly schedule for each loan, compounding interest at a monthly ``rate``.

    Interest is rounded to cents each month and accrues only on positive debt, so a running sum
    cannot express it. Instead, fold over each loan's monthly payments (at most ``num_months``).
    """
    start = lit(first_month.replace(day=1))
    day = col("post_date")
    period_postings = transactions.filter(
        (day >= start) & (day < add_months(start, num_months))
    )
    month_no = months_between(post_month(), start).cast("int").alias("month_no")
    monthly_payments = (
        aggregate_activity(period_postings, month_no)
        .groupBy("account_guid")
        .agg(
            map_from_entries(collect_list(struct("month_no", "net_amount"))).alias(
                "paid"
            )
        )
    )

    def compute_interest(debt: Column) -> Column:
        return when(debt > 0, debt * lit(rate)).otherwise(0).cast(MONEY)

    def get_payments(month: Column) -> Column:
        return zero_if_null(try_element_at("paid", month))

    def append_closing_debt(debts: Column, month: Column) -> Column:
        debt = element_at(debts, -1)
        return concat(debts, array(debt + compute_interest(debt) - get_payments(month)))

    month_offsets = sequence(lit(0), lit(num_months - 1))
    month = col("month_no")
    opening_debt = get("debts", month)
    return (
        get_starting_debts(loans)
        .join(monthly_payments, "account_guid", "left")
        .withColumn(
            "debts",
            aggregate(
                month_offsets,
                array(col("starting_debt").cast(MONEY)),
                append_closing_debt,
            ),
        )
        .withColumn("month_no", explode(month_offsets))
        .select(
            "account_guid",
            add_months(start, month).alias("schedule_month"),
            opening_debt.alias("opening_debt"),
            compute_interest(opening_debt).alias("interest"),
            get_payments(month).alias("payments"),
            get("debts", month + 1).alias("closing_debt"),
        )
    )


def forecast_loan_payoff(loans: DataFrame, transactions: DataFrame) -> DataFrame:
    """Estimate days to payoff for each open loan using linear regression on its daily debt."""
    slope = col("daily_change")
    return (
        compute_daily_debts(loans, transactions)
        .groupBy("account_guid")
        .agg(
            count("*").alias("point_count"),
            F.max("post_date").alias("last_date"),
            max_by("debt", "post_date").alias("remaining_debt"),
            regr_slope(
                col("debt") - col("starting_debt"), unix_date("post_date")
            ).alias("daily_change"),
        )
        .filter((col("point_count") >= MIN_TREND_POINTS) & (col("remaining_debt") > 0))
        .withColumn(
            "days_to_payoff",
            when(slope < -MIN_REPAYMENT_RATE, col("remaining_debt") / -slope),
        )
    )
