"""Portfolio-level aggregations by day, member, product and cohort."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bit_count,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    get,
    grouping_id,
    lag,
    lit,
    month,
    months_between,
    trunc,
    when,
    year,
)

from ledgerdock.functions.money import zero_if_null, total
from ledgerdock.operators.balances import (
    CHECKING,
    LOAN,
    asset_value,
    net_by_account,
    product_openings,
    union_products,
)
from ledgerdock.operators.postings import (
    account_window,
    aggregate_activity,
    get_creation_dates,
    get_ownerships,
    post_month,
    cumulative_window,
)
from ledgerdock.operators.skew import skew_aware_join


def compute_account_weights(checking: DataFrame, loans: DataFrame) -> DataFrame:
    """Count each account's product rows, which is the weight of its transactions in total assets."""
    valid_products = union_products(checking, loans).dropna()
    return valid_products.groupBy("account_guid").agg(count("*").alias("weight"))


def compute_opening_assets(checking: DataFrame, loans: DataFrame) -> DataFrame:
    """Return a single row with ``total_assets`` before any transactions are applied."""
    return product_openings(checking, loans).agg(
        total(asset_value()).alias("total_assets")
    )


def compute_daily_total_assets(
    checking: DataFrame, loans: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute end-of-day total assets for each day with transactions.

    Opening amounts and undated transactions are applied before the first day. The running total is
    computed over one row per calendar day.
    """
    asset_changes = (
        transactions.groupBy("account_guid", "post_date")
        .agg(F.sum("transaction_amount").alias("net"))
        .join(compute_account_weights(checking, loans), "account_guid", "left")
        .selectExpr("post_date", "net * weight AS effect")
    )
    opening_assets = product_openings(checking, loans).select(
        lit(None).cast("date"), asset_value()
    )
    running_total_window = cumulative_window(
        Window.orderBy(asc_nulls_first("post_date"))
    )
    return (
        asset_changes.union(opening_assets)
        .groupBy("post_date")
        .agg(total("effect").alias("day_change"))
        .withColumn("total_assets", F.sum("day_change").over(running_total_window))
        .filter("post_date IS NOT NULL")
    )


def compute_member_net_position(
    members: DataFrame,
    accounts: DataFrame,
    checking: DataFrame,
    loans: DataFrame,
    transactions: DataFrame,
) -> DataFrame:
    """Compute each member's checking total, debt and net position. Joint accounts count in full."""
    product = col("product")
    opening_amount = col("opening_amount")
    positions = (
        union_products(checking, loans)
        .groupBy("account_guid")
        .agg(
            F.max(when(product == CHECKING, opening_amount)).alias("starting_balance"),
            F.max(when(product == LOAN, opening_amount)).alias("starting_debt"),
        )
        .join(net_by_account(transactions), "account_guid", "left")
        .select(
            "account_guid",
            (col("starting_balance") + zero_if_null("net")).alias("balance"),
            (col("starting_debt") - zero_if_null("net")).alias("debt"),
        )
    )
    known_members = members.filter("member_guid IS NOT NULL").selectExpr(
        "member_guid", "true known"
    )
    return (
        skew_aware_join(get_ownerships(accounts), positions, "account_guid")
        .unionByName(known_members, allowMissingColumns=True)
        .groupBy("member_guid")
        .agg(
            bool_or("known").alias("known"),
            count("balance").alias("checking_count"),
            total("balance").alias("checking_total"),
            count("debt").alias("loan_count"),
            total("debt").alias("debt_total"),
            (total("balance") - total("debt")).alias("net_position"),
        )
        .filter("known")
        .drop("known")
    )


def build_cash_flow_rollup(
    checking: DataFrame, loans: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Roll up credits and debits by product, year and month, with subtotals and a grand total.

    Each account is flagged in its first active month, overall and per year. Distinct account counts
    then reduce to sums, so the rollup only needs one row per product and month.
    """
    has_single_product = F.min("product") == F.max("product")
    products = (
        union_products(checking, loans)
        .groupBy("account_guid")
        .agg(
            when(has_single_product, F.min("product"))
            .otherwise("both")
            .alias("product")
        )
    )
    previous_month = col("previous_month")
    monthly_totals = (
        aggregate_activity(transactions, post_month().alias("month"))
        .join(products, "account_guid", "left")
        .withColumn("previous_month", lag("month").over(account_window("month")))
        .groupBy(
            coalesce("product", lit("none")).alias("product"),
            year("month").alias("post_year"),
            month("month").alias("post_month"),
        )
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("posting_count", "credits", "debits")
            ],
            count("*").alias("in_month"),
            count_if(~year(previous_month).eqNullSafe(year("month"))).alias(
                "new_in_year"
            ),
            count_if(previous_month.isNull()).alias("new_overall"),
        )
    )
    # A rollup of an empty DataFrame has no grand total, so always include one all-null row.
    placeholder = transactions.sparkSession.range(1, numPartitions=1).select()
    rollup_level = bit_count(grouping_id())
    grains = lit(["month", "year", "product", "all"])
    account_counts = array(
        *map(total, ("in_month", "new_in_year", "new_overall", "new_overall"))
    )
    return (
        monthly_totals.unionByName(placeholder, allowMissingColumns=True)
        .rollup("product", "post_year", "post_month")
        .agg(
            get(grains, rollup_level).alias("grain"),
            total("posting_count").alias("posting_count"),
            get(account_counts, rollup_level).alias("account_count"),
            total("credits").alias("credits"),
            total("debits").alias("debits"),
        )
        .filter("posting_count > 0 OR grain = 'all'")
        .selectExpr("grain", "* EXCEPT (grain)", "credits - debits AS net_amount")
    )


def compute_cohort_activity(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count accounts with postings by opening-month cohort and months since opening."""
    cohorts = get_creation_dates(accounts).select(
        "account_guid", trunc("creation_date", "month").alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    return (
        aggregate_activity(transactions, post_month().alias("month"))
        .join(cohorts, "account_guid")
        .withColumn("age_months", months_between("month", "cohort_month").cast("int"))
        .filter("age_months >= 0")
        .groupBy("cohort_month", "age_months")
        .agg(
            count("*").alias("active_accounts"), F.sum("net_amount").alias("net_amount")
        )
        .join(cohort_sizes, "cohort_month")
        .selectExpr(
            "cohort_month",
            "age_months",
            "cohort_size",
            "active_accounts",
            "active_accounts / cohort_size AS active_share",
            "net_amount",
        )
    )
