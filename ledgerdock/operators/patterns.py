"""Pattern detection for postings: duplicates, reversals, peak outflows and outliers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    desc,
    expr,
    floor,
    last,
    log2,
    row_number,
    unix_date,
    when,
)

from ledgerdock.functions.money import exact_abs, negate, zero_if_null
from ledgerdock.operators.postings import (
    TRANSACTION_COLUMNS,
    account_window,
    aggregate_activity,
    filter_debits,
    filter_valid_postings,
    cumulative_window,
)
from ledgerdock.operators.skew import skew_aware_join, aggregate_by_key
from ledgerdock.runtime.workspace import materialize

# Amounts within one band of the median histogram differ by less than 10%.
_BANDS_PER_DOUBLING = 8


def find_duplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Return postings that occur more than once, with the total amount of the extra copies."""
    return (
        filter_valid_postings(transactions)
        .groupBy(*TRANSACTION_COLUMNS)
        .agg(count("*").alias("copies"))
        .filter("copies > 1")
        .withColumn("excess_amount", expr("transaction_amount * (copies - 1)"))
    )


def find_reversed_debits(transactions: DataFrame, within_days: int = 7) -> DataFrame:
    """Match debits to the next credit of the same amount and account, within ``within_days``.

    The as-of match uses a window over daily aggregates, which avoids a self-join.
    """
    signed_amount = col("transaction_amount")
    post_date = col("post_date")
    lookahead_window = cumulative_window(
        Window.partitionBy("account_guid", "amount").orderBy(post_date.desc())
    )
    has_credit = col("credits") > 0

    def next_credit_value(value: Column) -> Column:
        return last(when(has_credit, value), ignorenulls=True).over(lookahead_window)

    postings = filter_valid_postings(transactions).withColumn(
        "amount", exact_abs(signed_amount)
    )
    counts = count_if(signed_amount < 0).alias("debit_count"), count_if(
        signed_amount > 0
    ).alias("credits")
    return (
        aggregate_by_key(postings, ["account_guid", "amount"], "post_date", *counts)
        .withColumns(
            {
                "credit_date": next_credit_value(post_date),
                "credit_count": next_credit_value(col("credits")),
            }
        )
        .select(
            "account_guid",
            post_date.alias("debit_date"),
            "amount",
            "credit_date",
            datediff("credit_date", post_date).alias("gap_days"),
            "debit_count",
            "credit_count",
        )
        .filter((col("debit_count") > 0) & (col("gap_days") <= within_days))
    )


def compute_peak_outflow(transactions: DataFrame, window_days: int = 30) -> DataFrame:
    """Return each account's peak outflow over a rolling window of ``window_days`` calendar days.

    Ties resolve to the earliest window. Each rolling sum is the difference of two cumulative sums,
    so the cost is independent of the window length.
    """
    daily_window = account_window("day_no")
    current_window = daily_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    lagged_window = daily_window.rangeBetween(Window.unboundedPreceding, -window_days)

    def rolling_sum(measure: str) -> Column:
        return F.sum(measure).over(current_window) - zero_if_null(
            F.sum(measure).over(lagged_window)
        )

    rank_window = Window.partitionBy("account_guid").orderBy(
        desc("peak_amount"), "end_date"
    )
    return (
        aggregate_activity(
            filter_debits(transactions), unix_date("post_date").alias("day_no")
        )
        .select(
            "account_guid",
            date_from_unix_date("day_no").alias("end_date"),
            negate(rolling_sum("net_amount")).alias("peak_amount"),
            rolling_sum("posting_count").alias("debit_count"),
        )
        .withColumn("place", row_number().over(rank_window))
        .filter("place = 1")
        .drop("place")
    )


def find_outlier_debits(
    transactions: DataFrame, min_debits: int = 20, factor: int = 20
) -> DataFrame:
    """Return debits that exceed ``factor`` times their account's exact lower median.

    To avoid sorting all of an account's debits, a histogram over logarithmic bands locates the
    band containing the median. A second scan keeps only the debits in that band and the outlier
    candidates, and only the distinct amounts in the median band are ranked.
    """
    amount = col("size")
    median = col("median_size")
    banded_debits = (
        filter_debits(transactions)
        .withColumn("size", negate(col("transaction_amount")))
        .withColumn("band", floor(log2(amount) * _BANDS_PER_DOUBLING))
    )
    min_threshold = col("least") * factor
    median_bands = _find_median_bands(banded_debits).filter(
        (col("debit_count") >= min_debits) & (col("largest") > min_threshold)
    )
    in_median_band = col("band") == col("median_band")
    candidates = materialize(
        skew_aware_join(banded_debits, median_bands, "account_guid").filter(
            in_median_band | (amount > min_threshold)
        ),
        "debits",
    )
    medians = (
        candidates.filter(in_median_band)
        .groupBy("account_guid", "place_in_band", amount)
        .count()
        .withColumn(
            "place", F.sum("count").over(cumulative_window(account_window(amount)))
        )
        .filter("place >= place_in_band")
        .groupBy("account_guid")
        .agg(F.min(amount).alias("median_size"))
    )
    return (
        skew_aware_join(candidates, medians, "account_guid")
        .filter(amount > median * factor)
        .select(
            "account_guid",
            "post_date",
            "transaction_amount",
            median,
            (amount.cast("double") / median.cast("double")).alias("size_ratio"),
        )
    )


def _find_median_bands(banded_debits: DataFrame) -> DataFrame:
    """Return each account's ``median_band``, its minimum amount and the median's rank within it."""
    account_totals_window = Window.partitionBy("account_guid")
    return (
        banded_debits.groupBy("account_guid", col("band").alias("median_band"))
        .agg(
            count("*").alias("held"),
            F.min("size").alias("least"),
            F.max("size").alias("most"),
        )
        .withColumns(
            {
                "so_far": F.sum("held").over(
                    cumulative_window(account_window("median_band"))
                ),
                "debit_count": F.sum("held").over(account_totals_window),
                "largest": F.max("most").over(account_totals_window),
            }
        )
        .withColumn("place_in_band", expr("(debit_count + 1) div 2 - (so_far - held)"))
        .filter("place_in_band BETWEEN 1 AND held")
        .drop("held", "most", "so_far")
    )
