"""Approximate aggregations and sampling for queries where exact results need a costly shuffle."""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from ledgerdock.functions.money import MONEY, exact_abs
from ledgerdock.functions.sql_text import string_literal
from ledgerdock.operators.postings import (
    TRANSACTION_COLUMNS,
    post_month,
    filter_valid_postings,
)
from ledgerdock.operators.skew import replicate_rows
from ledgerdock.runtime.metadata import create_metadata_table

# 2^14 registers give a sketch of 16 KiB with a standard error of 0.8%.
HLL_PRECISION = 14

# The maximum rank error is the row count divided by this value.
QUANTILE_ACCURACY = 2_000

ACCOUNT_BUCKETS = 1 << 15

# At or above this magnitude, a double may lose cent precision.
_LARGEST_EXACT_DOUBLE = 10**13


def build_hll_sketch(column: Column) -> Column:
    """Aggregate non-null strings, including empty strings, into a HyperLogLog sketch."""
    return hll_sketch_agg(when(column.isNotNull(), xxhash64(column)), HLL_PRECISION)


def build_monthly_account_sketches(transactions: DataFrame) -> DataFrame:
    """Compute each month's posting count and a mergeable HyperLogLog sketch of its accounts."""
    return (
        filter_valid_postings(transactions)
        .groupBy(post_month().alias("post_month"))
        .agg(
            count("*").alias("posting_count"),
            build_hll_sketch(col("account_guid")).alias("accounts"),
        )
    )


def estimate_active_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate active accounts by month, by year and overall using only the monthly sketches."""
    year = format_string("%04d", F.year("post_month"))
    month = format_string("%s-%02d", year, F.month("post_month"))
    periods = map_from_arrays(
        lit(["month", "year", "all"]), array(month, year, lit("all"))
    )
    return (
        sketches.select("*", explode(periods).alias("grain", "period_label"))
        .groupBy("grain", "period_label")
        .agg(
            F.sum("posting_count").alias("posting_count"),
            hll_sketch_estimate(hll_union_agg("accounts")).alias("active_accounts"),
        )
    )


def estimate_amount_quantiles(
    transactions: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of absolute credit and debit amounts for each month.

    Every estimate is an observed value. The sketch stores doubles, so the rare amounts that exceed
    double precision are looked up in a second scan, where Parquet statistics skip all other data.
    """
    amount = col("transaction_amount")
    group_cols = [
        post_month().alias("post_month"),
        when(amount > 0, "credit").otherwise("debit").alias("direction"),
    ]
    abs_amount = F.abs(amount.cast("double"))
    postings = filter_valid_postings(transactions).filter(amount != 0)
    large_amounts = (
        postings.filter(
            (amount >= _LARGEST_EXACT_DOUBLE) | (amount <= -_LARGEST_EXACT_DOUBLE)
        )
        .groupBy(*group_cols, abs_amount.alias("estimate"))
        .agg(F.min(exact_abs(amount)).alias("exact_size"))
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        postings.groupBy(*group_cols)
        .agg(
            count("*").alias("row_count"),
            percentile_approx(abs_amount, probabilities, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select("*", explode(by_percentile).alias("percentile_no", "estimate"))
        .join(large_amounts, ["post_month", "direction", "estimate"], "left")
        .select(
            "post_month",
            "direction",
            "percentile_no",
            "row_count",
            coalesce("exact_size", col("estimate").try_cast(MONEY)).alias(
                "size_estimate"
            ),
        )
    )


def find_heavy_hitter_accounts(
    transactions: DataFrame, min_share: float = 0.0005
) -> DataFrame:
    """Find accounts with at least ``min_share`` of all rows, without shuffling every account.

    The first pass counts rows in a fixed number of hash buckets. A heavy hitter's bucket must also
    meet the threshold, and at most ``1 / min_share`` buckets can, so the second pass counts only
    the accounts in those buckets. The resulting counts are exact.
    """
    bucketed = transactions.filter("account_guid IS NOT NULL").select(
        "account_guid", pmod(xxhash64("account_guid"), ACCOUNT_BUCKETS).alias("bucket")
    )
    total_rows = F.sum("count").over(Window.partitionBy())
    meets_threshold = col("count") >= col("total_rows") * lit(Decimal(str(min_share)))
    hot_buckets = (
        bucketed.groupBy("bucket")
        .count()
        .withColumn("total_rows", total_rows)
        .filter(meets_threshold)
    )
    return (
        bucketed.join(broadcast(hot_buckets.drop("count")), "bucket")
        .groupBy("account_guid", "total_rows")
        .count()
        .filter(meets_threshold)
        .selectExpr("account_guid", "count AS estimated_rows", "total_rows")
    )


def estimate_key_overlap(columns: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate containment for each ordered pair of single-column DataFrames.

    Containment is the fraction of the first column's distinct values found in the second. Sketch
    intersection is inaccurate when one set is much smaller than the other, so each value is instead
    reduced to a 64-bit hash and a bitmask of the columns that contain it. Only the counts per mask
    reach the final aggregation. Hash collisions are the only source of error.
    """
    bits = {name: 1 << index for index, name in enumerate(columns)}
    hashed = [
        df.toDF("key")
        .dropna()
        .selectExpr("xxhash64(key) AS key", f"{bits[name]}L AS mask")
        for name, df in columns.items()
    ]
    mask_counts = (
        reduce(DataFrame.union, hashed)
        .groupBy("key")
        .agg(bit_or("mask").alias("mask"))
        .groupBy("mask")
        .count()
    )
    spark = mask_counts.sparkSession
    pairs_sql = ", ".join(
        f"struct({string_literal(left)}, {string_literal(right)}, {bits[left]}L, {bits[right]}L)"
        for left, right in permutations(columns, 2)
    )
    from_count = F.sum(expr("if(mask & from_bit > 0, count, 0)"))
    overlap_count = F.sum(
        expr("if(mask & from_bit > 0 AND mask & to_bit > 0, count, 0)")
    )
    placeholder_df = create_metadata_table(spark, [(0, 0)], "mask bigint, count bigint")
    return (
        mask_counts.union(placeholder_df)
        .selectExpr(
            "*",
            f"inline(array({pairs_sql})) AS (from_column, to_column, from_bit, to_bit)",
        )
        .groupBy("from_column", "to_column")
        .agg(
            from_count.alias("from_distinct"),
            try_divide(overlap_count, from_count).alias("containment"),
        )
    )


def draw_audit_sample(
    transactions: DataFrame, certainty_threshold: int = 5000, seed: int = 0
) -> DataFrame:
    """Sample postings with probability ``min(abs(amount) / certainty_threshold, 1)``.

    ``weight`` is the inverse inclusion probability. Selection hashes the seed, the row and its
    index among duplicates, so the sample is independent of row order, partitioning and task
    retries. Rows with a probability of 0 or 1 bypass sampling and are not shuffled.
    """
    probability = least(
        F.abs(col("transaction_amount").cast("double")) / certainty_threshold, lit(1.0)
    )

    def is_sampled(copy_no: Column) -> Column:
        row_hash = xxhash64(lit(seed), *TRANSACTION_COLUMNS, copy_no.cast("bigint"))
        return shiftrightunsigned(row_hash, 11) / float(1 << 53) < probability

    row_count = col("count")
    postings = filter_valid_postings(transactions).select(*TRANSACTION_COLUMNS)
    candidates = (
        postings.filter((probability > 0) & (probability < 1))
        .groupBy(*TRANSACTION_COLUMNS)
        .count()
    )
    return (
        replicate_rows(
            candidates.filter((row_count > 1) | is_sampled(lit(1))), row_count
        )
        .filter(is_sampled(col("copy_no")))
        .select(*TRANSACTION_COLUMNS)
        .union(postings.filter(probability == 1))
        .withColumn("weight", 1 / probability)
    )
