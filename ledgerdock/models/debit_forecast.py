"""Forecast daily debit counts to help detect anomalous deliveries."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_sub,
    datediff,
    day,
    dayofweek,
    explode,
    lead,
    lit,
    sequence,
    when,
    zeroifnull,
)

from ledgerdock.operators.postings import filter_debits
from ledgerdock.runtime.metadata import create_metadata_table
from ledgerdock.runtime.workspace import materialize

# Moving average window for the level: a whole number of weeks, covering about a month.
LEVEL_DAYS = 28

# Pseudocount that shrinks seasonal factors toward 1, stabilizing them when history is sparse.
PRIOR_DEBITS = 20.0


@dataclass(frozen=True)
class DebitForecast:
    """Daily debit forecast and its error metrics.

    ``days`` has ``post_date``, ``actual_count``, ``baseline_count`` and ``predicted_count``. The
    errors are mean absolute errors over those days, all of which are held out from training.
    """

    days: DataFrame
    model_error: float
    baseline_error: float


def forecast_daily_debits(
    transactions_df: DataFrame, cutoff: date, days_ahead: int
) -> DebitForecast:
    """Forecast daily debit counts after the cutoff as the recent level times two seasonal factors.

    The day-of-week and day-of-month factors are estimated from all history through the cutoff. The
    baseline is the mean of the last four weeks. The first aggregation leaves one row per calendar
    day, so the windows stay small regardless of input size.
    """
    post_date = col("post_date")
    actual_count = col("actual_count")
    training_count = when(post_date <= cutoff, actual_count)
    recent_count = when(post_date > cutoff - timedelta(days=LEVEL_DAYS), training_count)
    global_window = Window.partitionBy()
    centered_window = Window.orderBy(post_date).rowsBetween(
        -LEVEL_DAYS // 2, LEVEL_DAYS // 2 - 1
    )

    def estimate_factor(expected_count: Column, season_window: WindowSpec) -> Column:
        expected_total = F.sum(when(training_count.isNotNull(), expected_count)).over(
            season_window
        )
        return (
            zeroifnull(F.sum(training_count).over(season_window)) + PRIOR_DEBITS
        ) / (zeroifnull(expected_total) + PRIOR_DEBITS)

    level = col("level")
    weekly = col("weekly")
    seasonal = col("seasonal")
    recent_factor_sum = F.sum(when(recent_count.isNotNull(), seasonal)).over(
        global_window
    )
    forecast_df = (
        _daily_counts(transactions_df, cutoff, days_ahead)
        .withColumn("level", avg(training_count).over(centered_window))
        .withColumn(
            "weekly", estimate_factor(level, Window.partitionBy(dayofweek(post_date)))
        )
        .withColumn(
            "seasonal",
            weekly
            * estimate_factor(level * weekly, Window.partitionBy(day(post_date))),
        )
        .select(
            post_date,
            actual_count,
            avg(recent_count).over(global_window).alias("baseline_count"),
            (
                seasonal * F.sum(recent_count).over(global_window) / recent_factor_sum
            ).alias("predicted_count"),
        )
        .filter(post_date > cutoff)
    )
    mae_exprs = [
        avg(F.abs(actual_count - col(name)))
        for name in ("predicted_count", "baseline_count")
    ]
    days_df = materialize(forecast_df, "forecast")
    model_error, baseline_error = days_df.agg(*mae_exprs).first()
    return DebitForecast(days_df, model_error, baseline_error)


def _daily_counts(
    transactions_df: DataFrame, cutoff: date, days_ahead: int
) -> DataFrame:
    """Count debits per day through the forecast horizon, filling missing dates with zero."""
    end_date = cutoff + timedelta(days=days_ahead)
    boundary_rows = [(cutoff - timedelta(days=LEVEL_DAYS - 1), 0), (end_date, 0)]
    post_date = col("post_date")
    gap_end = coalesce(
        date_sub(lead(post_date).over(Window.orderBy(post_date)), 1), post_date
    )
    return (
        filter_debits(transactions_df)
        .filter(post_date <= end_date)
        .selectExpr("post_date", "1L AS debits")
        .union(
            create_metadata_table(
                transactions_df.sparkSession,
                boundary_rows,
                "post_date date, debits bigint",
            )
        )
        .groupBy(post_date)
        .agg(F.sum("debits").alias("debits"))
        .withColumn("quiet_days", datediff(gap_end, post_date))
        .withColumn("days_later", explode(sequence(lit(0), "quiet_days")))
        .selectExpr(
            "date_add(post_date, days_later) AS post_date",
            "if(days_later = 0, debits, 0) AS actual_count",
        )
    )
