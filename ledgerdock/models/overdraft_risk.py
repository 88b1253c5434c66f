"""Predict each checking account's overdraft probability for the period after a cutoff date."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    exp,
    explode,
    get,
    greatest,
    least,
    lit,
    log1p,
    sequence,
    when,
)

from ledgerdock.functions.money import total
from ledgerdock.operators.checking import daily_balances
from ledgerdock.operators.postings import get_starting_balances
from ledgerdock.runtime.workspace import materialize

# Number of past periods to train on, each with features as of the end of the preceding period.
TRAINING_PERIODS = 4

# Number of periods of account history used to compute features.
LOOKBACK_PERIODS = 3


@dataclass(frozen=True)
class RiskAssessment:
    """Overdraft risk scores and their holdout evaluation.

    ``scores`` has ``account_guid``, ``balance``, ``went_overdrawn`` and ``risk``.
    ``held_out_auc`` is the area under the ROC curve for the period after the cutoff, or None if
    that period contains only one class.
    """

    scores: DataFrame
    held_out_auc: float | None


def assess_overdraft_risk(
    checking_df: DataFrame, transactions_df: DataFrame, cutoff: date, period_days: int
) -> RiskAssessment:
    """Score accounts that are not overdrawn on the cutoff date, using logistic regression.

    Dates are bucketed into periods of ``period_days``, with period 0 ending on the cutoff date.
    Training features and labels come from periods up to and including 0. Period 1 supplies only
    the ``went_overdrawn`` label used to evaluate the scores.
    """
    is_training = col("as_of") < 0
    label = col("went_overdrawn")
    examples_df = materialize(
        _build_examples(checking_df, transactions_df, cutoff, period_days), "examples"
    )
    count_exprs = [
        count_if(a & b) for a in (is_training, ~is_training) for b in (label, ~label)
    ]
    train_positives, train_negatives, holdout_positives, holdout_negatives = (
        examples_df.agg(*count_exprs).first()
    )
    if train_positives and train_negatives:
        risk = _fitted_risk(examples_df.filter(is_training))
    else:
        risk = lit((train_positives + 1) / (train_positives + train_negatives + 2))
    holdout_df = examples_df.filter(~is_training)
    scores_df = holdout_df.select("account_guid", "balance", label, risk.alias("risk"))
    auc = None
    if holdout_positives and holdout_negatives:
        labeled_df = scores_df.withColumn("label", label.cast("double"))
        auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(
            labeled_df
        )
    return RiskAssessment(scores_df, auc)


def _fitted_risk(examples_df: DataFrame) -> Column:
    """Fit a logistic regression and return its probability as an expression over ``features``."""
    training_df = examples_df.select(
        array_to_vector(col("features")).alias("features"),
        col("went_overdrawn").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4).fit(training_df)
    terms = (
        get("features", i) * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _build_examples(
    checking_df: DataFrame, transactions_df: DataFrame, cutoff: date, period_days: int
) -> DataFrame:
    """Build one example per account and ``as_of`` period with a non-negative closing balance."""
    period_index = ceil(datediff("post_date", lit(cutoff)) / period_days)
    min_period = -(TRAINING_PERIODS + LOOKBACK_PERIODS)
    net_amount = col("net_amount")
    end_date = date_add(lit(cutoff), period_days)
    period_stats_df = (
        daily_balances(
            checking_df, transactions_df.filter(col("post_date") <= end_date)
        )
        .groupBy(
            "account_guid", greatest(period_index, lit(min_period)).alias("period")
        )
        .agg(
            F.sum(net_amount).alias("net"),
            F.sum(least(net_amount, lit(0))).alias("outflow"),
            F.min(net_amount).alias("worst_day"),
            F.min("balance").alias("lowest"),
            count("*").alias("active_days"),
        )
    )
    period_lag = col("as_of") - col("period")
    starting_balance = col("starting_balance")

    def restrict_to_lookback(col_name: str) -> Column:
        return when(period_lag.between(0, LOOKBACK_PERIODS - 1), col(col_name))

    return (
        get_starting_balances(checking_df)
        .join(period_stats_df, "account_guid", "left")
        .withColumn("as_of", explode(sequence(lit(-TRAINING_PERIODS), lit(0))))
        .groupBy("account_guid", starting_balance, "as_of")
        .agg(
            (starting_balance + total(when(period_lag >= 0, col("net")))).alias(
                "balance"
            ),
            (count_if((period_lag == -1) & (col("lowest") < 0)) > 0).alias(
                "went_overdrawn"
            ),
            *[
                total(restrict_to_lookback(name)).alias(name)
                for name in ("net", "outflow", "active_days")
            ],
            *[
                F.min(restrict_to_lookback(name)).alias(name)
                for name in ("worst_day", "lowest")
            ],
            total(when(period_lag == 0, col("active_days"))).alias(
                "latest_active_days"
            ),
            (count_if(period_lag >= 0) == 0).alias("never_used"),
        )
        .filter("balance >= 0")
        .select(
            "account_guid",
            "as_of",
            "balance",
            "went_overdrawn",
            _build_features().alias("features"),
        )
    )


def _build_features() -> Column:
    """Build features for account activity and balance relative to average outflow per period."""
    balance = col("balance").cast("double")
    smoothed_outflow = 1 - col("outflow").cast("double") / LOOKBACK_PERIODS
    avg_net_flow = col("net").cast("double") / LOOKBACK_PERIODS
    min_daily_net = least(col("worst_day").cast("double"), lit(0.0))
    return array(
        log1p(balance),
        log1p("active_days"),
        log1p("latest_active_days"),
        col("never_used").cast("double"),
        asinh(balance / smoothed_outflow),
        asinh((balance + avg_net_flow) / smoothed_outflow),
        asinh(coalesce(col("lowest").cast("double"), balance) / smoothed_outflow),
        asinh(balance / (1 - min_daily_net)),
    )
