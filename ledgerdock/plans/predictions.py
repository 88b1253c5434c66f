"""Jobs that train scoring, segmentation and forecasting models on ledger data."""

import json
import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerdock.models import segments
from ledgerdock.models.debit_forecast import forecast_daily_debits
from ledgerdock.models.overdraft_risk import assess_overdraft_risk
from ledgerdock.operators import loans
from ledgerdock.plans.periods import (
    LAST_FOUR_WEEKS_CUTOFF,
    LAST_QUARTER_CUTOFF,
    YEAR_END,
)
from ledgerdock.runtime.storage import Storage
from ledgerdock.runtime.workspace import new_output_path
from ledgerdock.sources.ledger import Ledger

log = logging.getLogger(__name__)


def overdraft_risk_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = LAST_QUARTER_CUTOFF,
    until: date = YEAR_END,
) -> DataFrame:
    """Return overdraft risk scores and actual outcomes for checking accounts in good standing."""
    ledger = Ledger.in_folder(spark, data_dir)
    horizon_days = (until - cutoff).days
    risk = assess_overdraft_risk(
        ledger.checking, ledger.transactions, cutoff, horizon_days
    )
    _report_model_metrics(spark, "overdraft-risk", cutoff, auc=risk.held_out_auc)
    return risk.scores


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster checking accounts into five segments by activity."""
    ledger = Ledger.in_folder(spark, data_dir)
    return segments.segment_accounts(ledger.checking, ledger.transactions)


def loan_payoff_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each open loan's repayment trend and time to payoff."""
    ledger = Ledger.in_folder(spark, data_dir)
    return loans.forecast_loan_payoff(ledger.loans, ledger.transactions)


def daily_debit_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = LAST_FOUR_WEEKS_CUTOFF,
    until: date = YEAR_END,
) -> DataFrame:
    """Return forecast and actual daily debit counts after the cutoff."""
    transactions = Ledger.in_folder(spark, data_dir).transactions
    forecast = forecast_daily_debits(transactions, cutoff, (until - cutoff).days)
    error_metrics = {
        "model_error": forecast.model_error,
        "baseline_error": forecast.baseline_error,
    }
    _report_model_metrics(spark, "debit-forecast", cutoff, **error_metrics)
    return forecast.days


def _report_model_metrics(
    spark: SparkSession, model: str, cutoff: date, **figures: float | None
) -> None:
    """Log a model's post-cutoff holdout metrics and write them to shared storage."""
    report = json.dumps({"model": model, "cutoff": str(cutoff), "held_out": figures})
    log.info("Model quality: %s", report)
    output_path = new_output_path(spark, model)
    Storage(spark, output_path).write_text(f"{output_path}/quality.json", report)
