"""Evaluate the models on held-out data and check for leakage of future data."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from ledgerdock.models.debit_forecast import forecast_daily_debits
from ledgerdock.models.overdraft_risk import assess_overdraft_risk
from ledgerdock.models.segments import segment_accounts
from ledgerdock.plans import inspection, predictions
from ledgerdock.plans.sql import prepend_ctes
from ledgerdock.sources.ledger import Ledger
from tests.awkward import ACCOUNTS, BANK_TABLES, MEMBERS
from tests.support import (
    to_multiset,
    connect_duckdb,
    create_ledger,
    build_manifest_csv,
    write_tables,
)

RISK_CUTOFF = date(2024, 9, 30)
FORECAST_CUTOFF = date(2024, 12, 3)

OUTCOMES_SQL = """
    SELECT account_guid,
        starting_balance + coalesce(sum(net_amount) FILTER (post_date <= '2024-09-30'), 0) AS held,
        count(*) FILTER (post_date BETWEEN '2024-10-01' AND '2024-12-31' AND balance < 0) > 0
    FROM single_checking LEFT JOIN checking_days USING (account_guid, starting_balance)
    GROUP BY account_guid, starting_balance HAVING held >= 0
"""


def run_reference_query(data_dir, query):
    return connect_duckdb(data_dir).sql(prepend_ctes("ledger", query)).fetchall()


def test_risk_model_meets_held_out_auc_without_leakage(spark, medium_dir):
    ledger = Ledger.in_folder(spark, medium_dir)
    assessment = assess_overdraft_risk(
        ledger.checking, ledger.transactions, RISK_CUTOFF, 92
    )
    scores = assessment.scores.collect()
    assert to_multiset(row[:3] for row in scores) == to_multiset(
        run_reference_query(medium_dir, OUTCOMES_SQL)
    )
    risks = np.array([row.risk for row in scores])
    outcomes = np.array([row.went_overdrawn for row in scores])
    auc = (np.sign(risks[outcomes, None] - risks[~outcomes]).mean() + 1) / 2
    assert auc >= 0.75
    assert assessment.held_out_auc == pytest.approx(auc, abs=0.005)

    history_df = ledger.transactions.filter(col("post_date") <= RISK_CUTOFF)
    history_only_scores = assess_overdraft_risk(
        ledger.checking, history_df, RISK_CUTOFF, 92
    ).scores.collect()
    assert {r.account_guid: r.risk for r in history_only_scores} == pytest.approx(
        {r.account_guid: r.risk for r in scores}
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_risk_is_valid_probability_on_sparse_data(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scores = predictions.overdraft_risk_model(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in scores) == to_multiset(
        run_reference_query(data_dir, OUTCOMES_SQL)
    )
    assert all(0 <= row.risk <= 1 for row in scores)


def test_risk_model_handles_no_overdraft_history(spark):
    ledger = create_ledger(spark, checking=[("a", 5)])
    assessment = assess_overdraft_risk(
        ledger.checking, ledger.transactions, RISK_CUTOFF, 92
    )
    assert 0 < assessment.scores.first().risk < 0.5
    assert assessment.held_out_auc is None


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_segments_have_low_within_cluster_variance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = predictions.account_segments(spark, data_dir).collect()
    activity_sql = """
        SELECT account_guid, count(*), sum(greatest(transaction_amount, 0)),
            -sum(least(transaction_amount, 0))
        FROM postings SEMI JOIN checking USING (account_guid) GROUP BY ALL
    """
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        run_reference_query(data_dir, activity_sql)
    )
    features = np.log1p(np.array([row[1:4] for row in rows], dtype=float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row.segment for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.35 * (features**2).sum()


@pytest.mark.parametrize("amounts", [[], [1, 1], [1, 1, 50]])
def test_identical_accounts_share_segment_on_small_inputs(spark, amounts):
    transactions = [(f"a{n}", amount, "2024-01-01") for n, amount in enumerate(amounts)]
    checking = [row[:1] for row in transactions]
    ledger = create_ledger(spark, checking=checking, ledger_transactions=transactions)
    rows = segment_accounts(ledger.checking, ledger.transactions).collect()
    assert len(rows) == len(amounts)
    assert len({(row.credits, row.segment) for row in rows}) == len(set(amounts))
    assert len({row.segment for row in rows}) == len(set(amounts))


def test_debit_forecast_beats_mean_baseline_without_leakage(spark, medium_dir):
    transactions = Ledger.in_folder(spark, medium_dir).transactions
    forecast = forecast_daily_debits(transactions, FORECAST_CUTOFF, 28)
    days = sorted(forecast.days.collect())
    daily_counts_sql = """
        SELECT count(*) FROM postings
        WHERE transaction_amount < 0 AND post_date BETWEEN '2024-11-06' AND '2024-12-31'
        GROUP BY post_date ORDER BY post_date
    """
    history_counts, actual_counts = np.reshape(
        run_reference_query(medium_dir, daily_counts_sql), (2, 28)
    )
    assert [day.actual_count for day in days] == list(actual_counts)
    assert [day.baseline_count for day in days] == pytest.approx(
        [history_counts.mean()] * 28
    )
    predicted_counts = [day.predicted_count for day in days]
    assert forecast.model_error == pytest.approx(
        np.abs(actual_counts - predicted_counts).mean()
    )
    assert forecast.model_error <= 0.75 * forecast.baseline_error

    history_df = transactions.filter(col("post_date") <= FORECAST_CUTOFF)
    history_only_forecast = sorted(
        forecast_daily_debits(history_df, FORECAST_CUTOFF, 28).days.collect()
    )
    assert [day.predicted_count for day in history_only_forecast] == pytest.approx(
        predicted_counts
    )


def test_debit_forecast_is_zero_for_empty_ledger(spark, empty_dir):
    days = predictions.daily_debit_forecast(spark, empty_dir)
    assert to_multiset(days) == to_multiset(
        (date(2024, 12, day), 0, 0, 0) for day in range(4, 32)
    )


def test_column_mapping_uses_values_and_leaves_unrelated_columns_unmapped(
    spark, tmp_path, empty_dir
):
    # The member data in these files is synthetic.
    members = "".join(
        f"m-{n},Ilo{'a' * n},Varn{'e' * n},1980-01-{n + 10}\n" for n in range(12)
    )
    accounts = "".join(f"a-{n},m-{n},2020-02-{n + 10}\n" for n in range(12))
    files = {
        "2024-01-01/MEMBERS.csv": MEMBERS + members,
        "2024-01-01/ACCOUNTS.csv": ACCOUNTS + accounts,
        "2024-02-01/MEMBERS.csv": "MEMBER_GUID,GIVEN,FAMILY,DOB\n" + members,
        "2024-02-01/export7.csv": "C1,C2,C3\n" + accounts,
        "2024-02-01/WEATHER.csv": "WHEN,WIND\n2001-01-01,3.5 km/h\n",
    }
    manifest = build_manifest_csv(**BANK_TABLES)
    files |= {f"2024-0{month}-01/INFORMATION_SCHEMA.csv": manifest for month in (1, 2)}
    suggestions = inspection.suggest_column_mapping(
        spark, write_tables(tmp_path, files)
    ).collect()
    assert {
        row.column_name: (row.suggested_table, row.suggested_column)
        for row in suggestions
    } == {
        "GIVEN": ("MEMBERS", "FIRST_NAME"),
        "FAMILY": ("MEMBERS", "LAST_NAME"),
        "C1": ("ACCOUNTS", "ACCOUNT_GUID"),
        "C2": ("ACCOUNTS", "MEMBER_GUID"),
        "C3": ("ACCOUNTS", "CREATION_DATE"),
        "WHEN": (None, None),
        "WIND": (None, None),
    }
    assert inspection.suggest_column_mapping(spark, empty_dir).isEmpty()
