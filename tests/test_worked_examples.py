"""Tests for account and delivery jobs on a small ledger with hand-calculated expected results.

All names are fictitious, and one file is intentionally malformed.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest

from ledgerdock.plans import accounts, deliveries
from ledgerdock.plans.registry import get_all_jobs
from tests.awkward import ACCOUNTS, CHECKING, MEMBERS, TRANSACTIONS
from tests.support import to_multiset, build_manifest_csv, write_tables

JAN_10 = "2024-01-10"
JAN_20 = "2024-01-20"
MAR_5 = "2024-03-05"
Q1, Q2 = "2024-03-31", "2024-06-30"

# Account c has successive balances of 100, -20, 0 and 50. Account d has no transactions.
# Loan l is paid off on 20 January.
LEDGER_TABLES = {
    "members": [
        ("m", "Ilo", "Varn", "1980-01-01"),
        ("n", "Oda", "Teska", None),
        ("q", "Ulf"),
    ],
    "accounts": [
        ("c", "m", "2023-12-15"),
        ("c", "n", "2024-02-01"),
        ("d", "n", "2023-12-01"),
        ("l", "m", None),
    ],
    "checking": [("c", 100), ("c", 7), ("d", 150)],
    "loans": [("l", 60), ("k", "0.50")],
    "ledger_transactions": [
        ("c", -60, JAN_10),
        ("c", -60, JAN_10),
        ("c", 20, JAN_20),
        ("c", 50, MAR_5),
        ("l", 60, JAN_20),
        ("l", 5, MAR_5),
    ],
}

FILES = {
    f"{Q1}/INFORMATION_SCHEMA.csv": build_manifest_csv(
        CHECKING={"ACCOUNT_GUID": "text", "STARTING_BALANCE": "numeric(9,2)"}
    ),
    f"{Q1}/MEMBERS.csv": MEMBERS + "m,Ilo,Varn,1/1/1980\nn,Oda,Teska,\n",
    f"{Q1}/MEMBERS.CSV": "LAST_NAME,MEMBER_GUID\nNone,z\n",
    f"{Q1}/ACCOUNTS.csv": ACCOUNTS + "c,m,2023-12-15\nd,n,2023-12-01\n",
    f"{Q1}/CHECKING.csv": CHECKING + "c,100\nd,150\n",
    f"{Q1}/TRANSACTIONS.csv": TRANSACTIONS + f"c,-60,{JAN_10}\n" * 3,
    f"{Q1}/CUSTOM_FIELDS.csv": (
        "CUSTOM_TEXT,X,CUSTOM_NUMERIC,CUSTOM_DATE,CUSTOM_GUID\n a,x,007,NA,m\n"
    ),
    f"{Q2}/INFORMATION_SCHEMA.csv": build_manifest_csv(
        CHECKING={
            "STARTING_BALANCE": "numeric(12,2)",
            "ACCOUNT_GUID": "varchar",
            "FEE": "numeric",
        }
    ),
    f"{Q2}/MEMBERS.csv": MEMBERS + "n,Oda,Old,\nn,Oda,Varn,\np,Eki,Sool,\n",
    f"{Q2}/ACCOUNTS.csv": ACCOUNTS + "c,m,20231216\ne,p,\n",
    f"{Q2}/CHECKING.csv": CHECKING + "c,-75\nd,150\n",
    f"{Q2}/TRANSACTIONS.csv": TRANSACTIONS
    + f"c,-60,{JAN_10}\nc,50,{MAR_5}\nd,1,{Q2}\nd,2,\n",
    f"{Q2}/TRANSACTIONS.CSV": TRANSACTIONS + f"d,oops,{Q2}\n",
    f"{Q2}/CUSTOM_FIELDS.csv": "CUSTOM_GUID\nn\n",
}

EXPECTED = {
    accounts.daily_balances: [
        ("c", JAN_10, 2, -120, -20),
        ("c", JAN_20, 1, 20, 0),
        ("c", MAR_5, 1, 50, 50),
    ],
    accounts.monthly_statements: [
        ("c", "2024-01-01", 100, 20, 120, 3, 0),
        ("c", "2024-02-01", 0, 0, 0, 0, 0),
        ("c", "2024-03-01", 0, 50, 0, 1, 50),
    ],
    # Daily balances sum to 15,800: 9 days at 100, 10 at -20, 45 at 0 and 302 at 50.
    accounts.average_daily_balance: [("c", 15_800 / 366, -20, 10), ("d", 150, 150, 0)],
    accounts.overdraft_episodes: [("c", JAN_10, JAN_20, 10, -20)],
    accounts.dormant_accounts: [("c", 50, MAR_5, 301), ("d", 150, None, None)],
    accounts.largest_deposits: [("d", 1, 150, 0.75, 0.75), ("c", 2, 50, 0.25, 1)],
    accounts.loan_payoffs: [("l", JAN_20, 1, 5, -5)],
    accounts.loan_payment_aging: [("k", 0.5, None, None, "never paid")],
    accounts.total_assets_by_day: [
        (JAN_10, -240, -43.5),
        (JAN_20, 100, 56.5),
        (MAR_5, 105, 161.5),
    ],
    accounts.member_net_position: [
        ("m", 1, 50, 1, -5, 55),
        ("n", 2, 200, 0, 0, 200),
        ("q", 0, 0, 0, 0, 0),
    ],
    accounts.cash_flow_rollup: [
        ("month", "checking", 2024, 1, 3, 1, 20, 120, -100),
        ("month", "checking", 2024, 3, 1, 1, 50, 0, 50),
        ("year", "checking", 2024, None, 4, 1, 70, 120, -50),
        ("product", "checking", None, None, 4, 1, 70, 120, -50),
        ("month", "loan", 2024, 1, 1, 1, 60, 0, 60),
        ("month", "loan", 2024, 3, 1, 1, 5, 0, 5),
        ("year", "loan", 2024, None, 2, 1, 65, 0, 65),
        ("product", "loan", None, None, 2, 1, 65, 0, 65),
        ("all", None, None, None, 6, 2, 135, 120, 15),
    ],
    accounts.cohort_activity: [
        ("2023-12-01", 1, 2, 1, 0.5, -100),
        ("2023-12-01", 3, 2, 1, 0.5, 50),
    ],
    deliveries.conform_drift: [(7, "m", None, " a", "007")],
    deliveries.fill_missing_columns: [
        (2, "m", "Ilo", "Varn", "1980-01-01", ""),
        (2, "n", "Oda", "Teska", None, ""),
        (3, "z", None, None, None, "FIRST_NAME,DOB"),
        (9, "n", "Oda", "Old", None, ""),
        (9, "n", "Oda", "Varn", None, ""),
        (9, "p", "Eki", "Sool", None, ""),
    ],
    deliveries.merge_members: [
        ("m", "Ilo", "Varn", "1980-01-01", Q1, "unchanged"),
        ("n", "Oda", "Varn", None, Q2, "updated"),
        ("p", "Eki", "Sool", None, Q2, "inserted"),
        ("q", "Ulf", None, None, None, "kept"),
    ],
    deliveries.merge_new_transactions: [
        ("c", -60, JAN_10, 2, 3, 1),
        ("d", 1, Q2, 0, 1, 1),
        ("d", 2, None, 0, 1, 1),
    ],
    deliveries.verify_rows_stored: [
        (2, "MEMBERS", 2, 2, 0, True),
        (4, "ACCOUNTS", 2, 2, 0, True),
        (6, "TRANSACTIONS", 3, 2, 1, False),
        (9, "MEMBERS", 3, 0, 3, False),
        (10, "ACCOUNTS", 2, 0, 2, False),
        (12, "TRANSACTIONS", 4, 2, 2, False),
    ],
    deliveries.member_history: [
        ("m", Q1, Q2, "Ilo", "Varn", "1980-01-01"),
        ("n", Q1, Q2, "Oda", "Teska", None),
        ("n", Q2, None, "Oda", "Varn", None),
        ("p", Q2, None, "Eki", "Sool", None),
    ],
    deliveries.account_snapshot_changes: [
        (Q2, "c", "m", "changed", "2023-12-15", "2023-12-16"),
        (Q2, "d", "n", "removed", "2023-12-01", None),
        (Q2, "e", "p", "added", None, None),
    ],
    deliveries.manifest_changes: [
        (Q2, "CHECKING", "ACCOUNT_GUID", "moved", "string", "string", 1, 2),
        (
            Q2,
            "CHECKING",
            "STARTING_BALANCE",
            "retyped",
            "decimal(9,2)",
            "decimal(12,2)",
            2,
            1,
        ),
        (Q2, "CHECKING", "FEE", "added", None, "decimal(38,18)", None, 3),
    ],
    deliveries.preview_refreshes: [
        (Q1, "CHECKING", 2, None, "new"),
        (Q2, "CHECKING", 0, 2, "emptied"),
    ],
    deliveries.late_postings: [
        (Q1, "current", 3, -180, JAN_10),
        (Q2, "resent", 1, -60, JAN_10),
        (Q2, "late", 1, 50, MAR_5),
        (Q2, "current", 1, 1, Q2),
        (Q2, "undated", 1, 2, None),
    ],
    deliveries.rollforward_breaks: [(Q2, "c", Q1, -80, -75, 5)],
}


@pytest.fixture(scope="module")
def books(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), FILES, **LEDGER_TABLES)


@pytest.fixture(scope="module")
def answers(spark, books):
    with ThreadPoolExecutor(6) as pool:
        yield {
            job: pool.submit(lambda fn: fn(spark, books).collect(), job)
            for job in EXPECTED
        }
        pool.shutdown(cancel_futures=True)


def normalize_rows(rows):
    def normalize_value(value):
        if isinstance(value, Decimal | float):
            return round(float(value), 9)
        return str(value) if isinstance(value, date) else value

    return to_multiset(map(normalize_value, row) for row in rows)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_output_matches_expected_rows(answers, job):
    assert normalize_rows(answers[job].result()) == normalize_rows(EXPECTED[job])


def test_interest_is_rounded_and_compounded_each_month(spark, books):
    schedule_df = accounts.loan_interest_schedule(spark, books).sort(
        "account_guid", "schedule_month"
    )
    rows = schedule_df.collect()
    assert normalize_rows(row[2:] for row in rows[:24]) == {(0.5, 0, 0, 0.5): 24}
    # Monthly interest is 0.30 for 4 months, 0.31 for 6 and 0.32 for 3, followed by a payment of 60.
    assert normalize_rows([rows[24], *rows[36:40]]) == to_multiset(
        [
            ("l", "2023-01-01", 60, 0.3, 0, 60.3),
            ("l", "2024-01-01", 63.7, 0.32, 60, 4.02),
            ("l", "2024-02-01", 4.02, 0.02, 0, 4.04),
            ("l", "2024-03-01", 4.04, 0.02, 5, -0.94),
            ("l", "2024-04-01", -0.94, 0, 0, -0.94),
        ]
    )


def test_every_account_and_delivery_job_has_an_example():
    modules = {accounts.__name__, deliveries.__name__}
    jobs = {job for job in get_all_jobs().values() if job.__module__ in modules}
    assert jobs == {*EXPECTED, accounts.loan_interest_schedule}
