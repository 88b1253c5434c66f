"""Test standard and custom reports on ledgers small enough to verify by hand. Names are synthetic."""

import json
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerdock.errors import ConfigurationError, NotLoadedError
from ledgerdock.plans import reporting
from ledgerdock.plans.sql import load_job_queries
from ledgerdock.reports import standard, text
from ledgerdock.reports.custom import ReportRegistry
from ledgerdock.runtime.metadata import create_metadata_table
from ledgerdock.sources.ledger import DELIVERED_SCHEMAS, Ledger
from tests.support import to_multiset, connect_duckdb, create_ledger, write_tables

# Maps each account to (owners, starting balances, starting debts, transaction amounts).
EDGE_CASES = {
    "zero": (["m1"], [10], [], [-10]),
    "idle": (["m1"], [-5], [], []),
    "null amount": (["m2"], [1], [], [None, -3]),
    "null opening": (["m1"], [None], [], [-9]),
    "doubled product": (["m1"], [-10, -10], [], [-1, -2]),
    "no owner": ([], [-7], [], []),
    "unknown owner": (["m9"], [-8], [], []),
    "joint": (["m1", "m2"], [-4], [], []),
    "doubled owner": (["m1", "m1"], [5], [], [-3]),
    "repaid": (["m1"], [], [50], [50]),
    "cent over": (["m1"], [], [50], ["50.01"]),
    "negative debt": (["m2"], [], [-2], []),
    "both": (["m1"], [0], [5], [6]),
    "orphan": ([], [], [], [99]),
}


@pytest.fixture
def edge_ledger(spark):
    tables = {
        table: [
            (account, value)
            for account, case in EDGE_CASES.items()
            for value in case[index]
        ]
        for index, table in enumerate(
            ["accounts", "checking", "loans", "ledger_transactions"]
        )
    }
    return create_ledger(
        spark, members=[("m1", "Ilo", "Varn"), ("m2", None, "Teska")], **tables
    )


def test_text_report_renders_edge_cases(edge_ledger, tmp_path):
    text.write_report(text.report_lines(edge_ledger), str(tmp_path / "report"))
    report_text = "".join(
        part.read_text() for part in sorted(tmp_path.glob("report/part-*"))
    )
    assert report_text.splitlines() == [
        "Overdrawn Checking Accounts:",
        "Member: Ilo Varn | Account: doubled owner | Balance: -1.00",
        "Member: Ilo Varn | Account: doubled product | Balance: -16.00",
        "Member: Ilo Varn | Account: idle | Balance: -5.00",
        "Member: Ilo Varn | Account: joint | Balance: -4.00",
        "Member: None Teska | Account: joint | Balance: -4.00",
        "Member: None Teska | Account: null amount | Balance: -2.00",
        "",
        "Overpaid Loans:",
        "Member: Ilo Varn | Account: both | Overpaid Amount: 1.00",
        "Member: Ilo Varn | Account: cent over | Overpaid Amount: 0.01",
        "Member: None Teska | Account: negative debt | Overpaid Amount: 2.00",
        "",
        "Total Assets:",
        "-30.99",
    ]


def test_text_report_handles_empty_ledger(spark):
    lines = text.report_lines(create_ledger(spark)).select("section_no", "line")
    assert to_multiset(lines) == to_multiset(
        [(1, "None found."), (2, "None found."), (3, "0.00")]
    )


GUIDS = st.sampled_from([None, "x", "y"])
AMOUNTS = st.none() | st.decimals(-9, 9, places=2)


def rows_strategy(*column_strategies):
    return st.lists(st.tuples(*column_strategies), min_size=4, max_size=8)


@settings(max_examples=5, deadline=None)
@given(
    tables=st.fixed_dictionaries(
        {
            "members": rows_strategy(GUIDS, GUIDS),
            "accounts": rows_strategy(GUIDS, GUIDS),
            **dict.fromkeys(
                ["checking", "loans", "ledger_transactions"],
                rows_strategy(GUIDS, AMOUNTS),
            ),
        }
    )
)
def test_aggregating_before_join_matches_aggregating_after_join(
    spark, tmp_path_factory, tables
):
    data_dir = write_tables(tmp_path_factory.mktemp("books"), **tables)
    for name in "overdrawn_checking_accounts", "overpaid_loans", "total_assets":
        expected = connect_duckdb(data_dir).sql(load_job_queries()[name]).fetchall()
        assert to_multiset(getattr(reporting, name)(spark, data_dir)) == to_multiset(
            expected
        )


@pytest.mark.parametrize(
    "report", [*standard.STANDARD_REPORTS.values(), text.report_lines]
)
def test_reports_raise_not_loaded_error_for_missing_table(
    spark, warehouse, tmp_path, report
):
    for ledger in Ledger.in_store(warehouse), Ledger.in_folder(spark, str(tmp_path)):
        with pytest.raises(NotLoadedError, match="Run the load first"):
            report(ledger)


def test_report_errors_identify_undeclared_or_non_numeric_column(warehouse):
    warehouse.recreate(DELIVERED_SCHEMAS)
    key_only_schema = DELIVERED_SCHEMAS["LOANS"][:1]
    warehouse.recreate({"LOANS": key_only_schema})
    with pytest.raises(NotLoadedError, match="LOANS.STARTING_DEBT is not declared"):
        standard.total_assets(Ledger.in_store(warehouse))
    warehouse.recreate({"LOANS": key_only_schema.add("STARTING_DEBT", "string")})
    with pytest.raises(NotLoadedError, match="LOANS.STARTING_DEBT is not NUMERIC"):
        standard.total_assets(Ledger.in_store(warehouse))


def test_custom_report_runs_alongside_standard_reports(spark, edge_ledger):
    registry = ReportRegistry(spark)
    registry.register(
        "largest",
        "WITH t AS (SELECT max(TRANSACTION_AMOUNT) amount FROM TRANSACTIONS) "
        "SELECT amount, '{x}' AS label, NULL::date AS day FROM t -- the end;",
    )
    assert registry.run("largest", edge_ledger).collect() == [
        (Decimal(99), "{x}", None)
    ]
    rows = registry.run_all(edge_ledger).collect()
    assert {row.report for row in rows} == {
        "overdrawn",
        "overpaid",
        "total_assets",
        "largest",
    }
    assert json.loads(dict(rows)["largest"]) == {
        "amount": 99,
        "label": "{x}",
        "day": None,
    }
    assert not spark.sql("SHOW VIEWS").collect()


def test_invalid_custom_reports_raise_clear_errors_without_side_effects(
    spark, warehouse, edge_ledger
):
    registry = ReportRegistry(spark)
    registry.register("drop", f"DROP DATABASE {warehouse.database}")
    registry.register("typo", "SELECT nothing FROM loans")
    for name in "drop", "typo", "unknown":
        with pytest.raises(ConfigurationError, match=name):
            registry.run(name, edge_ledger)
    with pytest.raises(NotLoadedError, match="Run the load first"):
        registry.run("typo", Ledger.in_store(warehouse))
    with pytest.raises(ConfigurationError, match="already"):
        registry.register("overdrawn", "SELECT 1")
    assert spark.catalog.databaseExists(warehouse.database)


def test_example_report_totals_match_source_counts(spark, awkward_dir):
    rows = reporting.custom_sql_report(spark, awkward_dir).collect()

    def sum_column(report, column):
        return sum(
            json.loads(row.row_json)[column] for row in rows if row.report == report
        )

    counts_sql = (
        "SELECT (SELECT count(post_date) FROM ledger_transactions), "
        "(SELECT count(DISTINCT member_guid) FROM members), (SELECT count(*) FROM custom_fields)"
    )
    assert connect_duckdb(awkward_dir).sql(counts_sql).fetchall()[0] == (
        sum_column("quarterly_turnover", "transaction_count"),
        sum_column("members_by_birth_decade", "member_count"),
        sum_column("custom_field_usage", "entry_count"),
    )


def test_amounts_declared_at_different_scales_are_not_rounded_early(spark):
    high_scale_loans = create_metadata_table(
        spark,
        [("a", Decimal("0.004")), ("b", Decimal("0.004"))],
        "account_guid string, starting_debt decimal(38,18)",
    )
    base_ledger = create_ledger(spark, checking=[("c", 1)])
    mixed_scale_ledger = Ledger(
        lambda table: high_scale_loans if table == "loans" else base_ledger.table(table)
    )
    assert standard.total_assets(mixed_scale_ledger).first().total_assets == Decimal(
        "0.992"
    )
