"""Tests for the state that streaming jobs persist across micro-batches and batch retries."""

import random
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from ledgerdock.plans.sql import load_job_queries
from ledgerdock.plans.streams import (
    stream_daily_close,
    stream_distinct_transactions,
    stream_total_assets,
)
from ledgerdock.runtime.metadata import create_metadata_table
from ledgerdock.runtime.storage import Storage
from ledgerdock.sources.ledger import DELIVERED_SCHEMAS
from ledgerdock.streaming.alerts import OverdraftAlerts
from ledgerdock.streaming.balances import AccountBalances, TotalAssets
from ledgerdock.streaming.daily_close import DailyClose
from ledgerdock.streaming.distinct import DistinctTransactions
from ledgerdock.streaming.file_load import LandingWatcher
from ledgerdock.streaming.upserts import UpsertTable
from tests.awkward import LOANS
from tests.support import (
    create_arrow_table,
    to_multiset,
    connect_duckdb,
    create_ledger,
    settings_of,
    write_files,
    write_tables,
)


def day(day_of_month):
    return date(2024, 1, day_of_month)


@pytest.fixture
def state(tmp_path):
    return str(tmp_path / "state")


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that runs a job on one new micro-batch.

    With crash=True, the batch fails after the job's writes but before Spark commits it,
    and is then retried.
    """
    input_dir = tmp_path / "feed"
    input_dir.mkdir()
    stream_df = spark.readStream.schema(
        create_ledger(spark).transactions.schema
    ).parquet(str(input_dir))

    def run_batch(job, *rows, crash=False):
        path = input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
        pq.write_table(create_arrow_table("ledger_transactions", rows), path)
        if crash:
            original_apply = job.apply

            def apply_and_fail(batch_df, batch_id):
                original_apply(batch_df, batch_id)
                raise RuntimeError("power cut")

            with pytest.MonkeyPatch.context() as patch:
                patch.setattr(job, "apply", apply_and_fail)
                with pytest.raises(StreamingQueryException, match="power cut"):
                    job.start(stream_df, availableNow=True).awaitTermination()
        job.start(stream_df, availableNow=True).awaitTermination()

    return run_batch


def test_balances_are_idempotent_on_retry_and_store_only_changes(spark, state, feed):
    ledger = create_ledger(
        spark, checking=[("a", 10), ("b", 1)], loans=[("a", 50), ("a", 50)]
    )
    feed(
        AccountBalances(ledger.checking, ledger.loans, state),
        ("a", 5),
        ("x", 9),
        crash=True,
    )
    job = AccountBalances(ledger.checking, ledger.loans, state)
    feed(job, ("a", 1, day(1)))
    assert to_multiset(job.read()) == to_multiset(
        [("checking", "a", 10, 16), ("checking", "b", 1, 1), ("loan", "a", 50, 38)]
    )
    assert to_multiset(
        job.balances.changes.partition(1).select("account_guid")
    ) == to_multiset("aa")


def test_total_assets_are_stored_after_each_batch(spark, state, feed):
    ledger = create_ledger(spark, checking=[("a", 10)], loans=[("b", 4)])
    feed(
        TotalAssets(ledger.checking, ledger.loans, state),
        ("a", 5),
        ("x", 9),
        crash=True,
    )
    job = TotalAssets(ledger.checking, ledger.loans, state)
    feed(job, ("b", 1))
    assert to_multiset(job.figures.read()) == to_multiset(
        [(6, 0, -1), (11, 2, 0), (12, 3, 1)]
    )


def test_late_rows_retract_update_and_insert_alerts(spark, state, feed):
    job = OverdraftAlerts(
        create_ledger(spark, checking=[("a", 10), ("b", 0)]).checking, state
    )
    feed(
        job, ("a", -15, day(5)), ("a", -10, day(9)), ("b", -3, day(4)), ("b", 3, day(6))
    )
    assert to_multiset(job.read()) == to_multiset(
        [("a", day(5), 10, -5), ("b", day(4), 0, -3)]
    )
    feed(job, ("a", 5, day(2)), ("b", 1, day(1)), crash=True)
    assert to_multiset(job.read()) == to_multiset(
        [("a", day(9), 0, -10), ("b", day(4), 1, -2)]
    )
    feed(job, ("a", -1, day(5)), ("b", -2, day(20)))
    expected = [("a", day(5), 15, -1), ("b", day(4), 1, -2), ("b", day(20), 1, -1)]
    assert to_multiset(job.read()) == to_multiset(expected)


def test_alerts_are_exact_when_accounts_share_state_keys(spark, state, tmp_path):
    rng = random.Random(0)
    multipliers = {f"a{n}": 10 ** rng.choice([0, 8, 17, 34]) for n in range(640)}
    checking = [
        (account, rng.randint(-2, 5) * factor)
        for account, factor in multipliers.items()
    ]
    rows = [
        (
            account,
            f"{rng.randint(-5, 5) * factor}.0{rng.randrange(2)}",
            day(rng.randint(1, 9)),
        )
        for _ in range(8)
        for account, factor in multipliers.items()
    ]
    (tmp_path / "feed").mkdir()
    for n, batch in enumerate([rows[:3000], rows[3000:]]):
        pq.write_table(
            create_arrow_table("ledger_transactions", batch),
            tmp_path / f"feed/{n}.parquet",
        )
    ledger = create_ledger(spark, checking=checking)
    job = OverdraftAlerts(ledger.checking, state)
    reader = spark.readStream.schema(ledger.transactions.schema).option(
        "maxFilesPerTrigger", 1
    )
    query = job.start(reader.parquet(str(tmp_path / "feed")), availableNow=True)
    query.awaitTermination()
    data_dir = write_tables(tmp_path, checking=checking, ledger_transactions=rows)
    expected = (
        connect_duckdb(data_dir)
        .sql(load_job_queries()["stream_overdraft_alerts"])
        .fetchall()
    )
    assert len(expected) > 200 and to_multiset(job.read()) == to_multiset(expected)
    assert [p.stateOperators[0].numRowsUpdated for p in query.recentProgress] == [
        11,
        11,
    ]


def test_closed_day_totals_are_immutable(spark, state, feed):
    job = DailyClose(spark, state)
    feed(job, ("a", 1, day(1)), ("a", 2, day(2)), ("a", None, day(9)), ("a", 7, None))
    assert to_multiset(job.closed.read()) == to_multiset([(day(1), 1, 1, 0)])
    feed(job, ("a", 10, day(1)), (None, 20, day(2)), ("a", 3, day(10)), crash=True)
    assert to_multiset(job.closed.read()) == to_multiset(
        [(day(1), 1, 1, 0), (day(2), 2, 22, 1)]
    )
    job.close_remaining()
    job.close_remaining()
    feed(job, ("a", 30, day(10)))
    assert job.undated.read().count() == 1
    assert to_multiset(job.read()) == to_multiset(
        [
            (day(1), 2, 11, 1, 1, 1, 10),
            (day(2), 2, 22, 2, 22, 0, 0),
            (day(9), 1, 0, 1, 0, 0, 0),
            (day(10), 2, 33, 1, 3, 1, 30),
        ]
    )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
def test_closed_totals_plus_adjustments_equal_daily_totals(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    daily_rows = stream_daily_close(spark, data_dir).collect()
    totals_sql = """
        SELECT post_date, count(*), coalesce(sum(transaction_amount), 0)
        FROM ledger_transactions WHERE post_date IS NOT NULL GROUP BY ALL
    """
    assert to_multiset(row[:3] for row in daily_rows) == to_multiset(
        connect_duckdb(data_dir).sql(totals_sql).fetchall()
    )
    for row in daily_rows:
        assert row.closed_count + row.adjustment_count == row.row_count
        assert row.closed_amount + row.adjustment_amount == row.net_amount


def test_replayed_transactions_are_deduplicated(spark, state, feed):
    job = DistinctTransactions(spark, state)
    rows = [
        ("a", 1, day(1)),
        ("a", 1, day(30)),
        (None, None, None),
        ("a", None, day(1)),
    ]
    feed(job, *rows, *rows, crash=True)
    feed(job, rows[2])
    feed(job, *rows, ("A", 1, date(1999, 1, 1)))
    assert to_multiset(job.read()) == to_multiset([*rows, ("A", 1, date(1999, 1, 1))])


def test_watcher_loads_each_file_once_and_records_rejections(spark, state, tmp_path):
    root = str(tmp_path / "landing 100%")

    def run_watcher(files):
        write_files(root, files)
        watcher = LandingWatcher(
            spark, root, state, {"LOANS": DELIVERED_SCHEMAS["LOANS"]}
        )
        watcher.watch(availableNow=True).awaitTermination()
        return watcher.tables

    run_watcher(
        {
            "2024-02-01/LOANS.csv": LOANS + "a,1\n",
            "2024-02-01/LOANS.csv.tmp": LOANS + "t,0\n",
        }
    )
    run_watcher({"2024-03-01/LOANS.csv": ""})
    tables = run_watcher(
        {"2024-01-01/LOANS.csv": "STARTING_DEBT,ACCOUNT_GUID\n2,late\n"}
    )
    assert to_multiset(tables.read("LOANS").drop("file_id")) == to_multiset(
        [("a", 1), ("late", 2)]
    )
    assert to_multiset(tables.journal().select("error")) == {
        (None,): 2,
        ("the file has no header",): 1,
    }


@pytest.mark.parametrize("make_job", [DistinctTransactions, OverdraftAlerts])
def test_state_updates_per_batch_stay_constant_with_late_rows(
    spark, state, tmp_path, make_job
):
    ledger = create_ledger(spark, checking=[(f"a{n}", 0) for n in range(30)])
    job = make_job(
        spark if make_job is DistinctTransactions else ledger.checking, state
    )
    (tmp_path / "feed").mkdir()
    for n in range(30):
        rows = [(f"a{n}", -1, day(1)), (f"a{n}", 1, day(n + 2))]
        pq.write_table(
            create_arrow_table("ledger_transactions", rows),
            tmp_path / f"feed/{n}.parquet",
        )
    reader = spark.readStream.schema(ledger.transactions.schema).option(
        "maxFilesPerTrigger", 1
    )
    with settings_of(spark, {"spark.sql.shuffle.partitions": "1"}):
        query = job.start(reader.parquet(str(tmp_path / "feed")), availableNow=True)
    query.awaitTermination()
    metrics = [
        (p.numInputRows, p.stateOperators[0].numRowsUpdated)
        for p in query.recentProgress
    ]
    assert len(metrics) == 30 and len(set(metrics)) == 1
    assert job.read().count() == 30 * metrics[0][1]


def test_watcher_batch_does_not_list_landing_directories(
    spark, state, tmp_path, monkeypatch
):
    files = {f"2024-01-0{n}/LOANS.csv": LOANS + f"a,{n}\n" for n in (1, 2)}
    multipart_files = {
        "2024-01-03/LOANS.csv/_PARTS": "",
        "2024-01-03/LOANS.csv/part-0": LOANS + "a,3\n",
    }
    root = write_files(tmp_path / "landing", files | multipart_files)
    watcher = LandingWatcher(spark, root, state, {"LOANS": DELIVERED_SCHEMAS["LOANS"]})
    batch_paths = [
        (f"file:{root}/2024-01-0{suffix}",)
        for suffix in ("2/LOANS.csv", "3/LOANS.csv/part-0")
    ]
    monkeypatch.delattr(Storage, "children")
    watcher.apply(create_metadata_table(spark, batch_paths, "path string"), 0)
    assert to_multiset(watcher.tables.read("LOANS").drop("file_id")) == to_multiset(
        [("a", 2), ("a", 3)]
    )


def test_upsert_table_reads_are_consistent_across_snapshots(spark, state):
    table = UpsertTable(spark, state, "k string, v int", key=["k"], snapshot_every=2)
    batches = [
        [("a", 1, False), (None, 1, False), ("b", 1, False)],
        [("a", 2, False)],
        [("b", None, True), (None, 2, False)],
        [("a", None, True), ("b", 3, False)],
    ]
    expected = {}
    for batch_id, rows in enumerate(batches):
        table.upsert(
            batch_id,
            create_metadata_table(spark, rows, "k string, v int, deleted boolean"),
        )
        expected |= {key: value for key, value, _ in rows}
        assert to_multiset(table.read()) == to_multiset(
            item for item in expected.items() if item[1]
        )


@pytest.fixture
def staging_sorts(spark, tmp_path, monkeypatch):
    """At each batch staging write, record whether Spark plans a sort for a partitioned write."""
    original_parquet = DataFrameWriter.parquet
    sort_flags = []

    def explain_and_write(writer, path, **options):
        if options.get("partitionBy") == "batch_no":
            plan = spark.sql(
                "EXPLAIN INSERT INTO probe SELECT id, id % 3 FROM range(9)"
            ).first()[0]
            assert "WriteFiles" in plan
            sort_flags.append("Sort [" in plan)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    table_clauses = (
        f"USING parquet PARTITIONED BY (batch_no) LOCATION '{tmp_path}/probe'"
    )
    spark.sql(f"CREATE TABLE probe (id bigint, batch_no bigint) {table_clauses}")
    yield sort_flags
    spark.sql("DROP TABLE probe")


@pytest.fixture
def history_dir(tmp_path):
    rows = [("a", 1, day(1)), ("a", 2, day(20))] * 3
    return write_tables(tmp_path, checking=[("a", 10)], ledger_transactions=rows)


def test_daily_close_stages_history_without_sorting(spark, history_dir, staging_sorts):
    daily_df = stream_daily_close(spark, history_dir).select(
        "post_date", "row_count", "net_amount"
    )
    assert to_multiset(daily_df) == to_multiset([(day(1), 3, 3), (day(20), 3, 6)])
    assert staging_sorts == [False]


def test_deduplication_stages_history_without_sorting(
    spark, history_dir, staging_sorts
):
    distinct_df = stream_distinct_transactions(spark, history_dir)
    assert to_multiset(distinct_df) == to_multiset(
        [("a", 1, day(1)), ("a", 2, day(20))]
    )
    assert staging_sorts == [False]


def test_total_assets_stages_history_without_sorting(spark, history_dir, staging_sorts):
    assert stream_total_assets(spark, history_dir).collect() == [(19, 6)]
    assert staging_sorts == [False]
