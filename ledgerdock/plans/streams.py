"""Streaming jobs that replay historical data in micro-batches, with one restart mid-replay."""

import math
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from ledgerdock.runtime.storage import Storage
from ledgerdock.runtime.workspace import new_output_path, new_scratch_path
from ledgerdock.sources.archive import LandingArchive
from ledgerdock.sources.ledger import DELIVERED_SCHEMAS, Ledger
from ledgerdock.streaming.alerts import OverdraftAlerts
from ledgerdock.streaming.balances import AccountBalances, TotalAssets
from ledgerdock.streaming.daily_close import DailyClose
from ledgerdock.streaming.distinct import DistinctTransactions
from ledgerdock.streaming.file_load import LandingWatcher
from ledgerdock.streaming.replay import REPLAY_BATCHES, replay_table, run_with_restart


def stream_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived files into landing folders and ingest each valid transaction file once."""
    archive = LandingArchive(spark, data_dir)
    landing_root = new_scratch_path(spark, "landing")
    Storage(spark, landing_root).make_folder(landing_root)
    schema = DELIVERED_SCHEMAS["TRANSACTIONS"]
    watcher = LandingWatcher(
        spark,
        landing_root,
        new_output_path(spark, "file-load"),
        {"TRANSACTIONS": schema},
        archive.ids,
    )
    files = archive.files_by_arrival()
    unpacked = archive.unpack(files)
    batches = batched(files, max(1, math.ceil(len(files) / REPLAY_BATCHES)))
    run_with_restart(
        watcher.watch,
        [partial(unpacked.deliver, batch, landing_root) for batch in batches],
    )
    watcher.record_empty_files()
    stored = watcher.tables.read("TRANSACTIONS").select("file_id", *schema.names)
    return stored.toDF(*map(str.lower, stored.columns))


def stream_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update checking and loan balances from the transaction stream."""
    ledger = Ledger.in_folder(spark, data_dir)
    job = AccountBalances(
        ledger.checking, ledger.loans, new_output_path(spark, "balances")
    )
    replay_table(job, ledger.transactions)
    return job.read()


def stream_overdraft_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts when accounts become overdrawn, and correct them for late-arriving rows."""
    ledger = Ledger.in_folder(spark, data_dir)
    job = OverdraftAlerts(ledger.checking, new_output_path(spark, "alerts"))
    replay_table(job, ledger.transactions)
    return job.read()


def stream_total_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a running total of assets from the transaction stream."""
    ledger = Ledger.in_folder(spark, data_dir)
    job = TotalAssets(
        ledger.checking, ledger.loans, new_output_path(spark, "total-assets")
    )
    replay_table(job, ledger.transactions)
    return job.read()


def stream_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize daily totals from the stream, recording late-arriving rows as adjustments."""
    job = DailyClose(spark, new_output_path(spark, "daily-close"))
    replay_table(job, Ledger.in_folder(spark, data_dir).transactions)
    job.close_remaining()
    return job.read()


def stream_distinct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream so that each distinct transaction is stored once."""
    job = DistinctTransactions(spark, new_output_path(spark, "distinct-transactions"))
    replay_table(job, Ledger.in_folder(spark, data_dir).transactions)
    return job.read()
