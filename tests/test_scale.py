"""Tests for query plan properties that determine whether jobs scale on a cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id
from pyspark.sql.types import StructType

from ledgerdock.errors import ConfigurationError
from ledgerdock.functions.csv_text import DATA_DIALECT
from ledgerdock.loading.conform import conformed_records
from ledgerdock.operators import balances, checking, patterns, skew
from ledgerdock.operators.skew import skew_aware_join, replicate_rows
from ledgerdock.plans import accounts, inspection, quality, reporting
from ledgerdock.plans.registry import get_all_jobs
from ledgerdock.reports.standard import build_combined_report
from ledgerdock.runtime import metadata, workspace
from ledgerdock.sources.archive import LandingArchive
from ledgerdock.sources.csv_file import summarize_files
from ledgerdock.sources.csv_scan import CsvScan
from ledgerdock.sources.folders import LandingFolders
from ledgerdock.sources.ledger import Ledger
from ledgerdock.sources.warehouse import Warehouse
from tests.support import (
    to_multiset,
    build_manifest_csv,
    settings_of,
    write_files,
    write_tables,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

LEDGER_JOBS = [
    name
    for name, job in get_all_jobs().items()
    if job.__module__ in {accounts.__name__, quality.__name__, reporting.__name__}
]


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", LEDGER_JOBS)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(
    spark, small_dir, capsys, name
):
    with settings_of(spark, NO_BROADCAST):
        plan = get_query_plan(get_all_jobs()[name](spark, small_dir), capsys)
    assert not re.search("Python|InPandas|InArrow|Cartesian|Broadcast", plan)


@pytest.mark.parametrize(
    "job", [reporting.overdrawn_checking_accounts, reporting.total_assets]
)
def test_reports_scan_transactions_once_with_column_pruning(
    spark, small_dir, capsys, job
):
    plan = get_query_plan(job(spark, small_dir), capsys)
    scans = re.findall(r"ReadSchema: .*transaction_amount.*", plan)
    assert scans == [
        "ReadSchema: struct<account_guid:string,transaction_amount:decimal(38,2)>"
    ]


@pytest.mark.parametrize(
    "job", [reporting.overdrawn_checking_accounts, reporting.overpaid_loans]
)
def test_owner_reports_need_at_most_eight_shuffles(spark, small_dir, capsys, job):
    with settings_of(spark, NO_BROADCAST):
        assert (
            get_query_plan(job(spark, small_dir), capsys).count("hashpartitioning") <= 8
        )


def test_file_summary_avoids_sort_and_headers_only_skips_row_parsing(
    spark, small_dir, capsys
):
    lines_df = LandingArchive(spark, small_dir).all_lines
    full_plan = get_query_plan(summarize_files(lines_df, DATA_DIALECT), capsys)
    header_plan = get_query_plan(
        summarize_files(lines_df, DATA_DIALECT, headers_only=True), capsys
    )
    assert "Sort" not in full_plan + header_plan
    assert "field_count" in full_plan and "field_count" not in header_plan


def test_record_numbering_scans_only_rejected_files(spark, tmp_path, capsys):
    manifest = build_manifest_csv(GOOD={"N": "numeric"}, SPOILT={"N": "numeric"})
    csv_by_table = {
        "INFORMATION_SCHEMA": manifest,
        "GOOD": "N\n1\n",
        "SPOILT": "N\n1\nx\n",
    }
    files = {f"2024-01-01/{name}.csv": text for name, text in csv_by_table.items()}
    invalid_df = inspection.reject_invalid_values(spark, write_tables(tmp_path, files))
    assert invalid_df.select("file_id", "record_no", "raw_value").collect() == [
        (3, 2, "x")
    ]
    scans = re.findall("PushedFilters: .*", get_query_plan(invalid_df, capsys))
    assert scans and all("EqualTo(file_id,3)" in scan for scan in scans)


def test_as_of_date_filter_is_pushed_down(spark, small_dir, capsys):
    plan = get_query_plan(accounts.dormant_accounts(spark, small_dir), capsys)
    assert "LessThanOrEqual(post_date,2024-12-31)" in plan


def test_duplicate_join_keys_do_not_fan_out(spark):
    num_copies = 10_000
    df = spark.range(num_copies).selectExpr(
        *[f"'x' AS {name}" for name in balances.OWNER_COLUMNS],
        "0::decimal(38,2) AS starting_balance",
        "-1::decimal(38,2) AS transaction_amount",
    )
    overdrawn_df = balances.overdrawn_checking_accounts(df, df, df, df)
    assert overdrawn_df.first().balance == -(num_copies**4)


def test_skew_aware_join_splits_skewed_partition(spark, capsys):
    df = spark.range(60_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings_of(spark, NO_BROADCAST | skew_conf):
        joined_df = skew_aware_join(df, df.groupBy("key").count(), "key").agg(
            count("*"), F.max("id")
        )
        assert joined_df.collect() == [(60_000, 59_999)]
    assert "skew=true" in get_query_plan(joined_df, capsys)


def test_replicate_rows_numbers_copies_across_chunks(spark):
    df = spark.createDataFrame(
        [("a", 1), ("b", 3), ("c", 7)], "key string, copies bigint"
    )
    replicated_df = replicate_rows(df, col("copies"), chunk=3).select("key", "copy_no")
    expected = [
        (key, n + 1) for key, num_copies in df.collect() for n in range(num_copies)
    ]
    assert to_multiset(replicated_df) == to_multiset(expected)


def test_cluster_workspace_uses_configured_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    session = make_cluster_session({"spark.checkpoint.dir": "hdfs://shared/work/"})
    assert workspace.new_output_path(session, "x").startswith("hdfs://shared/work/x-")
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_cluster_session({}))


def test_cluster_rejects_local_warehouse_dir():
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "file:/home/analyst/spark-warehouse"},
        sparkContext=SimpleNamespace(master="yarn"),
        catalog=SimpleNamespace(databaseExists=lambda _: False),
    )
    with pytest.raises(ConfigurationError, match="spark.sql.warehouse.dir"):
        Warehouse(session, "bank")


def test_table_is_broadcast_only_within_size_limit(spark, capsys, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1000)
    with settings_of(spark, NO_BROADCAST):
        for text_length, should_broadcast in ((10, True), (1000, False)):
            lookup_df = spark.range(2).withColumn("text", lit("x" * text_length))
            joined_df = spark.range(9).join(skew.broadcast_if_small(lookup_df), "id")
            assert (
                "Broadcast" in get_query_plan(joined_df, capsys)
            ) is should_broadcast


def test_metadata_over_row_limit_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(metadata, "MAX_METADATA_ROWS", 5)
    assert len(metadata.collect_metadata(spark.range(5), "files")) == 5
    with pytest.raises(ConfigurationError, match="More than 5 files"):
        metadata.collect_metadata(spark.range(6), "files")


def test_combined_report_scans_transactions_once(spark, small_dir, capsys):
    with settings_of(spark, NO_BROADCAST):
        report_df = build_combined_report(Ledger.in_folder(spark, small_dir))
        report_df.collect()
    final_plan, _, details = get_query_plan(report_df, capsys).partition(
        "== Initial Plan =="
    )
    scans = re.findall(r"Scan parquet +\((\d+)\)", final_plan)
    outputs = [
        re.search(rf"^\({scan}\) Scan.*\n(.*)", details, re.MULTILINE)[1]
        for scan in scans
    ]
    assert sum("transaction_amount" in output for output in outputs) == 1


def test_single_line_records_are_conformed_without_shuffle(spark, tmp_path, capsys):
    files = {"A.csv": "X,Y\n1,2\n", "B.csv": '\nY,X\n"3",4\n'}
    with settings_of(spark, NO_BROADCAST):
        source = LandingFolders.folder(spark, write_files(tmp_path, files))
        scan = CsvScan(source, source.files)
        records_df = conformed_records(
            scan, scan.files, StructType.fromDDL("X decimal(3,1)")
        )
        assert "hashpartitioning" not in get_query_plan(records_df, capsys)
        assert to_multiset(records_df.select("value_0")) == to_multiset([(1,), (4,)])


def test_similar_members_does_not_broadcast_names_even_for_small_input(
    spark, tmp_path, capsys
):
    # The member data is synthetic.
    members = [
        (f"m{n}", "Ilo", name, "1980-01-01")
        for n, name in enumerate(["Brand", "Brant"])
    ]
    matches_df = quality.similar_members(spark, write_tables(tmp_path, members=members))
    assert matches_df.collect() == [("m0", "m1", 1)]
    assert "BroadcastHashJoin Inner" not in get_query_plan(matches_df, capsys)


def generate_debit_credit_pairs(spark, account_count):
    return spark.range(2 * account_count).selectExpr(
        "string(id div 2) AS account_guid",
        "if(id % 2 = 0, -5, 5)::decimal(38,2) AS transaction_amount",
        "date'2024-01-01' + int(id % 2) AS post_date",
    )


def count_rows_per_partition(df):
    return to_multiset(df.select(spark_partition_id())).values()


@pytest.mark.parametrize("account_count", [1000, 3000])
def test_overdraft_episode_partition_sizes_stay_bounded(
    spark, monkeypatch, account_count
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 200)
    transactions_df = generate_debit_credit_pairs(spark, account_count)
    checking_df = transactions_df.selectExpr(
        "account_guid", "0::decimal(38,2) AS starting_balance"
    )
    with settings_of(spark, NO_BROADCAST):
        row_counts = count_rows_per_partition(
            checking.find_overdraft_episodes(checking_df, transactions_df)
        )
    assert sum(row_counts) == account_count and max(row_counts) < 150


def test_aggregate_by_key_combines_hot_and_null_keys_across_partitions(spark):
    df = spark.range(600, numPartitions=6).selectExpr(
        "nullif(id % 2, 0) AS key", "1 AS step"
    )
    totals_df = skew.aggregate_by_key(df, ["key"], "step", count("*").alias("rows"))
    assert to_multiset(totals_df) == to_multiset([(None, 1, 300), (1, 1, 300)])


@pytest.mark.parametrize("account_count", [1000, 3000])
def test_reversed_debit_partition_sizes_stay_bounded(spark, monkeypatch, account_count):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 200)
    row_counts = count_rows_per_partition(
        patterns.find_reversed_debits(generate_debit_credit_pairs(spark, account_count))
    )
    assert sum(row_counts) == account_count and max(row_counts) < 150
