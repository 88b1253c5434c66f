"""Jobs that merge and compare deliveries with each other and with the stored ledger."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, broadcast

from ledgerdock.errors import VerificationError
from ledgerdock.functions.money import total
from ledgerdock.loading.checks import check_files
from ledgerdock.loading.declared import DeclaredDeliveries
from ledgerdock.loading.delivered import DeliveredTables
from ledgerdock.loading.rules import LoadRules
from ledgerdock.operators import merges, snapshots
from ledgerdock.operators.skew import count_rows_per_bucket
from ledgerdock.runtime.concurrency import run_jobs_concurrently
from ledgerdock.runtime.metadata import create_metadata_table
from ledgerdock.runtime.workspace import materialize, new_output_path, write_and_reload
from ledgerdock.sources.archive import LandingArchive
from ledgerdock.sources.csv_scan import CsvScan
from ledgerdock.sources.landing import get_data_files, get_folder_dates
from ledgerdock.sources.ledger import DELIVERED_SCHEMAS, Ledger
from ledgerdock.sources.manifest import ManifestScan


def conform_drift(
    spark: SparkSession, data_dir: str, table: str = "CUSTOM_FIELDS"
) -> DataFrame:
    """Conform a table's files to one all-string schema, tolerating reordered or added columns."""
    archive = LandingArchive(spark, data_dir)
    scan = CsvScan(archive, get_data_files(archive, table))
    aliases = {name: name.lower() for name in DELIVERED_SCHEMAS[table].names}
    complete_files = [file for file in scan.readable_files if file.has_columns(aliases)]
    return scan.columns(complete_files, aliases).select("file_id", *aliases.values())


def fill_missing_columns(
    spark: SparkSession, data_dir: str, table: str = "MEMBERS"
) -> DataFrame:
    """Load a table's files with lenient rules, filling missing columns with nulls."""
    lenient_rules = LoadRules(fill_missing_columns=True)
    delivered = DeliveredTables(
        LandingArchive(spark, data_dir), table, rules=lenient_rules
    )
    filled_columns = delivered.good_file_audit().select(
        "file_id", array_join("missing", ",").alias("filled_columns")
    )
    rows = delivered.rows(table).drop("folder_date", "file_no", "line_pos")
    return rows.join(broadcast(filled_columns), "file_id")


def merge_members(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Upsert delivered members into a new table version, leaving the previous one unchanged."""
    delivered = DeliveredTables(LandingArchive(spark, data_dir), "MEMBERS").rows(
        "MEMBERS"
    )
    merged = merges.merge_members(Ledger.in_folder(spark, data_dir).members, delivered)
    return write_and_reload(merged, path or new_output_path(spark, "members"))


def merge_new_transactions(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the stored transactions plus any new delivered rows, and return the additions."""
    stored = Ledger.in_folder(spark, data_dir).transactions
    delivered = DeliveredTables(LandingArchive(spark, data_dir), "TRANSACTIONS")
    bucket_counts = count_rows_per_bucket(stored)
    delivered_count = sum(
        file.record_count for file in delivered.good_files("TRANSACTIONS")
    )
    new_rows = merges.find_new_transactions(
        stored, delivered.rows("TRANSACTIONS"), bucket_counts, delivered_count
    )
    additions = materialize(new_rows, "additions")
    output_path = path or new_output_path(spark, "transactions")
    merged = write_and_reload(
        merges.append_new_transactions(stored, additions), output_path
    )
    count_before = sum(bucket_counts.values())
    count_after, (added_count,) = run_jobs_concurrently(
        spark, merged.count, additions.agg(total("added_copies")).first
    )
    if count_after - count_before != added_count:
        raise VerificationError(
            f"The table grew by {count_after - count_before} rows, not by {added_count}."
        )
    return additions


def verify_rows_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each delivered file against the ledger by record, not just by row count."""
    ledger = Ledger.in_folder(spark, data_dir)
    stored_tables = {
        "MEMBERS": ledger.members,
        "ACCOUNTS": ledger.accounts,
        "TRANSACTIONS": ledger.transactions,
    }
    delivered = DeliveredTables(LandingArchive(spark, data_dir), *stored_tables)
    match_counts = [
        merges.rows_found(df, delivered.rows(table))
        for table, df in stored_tables.items()
    ]
    return (
        delivered.good_file_audit()
        .join(reduce(DataFrame.union, match_counts), "file_id", "left")
        .fillna({"rows_found": 0})
        .selectExpr(
            "file_id",
            "table_name",
            "rows_read",
            "rows_found",
            "rows_read - rows_found AS rows_absent",
            "rows_read = rows_found AS complete",
        )
    )


def member_history(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Build and write an SCD Type 2 history from successive full member snapshots."""
    delivered = DeliveredTables(LandingArchive(spark, data_dir), "MEMBERS")
    folder_dates = get_folder_dates(delivered.good_files("MEMBERS"))
    history = snapshots.build_member_history(delivered.rows("MEMBERS"), folder_dates)
    return write_and_reload(history, path or new_output_path(spark, "member-history"))


def account_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect account ownership records added, removed or changed in each full snapshot."""
    delivered = DeliveredTables(LandingArchive(spark, data_dir), "ACCOUNTS")
    folder_dates = get_folder_dates(delivered.good_files("ACCOUNTS"))
    return snapshots.detect_ownership_changes(delivered.rows("ACCOUNTS"), folder_dates)


def manifest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect columns added, removed, retyped or reordered in each valid manifest."""
    scan = ManifestScan(LandingArchive(spark, data_dir))
    folder_dates = [
        manifest.folder_date for manifest in scan.manifests() if manifest.usable
    ]
    return snapshots.detect_schema_changes(scan.declared(), folder_dates)


def preview_refreshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a refresh from each folder to show which tables it would empty, shrink or grow."""
    deliveries = DeclaredDeliveries(LandingArchive(spark, data_dir))
    row_counts = {
        (m.folder_date, table): 0 for m in deliveries.manifests for table in m.tables
    }
    for outcome in check_files(deliveries.scan, deliveries.schema_of):
        if outcome.accepted:
            row_counts[
                outcome.file.folder_date, outcome.file.table_name
            ] += outcome.rows_read
    rows = [(*key, row_count) for key, row_count in row_counts.items()]
    ddl = "folder_date date, table_name string, row_count bigint"
    return snapshots.compare_refresh_row_counts(create_metadata_table(spark, rows, ddl))


def late_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the on-time, late-arriving and redelivered rows in each transaction delivery."""
    archive = LandingArchive(spark, data_dir)
    delivered = DeliveredTables(archive, "TRANSACTIONS").rows("TRANSACTIONS")
    folder_dates = get_folder_dates(get_data_files(archive, "TRANSACTIONS"))
    return snapshots.summarize_posting_timeliness(delivered, folder_dates)


def rollforward_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find starting balances that differ from the prior delivery's balance plus transactions."""
    archive = LandingArchive(spark, data_dir)
    delivered = DeliveredTables(archive, "CHECKING", "TRANSACTIONS")
    return snapshots.find_rollforward_breaks(
        delivered.rows("CHECKING"),
        delivered.rows("TRANSACTIONS"),
        get_folder_dates(get_data_files(archive, "TRANSACTIONS")),
    )
