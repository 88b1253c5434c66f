"""Maintenance jobs for populated tables: schema migration and delivery rollback."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_if, lit, when

from ledgerdock.functions.money import total
from ledgerdock.loading.append import append_by_name
from ledgerdock.loading.checks import check_headers
from ledgerdock.loading.declared import DeclaredDeliveries
from ledgerdock.loading.delivered import ledger_schema
from ledgerdock.loading.loader import load_scanned
from ledgerdock.loading.migration import migrate
from ledgerdock.loading.outcome import require_complete, require_verified
from ledgerdock.loading.staging import materialize_small_layouts, staged_files
from ledgerdock.operators.profile import column_totals, running_totals
from ledgerdock.runtime.metadata import collect_metadata, create_metadata_table
from ledgerdock.sources.archive import LandingArchive
from ledgerdock.sources.csv_scan import CsvScan
from ledgerdock.sources.landing import get_data_files
from ledgerdock.sources.ledger import DELIVERED_SCHEMAS
from ledgerdock.sources.warehouse import Warehouse

TRANSACTIONS = "TRANSACTIONS"
WITHDRAWN_DELIVERY = date(2024, 3, 31)


def migrate_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load folders incrementally, migrating existing rows to each new manifest's schema.

    Returns each folder's declared columns, with their stored counts and sums after that load.
    Folders without a valid manifest and files that fail validation are skipped. Each row is
    aggregated on arrival, and re-aggregated only after a migration rewrites it.
    """
    archive = LandingArchive(spark, data_dir)
    deliveries = DeclaredDeliveries(archive)
    outcomes = check_headers(deliveries.scan, deliveries.schema_of)
    warehouse, history, aggregated_folders = Warehouse.new(spark, "migrated"), [], set()
    materialize_small_layouts(deliveries.scan, outcomes)
    with deliveries.scan, staged_files(
        deliveries.scan, outcomes, warehouse.location
    ) as staged:
        require_complete([file.outcome for file in staged])
        for manifest in deliveries.manifests:
            folder_date = manifest.folder_date
            migrate(warehouse, manifest)
            delivered_files = [
                file for file in staged if file.outcome.file.folder_date == folder_date
            ]
            require_verified(append_by_name(warehouse, delivered_files))
            tables = {name: warehouse.table(name) for name in manifest.tables}
            # A rewritten table is stored in a new folder, so its running totals reset.
            written_rows = {
                name: (
                    table.read_delivery(folder_date)
                    if table.folder in aggregated_folders
                    else table.read()
                )
                for name, table in tables.items()
            }
            totals = collect_metadata(
                column_totals(spark, written_rows).drop("value_sum"), "columns"
            )
            history += [
                (folder_date, tables[row.table_name].folder, *row) for row in totals
            ]
            aggregated_folders |= {table.folder for table in tables.values()}
    subtotals = create_metadata_table(
        spark,
        history,
        "folder_date date, table_folder string, table_name string, column_name string, "
        "column_no int, column_type string, row_count bigint, null_count bigint, "
        "unit_sum decimal(38,0), fraction_sum decimal(38,19)",
    )
    cumulative_window = Window.partitionBy("table_folder", "column_no").orderBy(
        "folder_date"
    )
    metadata_columns = [
        "folder_date",
        "table_name",
        "column_name",
        "column_no",
        "column_type",
    ]
    return subtotals.select(*metadata_columns, *running_totals(cumulative_window))


def withdraw_delivery(
    spark: SparkSession, data_dir: str, delivery: date = WITHDRAWN_DELIVERY
) -> DataFrame:
    """Load all valid transaction files, then roll back one delivery.

    Returns removed and remaining totals per account, with null GUIDs grouped into one row.
    Rows from other deliveries are retained, even if they are identical to a removed row.
    """
    archive = LandingArchive(spark, data_dir)
    warehouse = Warehouse.new(spark, "withdrawn")
    warehouse.recreate({TRANSACTIONS: DELIVERED_SCHEMAS[TRANSACTIONS]})
    with CsvScan(archive, get_data_files(archive, TRANSACTIONS)) as scan:
        require_verified(load_scanned(warehouse, scan, ledger_schema))
    removed = warehouse.table(TRANSACTIONS).withdraw(delivery)
    remaining = warehouse.read(TRANSACTIONS)
    is_removed = col("gone")
    amount = col("TRANSACTION_AMOUNT")
    return (
        removed.withColumn("gone", lit(True))
        .union(remaining.withColumn("gone", lit(False)))
        .groupBy(col("ACCOUNT_GUID").alias("account_guid"))
        .agg(
            count_if(is_removed).alias("rows_removed"),
            total(when(is_removed, amount)).alias("amount_removed"),
            count_if(~is_removed).alias("rows_left"),
            total(when(~is_removed, amount)).alias("amount_left"),
        )
    )
