"""Jobs that inspect delivered manifests, headers, fields and values without loading them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_sketch_estimate, least, zeroifnull

from ledgerdock.functions.conversion import MISSING_TOKENS
from ledgerdock.loading.checks import (
    check_files,
    check_headers,
    check_values,
    typed_cells,
)
from ledgerdock.loading.declared import DeclaredDeliveries
from ledgerdock.models.column_mapping import suggest_mappings
from ledgerdock.operators import headers, resends
from ledgerdock.operators.estimates import build_hll_sketch
from ledgerdock.runtime.concurrency import run_jobs_concurrently
from ledgerdock.sources.archive import LandingArchive
from ledgerdock.sources.csv_scan import (
    CsvScan,
    ScanDepth,
    FileColumn,
    get_distinct_columns,
)
from ledgerdock.sources.landing import get_data_files, get_manifest_files
from ledgerdock.sources.manifest import ManifestScan


def discover_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List landing files and classify each as table data, a manifest or ignored."""
    archive = LandingArchive(spark, data_dir)
    listing = archive.restored(archive.files).listing
    return listing.select(
        "folder_date", "file_name", "role", "table_name", "size_bytes"
    )


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files with previously delivered content, which would duplicate rows if loaded."""
    archive = LandingArchive(spark, data_dir)
    return resends.find_resent_files(archive.listing, archive.all_lines)


def manifest_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manifest entry with its resolved column type."""
    archive = LandingArchive(spark, data_dir)
    return ManifestScan(archive.restored(get_manifest_files(archive))).entries.drop(
        "file_id"
    )


def manifest_expected_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected columns and delivered file count for each folder and table."""
    archive = LandingArchive(spark, data_dir)
    return headers.compute_table_coverage(
        ManifestScan(archive).declared(), archive.listing
    )


def validate_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all validation errors that make a folder's manifest unusable."""
    return ManifestScan(LandingArchive(spark, data_dir)).problems()


def validate_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each data file's header against its folder's manifest."""
    archive = LandingArchive(spark, data_dir)
    files = get_data_files(archive)
    file_headers, declared_columns = run_jobs_concurrently(
        spark,
        lambda: CsvScan(archive, files, depth=ScanDepth.HEADERS).file_table(),
        lambda: ManifestScan(archive).declared(),
    )
    return headers.header_verdicts(file_headers, declared_columns)


def header_drift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track header drift across each table's files, independently of the manifests."""
    archive = LandingArchive(spark, data_dir)
    scan = CsvScan(archive, get_data_files(archive), depth=ScanDepth.HEADERS)
    return headers.detect_header_drift(scan.file_table())


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw text of every field in each readable data file."""
    archive = LandingArchive(spark, data_dir)
    landing = archive.restored(get_data_files(archive))
    scan = CsvScan(landing, get_data_files(landing))
    columns = [
        FileColumn(f, index)
        for f in scan.readable_files
        for index in range(len(f.header))
    ]
    return scan.cells(columns, numbered=True).selectExpr(
        "file_id",
        "record_no",
        "column_no",
        "column_name",
        "nullif(field_text, '') AS field_text",
    )


def missing_value_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens that load as null in each column, including real names such as "None"."""
    archive = LandingArchive(spark, data_dir)
    scan = CsvScan(archive, get_data_files(archive))
    return (
        scan.cells(get_distinct_columns(scan.readable_files))
        .filter(col("field_text").isin(*MISSING_TOKENS))
        .groupBy("file_id", "column_name", col("field_text").alias("token"))
        .agg(
            count("*").alias("occurrences"), F.max("record_count").alias("record_count")
        )
    )


def approx_file_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each delivered column's cardinality to spot keys and near-constant columns."""
    archive = LandingArchive(spark, data_dir)
    scan = CsvScan(archive, get_data_files(archive))
    columns = get_distinct_columns(scan.readable_files)
    value = col("field_text")
    column_stats = (
        scan.values(columns)
        .groupBy("file_id", "column_no")
        .agg(count("*").alias("value_count"), build_hll_sketch(value).alias("sketch"))
    )
    return (
        scan.column_table(columns)
        .join(column_stats, ["file_id", "column_no"], "left")
        .select(
            "file_id",
            "column_name",
            zeroifnull("value_count").alias("value_count"),
            zeroifnull(least(hll_sketch_estimate("sketch"), "value_count")).alias(
                "distinct_estimate"
            ),
        )
    )


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each field that the manifest declares as a decimal, date or timestamp."""
    deliveries = DeclaredDeliveries(LandingArchive(spark, data_dir))
    outcomes = check_headers(deliveries.scan, deliveries.schema_of)
    return typed_cells(deliveries.scan, outcomes, numbered=True).select(
        "file_id", "record_no", "column_name", "column_type", "typed_value", "valid"
    )


def reject_invalid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that cause a file to be rejected, so the sender can correct them.

    A shuffle-free pass identifies the rejected files, and only their records are numbered.
    """
    deliveries = DeclaredDeliveries(LandingArchive(spark, data_dir))
    header_outcomes = check_headers(deliveries.scan, deliveries.schema_of)
    value_outcomes = check_values(deliveries.scan, header_outcomes)
    rejected = [
        outcome
        for outcome, checked in zip(header_outcomes, value_outcomes)
        if checked.rows_invalid
    ]
    invalid_cells = typed_cells(deliveries.scan, rejected, numbered=True).filter(
        "NOT valid"
    )
    return invalid_cells.selectExpr(
        "file_id",
        "record_no",
        "column_name",
        "column_type",
        "field_text AS raw_value",
        "record_count AS records_rejected",
    )


def suggest_column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest mappings from misnamed files and renamed headers to declared tables and columns."""
    deliveries = DeclaredDeliveries(LandingArchive(spark, data_dir))
    return suggest_mappings(
        deliveries.scan, check_files(deliveries.scan, deliveries.schema_of)
    )
