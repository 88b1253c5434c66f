"""Manifests: CSV files that declare a delivery's table schemas, with one record per column."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import col, every, explode, row_number, size
from pyspark.sql.types import DecimalType, StructType

from ledgerdock.errors import InvalidManifestError
from ledgerdock.functions.csv_text import MANIFEST_DIALECT
from ledgerdock.functions.declared_types import (
    BARE_NUMERIC,
    column_type,
    is_invalid_decimal,
    to_spark_type,
)
from ledgerdock.runtime.metadata import (
    attach_metadata,
    collect_metadata,
    create_metadata_table,
)
from ledgerdock.sources.csv_file import CsvFile
from ledgerdock.sources.csv_scan import CsvScan
from ledgerdock.sources.folders import LandingFolders
from ledgerdock.sources.landing import LandingFile, LandingSource, get_manifest_files

# Required manifest headers, mapped to their output column names. Other headers are ignored.
MANIFEST_COLUMNS = {
    "TABLE_NAME": "table_name",
    "COLUMN_NAME": "column_name",
    "DATA_TYPE": "data_type",
}

FILE_LEVEL_RECORD_NO = 0

_COLUMN_WINDOW = (
    "(PARTITION BY file_id, table_name, lower(column_name) ORDER BY record_no)"
)
_TABLE_WINDOW = "(PARTITION BY file_id, lower(table_name) ORDER BY record_no)"
_RECORD_ERROR_CONDITIONS = {
    "missing_column_name": "column_name IS NULL",
    "repeated_column": f"column_name IS NOT NULL AND row_number() OVER {_COLUMN_WINDOW} > 1",
    "table_case": f"min(table_name) OVER {_TABLE_WINDOW} <> max(table_name) OVER {_TABLE_WINDOW}",
    "bad_decimal": is_invalid_decimal("column_type"),
}


@dataclass(frozen=True)
class Manifest:
    """The table schemas declared by a manifest. ``tables`` is empty if there are ``problems``."""

    folder_date: date | None
    tables: dict[str, StructType]
    problems: tuple[tuple[int, str], ...] = ()

    @property
    def usable(self) -> bool:
        return not self.problems

    def require_usable(self) -> None:
        if self.problems:
            details = ", ".join(
                (
                    problem
                    if record_no == FILE_LEVEL_RECORD_NO
                    else f"{problem} in record {record_no}"
                )
                for record_no, problem in self.problems
            )
            raise InvalidManifestError(f"The manifest cannot be used: {details}.")


class ManifestScan:
    """Reads and validates the manifests of a source as one batch."""

    def __init__(
        self,
        source: LandingSource,
        files: Sequence[LandingFile] | None = None,
        bare_numeric: DecimalType = BARE_NUMERIC,
    ):
        self._source = source
        self._bare_numeric = bare_numeric
        self._scan = CsvScan(
            source,
            get_manifest_files(source) if files is None else files,
            MANIFEST_DIALECT,
        )

    @cached_property
    def entries(self) -> DataFrame:
        """All records from manifests with a valid header, with the resolved ``column_type``."""
        files = [file for file in self._scan.files if not _find_file_problem(file)]
        # Manifests are small (one record per column), so block-wise numbering is unnecessary.
        record_no = (
            row_number()
            .over(Window.partitionBy("file_id").orderBy("line_pos"))
            .cast("long")
        )
        records_df = self._scan.columns(files, MANIFEST_COLUMNS).withColumn(
            "record_no", record_no
        )
        folder_dates = [(file.file_id, file.folder_date) for file in files]
        return attach_metadata(
            records_df, folder_dates, "file_id bigint, folder_date date"
        ).select(
            "file_id",
            "folder_date",
            "record_no",
            *MANIFEST_COLUMNS.values(),
            column_type(col("data_type"), self._bare_numeric).alias("column_type"),
        )

    def problems(self) -> DataFrame:
        """Return one row per validation error. Record 0 means a file-level error or no manifest."""
        manifest_dates = {file.folder_date for file in self._scan.files}
        missing_dates = {
            file.folder_date for file in self._source.files
        } - manifest_dates
        file_problems = [
            (day, FILE_LEVEL_RECORD_NO, "no_manifest") for day in missing_dates
        ] + [
            (file.folder_date, FILE_LEVEL_RECORD_NO, problem)
            for file in self._scan.files
            if (problem := _find_file_problem(file))
        ]
        ddl = "folder_date date, record_no bigint, problem string"
        record_problems_df = self._judged.select(
            "folder_date", "record_no", explode("problems")
        )
        return create_metadata_table(self._source.spark, file_problems, ddl).union(
            record_problems_df
        )

    def declared(self) -> DataFrame:
        """Return the columns declared by valid manifests, numbered within each table."""
        manifest_window = Window.partitionBy("file_id")
        table_window = Window.partitionBy("file_id", "table_name").orderBy("record_no")
        return (
            self._judged.withColumn(
                "usable", every(size("problems") == 0).over(manifest_window)
            )
            .filter("usable")
            .withColumn("column_no", row_number().over(table_window))
            .select(
                "folder_date", "table_name", "column_name", "column_no", "column_type"
            )
        )

    def manifests(self) -> list[Manifest]:
        """Collect each manifest and build its table schemas, in delivery order."""
        rows = collect_metadata(self._judged, "manifest records")
        rows.sort(key=lambda row: (row.file_id, row.record_no))
        records_by_file = {
            file_id: list(group)
            for file_id, group in groupby(rows, lambda row: row.file_id)
        }
        return [
            _build_manifest(file, records_by_file.get(file.file_id, []))
            for file in self._scan.files
        ]

    @cached_property
    def _judged(self) -> DataFrame:
        """Entries with a non-null table name, with their validation errors in ``problems``."""
        checks_sql = ", ".join(
            f"if({condition}, '{name}', NULL)"
            for name, condition in _RECORD_ERROR_CONDITIONS.items()
        )
        entries_df = self.entries.filter("table_name IS NOT NULL")
        return entries_df.selectExpr(
            "*", f"array_compact(array({checks_sql})) AS problems"
        )


def read_manifest(
    spark: SparkSession, path: str, bare_numeric: DecimalType = BARE_NUMERIC
) -> Manifest:
    """Read the file at ``path`` as a manifest, regardless of its name."""
    source = LandingFolders.file(spark, path)
    return ManifestScan(source, source.files, bare_numeric).manifests()[0]


def _find_file_problem(file: CsvFile) -> str | None:
    if not file.readable:
        return "unreadable"
    return None if file.has_columns(MANIFEST_COLUMNS) else "bad_header"


def _build_manifest(file: CsvFile, records: list[Row]) -> Manifest:
    if problem := _find_file_problem(file):
        return Manifest(file.folder_date, {}, ((FILE_LEVEL_RECORD_NO, problem),))
    if problems := tuple(
        (r.record_no, problem) for r in records for problem in r.problems
    ):
        return Manifest(file.folder_date, {}, problems)
    tables: dict[str, StructType] = {}
    for record in records:
        schema = tables.setdefault(record.table_name, StructType())
        schema.add(record.column_name, to_spark_type(record.column_type))
    return Manifest(file.folder_date, tables)
