"""Batch reads of many CSV files, each with its own header, in shared scans."""

from collections.abc import Iterable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import replace
from enum import Enum, auto
from functools import cache, partial, reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

from ledgerdock.functions import csv_text
from ledgerdock.functions.conversion import MISSING_TOKENS, null_if_missing
from ledgerdock.functions.csv_text import DATA_DIALECT, Dialect
from ledgerdock.runtime.failures import (
    SPARK_FAILURES,
    get_error_message,
    is_read_failure,
)
from ledgerdock.runtime.metadata import attach_metadata, create_metadata_table
from ledgerdock.runtime.storage import TemporaryFolder
from ledgerdock.runtime.workspace import get_shared_folder, write_and_reload
from ledgerdock.sources.csv_file import CsvFile, describe_files, unmarked
from ledgerdock.sources.csv_rows import BLOCK_SPAN, join_quoted_lines, number_lines
from ledgerdock.sources.landing import LandingFile, LandingSource, of_files


class ScanDepth(Enum):
    """How much of the input a scan must make available. Any further work is skipped."""

    HEADERS = auto()
    READABLE_FILES = auto()
    DAMAGED_FILES = auto()


class FileColumn(NamedTuple):
    """A column of one file, identified by its zero-based index in the header."""

    file: CsvFile
    place: int
    type_name: str = "string"


class CsvScan:
    """Reader for a set of CSV files from one source.

    Initialization scans the lines once, without a shuffle, to find each file's header, size and
    errors. Most files have one row per line and are then read directly from the source. Files with
    multiline quoted fields have their rows reassembled once and materialized in temporary storage.
    Use a ``with`` block to release that storage early if no DataFrame from the scan outlives it.

    Storage errors are raised by default. If the files are stored separately, ``isolate_failures``
    instead finds the affected files and flags them ``storage_failed``, which callers must handle.
    """

    def __init__(
        self,
        source: LandingSource,
        files: Sequence[LandingFile],
        dialect: Dialect = DATA_DIALECT,
        depth: ScanDepth = ScanDepth.READABLE_FILES,
        block_span: int = BLOCK_SPAN,
        isolate_failures: bool = False,
    ):
        self.spark = source.spark
        self.source = source
        self._dialect = dialect
        self._block_span = block_span
        self._depth = depth
        self._joined: list[tuple[set[int], DataFrame]] = []
        self._scratch = ExitStack()
        open_files = self._open_isolated if isolate_failures else self._open
        self.files = (
            open_files([CsvFile(**vars(file)) for file in files]) if files else []
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._scratch.close()

    @property
    def readable_files(self) -> list[CsvFile]:
        return [file for file in self.files if file.readable]

    def records(self, files: Sequence[CsvFile], numbered: bool = False) -> DataFrame:
        """Return ``file_id``, ``line_pos``, ``line_text`` and ``fields`` for each data row.

        ``line_pos`` orders the records within a file. ``numbered`` adds a 1-based ``record_no``,
        which requires a shuffle.
        """
        header_positions = [(file.file_id, file.header_pos) for file in files]
        records_df = (
            attach_metadata(
                self._rows(files), header_positions, "file_id long, header_pos long"
            )
            .filter(_is_record())
            .drop("header_pos")
        )
        if numbered:
            records_df = number_lines(records_df, "record_no", self._block_span)
        return records_df.withColumn("fields", _parse_fields(self._dialect))

    def columns(
        self,
        files: Sequence[CsvFile],
        aliases: Mapping[str, str],
        missing_tokens: tuple[str, ...] = MISSING_TOKENS,
        numbered: bool = False,
    ) -> DataFrame:
        """Return records with a string column per header name in ``aliases``, resolved per file.

        A value is null if it matches a missing-value token, the record has too few fields or the
        file has no such column.
        """
        column_indexes = [
            (file.file_id, [file.places.get(name, -1) for name in aliases])
            for file in files
        ]
        records_df = attach_metadata(
            self.records(files, numbered),
            column_indexes,
            "file_id bigint, places array<int>",
        )
        text_columns = {
            alias: _field_text(i, missing_tokens)
            for i, alias in enumerate(aliases.values())
        }
        return records_df.withColumns(text_columns)

    def cells(self, columns: Sequence[FileColumn], numbered: bool = False) -> DataFrame:
        """Unpivot the given columns into one row per record and column of its file.

        Each row has the record's position, the columns of :meth:`column_table` and ``field_text``,
        which is empty if the record has too few fields.
        """
        files = list({column.file.file_id: column.file for column in columns}.values())
        return (
            self.records(files, numbered)
            .join(broadcast(self.column_table(columns)), "file_id")
            .withColumn("field_text", expr("coalesce(get(fields, column_no - 1), '')"))
            .drop("fields", "line_text")
        )

    def values(self, columns: Sequence[FileColumn]) -> DataFrame:
        """Return :meth:`cells` with missing values filtered out."""
        return self.cells(columns).filter(~col("field_text").isin(*MISSING_TOKENS))

    def column_table(self, columns: Sequence[FileColumn]) -> DataFrame:
        """Return column metadata, with a 1-based ``column_no`` and the file's ``record_count``."""
        return create_metadata_table(
            self.spark,
            [
                (f.file_id, i + 1, f.header[i], type_name, f.record_count)
                for f, i, type_name in columns
            ],
            "file_id bigint, column_no int, column_name string, column_type string, "
            "record_count bigint",
        )

    def file_table(self) -> DataFrame:
        """Return one row of metadata per file, including its ``header``."""
        return create_metadata_table(
            self.spark,
            [
                (f.file_id, f.folder_date, f.file_name, f.table_name, f.header)
                for f in self.files
            ],
            "file_id bigint, folder_date date, file_name string, table_name string, "
            "header array<string>",
        )

    def lies_in_source(self, file: CsvFile) -> bool:
        """Return whether the file's rows are read from the source rather than temporary storage."""
        return not any(file.file_id in file_ids for file_ids, _ in self._joined)

    def set_apart(self, groups: Sequence[Sequence[CsvFile]]) -> None:
        """Stage groups of files that have records in one pass, partitioned by group.

        Reading a group then scans only its partition, even if the source stores all lines together.
        """
        temp_folder = TemporaryFolder(
            self.spark, get_shared_folder(self.spark), "scratch"
        )
        staging_path = f"{self._scratch.enter_context(temp_folder)}/rows"
        lines_df = self.source.lines([file for group in groups for file in group])
        file_groups = [
            (file.file_id, group_no)
            for group_no, group in enumerate(groups)
            for file in group
        ]
        grouped_df = attach_metadata(
            lines_df, file_groups, "file_id bigint, group_no int"
        )
        grouped_df.write.parquet(staging_path, partitionBy="group_no")
        for group_no, group in enumerate(groups):
            rows_df = self.spark.read.schema(lines_df.schema).parquet(
                f"{staging_path}/group_no={group_no}"
            )
            self._joined.append(({file.file_id for file in group}, rows_df))

    def _rows(self, files: Sequence[CsvFile]) -> DataFrame:
        dfs, remaining = [], list(files)
        for file_ids, staged_df in self._joined:
            if staged_files := [file for file in remaining if file.file_id in file_ids]:
                dfs.append(of_files(staged_df, staged_files))
                remaining = [file for file in remaining if file.file_id not in file_ids]
        if remaining or not dfs:
            dfs.append(self.source.lines(remaining))
        return reduce(DataFrame.union, dfs)

    def _open_isolated(self, files: list[CsvFile]) -> list[CsvFile]:
        """Open the files as a batch, bisecting on a storage error to isolate the failing files."""
        try:
            return self._open(files)
        except SPARK_FAILURES as exc:
            if not is_read_failure(exc):
                raise
            if len(files) == 1:
                return [
                    replace(
                        files[0], read_error=get_error_message(exc), storage_failed=True
                    )
                ]
        mid = len(files) // 2
        return self._open_isolated(files[:mid]) + self._open_isolated(files[mid:])

    def _open(self, files: list[CsvFile]) -> list[CsvFile]:
        headers_only = self._depth is ScanDepth.HEADERS
        scanned_files = describe_files(
            files, self.source.lines, self._dialect, headers_only
        )
        multiline_files = [file for file in scanned_files if self._needs_joining(file)]
        reassembled = (
            {file.file_id: file for file in self._rejoined(multiline_files)}
            if multiline_files
            else {}
        )
        return [reassembled.get(file.file_id, file) for file in scanned_files]

    def _rejoined(self, files: list[CsvFile]) -> list[CsvFile]:
        """Reassemble and materialize multiline rows, then recompute the file metadata from them."""
        temp_folder = TemporaryFolder(
            self.spark, get_shared_folder(self.spark), "scratch"
        )
        staging_path = self._scratch.enter_context(temp_folder)
        rows_df = join_quoted_lines(
            self._unmarked_lines(files), self._dialect, self._block_span
        )
        rows_df = write_and_reload(rows_df, f"{staging_path}/rows")
        rescanned_files = describe_files(
            files, partial(of_files, rows_df), self._dialect, marked=False
        )
        self._joined.append(({file.file_id for file in files}, rows_df))
        return rescanned_files

    def _needs_joining(self, file: CsvFile) -> bool:
        if file.header is None:
            return file.header_pos is not None
        if file.open_quote_pos is None or self._depth is ScanDepth.HEADERS:
            return False
        return file.cut_off_pos is None or self._depth is ScanDepth.DAMAGED_FILES

    def _unmarked_lines(self, files: list[CsvFile]) -> DataFrame:
        first_positions = [(file.file_id, file.first_pos) for file in files]
        lines_df = attach_metadata(
            self.source.lines(files), first_positions, "file_id long, first_pos long"
        )
        line_text = unmarked("line_text", "line_pos")
        return lines_df.select("file_id", "line_pos", line_text.alias("line_text"))


def get_distinct_columns(files: Iterable[CsvFile]) -> list[FileColumn]:
    """Return each file's columns, keeping the first occurrence of a duplicate header name."""
    return [FileColumn(file, index) for file in files for index in file.places.values()]


@cache
def _is_record() -> Column:
    return (col("line_pos") > col("header_pos")) & ~csv_text.is_blank(col("line_text"))


@cache
def _parse_fields(dialect: Dialect) -> Column:
    return dialect.fields(csv_text.strip_carriage_return(col("line_text")))


@cache
def _field_text(index: int, missing_tokens: tuple[str, ...]) -> Column:
    return null_if_missing(expr(f"get(fields, places[{index}])"), missing_tokens)
