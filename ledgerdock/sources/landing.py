"""Storage-independent interface to landing files.

The rest of the package accesses a delivery as a list of files and a DataFrame of their lines. Lines
can be distributed across any number of tasks, regardless of file size.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerdock.functions.file_names import DATA, MANIFEST, file_role, target_table
from ledgerdock.runtime.metadata import collect_metadata

LINES_DDL = "file_id bigint, line_pos bigint, line_text string"


@dataclass(frozen=True)
class LandingFile:
    """Metadata for one landing file. Only data files have a ``table_name``.

    ``read_error`` holds the reason if the file cannot be read.
    """

    file_id: int
    folder_date: date | None
    file_name: str
    role: str
    table_name: str | None
    read_error: str | None = None

    @property
    def label(self) -> str:
        """The file's display name in messages."""
        return (
            f"{self.folder_date}/{self.file_name}"
            if self.folder_date
            else self.file_name
        )


class LandingSource(Protocol):
    """A source of landing files."""

    spark: SparkSession

    @property
    def files(self) -> list[LandingFile]:
        """All files in delivery order: by folder date, then by name."""

    def lines(self, files: Sequence[LandingFile]) -> DataFrame:
        """Return the lines of the files, without line feeds, in the :data:`LINES_DDL` schema.

        ``line_pos`` increases monotonically within a file and is stable across calls.
        """


def route_files(listing_df: DataFrame) -> DataFrame:
    """Add ``role`` and ``table_name`` columns to a file listing, derived from ``file_name``."""
    return listing_df.withColumns(_routing_columns())


def collect_landing_files(listing_df: DataFrame) -> list[LandingFile]:
    """Collect a routed file listing to the driver, sorted in delivery order."""
    rows = collect_metadata(
        listing_df.select("file_id", "folder_date", "file_name", "role", "table_name"),
        "files",
    )
    files = [LandingFile(*row) for row in rows]
    return sorted(
        files, key=lambda file: (file.folder_date or date.min, file.file_name)
    )


def get_data_files(source: LandingSource, *tables: str) -> list[LandingFile]:
    """Return the data files for the given tables, or for all tables if none are given."""
    files = [file for file in source.files if file.role == DATA]
    return [file for file in files if file.table_name in tables] if tables else files


def get_manifest_files(source: LandingSource) -> list[LandingFile]:
    return [file for file in source.files if file.role == MANIFEST]


def get_folder_dates(files: Sequence[LandingFile]) -> list[date]:
    """Return the distinct folder dates of the files, oldest first."""
    return sorted({file.folder_date for file in files})


def of_files(frame: DataFrame, files: Sequence[LandingFile]) -> DataFrame:
    """Filter a DataFrame to the rows whose ``file_id`` matches one of the files."""
    file_ids = ", ".join(f"{file.file_id:d}L" for file in files)
    return frame.filter(f"file_id IN ({file_ids})" if files else "false")


@cache
def _routing_columns() -> dict[str, Column]:
    file_name = col("file_name")
    return {"role": file_role(file_name), "table_name": target_table(file_name)}
