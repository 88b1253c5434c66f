"""Per-file load outcomes and the audit table that records them."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum, auto

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerdock.errors import IncompleteLoadError, VerificationError
from ledgerdock.runtime.metadata import create_metadata_table
from ledgerdock.sources.csv_file import CsvFile

log = logging.getLogger(__name__)

AUDIT_DDL = (
    "file_id bigint, folder_date date, file_name string, table_name string, status string, "
    "missing array<string>, extra array<string>, rows_read bigint, rows_invalid bigint, "
    "rows_inserted bigint, rows_before bigint, rows_after bigint, verified boolean, error string"
)


class LoadStatus(StrEnum):
    """Load status of a file. ``ACCEPTED`` files have passed all checks but are not yet stored.

    ``READ_FAILED`` and ``WRITE_FAILED`` are storage errors. Either one fails the load.
    """

    READ_FAILED = auto()
    UNREADABLE = auto()
    UNKNOWN_TABLE = auto()
    MISSING_COLUMNS = auto()
    EXTRA_COLUMNS = auto()
    INVALID_VALUES = auto()
    ACCEPTED = auto()
    WRITE_FAILED = auto()
    LOADED = auto()


@dataclass(frozen=True)
class FileOutcome:
    """Schema validation and load results for a file. Fields for steps not reached are None."""

    file: CsvFile
    schema: StructType | None
    status: LoadStatus
    error: str | None = None
    missing: tuple[str, ...] | None = None
    extra: tuple[str, ...] | None = None
    rows_invalid: int | None = None
    rows_before: int | None = None
    rows_after: int | None = None

    @property
    def accepted(self) -> bool:
        return self.status is LoadStatus.ACCEPTED

    @property
    def lost(self) -> bool:
        """Whether a storage read or write failed. The file itself may still be valid."""
        return self.status in (LoadStatus.READ_FAILED, LoadStatus.WRITE_FAILED)

    @property
    def rows_read(self) -> int | None:
        return self.file.record_count if self.file.readable else None

    @property
    def rows_inserted(self) -> int:
        return (
            self.rows_after - self.rows_before
            if self.status is LoadStatus.LOADED
            else 0
        )

    @property
    def verified(self) -> bool | None:
        """Whether the inserted and read row counts match. Existing rows cannot mask a mismatch."""
        return (
            self.rows_inserted == self.rows_read
            if self.status is LoadStatus.LOADED
            else None
        )


def require_complete(outcomes: list[FileOutcome]) -> list[FileOutcome]:
    """Return the outcomes, or raise ``IncompleteLoadError`` if any file hit a storage error."""
    if failures := [outcome for outcome in outcomes if outcome.lost]:
        raise IncompleteLoadError(
            f"Storage failed on {len(failures)} of {len(outcomes)} files. "
            f"{failures[0].file.label} was not stored: {failures[0].error}",
            outcomes,
        )
    return outcomes


def require_verified(outcomes: list[FileOutcome]) -> list[FileOutcome]:
    """Return the outcomes, or raise ``VerificationError`` on a loaded file's row count mismatch."""
    if mismatches := [outcome for outcome in outcomes if outcome.verified is False]:
        raise VerificationError(
            f"{len(mismatches)} sound files are not stored in full. {mismatches[0].file.label} has "
            f"{mismatches[0].rows_read} records, but its table gained {mismatches[0].rows_inserted} rows."
        )
    return outcomes


def log_outcome(outcome: FileOutcome) -> None:
    file_label = outcome.file.label
    if outcome.error:
        log.warning("%s was skipped: %s", file_label, outcome.error)
        return
    if outcome.extra:
        log.warning(
            "%s has extra columns, which are dropped: %s",
            file_label,
            ", ".join(outcome.extra),
        )
    if outcome.verified is False:
        log.warning(
            "%s has %d records, but its table gained %d rows",
            file_label,
            outcome.rows_read,
            outcome.rows_inserted,
        )
    else:
        log.info(
            "%s was %s with %d rows", file_label, outcome.status, outcome.rows_read
        )


def build_audit_table(
    spark: SparkSession, outcomes: Sequence[FileOutcome]
) -> DataFrame:
    """Return the outcomes as a DataFrame with the :data:`AUDIT_DDL` schema."""
    rows = [
        (
            *(o.file.file_id, o.file.folder_date, o.file.file_name, o.file.table_name),
            *(
                o.status.value,
                o.missing,
                o.extra,
                o.rows_read,
                o.rows_invalid,
                o.rows_inserted,
            ),
            *(o.rows_before, o.rows_after, o.verified, o.error),
        )
        for o in outcomes
    ]
    return create_metadata_table(spark, rows, AUDIT_DDL)
