"""Backfill files with exactly-once semantics across crashes and restarts."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerdock.errors import VerificationError
from ledgerdock.loading.checks import check_headers
from ledgerdock.loading.outcome import (
    AUDIT_DDL,
    FileOutcome,
    LoadStatus,
    build_audit_table,
    log_outcome,
    require_complete,
)
from ledgerdock.loading.rules import DEFAULT_RULES, LoadRules
from ledgerdock.loading.staging import staged_files
from ledgerdock.runtime.metadata import collect_metadata
from ledgerdock.sources.csv_scan import CsvScan
from ledgerdock.sources.landing import (
    LandingFile,
    LandingSource,
    get_data_files,
    of_files,
)
from ledgerdock.sources.write_once import WriteOnceTable


class Backfill:
    """A resumable load into tables partitioned by ``file_id``, with a journal of completed files.

    The tables and journal are stored under ``folder``. Files are processed in batches of
    ``files_per_entry``, which limits the work lost in a crash. Each file's rows are committed with
    a single rename, and the file is journaled once its row count is verified. A restart skips
    journaled files and verifies already committed files without rewriting them.

    Rejected files also count as completed, so a corrected file must arrive under a new path. Files
    that hit a storage error stay pending: the run fails and the next run retries them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schemas: Mapping[str, StructType],
        rules: LoadRules = DEFAULT_RULES,
        files_per_entry: int = 16,
    ):
        self._spark = spark
        self._folder = folder
        self._rules = rules
        self._files_per_entry = files_per_entry
        self._journal = WriteOnceTable(
            spark, f"{folder}/journal", AUDIT_DDL, key="entry_no"
        )
        self._tables = {
            table: WriteOnceTable(
                spark, f"{folder}/tables/{table}", schema, key="file_id"
            )
            for table, schema in schemas.items()
        }

    def read(self, table: str) -> DataFrame:
        return self._tables[table].read()

    def journal(self) -> DataFrame:
        """Return one audit row per completed file, whether loaded or rejected."""
        return self._journal.read()

    def run(
        self, source: LandingSource, files: Sequence[LandingFile] | None = None
    ) -> list[LandingFile]:
        """Process and return the pending files among ``files`` (default: all source data files)."""
        return list(self.file_by_file(source, files))

    def file_by_file(
        self, source: LandingSource, files: Sequence[LandingFile] | None = None
    ) -> Iterator[LandingFile]:
        """Like :meth:`run`, but yield after each file. It is safe to stop at any yield."""
        candidates = get_data_files(source) if files is None else files
        pending = self._unfinished(
            [file for file in candidates if file.table_name in self._tables]
        )
        with CsvScan(source, pending, isolate_failures=True) as scan:
            checked = check_headers(
                scan, lambda f: self._tables[f.table_name].schema, self._rules
            )
            for batch in batched(checked, self._files_per_entry):
                outcomes = []
                for outcome in self._store(scan, batch):
                    outcomes.append(outcome)
                    yield outcome.file
                self._record(outcomes)

    def _unfinished(self, files: list[LandingFile]) -> list[LandingFile]:
        if not files or not self._journal.has(0):
            return files
        entries = collect_metadata(
            of_files(self.journal(), files).select("file_id"), "files"
        )
        completed_ids = {entry.file_id for entry in entries}
        return [file for file in files if file.file_id not in completed_ids]

    def _store(
        self, scan: CsvScan, outcomes: Sequence[FileOutcome]
    ) -> Iterator[FileOutcome]:
        uncommitted = []
        for outcome in outcomes:
            if self._tables[outcome.file.table_name].has(outcome.file.file_id):
                yield replace(outcome, rows_invalid=0)
            else:
                uncommitted.append(outcome)
        with staged_files(scan, uncommitted, self._folder, self._rules) as staged:
            for file in staged:
                source_file = file.outcome.file
                if file.folder:
                    self._tables[source_file.table_name].adopt(
                        source_file.file_id, file.folder
                    )
                yield file.outcome

    def _record(self, outcomes: list[FileOutcome]) -> None:
        """Verify stored row counts, then record loaded and rejected files in the journal."""
        file_ids = [outcome.file.file_id for outcome in outcomes]
        stored_dfs = [
            table.read(file_ids).select("file_id") for table in self._tables.values()
        ]
        counts_df = reduce(DataFrame.union, stored_dfs).groupBy("file_id").count()
        counts = dict(collect_metadata(counts_df, "files"))
        completed = [
            _mark_loaded(o, counts.get(o.file.file_id, 0))
            for o in outcomes
            if not o.lost
        ]
        entry = build_audit_table(self._spark, completed).coalesce(1)
        self._journal.write(self._journal.next_key(), entry)
        for outcome in completed:
            log_outcome(outcome)
        require_complete(
            [*completed, *(outcome for outcome in outcomes if outcome.lost)]
        )


def _mark_loaded(outcome: FileOutcome, row_count: int) -> FileOutcome:
    if not outcome.accepted:
        return outcome
    if row_count != outcome.rows_read:
        raise VerificationError(
            f"{outcome.file.label} has {outcome.rows_read} records, but {row_count} are stored."
        )
    return replace(
        outcome, status=LoadStatus.LOADED, rows_before=0, rows_after=row_count
    )
