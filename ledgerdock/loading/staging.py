"""Stage files as Parquet not yet visible to readers, validating their values during the write."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate, chain

from ledgerdock.loading.checks import check_values
from ledgerdock.loading.conform import (
    conformed_records,
    is_invalid,
    aliased_value_exprs,
)
from ledgerdock.loading.outcome import FileOutcome, LoadStatus
from ledgerdock.loading.rules import DEFAULT_RULES, LoadRules
from ledgerdock.runtime.concurrency import map_concurrently
from ledgerdock.runtime.failures import (
    SPARK_FAILURES,
    get_error_message,
    is_cancellation,
)
from ledgerdock.runtime.storage import Storage, TemporaryFolder
from ledgerdock.sources.csv_file import CsvFile
from ledgerdock.sources.csv_scan import CsvScan
from ledgerdock.sources.warehouse import deduplicate_column_names

_FILE_PARTITION = "ledgerdock_file"
_VALID_PARTITION = "ledgerdock_valid"

# Copying costs an extra scan and write, so it only pays off if it replaces more than two scans.
_MIN_LAYOUTS_TO_COPY = 3


@dataclass(frozen=True)
class StagedFile:
    """A file's current outcome and, if it is accepted and non-empty, its staging folder."""

    outcome: FileOutcome
    folder: str | None = None


@contextmanager
def staged_files(
    scan: CsvScan,
    outcomes: Sequence[FileOutcome],
    near: str,
    rules: LoadRules = DEFAULT_RULES,
) -> Iterator[list[StagedFile]]:
    """Stage files that passed header validation in a hidden folder under ``near``.

    Files with the same schema share one job, which parses each record once without a shuffle.
    Records with invalid values go to a separate partition, and a file is rejected if that partition
    exists. Staged data that has not been moved into a table is deleted when the context exits.
    """
    outcomes_by_schema: dict[str, list[FileOutcome]] = {}
    for outcome in outcomes:
        if outcome.accepted and outcome.rows_read:
            outcomes_by_schema.setdefault(outcome.schema.json(), []).append(outcome)
    with TemporaryFolder(scan.spark, near, "staging") as root:
        write_group = partial(_write_with_fallback, scan, root=root, rules=rules)
        results = chain.from_iterable(
            map_concurrently(scan.spark, write_group, outcomes_by_schema.values())
        )
        staged_by_id = {file.outcome.file.file_id: file for file in results}
        failures = [file.outcome for file in staged_by_id.values() if not file.folder]
        staged_by_id |= {
            o.file.file_id: StagedFile(o) for o in check_values(scan, failures, rules)
        }
        yield [
            staged_by_id.get(o.file.file_id) or _stage_without_rows(o) for o in outcomes
        ]


def materialize_small_layouts(scan: CsvScan, outcomes: Sequence[FileOutcome]) -> None:
    """Materialize small layouts so that staging does not rescan an archive for each one.

    A layout is a group of files with the same schema. The smallest are copied in a single pass.
    Their combined record count is capped at that of the largest layout, so a task sorts no more
    records than it does when staging the largest.
    """
    files_by_schema: dict[str, list[CsvFile]] = {}
    for outcome in outcomes:
        if outcome.accepted and outcome.rows_read and scan.lies_in_source(outcome.file):
            files_by_schema.setdefault(outcome.schema.json(), []).append(outcome.file)
    sorted_layouts = sorted(files_by_schema.values(), key=_record_count)
    sizes = list(map(_record_count, sorted_layouts))
    small_layouts = [
        files
        for files, total in zip(sorted_layouts, accumulate(sizes))
        if total <= sizes[-1]
    ]
    if len(small_layouts) >= _MIN_LAYOUTS_TO_COPY:
        scan.set_apart(small_layouts)


def _record_count(files: Sequence[CsvFile]) -> int:
    return sum(file.record_count for file in files)


def _write_with_fallback(
    scan: CsvScan, group: list[FileOutcome], root: str, rules: LoadRules
) -> list[StagedFile]:
    """Write a group of files. On error, retry each file individually to isolate the failure."""
    files = [outcome.file for outcome in group]
    schema = group[0].schema
    folder = f"{root}/{uuid.uuid4().hex}"
    try:
        records_df = conformed_records(scan, files, schema, rules).selectExpr(
            *aliased_value_exprs(deduplicate_column_names(schema)),
            f"file_id AS {_FILE_PARTITION}",
            f"NOT ({' OR '.join(map(is_invalid, range(len(schema))))}) AS {_VALID_PARTITION}",
        )
        records_df.write.parquet(
            folder, partitionBy=[_FILE_PARTITION, _VALID_PARTITION]
        )
    except SPARK_FAILURES as exc:
        if is_cancellation(exc):
            raise
        if len(group) > 1:
            return [
                file
                for o in group
                for file in _write_with_fallback(scan, [o], root, rules)
            ]
        return [_mark_write_failed(group[0], get_error_message(exc))]
    storage = Storage(scan.spark, folder)
    return [_stage_written_file(storage, folder, outcome) for outcome in group]


def _stage_written_file(
    storage: Storage, folder: str, outcome: FileOutcome
) -> StagedFile:
    """Return a file's staging result, omitting the folder if it has invalid rows or no output."""
    partition_prefix = (
        f"{folder}/{_FILE_PARTITION}={outcome.file.file_id}/{_VALID_PARTITION}"
    )
    if storage.exists(f"{partition_prefix}=false"):
        return StagedFile(outcome)
    if not storage.exists(f"{partition_prefix}=true"):
        return _mark_write_failed(
            outcome, "the file lost its records while it was being loaded"
        )
    return StagedFile(replace(outcome, rows_invalid=0), f"{partition_prefix}=true")


def _stage_without_rows(outcome: FileOutcome) -> StagedFile:
    return StagedFile(replace(outcome, rows_invalid=0) if outcome.accepted else outcome)


def _mark_write_failed(outcome: FileOutcome, error: str) -> StagedFile:
    return StagedFile(replace(outcome, status=LoadStatus.WRITE_FAILED, error=error))
