"""Load malformed files leniently, storing valid records and quarantining the rest."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, size, when
from pyspark.sql.types import StructType

from ledgerdock.errors import VerificationError
from ledgerdock.loading.conform import (
    conformed_records,
    is_invalid,
    aliased_value_exprs,
)
from ledgerdock.loading.rules import DEFAULT_RULES, LoadRules
from ledgerdock.runtime.concurrency import run_jobs_concurrently
from ledgerdock.runtime.metadata import attach_metadata, collect_metadata
from ledgerdock.runtime.workspace import materialize, write_and_reload
from ledgerdock.sources.csv_file import CsvFile
from ledgerdock.sources.csv_scan import CsvScan, ScanDepth
from ledgerdock.sources.landing import LandingFile, LandingSource

log = logging.getLogger(__name__)

CUT_OFF = "cut_off"
TOO_MANY_FIELDS = "too_many_fields"


@dataclass(frozen=True)
class QuarantineLoad:
    """The two output tables of a lenient load. Both include ``file_id`` and ``record_no``.

    ``quarantine`` holds each record's ``reason`` and ``raw_text``. A record truncated at end of
    file can be arbitrarily long, so it is stored as one row per line, sequenced by ``line_pos``.
    Lines after the first are flagged as ``continued``.
    """

    stored: DataFrame
    quarantine: DataFrame

    @property
    def rejected(self) -> DataFrame:
        """One row per quarantined record, excluding continuation lines."""
        return self.quarantine.filter(~col("continued"))


def load_with_quarantine(
    source: LandingSource,
    input_files: Sequence[LandingFile],
    schema: StructType,
    output_dir: str,
    reasons: Mapping[str, str] | None = None,
    rules: LoadRules = DEFAULT_RULES,
) -> QuarantineLoad:
    """Split every file that has the schema's columns into ``stored`` and ``quarantine``.

    ``reasons`` maps column names to the quarantine reason for an invalid value, defaulting to
    ``invalid_<column>``. Fails unless each record ends up in exactly one of the two tables.
    """
    scan = CsvScan(source, input_files, depth=ScanDepth.DAMAGED_FILES)
    files = [file for file in scan.files if _can_load_leniently(file, schema)]
    records_df = attach_metadata(
        conformed_records(scan, files, schema, rules, numbered=True),
        [(file.file_id, len(file.header), file.cut_off_pos) for file in files],
        "file_id bigint, header_width int, cut_off_pos bigint",
    )
    reason = col("reason")
    classified_df = materialize(
        records_df.withColumn(
            "reason", _quarantine_reason(schema, reasons or {})
        ).selectExpr(
            "file_id",
            "record_no",
            "reason",
            "line_pos",
            "if(reason IS NULL, NULL, line_text) AS raw_text",
            f"struct({', '.join(aliased_value_exprs(schema.names))}) AS row",
        ),
        "judged-records",
    )
    valid_df = classified_df.filter(reason.isNull()).select(
        "file_id", "record_no", "row.*"
    )
    invalid_df = (
        classified_df.filter(reason.isNotNull())
        .drop("row")
        .withColumn("continued", lit(False))
    )
    result = QuarantineLoad(
        *run_jobs_concurrently(
            scan.spark,
            lambda: write_and_reload(valid_df, f"{output_dir}/stored"),
            lambda: write_and_reload(
                invalid_df.unionByName(_extract_truncated_records(scan, files)),
                f"{output_dir}/quarantine",
            ),
        )
    )
    _verify_record_counts(result, files)
    return result


def _can_load_leniently(file: CsvFile, schema: StructType) -> bool:
    if file.has_columns(schema.names) and not file.read_error:
        return True
    log.warning(
        "%s was skipped: %s", file.label, file.read_error or "the header lacks a column"
    )
    return False


def _quarantine_reason(schema: StructType, reasons: Mapping[str, str]) -> Column:
    reason = when(col("line_pos") == col("cut_off_pos"), CUT_OFF)
    reason = reason.when(size("fields") > col("header_width"), TOO_MANY_FIELDS)
    for index, name in enumerate(schema.names):
        reason_code = reasons.get(name, f"invalid_{name.lower()}")
        reason = reason.when(expr(is_invalid(index)), reason_code)
    return reason


def _extract_truncated_records(scan: CsvScan, files: Sequence[CsvFile]) -> DataFrame:
    truncated_files = [file for file in files if file.cut_off_pos is not None]
    lines_df = attach_metadata(
        scan.source.lines(truncated_files),
        [
            (file.file_id, file.record_count, file.cut_off_pos)
            for file in truncated_files
        ],
        "file_id bigint, record_no bigint, cut_off_pos bigint",
    )
    return lines_df.filter("line_pos > cut_off_pos").select(
        "file_id",
        "record_no",
        lit(CUT_OFF).alias("reason"),
        "line_pos",
        col("line_text").alias("raw_text"),
        lit(True).alias("continued"),
    )


def _verify_record_counts(result: QuarantineLoad, files: Sequence[CsvFile]) -> None:
    written_df = result.stored.select("file_id").union(
        result.rejected.select("file_id")
    )
    counts = dict(collect_metadata(written_df.groupBy("file_id").count(), "files"))
    for file in files:
        if counts.get(file.file_id, 0) != file.record_count:
            raise VerificationError(
                f"{file.label} has {file.record_count} records, but "
                f"{counts.get(file.file_id, 0)} were stored or quarantined."
            )
