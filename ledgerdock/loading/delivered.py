"""Read ledger rows as delivered, for jobs that compare or merge deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ledgerdock.loading.checks import check_files
from ledgerdock.loading.conform import conformed_records, aliased_value_exprs
from ledgerdock.loading.outcome import build_audit_table, log_outcome
from ledgerdock.loading.rules import DEFAULT_RULES, LoadRules
from ledgerdock.runtime.metadata import attach_metadata
from ledgerdock.sources.csv_file import CsvFile
from ledgerdock.sources.csv_scan import CsvScan
from ledgerdock.sources.landing import LandingSource, get_data_files
from ledgerdock.sources.ledger import DELIVERED_SCHEMAS


class DeliveredTables:
    """Delivered files for the given ledger tables, validated against the ledger schemas.

    A file is accepted if it conforms to the ledger schema, regardless of its folder's manifest.
    Rejected files are logged with the reason and contribute no rows.
    """

    def __init__(
        self, source: LandingSource, *tables: str, rules: LoadRules = DEFAULT_RULES
    ):
        self._rules = rules
        self._scan = CsvScan(source, get_data_files(source, *tables))
        self._checked = check_files(self._scan, ledger_schema, rules)
        for outcome in self._checked:
            log_outcome(outcome)

    def good_files(self, table_name: str) -> list[CsvFile]:
        return [
            o.file
            for o in self._checked
            if o.accepted and o.file.table_name == table_name
        ]

    def good_file_audit(self) -> DataFrame:
        """Return the audit rows for all accepted files."""
        return build_audit_table(
            self._scan.spark, [o for o in self._checked if o.accepted]
        )

    def rows(self, table_name: str) -> DataFrame:
        """Return records from the table's accepted files, with ledger column names and types.

        ``file_id`` and ``folder_date`` identify each record's source. Sorting by ``file_no`` and
        ``line_pos`` gives the delivery order.
        """
        files = self.good_files(table_name)
        schema = DELIVERED_SCHEMAS[table_name]
        lineage = [
            (file.file_id, file.folder_date, file_no)
            for file_no, file in enumerate(files)
        ]
        records_df = attach_metadata(
            conformed_records(self._scan, files, schema, self._rules),
            lineage,
            "file_id bigint, folder_date date, file_no int",
        )
        value_exprs = aliased_value_exprs([name.lower() for name in schema.names])
        return records_df.selectExpr(
            "file_id", "folder_date", "file_no", "line_pos", *value_exprs
        )


def ledger_schema(file: CsvFile) -> StructType | None:
    """Return the ledger schema for the file's table name, or None if the table is unknown."""
    return DELIVERED_SCHEMAS.get(file.table_name)
