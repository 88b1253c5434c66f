"""User-defined Spark SQL reports that run alongside the standard reports."""

from collections.abc import Callable
from functools import reduce
from importlib.resources.abc import Traversable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, to_json

from ledgerdock.errors import ConfigurationError, NotLoadedError
from ledgerdock.reports.standard import STANDARD_REPORTS
from ledgerdock.runtime.failures import get_error_message
from ledgerdock.sources.ledger import DELIVERED_NAMES, Ledger

Report = Callable[[Ledger], DataFrame]


class ReportRegistry:
    """Registry of named ledger reports, initialized with the three standard reports.

    A custom report is a single SQL query over ``members``, ``accounts``, ``checking``, ``loans``,
    ``transactions``, ``custom_fields`` or any catalog table. Ledger tables are bound as CTEs
    scoped to that query, so no temporary views remain in the session, and statements that
    modify data are rejected.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._reports: dict[str, Report] = dict(STANDARD_REPORTS)

    @property
    def names(self) -> list[str]:
        return list(self._reports)

    def register(self, name: str, query: str) -> None:
        if name in self._reports:
            raise ConfigurationError(f"There is already a report named {name}.")
        self._reports[name] = lambda ledger: self._run_sql(name, query, ledger)

    def register_folder(self, folder: Traversable) -> None:
        """Register each ``<name>.sql`` file in a local folder."""
        for file in sorted(folder.iterdir(), key=lambda file: file.name):
            if file.name.endswith(".sql"):
                self.register(
                    file.name.removesuffix(".sql"), file.read_text(encoding="utf-8")
                )

    def run(self, name: str, ledger: Ledger) -> DataFrame:
        """Run the named report, preserving its output schema."""
        if name not in self._reports:
            raise ConfigurationError(
                f"No report is named {name}. Known: {', '.join(self.names)}."
            )
        return self._reports[name](ledger)

    def run_all(self, ledger: Ledger) -> DataFrame:
        """Run all reports and union the results into ``report`` and ``row_json`` columns."""
        row_json = to_json(struct("*"), {"ignoreNullFields": "false"})
        results = [
            self.run(name, ledger).select(
                lit(name).alias("report"), row_json.alias("row_json")
            )
            for name in self.names
        ]
        return reduce(DataFrame.union, results)

    def _run_sql(self, name: str, query: str, ledger: Ledger) -> DataFrame:
        tables, missing_tables = {}, []
        for table, delivered_name in DELIVERED_NAMES.items():
            try:
                tables[delivered_name.lower()] = ledger.table(table)
            except NotLoadedError:
                missing_tables.append(delivered_name)
        ctes = ", ".join(f"{table} AS (SELECT * FROM {{{table}}})" for table in tables)
        statement = f"SELECT * FROM (\n{query.strip().removesuffix(';')}\n)"
        if tables:
            statement = f"WITH {ctes} " + statement.replace("{", "{{").replace(
                "}", "}}"
            )
        try:
            return self._spark.sql(statement, **tables)
        except AnalysisException as exc:
            message = f"Report {name} cannot run: {get_error_message(exc)}"
            if missing_tables and exc.getCondition() == "TABLE_OR_VIEW_NOT_FOUND":
                hint = f"Not loaded: {', '.join(missing_tables)}. Run the load first."
                raise NotLoadedError(f"{message} {hint}") from exc
            raise ConfigurationError(message) from exc
